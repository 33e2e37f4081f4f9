"""A corpus from raw documents to tokens.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that the
next one reads from storage.  Toxic documents, all but one document of each
group of near duplicates and documents with benchmark passages go; personal
data is replaced; the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import byte_pairs, decontamination, jobs, near_duplicates, personal_data, toxicity
from cadenza.llm.tables import read, without, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labels finds harmless."""
    scores = toxicity.score(docs, jobs.toxicity_model(docs, read(spark, data_dir, "labels")))
    return without(docs, scores.where(F.col("score") >= jobs.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of texts linked
    by a similarity of 0.8 or more."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(docs, decontamination.find_leaks(docs, read(spark, data_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in every text."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, tokens, text, n_tokens``: token ids and the text they decode to."""
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs))
    return decoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("personal data", remove_personal_data),
          ("byte pairs", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
