"""Every operator applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (byte_pairs, decontamination, near_duplicates, personal_data, secret_scan, sharding, token_files,
                         toxicity, url_filter, vector_search, whitening)
from cadenza.llm.tables import numbers, read, written
from cadenza.session import fresh_dir

#: Sites whose pages are always kept or dropped.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Score from which a document counts as toxic.
TOXIC = 0.7

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = vector_search.quantise(read(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Write the documents into shards of near equal bytes and describe every
    record as its shard holds it."""
    docs = read(spark, data_dir, "documents")
    root = fresh_dir(spark, "shards")
    rows, size = sharding.slot_loads(docs)
    slot_map = sharding.first_map(shards)
    sharding.save_map(spark, slot_map, f"{root}/map", version=0)
    sharding.save_map(spark, sharding.rebalance(slot_map, size, shards), f"{root}/map", version=1)
    records = sharding.write_shards(docs, sharding.load_map(spark, f"{root}/map"), rows, size, f"{root}/records")
    text = F.col("text")
    return records.select(
        "doc_id", sharding.record_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back and
    give each document's place, length and checksum."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(written(token_files.tokenize(read(spark, data_dir, "documents")), "ids"), f"{path}/coded")
    return token_files.read_token_files(spark, f"{path}/coded").select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by site rules and, where none fits, by the
    patterns of unwanted addresses."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    rules = url_filter.rule_table(spark, SITE_RULES + [(p, "block") for p in url_filter.UNWANTED])
    judged = url_filter.judge_urls(pages, rules).withColumnRenamed("url", "judged")
    host, path = url_filter.split_url(F.col("url"))
    return pages.join(judged, F.col("url") == F.col("judged"), "left").select(
        "page_id", host.alias("host"), path.alias("path"), F.when(F.col("site"), F.col("rule")).alias("rule"),
        F.coalesce("action", F.lit("allow")).alias("verdict"), F.when(~F.col("site"), F.col("rule")).alias("pattern"))


def round_trip_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both results."""
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(read(spark, data_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and the items they hold."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and places of the personal data in every document."""
    found = personal_data.find_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(list(personal_data.PATTERNS)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, to measure on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Network:
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out ones."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    similarity = near_duplicates.Similarity(words=3, least=90)
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), similarity)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and places of the secrets in every document."""
    return secret_scan.describe(secret_scan.find_secrets(read(spark, data_dir, "documents")))


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """The first whitened components of every embedding, one row for each, with
    the share of variance that each explains and how far all are from being
    uncorrelated.  ``deviation`` is null where it exceeds 64 bits."""
    vectors = whitening.usable(read(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector"))
    vectors = written(vectors.select("vec_id", F.transform(
        "vector", lambda x: F.floor(1024 * x.cast("double")).cast("long") + 100_000).alias("vector")), "embeddings")
    model = whitening.fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    rows = written(whitening.whiten(vectors, model), "whitened")
    apart = F.zip_with("vector", numbers(model.sums), lambda x, total: model.n * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(rows, model.n)).alias("identity_error"))
