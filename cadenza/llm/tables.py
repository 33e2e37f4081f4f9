"""Helpers the operators share: reading tables, written intermediate results,
column name clashes and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import fresh_dir

#: Text bytes an operator handles at once inside a task.  One document larger
#: than this is still handled whole, alone.
SLICE_BYTES = 1_000_000
#: Rows of a few numbers or words that may be copied to every executor, at
#: some 30 bytes each; larger tables join by shuffle.
BROADCAST_ROWS = 2_000_000
#: Rows that Spark hands to Python at once.  Documents are long: its own
#: default of 10,000 would fill tens of megabytes for every task.
BATCH_ROWS = 500


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back:
    what follows neither recomputes it nor depends on the executors that
    made it."""
    path = fresh_dir(df.sparkSession, purpose)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """``df``, a written table of narrow rows, marked for broadcast if its
    count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``rejected``; those without an
    id stay."""
    ids = written(rejected.select("doc_id").where(F.col("doc_id").isNotNull()).distinct(), "rejected")
    return docs.join(small(ids), "doc_id", "left_anti").select(docs.columns)


def numbers(values, kind: str = "long") -> F.Column:
    """An array column of many whole numbers, as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def set_aside(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename input columns that clash with result columns: ``x`` to ``x_in``,
    with further underscores while that is taken too."""
    taken = {c.lower() for c in df.columns} | {n.lower() for n in names}
    for column in df.columns:
        if column.lower() in {n.lower() for n in names}:
            new = f"{column}_in"
            while new.lower() in taken:
                new += "_"
            taken.add(new.lower())
            df = df.withColumnRenamed(column, new)
    return df


def texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text)`` alone, with an empty text where it is null.

    Also sets the session to hand rows to Python ``BATCH_ROWS`` at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.select(F.col(id_column).alias("doc_id"),
                     F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds at most
    ``max_bytes`` bytes (one row at least)."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for i, size in enumerate(sizes):
            if i > start and held + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)
