"""Dense ids for listeners and artists, and the rating encoding that uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


_INT_MAX = 2**31 - 1
_LOW_BITS = (1 << 33) - 1


def dense_index(keyed: DataFrame, path: str, partitions: int) -> DataFrame:
    """Number the distinct ``key`` values of each ``kind`` 0, 1, 2, ... in
    code-point order; ``keyed`` has columns ``kind`` and ``key``.

    A global ``row_number`` would run in one task, so the keys are range
    partitioned on ``(kind, key)`` and sorted within partitions, each row
    takes its position inside its partition, and prefix sums over the
    per-partition counts (a few rows per partition) give the offsets.  Range
    boundaries are sampled, so the positioned keys are written once to
    ``path`` in the shared folder; every later use then sees the same ids.
    """
    distinct = keyed.where(F.col("key").isNotNull()).select("kind", "key").distinct()
    ranged = (distinct.repartitionByRange(partitions, "kind", "key")
              .sortWithinPartitions("kind", "key"))
    mono = F.monotonically_increasing_id()
    tagged = ranged.select("kind", "key", mono.alias("_mono")).select(
        "kind", "key", F.shiftright("_mono", 33).alias("_part"),
        F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"))
    tagged.write.mode("overwrite").parquet(path)
    tagged = keyed.sparkSession.read.parquet(path)
    sizes = tagged.groupBy("_part", "kind").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("kind").orderBy("_part")
    offsets = sizes.select("_part", "kind", "_first",
                           (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    return tagged.join(F.broadcast(offsets), ["_part", "kind"]).select(
        "kind", "key",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long").alias("idx"))


def dense_indexes(spark: SparkSession, user_artist: DataFrame, path: str) -> DataFrame:
    """``(kind, key, idx)`` for kind ``user`` and ``artist``, built from all
    listener-artist rows (before eligibility), so unplayed artists get none.
    Both kinds are numbered in one pass over the data."""
    keyed = user_artist.select(
        F.explode(F.array(
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key")),
            F.struct(F.lit("artist").alias("kind"), F.col("artist").alias("key")))).alias("k")
    ).select("k.kind", "k.key")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dense_index(keyed, path, parts)


def _as_int(col, what: str):
    return F.when(col > _INT_MAX, F.raise_error(F.lit(f"{what} id exceeds 32 bits"))
                  ).otherwise(col).cast("int")


def encode_ratings(user_artist: DataFrame, indexes: DataFrame) -> DataFrame:
    """``(user_idx, artist_idx, rating)``: names replaced by dense 32-bit ids
    and the summed play count as a double rating."""
    users = indexes.where(F.col("kind") == "user").select(
        F.col("key").alias("user_id"), F.col("idx").alias("user_idx"))
    artists = indexes.where(F.col("kind") == "artist").select(
        F.col("key").alias("artist"), F.col("idx").alias("artist_idx"))
    return (user_artist.join(users, "user_id").join(artists, "artist")
            .select(_as_int(F.col("user_idx"), "user").alias("user_idx"),
                    _as_int(F.col("artist_idx"), "artist").alias("artist_idx"),
                    F.col("play_count").cast("double").alias("rating")))


def index_of(indexes: DataFrame, kind: str, key_name: str, idx_name: str) -> DataFrame:
    """One kind of the dense index as ``(key_name, idx_name int)``."""
    return indexes.where(F.col("kind") == kind).select(
        F.col("key").alias(key_name), F.col("idx").cast("int").alias(idx_name))


def decode_ids(rows: DataFrame, indexes: DataFrame, kind: str, idx_col: str,
               name_col: str) -> DataFrame:
    """Replace the dense id in ``idx_col`` by its name in ``name_col``."""
    return rows.join(index_of(indexes, kind, name_col, idx_col), idx_col)
