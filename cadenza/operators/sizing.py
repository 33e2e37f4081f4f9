"""Size-checked broadcasting and skew-safe joins on low-cardinality keys."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a side may have to be broadcast.  Broadcast sides are
#: collected on the driver and copied to every executor.  Rows hold a few
#: narrow columns or one short vector, at most about 200 bytes: 40 MB in all.
BROADCAST_MAX_ROWS = 200_000

#: Number of salt buckets a hot key is spread over when the small side of a
#: join is too large to broadcast.
SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even on
    a large table; a larger table is returned unmarked and joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def salted_join(big: DataFrame, small: DataFrame, on: list[str],
                how: str = "inner", buckets: int = SALT_BUCKETS,
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join on a key with few distinct values (such as a cluster id).

    A shuffle join would send each key to one task, and one key may hold a
    third of the rows.  The small side is broadcast when its size allows;
    otherwise each of its rows is copied into ``buckets`` salts and each big
    row draws one salt, so a hot key is spread over ``buckets`` tasks.
    """
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    big_s = big.withColumn("_salt", salt.cast("int"))
    small_s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return big_s.join(small_s, on + ["_salt"], how).drop("_salt")


#: A join key holding at least this share of the big side's rows is hot.
HOT_KEY_SHARE = 0.01
#: Fraction of the big side sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01
#: Fewest sampled rows a key needs to count as hot.
MIN_HOT_SAMPLE = 20


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             fraction: float = HOT_KEY_SAMPLE, seed: int = 42) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a seeded
    sample of the key column.  At most ``1 / share`` keys can qualify, so the
    list reaching the driver is bounded."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    n = sample.count()
    if n == 0:
        return []
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # A floor on sampled rows keeps sampling noise on small inputs from
    # marking ordinary keys hot.
    rows = counts.where(F.col("_n") >= max(MIN_HOT_SAMPLE, share * n)).collect()
    return [r[key] for r in rows]


def skew_aware_join(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of a big side with skewed keys to a smaller side.

    Rows of hot keys (found by ``hot_keys``) join the few matching rows of
    the small side by broadcast, when a count proves them small, so a key
    holding a third of the big side is spread over all tasks that read it
    instead of landing in one shuffle partition; all other rows take a
    normal shuffle join.
    """
    hot = hot_keys(big, key)
    if not hot:
        return big.join(small, key)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_small = small.where(is_hot)
    n = hot_small.limit(BROADCAST_MAX_ROWS + 1).count()
    if n > BROADCAST_MAX_ROWS:
        return big.join(small, key)
    hot_part = big.where(is_hot).join(F.broadcast(hot_small), key)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key)
    return hot_part.unionByName(cold_part)


def rebatch(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of a task in batches of ``rows``, whatever number Spark hands
    over at once."""
    held = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= rows:
            every = pd.concat(held, ignore_index=True)
            yield every.iloc[:rows]
            held = [every.iloc[rows:]]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
