"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards of bounded size, and every shard gets a tree:
the rows are split at the median of the widest side, and each node keeps the
tight box around its vectors.  The largest product a query can have with any
point of a box bounds the whole branch, so branches are visited from the best
bound on, until no bound reaches the k-th best score.  A block of queries
first searches one shard; its k-th scores then prune all other shards."""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written

#: Vectors in a shard, about; queries in a block, about; vectors in a leaf.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 128

FOUND = "query_id long, vec_id long, score long"


class BoxTree:
    """Median splits with tight boxes over integer vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids.copy(), points.copy()
        self.low, self.high, self.least, self.below, self.rows = [], [], [], [], []
        self._grow(0, len(ids))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, start: int, end: int) -> int:
        own, node = self.points[start:end], len(self.low)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least.append(int(self.ids[start:end].min()))
        self.rows.append((start, end))
        self.below.append(())
        if end - start > LEAF_ROWS:
            side = int((high - low).argmax()) if own.shape[1] else 0
            middle = (end - start) // 2
            order = np.argpartition(own[:, side], middle) if own.shape[1] else np.arange(end - start)
            self.points[start:end], self.ids[start:end] = own[order], self.ids[start:end][order]
            self.below[node] = (self._grow(start, start + middle), self._grow(start + middle, end))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        """For each query the best ``k`` ``(score, -id)`` that reach its floor."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for own_id, query, floor, bound in zip(query_ids.tolist(), queries, floors.tolist(), bounds.tolist()):
            best: list[tuple[int, int]] = []
            queue = [(-bound[0], 0)]
            while queue:
                reach, node = heappop(queue)
                worst = best[0] if len(best) == k else (floor, -np.inf)
                if -reach < worst[0]:
                    break
                if (-reach, -self.least[node]) <= worst:
                    continue
                for child in self.below[node]:
                    heappush(queue, (-bound[child], child))
                if not self.below[node]:
                    start, end = self.rows[node]
                    scores = self.points[start:end] @ query
                    for i in np.flatnonzero(scores >= worst[0]).tolist():
                        found = int(scores[i]), -int(self.ids[start + i])
                        if -found[1] == own_id:
                            continue
                        if len(best) < k:
                            heappush(best, found)
                        elif found > best[0]:
                            heapreplace(best, found)
            yield own_id, best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    points = flat.reshape(rows, -1)
    # Doubles multiply faster, and exactly while every sum stays below 2**53.
    exact = points.shape[1] * float(np.abs(points).max(initial=0)) ** 2 < 2 ** 52
    return points.astype(np.float64) if exact else points


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id, rank, vec_id,
    score``, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector``, an array of integers; scores
    must stay within 63 bits.  Vectors are compared with those of their own
    length.  Null ids, null vectors and vectors with nulls take no part; rows
    that share an id count once, with the smallest of their vectors."""
    def usable(df: DataFrame, name: str) -> DataFrame:
        good = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & F.col("vec_id").isNotNull()
        return (df.where(good).groupBy(F.col("vec_id").alias(name)).agg(F.min("vector").alias("vector"))
                .withColumn("length", F.size("vector")))

    rows, asked = usable(vectors, "vec_id"), usable(queries, "query_id")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    every_shard, every_block = (F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>") for n in (shards, blocks))

    def search(first: bool, asked: DataFrame) -> DataFrame:
        at_home = lambda shard, block: (F.pmod(block, F.lit(shards)) == shard) == F.lit(first)
        left = rows.withColumn("block", F.explode(F.filter(every_block, lambda b: at_home(F.col("shard"), b))))
        right = asked.withColumn("shard", F.explode(F.filter(every_shard, lambda s: at_home(s, F.col("block")))))

        def one(points: pa.Table, wanted: pa.Table) -> pa.Table:
            found = []
            if points.num_rows and wanted.num_rows:
                tree = BoxTree(points["vec_id"].to_numpy(), _matrix(points["vector"], points.num_rows))
                for query, best in tree.search(wanted["query_id"].to_numpy(), _matrix(wanted["vector"], wanted.num_rows),
                                               wanted["floor"].to_numpy(), k):
                    found += [(query, -negative, score) for score, negative in best]
            columns = list(zip(*found)) or [[], [], []]
            return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

        key = ["length", "shard", "block"]
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(one, FOUND)

    lowest = F.lit(-2 ** 63).cast("long")
    near = written(search(True, asked.withColumn("floor", lowest)), "near-vectors")
    # The k-th score found at home is what any other shard has to reach.
    kth = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
    far = search(False, asked.join(kth, "query_id", "left").withColumn("floor", F.coalesce("floor", lowest)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component ``x`` as ``floor(scale * x)``.
    A vector with a null, infinite or undefined component becomes null."""
    def finite(x):
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    value = F.when(F.forall("embedding", finite),
                   F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")))
    return embeddings.select("vec_id", value.alias("vector"))
