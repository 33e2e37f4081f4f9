"""Per-segment implicit-feedback ALS and top-k scoring of factor tables.

Factor tables are ``(cluster_id, id, features)`` DataFrames, so one plan can
score every cluster at once, fitted and stand-in factors are interchangeable,
and serving never reloads a model per request.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.sizing import rebatch
from cadenza.session import fresh_dir
from cadenza.sources.tables import write_table

#: Implicit ALS settings of the per-segment models.
ALS_PARAMS = {"rank": 10, "maxIter": 5, "regParam": 0.01, "alpha": 1.0, "seed": 42}


def ratings_by_cluster(ratings: DataFrame, user_clusters: DataFrame) -> DataFrame:
    """All ratings of each clustered listener, tagged with the cluster;
    ``user_clusters`` is ``(user_idx, cluster_id)``.  Ratings of listeners
    without a cluster are dropped."""
    return ratings.join(user_clusters.select("user_idx", "cluster_id"), "user_idx").select(
        "user_idx", "artist_idx", "rating", "cluster_id")


def standin_factors(user_clusters: DataFrame, rated: DataFrame, dims: int = 10
                    ) -> tuple[DataFrame, DataFrame]:
    """Deterministic factors that make scoring and ranking checkable exactly.

    Member u of cluster c gets ``((u + j) mod 7) / 7`` and an artist a rated in
    c gets ``((a * j + c) mod 5) / 5`` for j = 1..dims.
    """
    j = F.sequence(F.lit(1), F.lit(dims))
    users = user_clusters.select(
        "cluster_id", F.col("user_idx").alias("id"),
        F.transform(j, lambda x: F.pmod(F.col("user_idx") + x, F.lit(7)) / F.lit(7.0))
        .alias("features"))
    items = rated.select("cluster_id", F.col("artist_idx").alias("id")).distinct().select(
        "cluster_id", "id",
        F.transform(j, lambda x: F.pmod(F.col("id") * x + F.col("cluster_id"), F.lit(5))
                    / F.lit(5.0)).alias("features"))
    return users, items


#: Ratings that one block of a factor model holds, about.  Each task of a fit
#: keeps something for every pair of blocks, so blocks must be few: a billion
#: ratings make 200.
RATINGS_PER_BLOCK = 5_000_000


def _fit_one(ratings: DataFrame, cluster_id: int, rows: int, params: dict):
    blocks = rows // RATINGS_PER_BLOCK + 1
    als = ALS(userCol="user_idx", itemCol="artist_idx", ratingCol="rating",
              implicitPrefs=True, numUserBlocks=blocks, numItemBlocks=blocks,
              coldStartStrategy="drop", **params)
    model = als.fit(ratings.where(F.col("cluster_id") == cluster_id))
    users = model.userFactors.select(
        F.lit(cluster_id).alias("cluster_id"), F.lit("user").alias("kind"),
        F.col("id").cast("int").alias("id"), F.col("features"))
    items = model.itemFactors.select(
        F.lit(cluster_id).alias("cluster_id"), F.lit("artist").alias("kind"),
        F.col("id").cast("int").alias("id"), F.col("features"))
    return users.unionByName(items)


def train_als_per_cluster(rated: DataFrame, params: dict | None = None,
                          parallel_fits: int = 16) -> DataFrame:
    """One independent implicit ALS fit per cluster with ratings.

    Clusters share nothing (implicit ALS couples every item through the
    item Gramian, so one joint fit would not be equivalent), so each cluster
    is its own distributed fit; up to ``parallel_fits`` fits are submitted
    concurrently so small clusters do not leave executors idle.  Block counts follow the cluster's size.
    The result is ``(cluster_id, kind, id, features array<float>)``.
    """
    params = {**ALS_PARAMS, **(params or {})}
    sizes = rated.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = sorted((int(r["cluster_id"]), int(r["n"])) for r in sizes if r["n"] > 0)
    if not sizes:
        raise ValueError("no ratings to fit")
    rated = rated.select("user_idx", "artist_idx", "rating", "cluster_id")
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(sizes)))) as pool:
        parts = list(pool.map(lambda cs: _fit_one(rated, cs[0], cs[1], params), sizes))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Vectors per block.
BLOCK_ROWS = 2000
#: Blocks of asking vectors that a task holds while all targets of their cluster
#: pass by once.  A cluster's targets are copied once for each so many blocks.
BLOCKS_HELD = 8
#: With many blocks for each task, a task holds up to so many, so that targets
#: are copied less often.
MOST_BLOCKS_HELD = 64
#: Asking vectors that are compared with a block of targets at once.
SLICE_ROWS = 250


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of one cluster packed into rows of up to ``BLOCK_ROWS``, those of
    like length together; ``most`` is the greatest length in a row.
    ``vectors`` is ``(cluster_id, id, features)``; ``known``, if there, is an
    array for each of them and packed end to end."""
    known = "known" in vectors.columns

    def pack(batches):
        for batch in rebatch(batches, BLOCK_ROWS):
            for cluster, rows in batch.groupby("cluster_id"):
                rows = rows.sort_values("id")
                packed = np.stack(rows["features"].to_numpy()).astype("<f8")
                yield pd.DataFrame({
                    "cluster_id": [cluster], "ids": [rows["id"].to_numpy()], "vectors": [packed.tobytes()],
                    "most": [np.linalg.norm(packed, axis=1).max()],
                    "known": [np.concatenate(rows["known"].to_numpy()) if known else None],
                    "n_known": [rows["known"].map(len).to_numpy() if known else None]})

    columns = ["cluster_id", F.col("id").cast("long").alias("id"), "features", *(["known"] if known else [])]
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    packed = vectors.select(*columns).sortWithinPartitions("cluster_id", length.desc()).mapInPandas(
        pack, "cluster_id int, ids array<long>, vectors binary, most double, known array<long>, n_known array<long>")
    return write_table(packed, fresh_dir(vectors.sparkSession, "factor-blocks"))


class _Asking:
    """A few asking vectors and the k best targets they have met so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, known: np.ndarray, known_by: np.ndarray, k: int,
                 decimals: int | None):
        self.ids, self.vectors, self.known, self.known_by = ids, vectors, known, known_by
        self.k, self.decimals = k, decimals
        self.row, self.target, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.floor = np.full(len(ids), -np.inf)
        self.lengths = np.linalg.norm(vectors, axis=1)

    def open(self, most: float) -> np.ndarray:
        """The vectors whose lists a target of length ``most`` can still improve:
        no product exceeds that of the lengths."""
        reach = self.lengths * most
        return np.flatnonzero(~(reach + self._slack(reach.max(initial=0)) < self.floor))

    def _slack(self, highest: float) -> float:
        return 1e-9 * (1 + highest) + (0 if self.decimals is None else 10.0 ** -self.decimals)

    def meet(self, asking: np.ndarray, targets: np.ndarray, vectors: np.ndarray, kinds: np.ndarray) -> None:
        """Compare the vectors ``asking`` with targets in ascending order; those
        of one kind have equal vectors.

        A fast product finds the targets that can be among the best; only
        their scores are summed in element order, so equal pairs tie exactly."""
        chosen = self._reachable(targets, kinds)
        targets, vectors = targets[chosen], vectors[chosen]
        near = self.vectors[asking] @ vectors.T
        slack = self._slack(np.abs(near).max())
        if len(self.known):
            at = np.minimum(np.searchsorted(targets, self.known), len(targets) - 1)
            place = np.full(len(self.ids), -1)
            place[asking] = np.arange(len(asking))
            here = (targets[at] == self.known) & (place[self.known_by] >= 0)
            near[place[self.known_by[here]], at[here]] = -np.inf
        floor = self.floor[asking]
        if len(targets) > self.k:
            floor = np.maximum(floor, np.partition(near, -self.k, axis=1)[:, -self.k])
        row, at = np.nonzero((near >= floor[:, None] - slack) & np.isfinite(near))
        row = asking[row]
        score = np.zeros(len(row))
        for i in range(vectors.shape[1]):
            score += self.vectors[row, i] * vectors[at, i]
        if self.decimals is not None:
            score = score.round(self.decimals)
        row, target, score = (np.concatenate(x) for x in ((self.row, row), (self.target, targets[at]), (self.score, score)))
        order = np.lexsort((target, -score, row))
        order = order[_places(row[order]) < self.k]
        self.row, self.target, self.score = row[order], target[order], score[order]
        full = _places(self.row) == self.k - 1
        self.floor[self.row[full]] = self.score[full]

    def _reachable(self, targets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Of each kind the first k targets, and as many more as one asking
        vector knows of it at most: no other can be among the best."""
        n = kinds.max() + 1
        if n == len(kinds):
            return np.ones(n, bool)
        most = np.full(n, self.k)
        if len(self.known):
            at = np.minimum(np.searchsorted(targets, self.known), len(targets) - 1)
            here = targets[at] == self.known
            most += np.bincount(self.known_by[here] * n + kinds[at[here]], minlength=n * len(self.ids)).reshape(-1, n).max(axis=0)
        order = np.argsort(kinds, kind="stable")
        chosen = np.zeros(len(kinds), bool)
        chosen[order] = _places(kinds[order]) < most[kinds[order]]
        return chosen

    def best(self, cluster: int) -> pd.DataFrame:
        return pd.DataFrame({"cluster_id": cluster, "first_id": self.ids[self.row], "rank": _places(self.row) + 1,
                             "target_id": self.target, "score": self.score})


def _places(rows: np.ndarray) -> np.ndarray:
    """The place of each element among the equal ones; ``rows`` is sorted."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def _best_of_blocks(asked: DataFrame, among: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """``(cluster_id, first_id, rank, target_id, score)``: the k best targets of
    each asked vector, those it knows left out, by scores rounded to
    ``decimals`` if given.

    A task holds some blocks of asked vectors and lets the targets pass, so the
    lists are complete where they are made: no pair is shuffled, and no table
    of factors goes through the driver.  Long targets pass first, and the rest
    meet only the vectors whose lists they can still improve."""
    def slices(row):
        vectors = np.frombuffer(row.vectors, "<f8").reshape(len(row.ids), -1)
        counts = np.zeros(len(row.ids), np.int64) if row.n_known is None else np.asarray(row.n_known)
        known = np.zeros(0, np.int64) if row.known is None else np.asarray(row.known)
        ends = np.concatenate([[0], np.cumsum(counts)])
        for i in range(0, len(row.ids), SLICE_ROWS):
            n = counts[i:i + SLICE_ROWS]
            yield _Asking(np.asarray(row.ids)[i:i + SLICE_ROWS], vectors[i:i + SLICE_ROWS],
                          known[ends[i]:ends[i + len(n)]], np.repeat(np.arange(len(n)), n), k, decimals)

    def search(batches):
        group, held = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if group != (row.cluster_id, row.part):
                    yield from (asking.best(group[0]) for asking in held)
                    group, held = (row.cluster_id, row.part), []
                if row.passes:
                    meeting = [(asking, rows) for asking in held if len(rows := asking.open(row.most))]
                    if meeting:
                        targets, vectors = np.asarray(row.ids), np.frombuffer(row.vectors, "<f8").reshape(len(row.ids), -1)
                        kinds = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
                        for asking, rows in meeting:
                            asking.meet(rows, targets, vectors, kinds)
                else:
                    held.extend(slices(row))
        yield from (asking.best(group[0]) for asking in held)

    queries, targets = _blocks(asked), _blocks(among)
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at_once = min(MOST_BLOCKS_HELD, max(BLOCKS_HELD, queries.count() // (2 * tasks)))
    # One row for each cluster.
    parts = F.broadcast(queries.groupBy("cluster_id").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("parts")))
    held = queries.join(parts, "cluster_id").withColumn("part", F.pmod(F.xxhash64("ids"), "parts").cast("int"))
    passing = targets.join(parts, "cluster_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = held.withColumn("passes", F.lit(False)).unionByName(passing.withColumn("passes", F.lit(True))).drop("parts")
    return met.repartition(tasks, "cluster_id", "part").sortWithinPartitions("cluster_id", "part", "passes", F.desc("most")).mapInPandas(
        search, "cluster_id int, first_id long, rank int, target_id long, score double")


def top_k_by_dot(queries: DataFrame, targets: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """For each query row, the k targets of its cluster with the highest dot
    product, ties by target id.  Both inputs are ``(cluster_id, id, features)``;
    the result is ``(cluster_id, query_id, rank, target_id, score)``.  With
    ``decimals``, rounded scores decide, so that tiny errors break no ties.

    Exact.  Rows with equal vectors score alike, so one query of each distinct
    vector is scored, and only the k lowest ids of each distinct target vector
    can reach any top k.  Blocks of vectors meet, not single ones.
    """
    asked = queries.groupBy("cluster_id", "features").agg(F.min("id").alias("id"))
    by_vec = Window.partitionBy("cluster_id", "features").orderBy("id")
    top = _best_of_blocks(asked, targets.withColumn("_r", F.row_number().over(by_vec)).where(F.col("_r") <= k), k, decimals)
    alike = queries.join(asked.withColumnRenamed("id", "first_id"), ["cluster_id", "features"])
    return alike.join(top, ["cluster_id", "first_id"]).select(
        "cluster_id", F.col("id").alias("query_id"), "rank",
        F.col("target_id").cast(targets.schema["id"].dataType).alias("target_id"), "score")


def new_artists_for_users(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame,
                          k: int = 5) -> DataFrame:
    """``(cluster_id, user_idx, rank, artist_idx, score)``: each listener's k
    best artists in its cluster's model without those it has a row for in
    ``rated``, ``(user_idx, artist_idx)``.

    A block of listeners carries the ids of the artists they know, at most one
    for each listener and artist, and leaves them out while it scores; no row is
    made for the rest."""
    known = rated.groupBy(F.col("user_idx").alias("id")).agg(
        F.collect_set(F.col("artist_idx").cast("long")).alias("known"))
    asked = user_factors.join(known, "id", "left").withColumn(
        "known", F.coalesce("known", F.array().cast("array<long>")))
    return _best_of_blocks(asked, item_factors, k).select(
        "cluster_id", F.col("first_id").cast("int").alias("user_idx"), "rank",
        F.col("target_id").cast("int").alias("artist_idx"), "score")


def top_artists_for_users(user_factors: DataFrame, item_factors: DataFrame,
                          k: int = 5) -> DataFrame:
    """``(cluster_id, user_idx, rank, artist_idx, score)``: each member's k
    best artists in its own cluster's model."""
    top = top_k_by_dot(user_factors, item_factors, k)
    return top.select("cluster_id", F.col("query_id").alias("user_idx"), "rank",
                      F.col("target_id").alias("artist_idx"), "score")


def top_users_for_artists(user_factors: DataFrame, item_factors: DataFrame,
                          k: int = 5) -> DataFrame:
    """``(cluster_id, artist_idx, rank, user_idx, score)``: each artist's k
    best members in each cluster that rated it."""
    top = top_k_by_dot(item_factors, user_factors, k)
    return top.select("cluster_id", F.col("query_id").alias("artist_idx"), "rank",
                      F.col("target_id").alias("user_idx"), "score")


def factor_tables(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a fitted ``(cluster_id, kind, id, features)`` table into user and
    artist factor tables with double features."""
    def part(kind):
        return factors.where(F.col("kind") == kind).select(
            "cluster_id", "id", F.col("features").cast("array<double>").alias("features"))
    return part("user"), part("artist")
