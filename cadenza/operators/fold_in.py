"""New factors for listeners against the saved artist factors of a model.

Between two trainings only the listeners with news are solved for; artist
factors stay as they are, so all other answers stay right."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.factorization import ALS_PARAMS


def _products(weight: Column, rank: int) -> Column:
    """Sums of ``weight`` times each product of two factors, upper triangle row by row."""
    y = [F.col("features")[i] for i in range(rank)]
    return F.array(*[F.sum(weight * y[i] * y[j]) for i in range(rank) for j in range(i, rank)])


def fold_in_listeners(plays: DataFrame, item_factors: DataFrame, rank: int = ALS_PARAMS["rank"],
                      reg: float = ALS_PARAMS["regParam"]) -> DataFrame:
    """``(user_id, cluster_id, features)``: implicit-feedback factors of each
    listener in ``plays``, ``(user_id, cluster_id, artist_idx, play_count)``.

    A listener's factors minimise, over all artists of the cluster, the squared
    error of "has played it" (1 or 0), weighted by 1 + plays, plus ``reg`` times
    the number of played artists times their squared length.  Artists unknown
    to the cluster's model don't count; listeners with no other get no row.

    Unplayed artists weigh the same for everyone, so one sum for each cluster
    covers them, and a listener adds only what they played.  All sums are
    partial aggregates: a listener with a third of all plays is no large task."""
    shared = item_factors.groupBy("cluster_id").agg(_products(F.lit(1.0), rank).alias("shared"))
    items = item_factors.select("cluster_id", F.col("id").alias("artist_idx"), "features")
    played, count = F.col("play_count") > 0, F.col("play_count").cast("double")
    own = plays.where(played).join(items, ["cluster_id", "artist_idx"]).groupBy("user_id", "cluster_id").agg(
        _products(count, rank).alias("own"), F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum((1 + count) * F.col("features")[i]) for i in range(rank)]).alias("target"))
    row, column = np.triu_indices(rank)

    def solve(batches):
        for batch in batches:
            if batch.empty:
                continue
            left = np.zeros((len(batch), rank, rank))
            left[:, row, column] = np.stack(batch["shared"].to_numpy()) + np.stack(batch["own"].to_numpy())
            left[:, column, row] = left[:, row, column]
            left += reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
            solved = np.linalg.solve(left, np.stack(batch["target"].to_numpy())[:, :, None])
            yield batch[["user_id", "cluster_id"]].assign(features=list(solved[:, :, 0]))

    # One row for each cluster.
    return own.join(F.broadcast(shared), "cluster_id").mapInPandas(
        solve, "user_id string, cluster_id int, features array<double>")
