"""Fits: k-means fixed points, ALS row sets and rankings, bundle reuse."""

import math
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from cadenza.functions.vectors import dot
from cadenza.operators import clustering, factorization
from cadenza.plans import models
from cadenza.plans.context import Stages


def test_als_per_cluster_ranks_planted_taste_first(spark):
    rows = []
    for c in (0, 1):
        for u in range(c * 100, c * 100 + 30):
            liked = range(0, 5) if u % 2 == 0 else range(5, 10)
            rows += [(u, a, 20.0, c) for a in liked]
            rows += [(u, 10 + (u % 7), 1.0, c)]
    rated = spark.createDataFrame(rows, "user_idx int, artist_idx int, rating double, cluster_id int")
    factors = factorization.train_als_per_cluster(rated)
    users, items = factorization.factor_tables(factors)
    assert users.count() == 60
    assert {(r.cluster_id, r.n) for r in items.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n")).collect()} == {(0, 17), (1, 17)}
    assert all(len(r.features) == 10 for r in factors.collect())
    scored = users.alias("u").join(items.alias("i"), "cluster_id").select(
        F.col("u.id").alias("user_idx"), F.col("i.id").alias("artist_idx"),
        dot(F.col("u.features"), F.col("i.features")).alias("score"))
    best = {r.user_idx: r.artist_idx for r in scored.groupBy("user_idx").agg(
        F.max_by("artist_idx", "score").alias("artist_idx")).collect()}
    hits = sum(1 for u, a in best.items() if (a < 5) == (u % 2 == 0) and a < 10)
    assert hits >= 0.9 * len(best)


def test_standin_centres_are_first_distinct_vectors(spark):
    vecs = spark.createDataFrame(
        [("b", [1.0]), ("a", [1.0]), ("c", [2.0]), ("d", [0.0])], "id string, features array<double>")
    assert clustering.standin_centres(vecs, "id", 2) == [(0, [1.0]), (1, [2.0])]


def test_bundle_is_reused_and_refitted_without_manifest(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = str(tmp_path / "bundle")
    # A bundle folder whose fit never finished has tables but no manifest.
    spark.range(3).write.parquet(os.path.join(path, "bundle-unfinished", "factors"))
    assert models.load_bundle(spark, path) is None
    tables, reused, _ = models.load_or_train(spark, data, path)
    assert not reused
    clusters = tables["user_clusters"]
    users, _ = factorization.factor_tables(tables["factors"])
    held = users.select(F.col("id").alias("user_idx"), "cluster_id")
    assert clusters.join(held, ["user_idx", "cluster_id"]).count() == clusters.count()
    again, reused, _ = models.load_or_train(spark, data, path)
    assert reused
    assert again["user_clusters"].count() == clusters.count()


def test_segmentations_are_fixed_points(spark):
    s = Stages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    for vectors, k, max_iter, dim in ((s.song_vectors, 28, 30, 6),
                                      (s.user_lyric_vectors, 8, 20, 9),
                                      (s.user_vectors, 12, 30, 3)):
        centres, iterations = clustering.fit_kmeans_with_iterations(vectors, k, max_iter)
        assert 0 < len(centres) <= k and all(len(c) == dim for _, c in centres)
        if iterations >= max_iter:
            continue
        assigned = clustering.assign_clusters(vectors.select("features"), centres)
        means = assigned.groupBy("cluster_id").agg(
            *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dim)]).collect()
        by_id = dict(centres)
        for r in means:
            for i in range(dim):
                assert math.isclose(r[f"m{i}"], by_id[r.cluster_id][i], rel_tol=1e-4, abs_tol=1e-9)
