"""Model jobs: fitting the segmentations and per-segment factor models,
saving them as one versioned bundle, reusing a saved bundle, and the
bootstrap job that goes from raw files to a serving stream.

A bundle is a folder of Parquet tables (indexes, centres, assignments,
factors) plus a manifest written last; a bundle without a manifest is
incomplete and is ignored.  Every fit writes a new bundle folder under the
bundle root, so nothing written before is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadenza.operators import clustering, factorization, recommend
from cadenza.plans.context import (ARTIST_USERS_KMEANS, LYRIC_USERS_KMEANS, SONGS_KMEANS,
                                   TOP_ARTISTS, TOP_SONGS, TOP_USERS, Stages, write_table)
from cadenza.plans.payloads import publish_serving_documents
from cadenza.session import shared_dir
from cadenza.sources.tables import qualified
from cadenza.streaming.serve import ServingModel

#: Everything that decides a bundle's contents; a change forces a refit.
BUNDLE_PARAMS = {
    "artist_users_kmeans": {"k": ARTIST_USERS_KMEANS[0], "max_iter": ARTIST_USERS_KMEANS[1],
                            "seed": 42},
    "songs_kmeans": {"k": SONGS_KMEANS[0], "max_iter": SONGS_KMEANS[1], "seed": 42},
    "lyric_users_kmeans": {"k": LYRIC_USERS_KMEANS[0], "max_iter": LYRIC_USERS_KMEANS[1],
                           "seed": 42},
    "als": factorization.ALS_PARAMS,
    "min_artists": 3,
}


def train_als_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One implicit ALS model per listener cluster (stand-in clusters), its
    factors saved partitioned by cluster."""
    s = Stages(spark, data_dir)
    rated = s.materialize("ratings", s.rated, partition_by=["cluster_id"])
    factors = factorization.train_als_per_cluster(rated)
    saved = write_table(factors, s.scratch("als-factors"), partition_by=["cluster_id"])
    return saved.select(F.col("cluster_id").cast("int"), "kind", "id", "features")


def _fit_artist_side(s: Stages, path: str) -> dict[str, DataFrame]:
    k, iters = ARTIST_USERS_KMEANS
    centres = clustering.fit_kmeans(s.user_vectors, k, iters)
    centres_t = write_table(clustering.centres_frame(s.spark, centres).coalesce(1),
                            os.path.join(path, "artist_centroids"))
    assigned = clustering.assign_clusters(s.user_vectors, centres, ["user_id"])
    clusters = write_table(
        assigned.select("user_id", "cluster_id").join(s.user_index, "user_id")
        .select("user_id", "user_idx", "cluster_id"), os.path.join(path, "user_clusters"))
    rated = factorization.ratings_by_cluster(s.ratings, clusters)
    rated = write_table(rated, os.path.join(path, "ratings"), partition_by=["cluster_id"])
    factors = write_table(factorization.train_als_per_cluster(rated),
                          os.path.join(path, "factors"), partition_by=["cluster_id"])
    indexes = write_table(s.indexes, os.path.join(path, "indexes"))
    return {"artist_centroids": centres_t, "user_clusters": clusters, "factors": factors,
            "indexes": indexes}


def _fit_lyrics_side(s: Stages, path: str) -> dict[str, DataFrame]:
    k, iters = SONGS_KMEANS
    centres = clustering.fit_kmeans(s.song_vectors, k, iters)
    song_c = write_table(clustering.centres_frame(s.spark, centres).coalesce(1),
                         os.path.join(path, "song_centroids"))
    songs = write_table(
        clustering.assign_clusters(s.song_vectors, centres, ["track_id"]).select(
            "track_id", "features", "cluster_id", "distance"),
        os.path.join(path, "song_clusters"))
    k2, iters2 = LYRIC_USERS_KMEANS
    lyric_c = write_table(clustering.centres_frame(
        s.spark, clustering.fit_kmeans(s.user_lyric_vectors, k2, iters2)).coalesce(1),
        os.path.join(path, "lyric_user_centroids"))
    return {"song_centroids": song_c, "song_clusters": songs, "lyric_user_centroids": lyric_c}


MANIFEST_SCHEMA = "params string, components array<string>, created long, path string"


def write_manifest(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    row = (json.dumps(BUNDLE_PARAMS, sort_keys=True), sorted(tables),
           int(time.time() * 1000), path)
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.json(
        os.path.join(path, "manifest"))


def bundle_root(spark: SparkSession, data_dir: str) -> str:
    """The folder holding the bundles of a data folder, whichever way its path
    is written."""
    key = hashlib.sha1(qualified(spark, data_dir)[1].encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), f"model-bundles-{key}")


def train_bundle(s: Stages, root: str) -> tuple[dict[str, DataFrame], str]:
    """Fit everything into a new bundle folder under ``root``."""
    path = os.path.join(root, f"bundle-{uuid.uuid4().hex[:12]}")
    tables = {**_fit_artist_side(s, path), **_fit_lyrics_side(s, path)}
    write_manifest(s.spark, path, tables)
    return tables, path


def load_bundle(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], str] | None:
    """The newest complete bundle under ``root`` fitted with the current
    parameters, or None.  Manifests are read together with one glob."""
    try:
        manifests = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(root, "*", "manifest"))
        rows = (manifests.where(manifests.params == json.dumps(BUNDLE_PARAMS, sort_keys=True))
                .orderBy(manifests.created.desc()).limit(1).collect())
    except AnalysisException:
        return None
    if not rows:
        return None
    path = rows[0]["path"]
    return {name: spark.read.parquet(os.path.join(path, name))
            for name in rows[0]["components"]}, path


def load_or_train(spark: SparkSession, data_dir: str, root: str | None = None
                  ) -> tuple[dict[str, DataFrame], bool, str]:
    """Reuse the newest matching bundle, or fit a new one."""
    root = root or bundle_root(spark, data_dir)
    found = load_bundle(spark, root)
    if found is not None:
        return found[0], True, found[1]
    tables, path = train_bundle(Stages(spark, data_dir), root)
    return tables, False, path


def train_artist_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the listener segmentation (k-means, k=12) and one implicit ALS
    model per segment; save indexes, centres, assignments and factors with the
    manifest last.  One row per eligible listener with the segment that holds
    their factors."""
    s = Stages(spark, data_dir)
    path = s.scratch("artist-bundle")
    tables = _fit_artist_side(s, path)
    write_manifest(spark, path, tables)
    return tables["user_clusters"].select("user_id", F.col("user_idx").cast("int"),
                                          F.col("cluster_id").cast("int"))


def train_lyrics_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the song segmentation (k=28) and the listener-by-lyrics one (k=8);
    one row per vectorised track with its segment."""
    s = Stages(spark, data_dir)
    path = s.scratch("lyrics-bundle")
    tables = _fit_lyrics_side(s, path)
    write_manifest(spark, path, tables)
    return tables["song_clusters"].select("track_id", "features", "cluster_id")


def load_or_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the saved bundle when its manifest has the same parameters,
    otherwise fit and save one.  One row per bundle table."""
    tables, reused, path = load_or_train(spark, data_dir)
    rows = [(name, os.path.join(path, name), reused) for name in sorted(tables)]
    return spark.createDataFrame(rows, "component string, path string, reused boolean")


def serving_model(s: Stages, tables: dict[str, DataFrame]) -> ServingModel:
    """Serving tables of a fitted bundle: top-k tables from the fitted
    factors, centres and ranked tracks from the fitted segmentations."""
    users, items = factorization.factor_tables(tables["factors"])
    top_artists = s.keep(factorization.top_artists_for_users(
        users, items, TOP_ARTISTS))
    top_users = s.keep(factorization.top_users_for_artists(
        users, items, TOP_USERS))
    indexes = tables["indexes"]
    user_index = indexes.where(F.col("kind") == "user").select(
        F.col("key").alias("user_id"), F.col("idx").cast("int").alias("user_idx"))
    artist_index = indexes.where(F.col("kind") == "artist").select(
        F.col("key").alias("artist"), F.col("idx").cast("int").alias("artist_idx"))
    named = (top_artists.join(user_index, "user_idx")
             .join(artist_index, "artist_idx")
             .select("user_id", "cluster_id", "rank", "artist", "score"))
    return ServingModel(
        top_artists=named,
        expansions=recommend.expand_seed_artists(top_users, top_artists, artist_index),
        artist_index=artist_index,
        user_centres=clustering.centres_from_frame(tables["artist_centroids"]),
        kept_words=s.kept_top2,
        song_centres=clustering.centres_from_frame(tables["song_centroids"]),
        ranked_songs=recommend.farthest_songs_per_cluster(tables["song_clusters"], TOP_SONGS),
        user_clusters=tables["user_clusters"].select("user_id", "cluster_id"))


def fitted_model(s: Stages) -> ServingModel:
    """The serving model of the saved or newly fitted bundle.  Its tables are
    saved inside the bundle and reused until the inputs change."""
    from cadenza.plans.serving import input_state, saved_model
    tables, _, path = load_or_train(s.spark, s.data_dir)
    root = os.path.join(path, f"serving-{input_state(s.spark, s.data_dir)}")
    return saved_model(s.spark, root, lambda: serving_model(s, tables))


def bootstrap_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw files to a serving stream: ingest, load or fit the model
    bundle, publish the serving documents, then answer the request log with
    the fitted models.  Returns the answers."""
    from cadenza.plans.streams import serve_requests
    s = Stages(spark, data_dir)
    model = fitted_model(s)
    publish_serving_documents(spark, data_dir)
    base = serve_requests(spark, data_dir, model, s.scratch("bootstrap-serve"))
    return spark.read.parquet(os.path.join(base, "answers")).select(
        "msg_offset", "request_id", "user_id", "kind", "rank", "item", "score")
