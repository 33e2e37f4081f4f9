"""Artist-side jobs: from plays and the catalog to listener segments,
per-segment factor models and their top-k tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog, clustering, factorization, features, fold_in, playlists, survey
from cadenza.plans.context import TOP_ARTISTS, Stages, write_table
from cadenza.sources.stored import lasting_table

#: Songs in a discovery playlist.
PLAYLIST_SONGS = 10


def plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with the artist, track and title of its song."""
    return Stages(spark, data_dir).plays_with_songs


def user_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener and artist."""
    return Stages(spark, data_dir).user_artist


def eligible_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener-artist rows of listeners with at least three artists."""
    return Stages(spark, data_dir).eligible


def dense_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, sorted 0-based ids of listeners and artists."""
    return Stages(spark, data_dir).indexes


def top_artists_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played artists of each eligible listener."""
    return Stages(spark, data_dir).top_artists


def user_artist_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-slot artist-id vector per eligible listener."""
    return Stages(spark, data_dir).user_vectors


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener-artist ratings keyed by dense ids."""
    return Stages(spark, data_dir).ratings


def user_artist_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted artist list per eligible listener."""
    return catalog.user_artist_library(Stages(spark, data_dir).eligible)


def artist_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song list of every catalog artist."""
    return catalog.artist_song_catalog(Stages(spark, data_dir).songs)


def artist_listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, plays and catalog songs per played artist."""
    s = Stages(spark, data_dir)
    return catalog.artist_listener_stats(s.user_artist, s.songs)


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct listener estimate per artist."""
    return catalog.approx_listeners_per_artist(Stages(spark, data_dir).plays_with_songs)


def assign_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest artist-segment centre and distance of every eligible listener,
    with the stand-in centres (first 12 distinct vectors)."""
    return Stages(spark, data_dir).user_clusters.select("user_id", "cluster_id", "distance")


def ratings_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings of each clustered listener, tagged with the cluster and
    written partitioned by cluster so each per-cluster fit reads one folder."""
    s = Stages(spark, data_dir)
    return write_table(s.rated, s.scratch("ratings_by_cluster"), partition_by=["cluster_id"]
                       ).select("user_idx", "artist_idx", "rating",
                                F.col("cluster_id").cast("int"))


def top_artists_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clustered listener's five best artists in its cluster's model."""
    return Stages(spark, data_dir).top_artists_named


def top_users_for_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's five best listeners in every cluster model."""
    return Stages(spark, data_dir).top_users_named


def expand_seed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop similar artists of every artist in every cluster model."""
    return Stages(spark, data_dir).expansions


def cluster_users_by_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k=12, 30 iterations, seed 42) centres of the listener vectors,
    saved with their parameters."""
    s = Stages(spark, data_dir)
    k, iters = 12, 30
    centres = clustering.fit_kmeans(s.user_vectors, k, iters)
    return _save_centres(s, centres, "artist_users", k, iters)


def _save_centres(s: Stages, centres, name: str, k: int, iters: int) -> DataFrame:
    frame = clustering.centres_frame(s.spark, centres).select(
        "cluster_id", "center", F.lit(name).alias("model"), F.lit(k).alias("k"),
        F.lit(iters).alias("max_iter"), F.lit(42).alias("seed"))
    saved = write_table(frame.coalesce(1), s.scratch(f"centres-{name}"))
    return saved.select("cluster_id", "center")


def segment_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, ratings and distinct artists of every listener segment."""
    s = Stages(spark, data_dir)
    members = s.user_clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    # One row per segment and artist first, so a large segment is not one task.
    per_artist = s.rated.groupBy("cluster_id", "artist_idx").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_artist.groupBy("cluster_id").agg(F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("artists"))
    return members.join(sizes, "cluster_id").select("cluster_id", "members", "ratings", "artists")


def clean_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with one row per song and one spelling per artist, written
    as a table that plays can join without multiplying."""
    s = Stages(spark, data_dir)
    return write_table(catalog.clean_songs(s.songs), s.scratch("clean-songs"))


def merge_clicks_into_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays plus track clicks per listener and song, written as the next
    training input.  It is always merged from the raw plays and clicks, so a
    repeated merge changes nothing."""
    s = Stages(spark, data_dir)
    return write_table(catalog.merge_clicks(s.plays, s.table("track_clicks"), s.songs),
                       s.scratch("merged-plays"))


def refresh_recommendations_from_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best artists of every listener with new clicks, newcomers
    included, without a training: clicks join the plays, top artists pick the
    segment, and new factors are solved against the segment's artist factors.

    Segments and listener factors are kept in the stored table
    ``refreshed-listeners``; artist factors are only read."""
    s = Stages(spark, data_dir)
    merged = s.keep(catalog.merge_clicks(s.plays, s.table("track_clicks"), s.songs))
    fresh = merged.where(F.col("clicked") > 0).select("user_id").distinct()
    plays = s.keep(catalog.user_artist_plays(merged.join(fresh, "user_id", "left_semi"), s.songs).join(
        s.artist_index, "artist"))
    vectors = features.user_artist_vectors(
        features.top_artists_per_user(catalog.eligible_listeners(plays, 3), 3), s.artist_index, 3)
    segments = clustering.assign_clusters(vectors, s.user_centres, ["user_id"]).select("user_id", "cluster_id")
    artist_factors = s.factors[1]
    factors = fold_in.fold_in_listeners(plays.join(segments, "user_id"), artist_factors)
    stored = lasting_table(spark, data_dir, "refreshed-listeners").put(
        factors.withColumn("id", F.monotonically_increasing_id()), alone=True)
    best = factorization.top_k_by_dot(stored.select("cluster_id", "id", "features"), artist_factors,
                                      TOP_ARTISTS, decimals=6)
    return (best.join(stored.select(F.col("id").alias("query_id"), "user_id"), "query_id")
            .join(s.artist_index.withColumnRenamed("artist_idx", "target_id"), "target_id")
            .select("user_id", "cluster_id", "rank", "artist", "score"))


def choose_survey_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 artists to show in the new-listener survey."""
    return survey.choose_survey_artists(Stages(spark, data_dir).user_artist.select("user_id", "artist"))


def build_discovery_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every clustered listener ten songs by the best artists they have
    never played, written for serving."""
    s = Stages(spark, data_dir)
    fresh = factorization.new_artists_for_users(*s.factors, s.rated, PLAYLIST_SONGS)
    named = fresh.join(s.user_index, "user_idx").join(s.artist_index, "artist_idx").select("user_id", "rank", "artist")
    songs = playlists.signature_songs(s.plays_with_songs, s.songs)
    return write_table(playlists.discovery_playlists(named, songs), s.scratch("playlists"))
