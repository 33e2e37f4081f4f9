"""Request jobs over the whole request log: routing, lookups, the four
recommendation answers, the cluster store and the rejects report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog, factorization, features, recommend, store
from cadenza.plans.context import ARTIST_USERS_KMEANS, TOP_ARTISTS, Stages, write_table
from cadenza.sources.stored import StoredTable, lasting_table
from cadenza.sources.tables import files_state

#: The stored listener clusters, their batch from surveys, and what they come from.
CLUSTERS, COLD_START = "user-clusters", "cold-start"
CLUSTER_INPUTS = ("play_lines", "catalog_lines", "request_messages")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed request with its kind; unknown topics are rejected and
    written to a rejects table."""
    s = Stages(spark, data_dir)
    routed = s.routed
    write_table(routed.where(F.col("reject_reason").isNotNull()),
                s.scratch("unknown-topic-rejects"))
    return routed.select("msg_offset", "kind", "user_id", "items", "reject_reason")


def _stored_by_key(s: Stages, name: str, key: str, inputs: tuple[str, ...],
                   build: Callable[[], DataFrame]) -> StoredTable:
    """The stored table ``name``, built anew only when its inputs changed."""
    table, (state, size) = lasting_table(s.spark, s.data_dir, name), files_state(s.spark, s.data_dir, inputs)
    if table.source("all") != state:
        table.put_by_key(build(), key, state, size)
    return table


def lookup_user_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored artist library of each listener sending an existing-user
    request."""
    s = Stages(spark, data_dir)
    table = _stored_by_key(s, "listener-libraries", "user_id", ("play_lines", "catalog_lines"),
                           lambda: catalog.user_artist_library(s.eligible))
    return table.look_up(s.requests_of("existing").select("msg_offset", "user_id"), "user_id").select(
        "msg_offset", "user_id", "artists")


def lookup_artist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song list of the artist named first in each similar-artist request."""
    s = Stages(spark, data_dir)
    table = _stored_by_key(s, "artist-songs", "artist", ("catalog_lines",), lambda: catalog.artist_song_catalog(s.songs))
    asked = s.requests_of("similar").select("msg_offset", F.get("items", 0).alias("artist"))
    return table.look_up(asked, "artist").select(
        "msg_offset", "artist", F.posexplode("songs").alias("pos", "song")).select(
        "msg_offset", "artist", (F.col("pos") + 1).cast("int").alias("position"),
        "song.track_id", "song.song_id", "song.title")


def _existing(s: Stages):
    return recommend.recommend_existing_users(s.requests_of("existing"), s.top_artists_named)


def _seeded(s: Stages, kind: str):
    accepted, rejects = recommend.choose_seed_clusters(
        s.requests_of(kind).select("msg_offset", "user_id", "items", "logged_at"),
        s.artist_index, s.user_centres)
    return accepted, rejects


def recommend_existing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five artists of each requesting listener's cluster model."""
    return _existing(Stages(spark, data_dir))[0]


def listener_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many artists of each existing listener's answer the listener already
    played, and the answer without any of those."""
    s = Stages(spark, data_dir)
    requests = s.keep(s.requests_of("existing").select("msg_offset", "user_id"))
    # Everything below is about the listeners who ask, so no table of all is joined by name.
    users = s.keep(requests.select("user_id").distinct().join(s.user_index, "user_id"))
    factors, items = s.factors
    asked = s.keep(factors.join(users.select(F.col("user_idx").alias("id")), "id", "left_semi"))
    rated = s.keep(s.rated.join(users.select("user_idx"), "user_idx", "left_semi").select("user_idx", "artist_idx"))
    top = factorization.top_artists_for_users(asked, items, TOP_ARTISTS)
    named = top.join(rated.withColumn("known", F.lit(1)), ["user_idx", "artist_idx"], "left").join(
        s.artist_index, "artist_idx").join(users, "user_idx")
    named = s.keep(named.select("user_id", "rank", "artist", "score", "known"))
    answers = recommend.recommend_existing_users(requests, named)[0]
    counts = answers.join(named.select("user_id", "artist", "known"), ["user_id", "artist"]).groupBy("msg_offset", "user_id").agg(
        F.count(F.lit(1)).cast("int").alias("answered"), F.count("known").cast("int").alias("repeated"))
    fresh = factorization.new_artists_for_users(asked, items, rated, TOP_ARTISTS)
    lists = (fresh.join(s.artist_index, "artist_idx").join(users, "user_idx").groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "artist"))).alias("ranked")))
    return counts.join(lists, "user_id", "left").select(
        "msg_offset", "user_id", "answered", "repeated",
        F.coalesce(F.col("ranked.artist"), F.array().cast("array<string>")).alias("new_artists"))


def _cold_start_answers(s: Stages) -> tuple[DataFrame, DataFrame, DataFrame]:
    accepted, rejects = _seeded(s, "cold_start")
    accepted = s.keep(accepted.join(
        s.requests_of("cold_start").select("msg_offset", "logged_at"), "msg_offset"))
    answers = recommend.recommend_from_seeds(accepted, s.expansions)
    return accepted, answers, rejects


def cold_start_clusters(s: Stages) -> DataFrame:
    """The cluster store's rows of every accepted new-listener survey."""
    return _survey_rows(_cold_start_answers(s)[0])


def _survey_rows(accepted: DataFrame) -> DataFrame:
    return store.cluster_rows(cold_start=accepted.select(
        "user_id", "cluster_id", F.unix_micros("logged_at").alias("version"), "msg_offset"))


def _clusters_state(s: Stages) -> str:
    """What decides the stored clusters: centres and input files."""
    return f"{ARTIST_USERS_KMEANS} {files_state(s.spark, s.data_dir, CLUSTER_INPUTS)[0]}"


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer new-listener surveys and store each listener's chosen cluster."""
    s = Stages(spark, data_dir)
    accepted, answers, _ = _cold_start_answers(s)
    lasting_table(spark, data_dir, CLUSTERS).put(_survey_rows(accepted), COLD_START, _clusters_state(s))
    return answers


def recommend_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer similar-artist requests; nothing is stored."""
    s = Stages(spark, data_dir)
    accepted, _ = _seeded(s, "similar")
    return recommend.recommend_from_seeds(accepted, s.expansions)


def _session_vectors(s: Stages):
    return features.session_lyric_vectors(
        s.requests_of("songs").select("msg_offset", "user_id", "items"), s.kept_top2,
        ["msg_offset"], precut=True)


def session_lyric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-slot lyric vector of each song request, pooled over its tracks."""
    return _session_vectors(Stages(spark, data_dir))[0]


def recommend_songs_by_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks farthest from the centre of each request's song cluster."""
    s = Stages(spark, data_dir)
    vectors, _ = _session_vectors(s)
    users = s.requests_of("songs").select("msg_offset", "user_id")
    picked = recommend.recommend_songs(vectors, s.song_centres, s.ranked_songs,
                                       ["msg_offset"])
    return picked.join(users, "msg_offset").select(
        "msg_offset", "user_id", "rank", "track_id", "distance")


def store_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trained and cold-start assignments and return each listener's
    current cluster.  Each batch replaces only itself, and one that the table
    holds from the same inputs is left as it is."""
    s = Stages(spark, data_dir)
    table, state = lasting_table(spark, data_dir, CLUSTERS), _clusters_state(s)
    for batch, rows in ((store.TRAINED_BATCH, lambda: store.cluster_rows(trained=s.user_clusters)),
                        (COLD_START, lambda: cold_start_clusters(s))):
        if table.source(batch) != state:
            table.put(rows(), batch, state)
    return store.current_user_clusters(table.read())


def lookup_user_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cluster of each existing-user request's listener, or nulls."""
    s = Stages(spark, data_dir)
    current = store_user_clusters(spark, data_dir)
    return s.requests_of("existing").select("msg_offset", "user_id").join(
        current.select("user_id", "cluster_id", "trained"), "user_id", "left").select(
        "msg_offset", "user_id", "cluster_id", "trained")


def all_rejects(s: Stages) -> DataFrame:
    """Every unanswered request with its one reason."""
    cols = ["msg_offset", "reason"]
    unknown = s.routed.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", F.col("reject_reason").alias("reason"))
    # Every clustered listener holds factors in its cluster's model, so the
    # cluster assignments decide ``no_factors`` without scoring anything.
    no_factors = s.requests_of("existing").join(
        s.user_clusters.select("user_id"), "user_id", "left_anti").select(
        "msg_offset", F.lit("no_factors").alias("reason"))
    parts = [unknown, no_factors, _seeded(s, "cold_start")[1].select(*cols),
             _seeded(s, "similar")[1].select(*cols), _session_vectors(s)[1].select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(s.routed.select("msg_offset", "request_id", "topic", "user_id"),
                    "msg_offset").select("msg_offset", "request_id", "topic", "user_id", "reason")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that got no answer, with the reason."""
    return all_rejects(Stages(spark, data_dir))
