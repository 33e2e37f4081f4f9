"""Recommendation queries over whole tables of requests.

Each function answers every request of one kind at once from precomputed
top-k tables, so serving is a handful of joins per micro-batch and never a
model call per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.vectors import centres_literal, nearest_centre

FARTHEST = "farthest"
NEAREST = "nearest"


def expand_seed_artists(top_users: DataFrame, top_artists: DataFrame,
                        artist_index: DataFrame) -> DataFrame:
    """Similar artists of every seed in every cluster, by two hops.

    A seed's best members (``top_users``), then each member's best artists
    (``top_artists``); a candidate reached twice keeps its best score, the seed
    itself is removed after the cuts, and the rest are ranked by score, then
    artist name.  Each seed yields at most 25 rows.
    ``artist_index`` is ``(artist, artist_idx)``.
    """
    hop = top_users.select("cluster_id", F.col("artist_idx").alias("seed_idx"), "user_idx")
    best = top_artists.select("user_idx", F.col("artist_idx").alias("cand_idx"), "score")
    # A few listeners can top the lists of many seeds; each of them meets at
    # most k rows of ``best``, so such a hot key costs time, not memory, and
    # adaptive execution splits its partition.
    cands = (hop.join(best, "user_idx")
             .groupBy("cluster_id", "seed_idx", "cand_idx").agg(F.max("score").alias("score"))
             .where(F.col("cand_idx") != F.col("seed_idx")))
    names = artist_index
    named = (cands.join(names.select(F.col("artist_idx").alias("seed_idx"),
                                     F.col("artist").alias("seed")), "seed_idx")
             .join(names.select(F.col("artist_idx").alias("cand_idx"), "artist"), "cand_idx"))
    w = Window.partitionBy("cluster_id", "seed").orderBy(F.desc("score"), "artist")
    return named.select("cluster_id", "seed", F.row_number().over(w).alias("rank"),
                        "artist", "score")


def recommend_existing_users(requests: DataFrame, top_artists_named: DataFrame
                             ) -> tuple[DataFrame, DataFrame]:
    """The top artists of each requesting listener's cluster model.

    ``requests`` has ``msg_offset, user_id``; ``top_artists_named`` has
    ``user_id, rank, artist, score``.  Listeners without factors are rejected
    with ``no_factors``.  Played artists are not removed.
    """
    answers = requests.select("msg_offset", "user_id").join(
        top_artists_named, "user_id").select("msg_offset", "user_id", "rank", "artist", "score")
    # The few answers tell who has factors; the large table is read once.
    rejects = requests.join(answers.select("user_id"), "user_id", "left_anti").withColumn(
        "reason", F.lit("no_factors"))
    return answers, rejects


def choose_seed_clusters(requests: DataFrame, artist_index: DataFrame,
                         centres: Sequence[tuple[int, Sequence[float]]]
                         ) -> tuple[DataFrame, DataFrame]:
    """Pick a listener cluster from the first three seed artists.

    ``requests`` has ``msg_offset, user_id, items``.  Fewer than three items
    is ``too_few_seeds``; any item that is not an indexed artist is
    ``unknown_artist``.  The vector ``[id1, id2, id3]`` picks the nearest
    centre.  Returns accepted ``(msg_offset, user_id, items, cluster_id)`` and
    rejects with a reason.
    """
    seeds = requests.select("msg_offset", F.posexplode("items").alias("pos", "artist"))
    # An inner join lets Spark broadcast the few asked names to the large index.
    known = artist_index.join(seeds.select("artist").distinct(), "artist")
    found = seeds.join(known, "artist", "left")
    per = found.groupBy("msg_offset").agg(
        F.count(F.lit(1)).alias("n"), F.count("artist_idx").alias("known"),
        *[F.max(F.when(F.col("pos") == i, F.col("artist_idx"))).alias(f"s{i}")
          for i in range(3)])
    judged = requests.join(per, "msg_offset", "left").withColumn(
        "reason", F.when(F.size("items") < 3, "too_few_seeds")
        .when(F.col("known") < F.col("n"), "unknown_artist"))
    rejects = judged.where(F.col("reason").isNotNull()).drop(
        "n", "known", "s0", "s1", "s2")
    vec = F.array(*[F.col(f"s{i}").cast("double") for i in range(3)])
    near = nearest_centre(vec, centres_literal(centres))
    accepted = judged.where(F.col("reason").isNull()).select(
        "msg_offset", "user_id", "items", near["cluster_id"].cast("int").alias("cluster_id"))
    return accepted, rejects


def recommend_from_seeds(accepted: DataFrame, expansions: DataFrame) -> DataFrame:
    """Merge the expansions of every distinct seed in the chosen cluster.

    Seeds absent from the cluster contribute nothing; candidates keep their
    best score; every seed is removed; ranking is by score, then artist, with
    no limit.  ``expansions`` is ``expand_seed_artists`` output.
    """
    seeds = accepted.select("msg_offset", "user_id", "cluster_id",
                            F.explode(F.array_distinct("items")).alias("seed"))
    cands = (seeds.join(expansions.select("cluster_id", "seed", "artist", "score"),
                        ["cluster_id", "seed"])
             .groupBy("msg_offset", "user_id", "cluster_id", "artist")
             .agg(F.max("score").alias("score")))
    own = seeds.select("msg_offset", F.col("seed").alias("artist"))
    kept = cands.join(own, ["msg_offset", "artist"], "left_anti")
    w = Window.partitionBy("msg_offset").orderBy(F.desc("score"), "artist")
    return kept.select("msg_offset", "user_id", "cluster_id",
                       F.row_number().over(w).alias("rank"), "artist", "score")


def farthest_songs_per_cluster(assigned: DataFrame, k: int = 10) -> DataFrame:
    """The k farthest and k nearest tracks of every song cluster, ties by
    track id.  The rank filter cuts each cluster to k rows per task before
    the shuffle, so a cluster holding a third of the tracks costs no more."""
    out = None
    for order, dist in ((FARTHEST, F.desc("distance")), (NEAREST, F.asc("distance"))):
        w = Window.partitionBy("cluster_id").orderBy(dist, F.asc("track_id"))
        part = (assigned.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= k)
                .select("cluster_id", F.lit(order).alias("order_by"), "rank",
                        "track_id", "distance"))
        out = part if out is None else out.unionByName(part)
    return out


def recommend_songs(vectors: DataFrame, centres: Sequence[tuple[int, Sequence[float]]],
                    ranked_songs: DataFrame, key: Sequence[str],
                    order: str = FARTHEST) -> DataFrame:
    """Answer song requests: each request vector picks the nearest song
    cluster and gets that cluster's precomputed ranked tracks.  Requested
    tracks are not excluded."""
    near = nearest_centre(F.col("features"), centres_literal(centres))
    picked = vectors.select(*key, near["cluster_id"].cast("int").alias("cluster_id"))
    table = ranked_songs.where(F.col("order_by") == order).select(
        "cluster_id", "rank", "track_id", "distance")
    return picked.join(table, "cluster_id").select(
        *key, "rank", "track_id", "distance")
