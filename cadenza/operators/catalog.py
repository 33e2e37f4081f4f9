"""Joins and aggregations over plays and the song catalog: the start of the
artist side of the recommender and the tables served to the web tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.sizing import skew_aware_join


def plays_with_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play with the track, artist and title of every catalog row of its
    song id.  Plays of unknown songs are dropped; a song id listed twice in
    the catalog yields two rows, so its plays count twice.

    Both sides grow with the data, so this is a shuffle join on ``song_id``,
    except for hit songs: their plays meet their few catalog rows by
    broadcast, so one song holding a third of all plays does not become one
    task.
    """
    return skew_aware_join(plays, songs, "song_id").select(
        "user_id", "song_id", "play_count", "track_id", "artist", "title")


def user_artist_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Total plays per listener and exact artist name, as a 64-bit sum.

    The aggregate is partial: each task sums its own rows before the shuffle,
    so a house account with a tenth of all plays ships one row per artist.
    """
    joined = skew_aware_join(plays, songs.select("song_id", "artist"), "song_id")
    return joined.groupBy("user_id", "artist").agg(
        F.sum(F.col("play_count").cast("long")).alias("play_count"))


def eligible_listeners(user_artist: DataFrame, min_artists: int = 3) -> DataFrame:
    """Every row of the listeners with at least ``min_artists`` artists."""
    n = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return (user_artist.withColumn("_n", n).where(F.col("_n") >= min_artists)
            .drop("_n"))


def user_artist_library(eligible: DataFrame) -> DataFrame:
    """The sorted artist list of each eligible listener, for serving.  A list
    is bounded by the number of artists."""
    return eligible.groupBy("user_id").agg(
        F.sort_array(F.collect_set("artist")).alias("artists"))


def artist_song_catalog(songs: DataFrame) -> DataFrame:
    """Every catalog artist with its (track, song, title) list, repeats kept,
    sorted by track id, then song id, then title."""
    song = F.struct("track_id", "song_id", "title")
    return songs.groupBy("artist").agg(F.sort_array(F.collect_list(song)).alias("songs"))


def artist_listener_stats(user_artist: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct listeners, total plays and distinct catalog songs per artist
    that has plays.  Both sides are pre-aggregated before they meet."""
    listeners = user_artist.groupBy("artist").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("play_count").cast("long").alias("plays"))
    catalog = songs.groupBy("artist").agg(
        F.count_distinct("song_id").alias("catalog_songs"))
    return listeners.join(catalog, "artist", "left").select(
        "artist", "listeners", "plays",
        F.coalesce(F.col("catalog_songs"), F.lit(0)).cast("long").alias("catalog_songs"))


def approx_listeners_per_artist(plays_songs: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per artist, within 5% of the
    exact count.

    Sketches merge map-side, so no (artist, listener) pair is shuffled, and
    the sketch of an artist with few listeners stays small and exact.
    """
    sketch = F.hll_sketch_agg("user_id", log2_size)
    return plays_songs.groupBy("artist").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("listeners_estimate"))


def clean_songs(songs: DataFrame) -> DataFrame:
    """One row per song id, with one spelling per artist.

    Names that differ only in case or surrounding spaces are one artist, named
    by the spelling with the most songs (ties to the last in order).  A song
    takes artist and title from its first row by track, artist and title.
    """
    songs = songs.withColumn("artist", F.trim("artist")).withColumn("_name", F.lower("artist"))
    spellings = (songs.groupBy("_name", "artist").agg(F.countDistinct("song_id").alias("songs"))
                 .groupBy("_name").agg(F.max(F.struct("songs", "artist")).alias("_main")))
    first = songs.groupBy("song_id").agg(
        F.min(F.struct("track_id", "artist", "title", "_name")).alias("_first"),
        F.sort_array(F.collect_set("track_id")).alias("tracks"))
    return first.withColumn("_name", F.col("_first._name")).join(spellings, "_name").select(
        "song_id", F.col("_main.artist").alias("artist"), F.col("_first.title").alias("title"), "tracks")


def merge_clicks(plays: DataFrame, clicks: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and track clicks per listener and song: ``played``, ``clicked``
    and their sum.  A click counts once for each song listed under its track;
    copies of a click count once and clicks on unknown tracks not at all."""
    listed = songs.select("track_id", "song_id").distinct()
    clicked = (clicks.where(F.col("track_id").isNotNull()).dropDuplicates(["click_id"])
               .groupBy(F.col("user_name").alias("user_id"), "track_id")
               .agg(F.count(F.lit(1)).alias("clicked"))
               .join(listed, "track_id")
               .select("user_id", "song_id", F.lit(0).cast("long").alias("played"), "clicked"))
    played = plays.select("user_id", "song_id", F.col("play_count").cast("long").alias("played"),
                          F.lit(0).cast("long").alias("clicked"))
    return (played.unionByName(clicked).groupBy("user_id", "song_id")
            .agg(F.sum("played").alias("played"), F.sum("clicked").alias("clicked"))
            .withColumn("play_count", F.col("played") + F.col("clicked")))
