"""Playlists of songs by artists that a listener has never played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signature_songs(plays_with_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """``artist, song_id, track_id``: the song of each artist with the most
    plays, ties by id, under the first of its tracks.  Sums are formed per song
    before they meet, so a hit song is no hot key."""
    played = plays_with_songs.groupBy("artist", "song_id").agg(F.sum("play_count").alias("plays"))
    most = played.groupBy("artist").agg(F.min_by("song_id", F.struct(-F.col("plays"), "song_id")).alias("song_id"))
    tracks = songs.groupBy("artist", "song_id").agg(F.min("track_id").alias("track_id"))
    return most.join(tracks, ["artist", "song_id"])


def discovery_playlists(new_artists: DataFrame, signature: DataFrame) -> DataFrame:
    """``user_id, position, artist, song_id, track_id`` from ``new_artists``,
    ``(user_id, rank, artist)``."""
    return new_artists.join(signature, "artist").select(
        "user_id", F.col("rank").alias("position"), "artist", "song_id", "track_id")
