"""Lazily built, shared stages of the recommender over one data folder.

A job asks for the stages it needs; each stage is built once per
``Stages`` object from the raw tables and the stages before it.  Nothing is
collected except model-sized values (centres, partition offsets).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog, clustering, factorization, features, indexing
from cadenza.operators import recommend
from cadenza.session import fresh_dir
from cadenza.sources import lines
from cadenza.sources.tables import read_table, write_table
from cadenza.streaming import requests as rq

#: k-means settings of the three segmentations (k, iterations).
ARTIST_USERS_KMEANS = (12, 30)
SONGS_KMEANS = (28, 30)
LYRIC_USERS_KMEANS = (8, 20)
#: Result sizes: artists per listener, users per artist, songs per answer.
TOP_ARTISTS = 5
TOP_USERS = 5
TOP_SONGS = 10


class Stages:
    """All stages of the recommender over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def materialize(self, name: str, df: DataFrame,
                    partition_by: list[str] | None = None) -> DataFrame:
        """Write a table that must keep its values for as long as it is read
        (model tables served to a stream); the written table also cuts the
        lineage."""
        return write_table(df, self.scratch(name), partition_by=partition_by)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a stage that later stages read more than once, so it is
        computed once per job.  Nothing stays cached in the session: the next
        job reads its inputs anew, and a lost executor loses no stage."""
        return self.materialize("stage", df)

    def scratch(self, purpose: str) -> str:
        return fresh_dir(self.spark, purpose)

    # ------------------------------------------------------------ ingest --
    @cached_property
    def _catalog(self):
        songs, rejects = lines.ingest_song_catalog(self.table("catalog_lines"))
        return self.keep(songs), rejects

    @property
    def songs(self) -> DataFrame:
        return self._catalog[0]

    @property
    def catalog_rejects(self) -> DataFrame:
        return self._catalog[1]

    @cached_property
    def _plays(self):
        plays, rejects = lines.ingest_play_counts(self.table("play_lines"))
        return self.keep(plays), rejects

    @property
    def plays(self) -> DataFrame:
        return self._plays[0]

    @property
    def play_rejects(self) -> DataFrame:
        return self._plays[1]

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.keep(lines.ingest_vocabulary(self.table("vocabulary_lines")))

    @cached_property
    def _lyrics(self):
        rows, rejects = lines.ingest_lyrics(self.table("lyrics_lines"), self.vocabulary)
        return self.keep(rows), rejects

    @property
    def lyrics(self) -> DataFrame:
        return self._lyrics[0]

    @property
    def lyrics_rejects(self) -> DataFrame:
        return self._lyrics[1]

    # ------------------------------------------------------- artist side --
    @cached_property
    def plays_with_songs(self) -> DataFrame:
        return catalog.plays_with_songs(self.plays, self.songs)

    @cached_property
    def user_artist(self) -> DataFrame:
        return self.keep(catalog.user_artist_plays(self.plays, self.songs))

    @cached_property
    def eligible(self) -> DataFrame:
        return catalog.eligible_listeners(self.user_artist, 3)

    @cached_property
    def indexes(self) -> DataFrame:
        return indexing.dense_indexes(self.spark, self.user_artist,
                                      self.scratch("dense-index"))

    @property
    def user_index(self) -> DataFrame:
        return indexing.index_of(self.indexes, "user", "user_id", "user_idx")

    @property
    def artist_index(self) -> DataFrame:
        return indexing.index_of(self.indexes, "artist", "artist", "artist_idx")

    @cached_property
    def ratings(self) -> DataFrame:
        """Kept, as later stages read these short rows instead of names."""
        return self.keep(indexing.encode_ratings(self.user_artist, self.indexes))

    @cached_property
    def top_artists(self) -> DataFrame:
        return features.top_artists_per_user(self.eligible, 3)

    @cached_property
    def user_vectors(self) -> DataFrame:
        """Artist ids ascend with artist names, so ids settle ties as names do."""
        return self.keep(features.vectors_of_ratings(self.ratings, 3).join(
            self.user_index, "user_idx").select("user_id", "features"))

    @cached_property
    def user_centres(self):
        """Stand-in artist-segment centres: the first 12 distinct vectors."""
        return clustering.standin_centres(self.user_vectors, "user_id", ARTIST_USERS_KMEANS[0])

    @cached_property
    def user_clusters(self) -> DataFrame:
        return self.keep(clustering.assign_clusters(
            self.user_vectors, self.user_centres, ["user_id"]))

    @cached_property
    def user_clusters_idx(self) -> DataFrame:
        """Both sides hold a row for every listener.  Their files are far smaller
        than their rows, so Spark would still broadcast one of them."""
        return self.keep(self.user_clusters.select(
            "user_id", "cluster_id").join(self.user_index.hint("merge"), "user_id"))

    @cached_property
    def rated(self) -> DataFrame:
        return self.keep(factorization.ratings_by_cluster(self.ratings, self.user_clusters_idx))

    @cached_property
    def factors(self) -> tuple[DataFrame, DataFrame]:
        """Stand-in factor tables ``(user, artist)`` of every cluster."""
        users, items = factorization.standin_factors(self.user_clusters_idx, self.rated)
        return self.keep(users), self.keep(items)

    @cached_property
    def top_artists_idx(self) -> DataFrame:
        return self.keep(factorization.top_artists_for_users(
            *self.factors, k=TOP_ARTISTS))

    @cached_property
    def top_users_idx(self) -> DataFrame:
        return self.keep(factorization.top_users_for_artists(
            *self.factors, k=TOP_USERS))

    @cached_property
    def top_artists_named(self) -> DataFrame:
        """Not joined to listeners by broadcast, for the same reason."""
        return (self.top_artists_idx.join(self.user_index.hint("merge"), "user_idx")
                .join(self.artist_index, "artist_idx")
                .select("user_id", "rank", "artist", "score"))

    @cached_property
    def top_users_named(self) -> DataFrame:
        return (self.top_users_idx.join(self.user_index, "user_idx")
                .join(self.artist_index, "artist_idx")
                .select("cluster_id", "artist", "rank", "user_id", "score"))

    @cached_property
    def expansions(self) -> DataFrame:
        return recommend.expand_seed_artists(self.top_users_idx, self.top_artists_idx,
                                             self.artist_index)

    # ------------------------------------------------------- lyrics side --
    @cached_property
    def word_tags(self) -> DataFrame:
        return features.tag_vocabulary(self.vocabulary, self.table("pos_lexicon"))

    @cached_property
    def tagged(self) -> DataFrame:
        return features.lyrics_with_tags(self.lyrics, self.word_tags)

    @cached_property
    def kept(self) -> DataFrame:
        return self.keep(features.filter_word_classes(self.tagged))

    @cached_property
    def kept_top2(self) -> DataFrame:
        """Each track's top two kept rows per class, for pooling requests."""
        return self.keep(features.top_rows_per_track(self.kept, 2))

    @cached_property
    def top_words(self) -> DataFrame:
        return features.top_words_per_track(self.kept, 2)

    @cached_property
    def song_vectors(self) -> DataFrame:
        return self.keep(features.song_lyric_vectors(self.top_words, 2))

    @cached_property
    def song_centres(self):
        return clustering.standin_centres(self.song_vectors, "track_id", SONGS_KMEANS[0])

    @cached_property
    def song_clusters(self) -> DataFrame:
        return self.keep(clustering.assign_clusters(
            self.song_vectors, self.song_centres, ["track_id"]))

    @cached_property
    def ranked_songs(self) -> DataFrame:
        return recommend.farthest_songs_per_cluster(self.song_clusters, TOP_SONGS)

    @cached_property
    def user_lyric_vectors(self) -> DataFrame:
        return self.keep(features.user_lyric_vectors_from_plays(
            self.plays, self.songs, self.kept, 3))

    @cached_property
    def lyric_user_centres(self):
        return clustering.standin_centres(self.user_lyric_vectors, "user_id",
                                          LYRIC_USERS_KMEANS[0])

    # ---------------------------------------------------------- requests --
    @cached_property
    def routed(self) -> DataFrame:
        return rq.route_requests(rq.parse_request_log(self.table("request_messages")))

    def requests_of(self, kind: str) -> DataFrame:
        return self.routed.where(F.col("kind") == kind)
