"""Ingestion jobs: raw text lines to typed tables plus quarantine tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans.context import Stages, write_table
from cadenza.sources import lines


def _write_pair(s: Stages, name: str, rows: DataFrame, rejects: DataFrame) -> DataFrame:
    base = s.scratch(f"ingest-{name}")
    write_table(rejects, os.path.join(base, "rejects"))
    return write_table(rows, os.path.join(base, "rows"))


def ingest_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalog lines into the songs table; malformed lines go to a
    rejects table with their raw text and reason."""
    s = Stages(spark, data_dir)
    songs, rejects = lines.ingest_song_catalog(s.table("catalog_lines"))
    return _write_pair(s, "songs", songs, rejects)


def ingest_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse taste-profile lines into play counts; bad lines are quarantined."""
    s = Stages(spark, data_dir)
    plays, rejects = lines.ingest_play_counts(s.table("play_lines"))
    return _write_pair(s, "plays", plays, rejects)


def ingest_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the vocabulary words; the write fails if a word id repeats."""
    s = Stages(spark, data_dir)
    return write_table(lines.ingest_vocabulary(s.table("vocabulary_lines")),
                       s.scratch("ingest-vocabulary"))


def ingest_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bag-of-words lines into (track, word, count) rows; lines with a
    bad pair or an unknown word are quarantined whole."""
    s = Stages(spark, data_dir)
    rows, rejects = lines.ingest_lyrics(s.table("lyrics_lines"), s.vocabulary)
    return _write_pair(s, "lyrics", rows, rejects)


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input lines per source and reason."""
    s = Stages(spark, data_dir)
    return lines.reject_summary({
        "catalog": s.catalog_rejects, "plays": s.play_rejects, "lyrics": s.lyrics_rejects})
