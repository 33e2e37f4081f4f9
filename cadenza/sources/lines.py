"""Parsing of the raw text inputs into typed tables plus quarantine tables.

Every parser returns the parsed rows and a ``rejects(raw, reason)`` table, so
one malformed line never fails a job and every input line is accounted for.
The parsers are projections, explodes and (for lyrics) one window, so they
run in a single pass over the input with no driver-side work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import SEP, is_int32, with_fields
from cadenza.operators.sizing import broadcast_if_small

#: Delimiter of taste-profile lines: any single character that is not an
#: ASCII letter, digit or underscore.  The same as a list of ranges takes nine
#: times as long, and most of the time that reading plays takes.
PLAY_DELIMITER = r"\W"


def parse_song_catalog(lines: DataFrame) -> DataFrame:
    """Catalog lines ``track<SEP>song<SEP>artist<SEP>title`` with a reason
    column that is null for valid lines.  Fields are kept byte for byte."""
    split = with_fields(lines.select(F.col("line").alias("raw")), "raw", SEP)
    f = F.col("f")
    return _one_pass(split, [
        F.col("raw"),
        F.get(f, 0).alias("track_id"), F.get(f, 1).alias("song_id"),
        F.get(f, 2).alias("artist"), F.get(f, 3).alias("title"),
        F.when(F.size(f) < 4, F.lit("too_few_fields")).alias("reason")])


def _one_pass(df: DataFrame, columns) -> DataFrame:
    """Project ``columns`` through a one-row generator.

    Valid rows and rejects are both filters on ``reason``; a filter is never
    pushed below a generator, so the parsing expressions are evaluated once
    per line instead of once per filter that references them.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def ingest_song_catalog(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Songs ``(track_id, song_id, artist, title)`` and rejected lines.

    A valid line has at least four fields after trailing empty fields are
    dropped; extra fields are ignored.  Repeated lines stay repeated.
    """
    parsed = parse_song_catalog(lines)
    songs = parsed.where(F.col("reason").isNull()).select(
        "track_id", "song_id", "artist", "title")
    rejects = parsed.where(F.col("reason").isNotNull()).select("raw", "reason")
    return songs, rejects


def parse_play_counts(lines: DataFrame, delimiter: str = PLAY_DELIMITER) -> DataFrame:
    split = with_fields(lines.select(F.col("line").alias("raw")), "raw", delimiter)
    f = F.col("f")
    fields = split.select("raw", F.get(f, 0).alias("user_id"), F.get(f, 1).alias("song_id"),
                          F.get(f, 2).alias("count"), F.size(f).alias("n"))
    count = F.col("count")
    as_int = F.when(count.rlike(r"^[+-]?[0-9]+$"), count.try_cast("int"))
    return _one_pass(fields, [
        F.col("raw"), F.col("user_id"), F.col("song_id"), as_int.alias("play_count"),
        F.when(F.col("n") < 3, F.lit("too_few_fields"))
         .when(as_int.isNull(), F.lit("bad_count")).alias("reason")])


def ingest_play_counts(lines: DataFrame, delimiter: str = PLAY_DELIMITER
                       ) -> tuple[DataFrame, DataFrame]:
    """Plays ``(user_id, song_id, play_count)`` and rejected lines.

    Lines are split on every single delimiter character; the first three
    fields are user, song and count, so ``12.5`` counts 12 and a trailing
    carriage return is ignored.  Ids are kept as they are.
    """
    parsed = parse_play_counts(lines, delimiter)
    plays = parsed.where(F.col("reason").isNull()).select(
        "user_id", "song_id", "play_count")
    rejects = parsed.where(F.col("reason").isNotNull()).select("raw", "reason")
    return plays, rejects


def ingest_vocabulary(lines: DataFrame) -> DataFrame:
    """Vocabulary ``(word_id, word)``: a word's id is its 1-based position in
    its own line.  Empty fields keep their position but give no row.

    The result fails at execution time, before anything is written, if one
    word id occurs on two lines: ids would then be ambiguous.
    """
    words = lines.select(F.posexplode(F.split(F.col("line"), ",", -1))
                         .alias("pos", "word")).where(F.col("word") != "")
    words = words.select((F.col("pos") + 1).cast("int").alias("word_id"), "word")
    dup = F.count(F.lit(1)).over(Window.partitionBy("word_id"))
    return words.select(
        F.when(dup > 1, F.raise_error(F.concat(
            F.lit("vocabulary word id occurs twice: "), F.col("word_id").cast("string"))))
         .otherwise(F.col("word_id")).cast("int").alias("word_id"),
        "word")


def ingest_lyrics(lines: DataFrame, vocabulary: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Lyrics ``(track_id, word_id, word_count)`` and rejected lines.

    A line is ``track,ignored,word_id:count,...``.  One bad pair rejects the
    whole line once: reason ``bad_pair`` when a pair does not parse, else
    ``unknown_word`` when a word id is not in the vocabulary.  A line without
    pairs yields nothing.

    Pairs are exploded with an id of their source line and checked against
    the vocabulary (a fixed, size-checked table joined by broadcast).  All
    pairs of a line come from one task, so the per-line aggregation that
    decides the line's fate is complete map-side and ships one compact row
    per line; the raw text is never copied onto pairs.  Repeated lines stay
    separate because each input row has its own id.
    """
    numbered = with_fields(
        lines.select(F.monotonically_increasing_id().alias("line_id"), "line"), "line", ",")
    f = F.col("f")
    exploded = numbered.select(
        "line_id", F.get(f, 0).alias("track_id"),
        F.explode(F.slice(f, 3, F.greatest(F.size(f) - 2, F.lit(0)))).alias("pair"))
    kv = exploded.select("*", F.split(F.col("pair"), ":").alias("kv"))
    kv = kv.select("line_id", "track_id", (F.size("kv") == 2).alias("_two"),
                   F.get(F.col("kv"), 0).alias("_w"), F.get(F.col("kv"), 1).alias("_c"))
    parsed = kv.select(
        "line_id", "track_id",
        F.coalesce(F.col("_two") & is_int32(F.col("_w")) & is_int32(F.col("_c")),
                   F.lit(False)).alias("parsed"),
        F.col("_w").try_cast("int").alias("word_id"),
        F.col("_c").try_cast("int").alias("word_count"))
    known_ids = broadcast_if_small(
        vocabulary.select("word_id").distinct().withColumn("known", F.lit(True)))
    judged = parsed.join(known_ids, "word_id", "left").select(
        "line_id", "track_id", "word_id", "word_count",
        F.when(~F.col("parsed"), 2).when(F.col("known").isNull(), 1).otherwise(0).alias("bad"))
    per_line = judged.groupBy("line_id").agg(
        F.max("bad").alias("bad"), F.first("track_id").alias("track_id"),
        F.collect_list(F.struct("word_id", "word_count")).alias("pairs"))
    rows = per_line.where(F.col("bad") == 0).select(
        "track_id", F.inline("pairs")).select(
        "track_id", F.col("word_id").cast("int"), F.col("word_count").cast("int"))
    rejected = per_line.where(F.col("bad") > 0).select("line_id", "bad")
    rejects = numbered.join(rejected, "line_id").select(
        F.col("line").alias("raw"),
        F.when(F.col("bad") == 2, "bad_pair").otherwise("unknown_word").alias("reason"))
    return rows, rejects


def reject_summary(rejects_by_source: dict[str, DataFrame]) -> DataFrame:
    """Rejected line counts per source and reason."""
    parts = [df.select(F.lit(src).alias("source"), "reason")
             for src, df in rejects_by_source.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))
