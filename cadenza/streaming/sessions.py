"""Listening sessions from track clicks.

A session is a maximal run of one user's clicks in which consecutive clicks
are less than the gap apart.  The stream form keeps per-session state in the
state store, bounded by the watermark, and emits each session once it has
closed; the batch form sessionizes a bounded set of clicks with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Inactivity that closes a session.
SESSION_GAP_MINUTES = 30
#: Allowed lateness of clicks; it must cover the latest arrivals.
CLICK_LATENESS = "4 hours"

SESSION_COLUMNS = ["user_name", "session_start", "last_click", "clicks", "tracks"]


def _gap_micros(gap_minutes: int) -> int:
    return gap_minutes * 60 * 1_000_000


def dedupe_click_stream(clicks: DataFrame, lateness: str = CLICK_LATENESS) -> DataFrame:
    """Drop clicks without a track and redelivered clicks (same id, same row)."""
    return (clicks.where(F.col("track_id").isNotNull())
            .withWatermark("clicked_at", lateness)
            .dropDuplicatesWithinWatermark(["click_id"]))


def _session_aggregates() -> list:
    ordered = F.sort_array(F.collect_list(F.struct("clicked_at", "click_id", "track_id")))
    return [F.min("clicked_at").alias("session_start"),
            F.max("clicked_at").alias("last_click"),
            F.count(F.lit(1)).cast("int").alias("clicks"),
            F.transform(ordered, lambda x: x["track_id"]).alias("tracks")]


def sessions_stream(clicks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of a deduplicated click stream, emitted in append mode once
    the watermark passes their end.  Spark merges session windows that touch,
    so the window gap is one microsecond short of the session gap: clicks
    exactly one gap apart then start a new session."""
    gap = f"{_gap_micros(gap_minutes) - 1} microseconds"
    return (clicks.groupBy("user_name", F.session_window("clicked_at", gap))
            .agg(*_session_aggregates()).select(*SESSION_COLUMNS))


def sessions_batch(clicks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of a bounded set of clicks (deduplicated and with a track)."""
    w = Window.partitionBy("user_name").orderBy("clicked_at", "click_id")
    gap = F.unix_micros("clicked_at") - F.unix_micros(F.lag("clicked_at").over(w))
    starts = clicks.withColumn(
        "_new", F.when(gap.isNull() | (gap >= _gap_micros(gap_minutes)), 1).otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_name", "_sid").agg(*_session_aggregates()).select(
        *SESSION_COLUMNS)


def open_sessions(clicks: DataFrame, emitted: DataFrame,
                  gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions still open when a bounded log ends: the clicks after each
    user's last emitted session, sessionized in batch."""
    last = emitted.groupBy("user_name").agg(F.max("last_click").alias("_last"))
    tail = clicks.join(last, "user_name", "left").where(
        F.col("_last").isNull() | (F.col("clicked_at") > F.col("_last"))).drop("_last")
    return sessions_batch(tail, gap_minutes)
