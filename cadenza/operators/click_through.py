"""Whether users click what they were recommended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How long after a request a click still counts, in microseconds.
CLICK_WINDOW = 7 * 86_400_000_000


def _period(at: Column) -> Column:
    return at - F.pmod(at, F.lit(CLICK_WINDOW))


def _reach(spans: DataFrame, key: list[str]) -> DataFrame:
    """For each key and period, the ``last`` click in it and the ``first`` of
    the next one."""
    none = F.lit(None).cast("long")
    both = F.array(F.struct(F.col("period"), F.col("last"), none.alias("first")),
                   F.struct((F.col("period") - CLICK_WINDOW).alias("period"), none.alias("last"), F.col("first")))
    return spans.select(*key, F.inline(both)).groupBy(*key, "period").agg(
        F.max("last").alias("last"), F.min("first").alias("first"))


def answer_clicks(answers: DataFrame, clicks: DataFrame, songs: DataFrame) -> DataFrame:
    """``kind, rank, shown, active, clicked``: the answered items of each kind
    and rank, those whose user clicked anything within ``CLICK_WINDOW`` after
    the request, and those clicked themselves.

    ``answers`` is ``(user_id, kind, rank, item, logged_at)``.  A song is clicked
    by its track, an artist by any track that ``songs`` lists under the name.

    No answer meets single clicks.  Periods are as long as the window, so a
    window ends in the period after its request: it holds a click if the last
    one of its own period comes after the request or the first one of the next
    period comes soon enough.  Two numbers per user, item and period decide."""
    at = F.unix_micros("clicked_at")
    spans = clicks.groupBy(F.col("user_name").alias("user_id"), "track_id", _period(at).alias("period")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    by_track = spans.where(F.col("track_id").isNotNull())
    by_artist = by_track.join(songs.select("track_id", "artist").distinct(), "track_id")
    columns = ["user_id", "period", "first", "last"]
    items = by_track.select(*columns, F.lit(True).alias("is_track"), F.col("track_id").alias("item")).unionByName(
        by_artist.select(*columns, F.lit(False).alias("is_track"), F.col("artist").alias("item")))

    asked = F.unix_micros("logged_at")
    seen = answers.select("user_id", "kind", "rank", "item", (F.col("kind") == "songs").alias("is_track"),
                          asked.alias("asked"), _period(asked).alias("period"))
    hit = F.coalesce(F.col("last") > F.col("asked"), F.lit(False)) | F.coalesce(
        F.col("first") <= F.col("asked") + CLICK_WINDOW, F.lit(False))
    for name, key in (("active", ["user_id"]), ("clicked", ["user_id", "is_track", "item"])):
        reach = _reach(spans if name == "active" else items, key)
        seen = seen.join(reach, [*key, "period"], "left").withColumn(name, hit).drop("last", "first")
    return seen.groupBy("kind", "rank").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if("active").alias("active"), F.count_if("clicked").alias("clicked"))
