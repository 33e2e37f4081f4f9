"""Which artists to show to a new listener."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import fresh_dir
from cadenza.sources.tables import write_table


def choose_survey_artists(known: DataFrame, size: int = 14, enough: int = 3) -> DataFrame:
    """Choose ``size`` artists so that many listeners know ``enough`` of them.

    ``known`` has one row per listener and artist.  Each step takes the artist
    known by the most listeners who still know too few of those chosen (ties
    to the first name).  Only the chosen names and their counts reach the
    driver.  Returns ``rank, artist, gained, ready``.

    Listeners meet their artists once, in a list bounded by the number of
    artists; every step only reads those lists.
    """
    spark = known.sparkSession
    lists = write_table(known.groupBy("user_id").agg(F.collect_list("artist").alias("artists")).select("artists"),
                        fresh_dir(spark, "known-artists"))
    chosen, rows = [], []
    for rank in range(1, size + 1):
        left = lists.where(~_knows(chosen, enough)).select(F.explode("artists").alias("artist"))
        best = (left.where(~F.col("artist").isin(chosen)).groupBy("artist").agg(F.count(F.lit(1)).alias("gained"))
                .orderBy(F.desc("gained"), "artist").first())
        if best is None:
            break
        chosen.append(best["artist"])
        rows.append((rank, best["artist"], best["gained"], lists.where(_knows(chosen, enough)).count()))
    return spark.createDataFrame(
        rows, "rank int, artist string, gained long, ready long")


def _knows(chosen: list[str], enough: int) -> Column:
    return F.size(F.filter("artists", lambda a: a.isin(chosen))) >= enough
