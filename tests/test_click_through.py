"""Clicks on answers: edges of the window, and restarts of the streams."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from cadenza.operators import click_through

T0 = dt.datetime(2026, 2, 5, 12, tzinfo=dt.timezone.utc)
WEEK, TICK = dt.timedelta(days=7), dt.timedelta(microseconds=1)


def test_window_opens_after_the_request_and_closes_a_week_later(spark):
    times = {"same": T0, "next": T0 + TICK, "end": T0 + WEEK, "late": T0 + WEEK + TICK, "early": T0 - TICK}
    answers = [(u, "songs", 1, "t", T0) for u in times] + [("end", "similar", 1, "A", T0), ("end", "similar", 2, "a", T0),
                                                            ("blind", "existing", 1, "A", T0), (None, "existing", 1, "A", T0)]
    clicks = [(u, "t", at) for u, at in times.items()] + [("blind", None, T0 + TICK)]
    found = click_through.answer_clicks(
        spark.createDataFrame(answers, "user_id string, kind string, rank int, item string, logged_at timestamp"),
        spark.createDataFrame(clicks, "user_name string, track_id string, clicked_at timestamp"),
        spark.createDataFrame([("t", "A"), ("t", "A"), ("t", "B")], "track_id string, artist string"))
    assert {tuple(r) for r in found.collect()} == {
        ("songs", 1, 5, 2, 2), ("similar", 1, 1, 1, 1), ("similar", 2, 1, 1, 0), ("existing", 1, 2, 1, 0)}
