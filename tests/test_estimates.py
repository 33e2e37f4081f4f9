"""Sketch-based estimates stay within the promised error of the exact counts."""

import os

from cadenza.plans import artists


def test_listener_estimates_within_five_percent(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {r.artist: r.listeners for r in artists.artist_listener_stats(spark, data).collect()}
    approx = {r.artist: r.listeners_estimate
              for r in artists.approx_listeners_per_artist(spark, data).collect()}
    assert set(approx) == set(exact)
    worst = max(abs(approx[a] - exact[a]) / exact[a] for a in exact)
    assert worst <= 0.05, worst
