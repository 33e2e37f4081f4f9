"""Listeners brought up to date from clicks, against plain numpy."""

import numpy as np

from cadenza.operators import catalog, fold_in
from cadenza.plans import artists


def solve(items, plays):
    """Factors by gradient zero of the weighted squared error, artist by artist."""
    rank = len(next(iter(items.values())))
    left, right, n = np.zeros((rank, rank)), np.zeros(rank), 0
    for artist, y in items.items():
        r = plays.get(artist, 0)
        left += (1 + r) * np.outer(y, y)
        right += (1 + r) * (r > 0) * y
        n += r > 0
    return np.linalg.solve(left + 0.01 * n * np.eye(rank), right) if n else None


def test_factors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    items = {c: {a: draw.normal(size=3) for a in range(c, 20 + c)} for c in range(2)}
    plays = {(f"u{u}", u % 2): {int(a): int(draw.integers(0, 9)) for a in draw.integers(0, 25, 6)} for u in range(12)}
    plays["stranger", 0] = {99: 4}  # only artists that the model lacks
    found = fold_in.fold_in_listeners(
        spark.createDataFrame([(u, c, a, n) for (u, c), own in plays.items() for a, n in own.items()],
                              "user_id string, cluster_id int, artist_idx int, play_count long"),
        spark.createDataFrame([(c, a, y.tolist()) for c, own in items.items() for a, y in own.items()],
                              "cluster_id int, id int, features array<double>"), rank=3)
    want = {key: x for key, own in plays.items() if (x := solve(items[key[1]], own)) is not None}
    got = {(r["user_id"], r["cluster_id"]): r["features"] for r in found.collect()}
    assert got.keys() == want.keys() and ("stranger", 0) not in got
    assert all(np.allclose(got[k], want[k]) for k in want)
