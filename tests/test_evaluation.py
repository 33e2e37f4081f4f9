"""Held-out artists, popularity and suggestions against plain Python."""

from collections import defaultdict

import numpy as np

from cadenza.operators import factorization
from cadenza.plans.context import Stages


def split(plays):
    """Held-out artist of each listener and all other rows."""
    held, rest = {}, []
    for user, own in plays.items():
        order = sorted(own, key=lambda a: (-own[a], a))
        if len(order) >= 4:
            held[user] = order[2]
        rest += [(user, a) for a in order if a != held.get(user)]
    return held, rest


def plays_of(spark, data_dir):
    plays = defaultdict(dict)
    for r in Stages(spark, data_dir).user_artist.collect():
        plays[r["user_id"]][r["artist"]] = r["play_count"]
    return plays


def test_new_artists_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(factorization, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(2)
    users, items = draw.integers(0, 3, (40, 4)).astype(float), draw.integers(0, 3, (30, 4)).astype(float)
    table = lambda v: spark.createDataFrame([(i % 2, i, [float(x) for x in r]) for i, r in enumerate(v)], "cluster_id int, id int, features array<double>")
    # The first listener knows every artist, the second none.
    rated = {(0, i) for i in range(30)} | {(int(u), int(i)) for u, i in zip(draw.integers(2, 40, 300), draw.integers(0, 30, 300))}
    found = factorization.new_artists_for_users(table(users), table(items), spark.createDataFrame(sorted(rated), "user_idx int, artist_idx int"), 5)
    want = set()
    for u in range(40):
        fresh = [i for i in range(30) if i % 2 == u % 2 and (u, i) not in rated]
        fresh.sort(key=lambda i: (-users[u] @ items[i], i))
        want |= {(u % 2, u, r + 1, i, float(users[u] @ items[i])) for r, i in enumerate(fresh[:5])}
    assert {tuple(r) for r in found.collect()} == want
