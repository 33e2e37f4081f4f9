"""Scoring in blocks, saved answers, response matching and record ids."""

import datetime as dt
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import factorization
from cadenza.operators.survey import choose_survey_artists
from cadenza.plans import daily, requests
from cadenza.plans.context import Stages
from cadenza.streaming import requests as rq


@pytest.mark.parametrize("block", [3, 2000])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(factorization, "BLOCK_ROWS", block)
    rnd = random.Random(5)
    # Quarters make ties, and repeated vectors, likely.
    rows = [[(i % 3, i, [rnd.randrange(-4, 5) / 4 for _ in range(3)]) for i in range(n)] for n in (70, 50)]
    queries, targets = (spark.createDataFrame(r, "cluster_id int, id int, features array<double>") for r in rows)
    got = {(r.cluster_id, r.query_id, r["rank"]): (r.target_id, r.score)
           for r in factorization.top_k_by_dot(queries, targets, 4).collect()}
    want = {}
    for c, q, f in rows[0]:
        best = sorted((-sum(x * y for x, y in zip(f, g)), t) for d, t, g in rows[1] if d == c)[:4]
        want |= {(c, q, i + 1): (t, -s) for i, (s, t) in enumerate(best)}
    assert got == want


def test_short_targets_meet_only_lists_they_can_improve():
    asking = factorization._Asking(np.array([1, 2]), np.array([[1.0, 0.0], [0.0, 1.0]]), np.zeros(0, int), np.zeros(0, int), 1, None)
    assert list(asking.open(0.1)) == [0, 1]
    asking.meet(np.array([0, 1]), np.array([5, 6]), np.array([[3.0, 0.0], [2.0, 0.5]]), np.array([0, 1]))
    # The best scores are now 3 and 0.5; an equal score can still win by its id.
    assert [list(asking.open(most)) for most in (0.4, 0.5, 2.9, 3.0)] == [[], [1], [1], [0, 1]]


def test_lists_are_complete_where_they_are_made(spark, capsys):
    """No pair is shuffled to be ranked, and no factor table goes through the driver."""
    rows = spark.createDataFrame([(0, i, [float(i % 3), 1.0]) for i in range(9)], "cluster_id int, id int, features array<double>")
    rated = spark.createDataFrame([(1, 2)], "user_idx int, artist_idx int")
    factorization.new_artists_for_users(rows, rows, rated, 2).explain()
    plan = capsys.readouterr().out.splitlines()
    assert not any("Window" in line for line in plan)
    sent = [plan[i + 1] for i, line in enumerate(plan) if "BroadcastExchange" in line]
    assert not any("vectors" in line for line in sent)


def test_survey_reads_listeners_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    known = spark.createDataFrame([(str(i % 7), "abcde"[i % 5]) for i in range(35)], "user_id string, artist string")
    assert choose_survey_artists(known.mapInPandas(count, known.schema), size=4).count() == 3
    assert read.value == 35


def test_survey_artists_equal_brute_force(spark):
    rnd = random.Random(2)
    known = {u: set(rnd.sample("abcdefghij", rnd.randrange(1, 7))) for u in range(40)}
    got = choose_survey_artists(spark.createDataFrame(
        [(str(u), a) for u, names in known.items() for a in names], "user_id string, artist string"), size=6)
    chosen, want = [], []
    for rank in range(1, 7):
        open_users = [names for names in known.values() if len(names & set(chosen)) < 3]
        gained, artist = min((-sum(a in names for names in open_users), a)
                             for a in "abcdefghij" if a not in chosen)
        if not gained:
            break
        chosen.append(artist)
        want.append((rank, artist, -gained, sum(len(n & set(chosen)) >= 3 for n in known.values())))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == want


def test_records_with_equal_offsets_keep_apart(spark):
    rows = [(t, p, o) for t in rq.TOPIC_KINDS for p in (0, 1, 8191) for o in (0, 1, 2 ** 40)]
    ids = spark.createDataFrame(rows, "topic string, partition int, offset long").withColumn(
        "id", rq.message_id(F.col("topic"), F.col("partition"), F.col("offset")))
    assert ids.select("id").distinct().count() == len(rows)
    partition, offset = rq.record_position(F.col("id"))
    assert ids.where((partition != F.col("partition")) | (offset != F.col("offset"))).count() == 0


def test_a_repeated_day_changes_nothing(spark, tmp_path):
    users, clusters = str(tmp_path / "users"), str(tmp_path / "clusters")
    spark.createDataFrame([], daily.USERS_SCHEMA).write.partitionBy("day").parquet(users)
    t = dt.datetime(2026, 2, 1, 12)
    signups = spark.createDataFrame([(1, "ann", t, "web", t.date()), (2, "bo", t, "web", t.date()),
                                     (3, "ann", t, "app", t.date() + dt.timedelta(1))],
                                    "signup_id long, user_name string, signed_up_at timestamp, source string, day date")
    surveyed = spark.createDataFrame([("bo", 1, False, 5, 9, t.date())], "user_id string, cluster_id int, "
                                     "trained boolean, version long, msg_offset long, day date")
    known = spark.createDataFrame([("cy",)], "user_id string")
    for day in (1, 2, 1, 2):
        daily.apply_day(dt.date(2026, 2, day), signups, surveyed, known, users, clusters)
        assert sorted(r.signup_id for r in spark.read.parquet(users).collect()) == [1, 2]
    assert spark.read.parquet(clusters).count() == 1


def test_exclusion_report_scores_only_listeners_who_ask(spark, sf0001, monkeypatch):
    scored, score = [], factorization.top_artists_for_users
    monkeypatch.setattr(factorization, "top_artists_for_users",
                        lambda users, items, k: scored.append(users.count()) or score(users, items, k))
    report = requests.listener_exclusion_report(spark, sf0001)
    assert scored == [report.select("user_id").distinct().count()]


def test_answers_of_all_listeners_are_not_broadcast(spark, sf0001, capsys):
    """Factors and answers of all listeners take little room in files and much in memory."""
    Stages(spark, sf0001).top_artists_named.explain()
    assert "SortMergeJoin [user_idx" in capsys.readouterr().out
