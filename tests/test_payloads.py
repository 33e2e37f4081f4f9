"""JSON payload validation, serving documents and sign-ups."""

import datetime as dt

from cadenza.operators import users
from cadenza.sources import json_payloads

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _payloads(spark, rows):
    return spark.createDataFrame([(i, k, T0, b) for i, (k, b) in enumerate(rows)],
                                 "payload_id long, kind string, received_at timestamp, body string")


# Invented payloads for the test.
BODIES = [
    ("person", '[{"name": "Ann", "age": 3}, {"age": 4, "name": "B\\u00e9a"}]'),
    ("person", '[{"name": "C", "age": 5}, {"name": "D", "age": "6"}, {"name": null, "age": 1.5}]'),
    ("city", '{"name": "Town", "population": 9000000000, "extra": [1]}'),
    ("city", '{"name": "Bad", "population": 1'),
    ("city", '[]'),
    ("person", 'null'),
    ("person", '{"name": "E", "age": 3000000000}'),
]


def test_strict_validation(spark):
    ok, bad = json_payloads.validate_json_payloads(_payloads(spark, BODIES))
    assert sorted(tuple(r) for r in ok.collect()) == [
        (0, 1, "person", "Ann", 3), (0, 2, "person", "Béa", 4), (2, 1, "city", "Town", 9000000000)]
    errors = {r.payload_id: sorted(r.errors) for r in bad.collect()}
    assert errors[1] == ["[1].age", "[2].age", "[2].name"]
    assert errors[3] == ["$"] and errors[5] == ["$"]
    assert errors[6] == ["age"]


def test_lenient_keeps_valid_elements(spark):
    rows = json_payloads.ingest_json_payloads_lenient(_payloads(spark, BODIES)).collect()
    assert sorted((r.payload_id, r.position, r.name) for r in rows) == [
        (0, 1, "Ann"), (0, 2, "Béa"), (1, 1, "C"), (2, 1, "Town")]
    assert {r.created for r in rows} == {int(T0.timestamp() * 1000)}


def test_register_new_users(spark):
    signups = spark.createDataFrame(
        [(1, "ann", T0 + dt.timedelta(hours=2), "web"), (2, "ann", T0, "ios"),
         (3, "Ann", T0, None), (4, "u1", T0, "web"), (5, " ann", T0, "web"),
         (6, "bob", T0, "web"), (7, "bob", T0, "android")],
        "signup_id long, user_name string, signed_up_at timestamp, source string")
    existing = spark.createDataFrame([("u1",)], "user_id string")
    ok, bad = users.register_new_users(signups, existing)
    assert sorted(r.signup_id for r in ok.collect()) == [2, 3, 5, 6]
    assert sorted((r.signup_id, r.reason) for r in bad.collect()) == [
        (1, "name_taken"), (4, "name_taken"), (7, "name_taken")]
