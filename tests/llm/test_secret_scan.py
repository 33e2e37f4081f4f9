"""Secrets against plain regular expressions over whole texts.  All keys are
made up here; the signed ones get their checksum from the same rule."""

import hashlib
import os
import re

import pytest

from cadenza.llm import jobs, secret_scan

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text):
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


TEXTS = ["", "password: hunter22, Token='abc' secret = a.b/c+d=", "PASSWORDTOKEN=abcdef", "tokentoken:123456",
         "token=secret=password=1234567", "api_key:\"k-123456\" apikey 'x", "AKIA" + "Z9" * 8, "AKIAKIA" + "A" * 9, "akia" + "Z" * 30,
         "x" + "0af" * 8, "0af" * 7 + "0a", "0AF" * 9, "é😀İ passwd=été123 passwd=123456é", "deadbeef" * 40_000, "token" + " " * 50_000,
         "ſecret=abcdef toKen=abcdef", "secret:" + "f" * 30]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_equal_to_plain_patterns(text):
    assert secret_scan.secrets(text) == plain(text)


def test_only_keys_with_a_right_checksum_count():
    body = "Zq7" * 10
    key = f"ghp_{body}{secret_scan.crc_digits(body)}"
    assert secret_scan.secrets(f"use {key}, please") == [("signed_token", 4, 44)]
    assert secret_scan.secrets(f"use {key[:-1]}_, please") == [] and secret_scan.secrets(f"{key}x") == []
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    number, key = int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4], "big"), ""
    while number:
        number, digit = divmod(number, 58)
        key = secret_scan.BASE58[digit] + key
    assert secret_scan.secrets(key) == [("wallet_key", 0, 111)]
    assert secret_scan.secrets(key[:-1] + ("1" if key[-1] != "1" else "2")) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_of_a_folder(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    for row in jobs.find_secrets(spark, data).collect():
        want = ",".join(f"{k}:{a}:{b}" for k, a, b in plain(texts.pop(row["doc_id"])))
        assert row["spans"] == want and row["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
    assert not texts


def test_redaction_keeps_other_columns_and_nulls(spark):
    rows = [(1, "a token: secret=1234567 b", 5), (1, None, 6), (None, "deadbeef" * 3, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    found = [tuple(r) for r in secret_scan.redact(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "a [SECRET] b", 5), (1, None, 6), (None, "[SECRET]", 7)], key=str)
    assert {len(r["spans"]) for r in secret_scan.find_secrets(docs).collect()} == {0, 1}
    assert secret_scan.find_secrets(docs.limit(0)).count() == secret_scan.redact(docs.limit(0)).count() == 0
