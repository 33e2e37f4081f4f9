"""Jobs over whole data folders against plain Python, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cadenza.llm import chat, jobs, sharding


@pytest.fixture(params=["sf0.01", "odd"])
def data(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def documents(spark, data):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data}/documents.parquet").collect()}


def check_shards(found, texts, shards, most_apart):
    slots, load = defaultdict(list), np.zeros(shards, np.int64)
    for r in found:
        text = texts[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 8 and r["text_crc32"] == zlib.crc32((text or "").encode())
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(found) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert load.max() - load.min() <= most_apart


def test_shards_hold_every_record_once(spark, data):
    texts = documents(spark, data)
    check_shards(jobs.shard_documents(spark, data).collect(), texts, 24, max(len((t or "").encode()) for t in texts.values()) + 8)


def test_slots_larger_than_a_file_are_split(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "FILE_BYTES", 300)
    monkeypatch.setattr(sharding, "SLOTS", 4)
    rows = [(i, "x" * (i % 90), 1) for i in range(200)] + [(None, "same", 2)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, position int")
    n, size = sharding.slot_loads(docs, slots=4)
    found = sharding.write_shards(docs, sharding.first_map(2, 4), n, size, str(tmp_path / "r"))
    for shard in (0, 1):
        own = sorted(r["position"] for r in found.where(f"shard = {shard}").collect())
        assert own == list(range(len(own)))
    assert found.count() == 230 and "position_in" in found.columns
    assert found.select("_metadata.file_path").distinct().count() > 20


def test_no_documents_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.shard_documents(spark, str(tmp_path)).collect() == []


def test_conversation_digests(spark, data):
    turns, talks = spark.read.parquet(f"{data}/conversations.parquet"), defaultdict(list)
    for r in turns.collect():
        talks[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    for r in chat.read_back(chat.format_turns(turns)).collect():
        own = sorted(talks.pop(r["conv_id"]))
        learned = "".join(t for *_, role, t in own if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(learned))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{t}\n" for *_, role, t in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert not talks


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub(r"\D", "", v)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15)}


def test_personal_data_places(spark, data):
    texts = documents(spark, data)
    for r in jobs.find_personal_data(spark, data).collect():
        text, spans = texts.pop(r["doc_id"]) or "", []
        for kind, (pattern, genuine) in PERSONAL.items():
            own = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if genuine(m[0])]
            assert r[f"n_{kind}"] == len(own)
            spans += own
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert not texts


SITES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def test_site_rules(spark, data):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    for r in jobs.judge_pages(spark, data).collect():
        rest = (urls.pop(r["page_id"]) or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h + p, a) for (h, p), a in SITES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, action = max(fits, key=lambda f: len(f[0]), default=(None, None))
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and action in (None, r["verdict"])
    assert not urls


def test_toxicity_is_caught_on_held_out_documents(spark, data):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    found = jobs.score_toxicity(spark, data).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in found)
    held = [(r["predicted"], labels[r["doc_id"]]) for r in found if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert np.mean([p for p, label in held if label]) > 0.6 and np.mean([p for p, label in held if not label]) < 0.05
