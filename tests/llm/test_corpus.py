"""Corpus operators against brute force, on small tables with odd rows."""

import re
from itertools import combinations

import numpy as np
import pytest

from cadenza.llm import chat, decontamination, near_duplicates, personal_data, sharding, toxicity, url_filter, vector_search
from cadenza.llm.components import components


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.mark.parametrize("n, least", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, n, least):
    base = words(1, 200)
    texts = [None, "", "  ", "one", "ONE", "one two", base, base.upper().replace("W", "w"), words(2, 3000)]
    for i in range(60):  # near copies around the threshold
        own = base.split()
        for at in np.random.default_rng(i).integers(0, 200, i % 7):
            own[at] = f"new{i}"
        texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(n, least)).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_strangers_made_of_common_words_hardly_meet(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in draw.choice(2000, 200, replace=False)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates._meetings(docs, near_duplicates.Similarity(1, 90)).count() < 5


def test_strangers_with_a_common_passage_hardly_meet(spark):
    texts = [f"{words(i, 150)} {words(999, 90)}" for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates._meetings(docs, near_duplicates.Similarity()).count() < 30


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 109)}


def test_top_k_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(3)
    points = draw.integers(-3, 4, (400, 5))
    points[100:200] = points[0]
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [1, None, 2, 3, 4]), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {tuple(r) for r in vector_search.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, 400, 50):
        score = points @ points[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        want |= {(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)}
    assert found == want


def test_rebalancing_moves_few_slots_and_evens_the_bytes():
    size = np.random.default_rng(5).integers(0, 2000, 4096)
    before = sharding.first_map(24, 4096)
    after = sharding.rebalance(before, size, 24)
    load = np.bincount(after, weights=size)
    assert load.max() - load.min() < 0.001 * load.mean() and (after != before).mean() < 0.1


def test_conversations_read_back_with_marks_in_texts(spark):
    text = r"\### assistant: </turn> \\ ok"  # made up to imitate the template's marks
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (2, 0, "assistant", None), (2, 1, None, "</turn>\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert found[1]["loss_chars"] == len(text) and found[1]["well_ordered"] and not found[2]["well_ordered"]
    assert found[2]["n_turns"] == 2


def test_leaks_are_found_and_other_texts_left(spark):
    item = words(8, 40)
    docs = spark.createDataFrame([(1, f"{words(9, 50)} {item.upper()}, {words(10, 20)}"), (2, words(11, 400)), (3, None),
                                  (4, item[: len(item) // 2]), (5, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {1, 5}


def test_leaks_around_the_threshold_equal_brute_force(spark):
    # Long words at one end change many bits of a fingerprint but few shingles.
    items = {i: (words(100 + i, 36) + " " + " ".join(f"{'long' * 6}{i}x{k}" for k in range(4))).split() for i in range(12)}
    docs = {}
    for i, item in items.items():
        for changed in range(9):
            for end in (0, 1):
                own = [f"{'other' * 5}{k}" for k in range(changed)]
                text = own + item[changed:] if end == 0 else item[:len(item) - changed] + own
                docs[len(docs)] = words(900 + len(docs), 30).split() + text + words(700 + len(docs), 30).split()
    shingles = lambda w: [" ".join(w[k:k + 5]) for k in range(len(w) - 4)]
    weight = lambda s: sum(map(len, s))
    want = {}
    for d, doc in docs.items():
        for i, item in items.items():
            places = {max(p - shingles(item).index(s), 0) for p, s in enumerate(shingles(doc)) if s in shingles(item)}
            both = [(set(shingles(doc[p:p + len(item)])), set(shingles(item))) for p in places]
            best = max((weight(a & b) / weight(a | b) for a, b in both), default=0)
            if best >= 0.8:
                want[d, i] = best
    table = lambda rows, name: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert 12 < len(want) < len(docs) and found == pytest.approx(want)


def test_personal_data_and_a_name_that_reveals_it(spark):
    # Made-up people and addresses.
    rows = [(i, f"{words(i, 30)} Zoltan wrote from z@mail.example 😀 {words(i + 50, 9)}") for i in range(5)]
    rows += [(i, words(i, 40)) for i in range(5, 40)] + [(90, "4111 1111 1111 1111 and 300.1.1.1, +1 (555) 010-9999"), (91, None)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zoltan" not in clean[0] and "[EMAIL] 😀" in clean[0]
    assert clean[90] == "[CARD] and 300.1.1.1, [PHONE]" and clean[91] is None and clean[7] == rows[7][1]


@pytest.mark.parametrize("form", ["Zoltan wrote from z@mail.example {}", "{} z@mail.example, Zoltan"])
def test_a_name_at_either_end_of_a_text_reveals_an_address(spark, form):
    # Made-up people and addresses.
    rows = [(i, form.format(words(i, 30))) for i in range(5)] + [(i, words(i, 40)) for i in range(5, 40)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert len(clean) == 5 and not any("Zoltan" in r["text"] for r in clean)


def test_words_are_counted_once_for_all_copies_of_a_text(spark):
    texts = ["red green", "red green", "red green", "Red", "blue red red", "blue red red", ""]
    docs = spark.createDataFrame([(t, t) for t in texts], "text_key string, text string")
    counted = personal_data.texts_with_words(docs, spark.createDataFrame([("red",), ("green",), ("none",)], "word string"))
    assert {tuple(r) for r in counted.collect()} == {("red", 3), ("green", 1)}
    # Rows of each text and word are never shuffled.
    assert "hashpartitioning(text_key" not in counted._jdf.queryExecution().toString()


def test_short_names_far_from_an_address_reveal_it(spark):
    # Made-up people and addresses.
    rows = [(i, f"Dear Li, dear 王伟, {words(i, 60)} z@mail.example") for i in range(5)]
    rows += [(i, f"dear {words(i, 60)}") for i in range(5, 40)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Li" in clean[i] or "王伟" in clean[i] for i in range(5))
    assert clean[0].startswith("Dear ") and clean[0].endswith(f"{words(0, 60)} [EMAIL]") and clean[7] == rows[7][1]


def test_rules_match_hosts_paths_and_words(spark):
    urls = ["http://a.b.net/x", "http://xnet/x", "HTTP://Net/", "https://c.org/free-casino/1", "no url", None, "http://b.net/ok/1"]
    rules = url_filter.rule_table(spark, [("net/", "block"), ("b.net/ok", "allow"), ("^casino^", "block"), ("*zz*", "block")])
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {(r["url"], r["rule"]) for r in found} == {
        (urls[0], "net/"), (urls[2], "net/"), (urls[3], "^casino^"), (urls[6], "b.net/ok")}


def test_only_site_rules_heed_the_case_of_a_path(spark):
    urls = ["https://x.example.com/Casino/1", "https://x.example.com/aZZ", "http://b.net/ok/1", "http://b.net/OK/1"]
    rules = url_filter.rule_table(spark, [("^casino^", "block"), ("*zz*", "block"), ("b.net/ok", "allow")])
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {(r["url"], r["rule"]) for r in found} == {(urls[0], "^casino^"), (urls[1], "*zz*"), (urls[2], "b.net/ok")}


def test_toxicity_is_learned_from_whole_texts():
    # Made-up insults with endings of their own.
    harsh = [f"{words(i, 60 + i % 90)} grobi{'aeiou'[i % 5]}n {words(i + 999, 20)}" for i in range(120)]
    mild = [words(i + 5000, 80 + i % 90) for i in range(240)]
    net = toxicity.train(harsh[:90] + mild[:180], [1] * 90 + [0] * 180)
    number = {}
    cut = [toxicity._cut([number.setdefault(w, len(number) + 1) for w in toxicity._letters.findall(t)]) for t in harsh[90:] + mild[180:]]
    scores = [s.max() for s in toxicity._score(net, net.project(net.vectors([toxicity.grams(w) for w in number])), cut)]
    assert np.mean(np.array(scores[:30]) >= 0.7) > 0.9 and np.mean(np.array(scores[30:]) < 0.7) > 0.9


def test_spans_keep_a_column_of_their_name_and_kinds_apart(spark):
    # Made-up people and addresses; "wrote" is common enough to be generalised only, if at all.
    rows = [(i, f"Zoltan met Anna, {words(i, 30)} z@mail.example 10.0.0.1 z@mail.example Zoltan", i) for i in range(5)]
    rows += [(i, words(i, 40), i) for i in range(5, 60)] + [(99, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    found = {r["doc_id"]: r for r in personal_data.find_spans(docs).collect()}
    assert [s["kind"] for s in found[0]["spans"]] == ["email", "email", "ip", "remove", "remove", "remove", "remove"]
    assert found[0]["spans_in"] == 0 and found[99]["spans"] == [] and found[7]["spans"] == []
    assert personal_data.sanitise(docs).columns == docs.columns and personal_data.sanitise(docs.limit(0)).count() == 0


def test_a_log_of_many_addresses_and_words_makes_no_pair_of_each(spark):
    # A made-up log, copied with small changes.
    lines = " ".join(f"user{chr(97 + i % 26) * 3}{chr(97 + i // 26)} u{i}@mail.example" for i in range(400))
    rows = [(i, f"{lines} {words(i, 5)}") for i in range(3)] + [(i, words(i, 40)) for i in range(5, 60)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 3").collect()
    assert not any("@" in r["text"] or "user" in r["text"] for r in clean)
