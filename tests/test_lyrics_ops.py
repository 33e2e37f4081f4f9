"""Lyric features on hand-built rows."""

from cadenza.operators import features
from cadenza.plans.context import Stages


def _kept(spark, rows):
    return spark.createDataFrame(rows, "track_id string, word_id int, word_count int, word_class string")


def test_song_vector_six_slots(spark):
    kept = _kept(spark, [("T1", 5, 10, "Adjective"), ("T1", 89, 9, "Adjective"),
                         ("T1", 23, 12, "Adverb"), ("T1", 45, 21, "Adverb"),
                         ("T1", 101, 25, "Verb"), ("T1", 34, 50, "Verb")])
    vec = features.song_lyric_vectors(features.top_words_per_track(kept, 2), 2).collect()
    assert [(r.track_id, r.features) for r in vec] == [
        ("T1", [5.0, 89.0, 45.0, 23.0, 34.0, 101.0])]


def test_song_vector_pads_and_drops(spark):
    kept = _kept(spark, [("T1", 1, 1, "Adjective"), ("T1", 2, 1, "Adverb"), ("T1", 3, 1, "Verb"),
                         ("T2", 1, 1, "Adjective"), ("T2", 2, 1, "Adverb")])
    vec = features.song_lyric_vectors(features.top_words_per_track(kept, 2), 2).collect()
    assert [(r.track_id, r.features) for r in vec] == [("T1", [1.0, 0.0, 2.0, 0.0, 3.0, 0.0])]


def test_word_classes(spark):
    tagged = spark.createDataFrame(
        [("T", 1, 1, "WRB"), ("T", 2, 1, "VB"), ("T", 3, 1, "VBD"), ("T", 4, 1, None),
         ("T", 5, 1, "rb")], "track_id string, word_id int, word_count int, tag string")
    rows = sorted(tuple(r) for r in features.filter_word_classes(tagged).collect())
    assert rows == [("T", 1, 1, "Adjective"), ("T", 2, 1, "Verb")]


def test_user_vector_needs_three_rows_per_class(spark):
    plays = spark.createDataFrame([("U1", "S1", 3), ("U2", "S2", 1)],
                                  "user_id string, song_id string, play_count int")
    songs = spark.createDataFrame([("T1", "S1", "a", "t"), ("T2", "S2", "a", "t")],
                                  "track_id string, song_id string, artist string, title string")
    rows = []
    for cls in ["Adjective", "Adverb", "Verb"]:
        rows += [("T1", w, 10 - w, cls) for w in (1, 2, 3, 4)]
    rows += [("T2", 1, 1, "Adjective"), ("T2", 2, 1, "Adverb"), ("T2", 3, 1, "Verb")]
    kept = _kept(spark, rows)
    direct = features.user_lyric_vectors(features.user_lyric_words(plays, songs, kept), 3)
    cut = features.user_lyric_vectors_from_plays(plays, songs, kept, 3)
    expect = [("U1", [1.0, 2.0, 3.0] * 3)]
    assert [(r.user_id, r.features) for r in direct.collect()] == expect
    assert [(r.user_id, r.features) for r in cut.collect()] == expect


def test_session_vector_pools_distinct_tracks(spark):
    kept = _kept(spark, [("T1", 7, 5, "Adjective"), ("T2", 9, 5, "Adjective"),
                         ("T2", 8, 1, "Verb")])
    reqs = spark.createDataFrame([(1, ["T1", "T2", "T2"]), (2, ["TX"])],
                                 "msg_offset long, items array<string>")
    vec, rejects = features.session_lyric_vectors(reqs, kept, ["msg_offset"])
    assert [(r.msg_offset, r.features) for r in vec.collect()] == [
        (1, [7.0, 9.0, 0.0, 0.0, 8.0, 0.0])]
    assert [(r.msg_offset, r.reason) for r in rejects.collect()] == [(2, "no_lyrics")]


def test_tagger_fills_words_the_lexicon_misses(spark):
    vocab = spark.createDataFrame([(1, "quickly"), (2, "run"), (3, "Blue")], "word_id int, word string")
    lexicon = spark.createDataFrame([("run", ["VB", "NN"]), ("blue", ["JJ"])],
                                    "word string, tags array<string>")
    plain = {r.word_id: r.tag for r in features.tag_vocabulary(vocab, lexicon).collect()}
    assert plain == {1: None, 2: "VB", 3: None}

    def suffix_tagger(words):
        return words.map(lambda w: "RB" if w.endswith("ly") else None)

    filled = {r.word_id: r.tag for r in
              features.tag_vocabulary(vocab, lexicon, suffix_tagger).collect()}
    assert filled == {1: "RB", 2: "VB", 3: None}


def test_listener_words_are_not_sorted_play_by_play(spark, capsys):
    """A play stays one row, and equal and very low counts keep their order."""
    plays = spark.createDataFrame([("u", s, 1) for s in "aab"] + [("v", "b", 1)], "user_id string, song_id string, play_count int")
    songs = spark.createDataFrame([("t1", "a"), ("t2", "b"), ("t3", "b")], "track_id string, song_id string")
    kept = spark.createDataFrame(
        [(t, w + i, n, c) for i, c in enumerate(features.CLASS_ORDER)
         for t, w, n in (("t1", 10, 5), ("t2", 20, 5), ("t3", 30, -2 ** 31), ("t3", 40, 7))],
        "track_id string, word_id int, word_count int, word_class string")
    found = features.user_lyric_vectors_from_plays(plays, songs, kept, 3)
    assert {r["user_id"]: r["features"] for r in found.collect()} == {
        "u": [40, 10, 10, 41, 11, 11, 42, 12, 12], "v": [40, 20, 30, 41, 21, 31, 42, 22, 32]}
    found.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Window" in line and "user_id" in line]


def test_lyrics_are_not_shuffled_to_meet_their_tags(spark, sf0001, capsys):
    Stages(spark, sf0001).tagged.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin [word_id" in plan
