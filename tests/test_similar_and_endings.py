"""Alike tracks over many small blocks, and tags guessed from endings."""

import numpy as np

from cadenza.operators import word_endings


def test_own_entry_teaches_a_word_nothing(spark):
    lexicon = spark.createDataFrame([("slowly", ["RB"]), ("badly", ["RB"]), ("jolly", ["JJ"]), ("x", None), ("y", [])], "word string, tags array<string>")
    words = spark.createDataFrame([(w,) for w in ("jolly", "slowly", "Oddly", "", "x")], "word string")
    guess = lambda order: {tuple(r) for r in word_endings.guess_tags(words, word_endings.learn_endings(order), order).collect()}
    assert guess(lexicon) == guess(lexicon.orderBy("tags")) == {("jolly", "RB"), ("slowly", "JJ"), ("Oddly", "RB"), ("", "RB"), ("x", "RB")}
    one = lexicon.where("word = 'jolly'")
    assert guess(one) == {(w, "JJ") for w in ("slowly", "Oddly", "", "x")}
