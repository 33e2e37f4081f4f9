"""Guessing the part of speech of a word from how it ends.

The lexicon's words teach which tags go with which endings.  A word takes the
commonest tag of its longest ending that enough other words share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters of the longest ending, and other words that must share an ending
#: longer than none.
LONGEST, SUPPORT = 3, 2


def _endings(word) -> F.Column:
    """All endings of a word in lower case, the empty one too."""
    low = F.lower(word)
    sizes = F.sequence(F.lit(0), F.least(F.length(low), F.lit(LONGEST)))
    return F.transform(sizes, lambda n: F.substr(low, F.length(low) - n + 1, n))


def _taught(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("word", F.get("tags", 0).alias("tag")).where(F.col("tag").isNotNull())


def learn_endings(lexicon: DataFrame) -> DataFrame:
    """``ending, tag, n``: how many words with a tag have each ending.  Entries
    without tags teach nothing."""
    return (_taught(lexicon).select("tag", F.explode(_endings(F.col("word"))).alias("ending"))
            .groupBy("ending", "tag").agg(F.count(F.lit(1)).alias("n")))


def guess_tags(words: DataFrame, endings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``word, guess`` for the distinct words of ``words``.  A word's own entry
    in the lexicon is taken out of the counts first; ties go to the first tag.
    The guess is null only if no other entry has a tag."""
    own = _taught(lexicon).groupBy("word", F.col("tag")).agg(F.count(F.lit(1)).alias("own"))
    asked = words.select("word").distinct().select("word", F.explode(_endings(F.col("word"))).alias("ending"))
    seen = (asked.join(endings, "ending").join(own, ["word", "tag"], "left")
            .withColumn("n", F.col("n") - F.coalesce("own", F.lit(0))).where("n > 0"))
    total = F.sum("n").over(Window.partitionBy("word", "ending"))
    enough = seen.withColumn("total", total).where((F.col("total") >= SUPPORT) | (F.col("ending") == ""))
    best = F.min_by("tag", F.struct(-F.length("ending"), -F.col("n"), "tag"))
    return enough.groupBy("word").agg(best.alias("guess"))
