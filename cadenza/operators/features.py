"""Ranking windows and fixed-slot feature vectors for listeners, songs and
song requests.

Word and artist ids are used as vector coordinates: distances then reflect
id positions rather than taste.  Every
clustering operator accepts any ``features`` array, so better features can be
swapped in.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.sizing import broadcast_if_small, skew_aware_join


#: Penn Treebank tags kept for lyric features and the word class each names.
WORD_CLASSES = {
    "JJ": "Adjective", "JJR": "Adjective", "JJS": "Adjective", "WRB": "Adjective",
    "RB": "Adverb", "RBR": "Adverb", "RBS": "Adverb",
    "VB": "Verb",
}
#: Slot order of the word classes inside lyric vectors.
CLASS_ORDER = ["Adjective", "Adverb", "Verb"]


def top_artists_per_user(eligible: DataFrame, k: int = 3) -> DataFrame:
    """The k most played artists of each listener, ties by artist name.

    The rank filter lets Spark cut each group to k rows before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("play_count"), F.asc("artist"))
    return (eligible.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "artist", "play_count"))


def slot_vector(slots: list[Column]) -> Column:
    return F.array(*[s.cast("double") for s in slots])


def user_artist_vectors(top_artists: DataFrame, artist_index: DataFrame,
                        k: int = 3) -> DataFrame:
    """``[id of rank 1, ..., id of rank k]`` per listener with k top artists.

    ``artist_index`` is ``(artist, artist_idx)``.
    """
    joined = top_artists.join(artist_index, "artist")
    slots = [F.max(F.when(F.col("rank") == r, F.col("artist_idx"))).alias(f"s{r}")
             for r in range(1, k + 1)]
    agg = joined.groupBy("user_id").agg(*slots)
    cols = [F.col(f"s{r}") for r in range(1, k + 1)]
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    return agg.where(complete).select("user_id", slot_vector(cols).alias("features"))


def vectors_of_ratings(ratings: DataFrame, k: int = 3) -> DataFrame:
    """``user_idx, features``: the ids of the k artists with the highest ratings,
    ties by id, of each listener with as many.  ``ratings`` is ``(user_idx,
    artist_idx, rating)``, one row per listener and artist; each task sends at
    most k of a listener's rows."""
    w = Window.partitionBy("user_idx").orderBy(F.desc("rating"), "artist_idx")
    top = ratings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    slots = F.transform(F.array_sort(F.collect_list(F.struct("rank", "artist_idx"))),
                        lambda s: s["artist_idx"].cast("double"))
    return top.groupBy("user_idx").agg(slots.alias("features")).where(F.size("features") == k)


# ---------------------------------------------------------------- lyrics --

def tag_vocabulary(vocabulary: DataFrame, lexicon: DataFrame,
                   tagger: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """One tag per vocabulary word: the first tag of the lexicon entry whose
    word equals it exactly, or null.

    ``tagger`` optionally tags the words the lexicon leaves untagged: it maps
    a pandas Series of words to a Series of tags (or None) and runs on Arrow
    batches with ``mapInPandas``, each word alone.
    """
    lex = lexicon.select("word", F.get(F.col("tags"), 0).alias("tag"))
    tagged = vocabulary.join(lex, "word", "left").select("word_id", "word", "tag")
    if tagger is None:
        return tagged

    def fill(batches):
        for pdf in batches:
            missing = pdf["tag"].isna()
            if missing.any():
                pdf.loc[missing, "tag"] = list(tagger(pdf.loc[missing, "word"]))
            yield pdf

    return tagged.mapInPandas(fill, schema=tagged.schema)


def lyrics_with_tags(lyrics: DataFrame, word_tags: DataFrame) -> DataFrame:
    """Each lyrics row with its word's tag (null when untagged).  The vocabulary
    is a fixed table, so the many lyrics rows stay where they are."""
    tags = broadcast_if_small(word_tags.select("word_id", "tag"))
    return lyrics.join(tags, "word_id", "left").select(
        "track_id", "word_id", "word_count", "tag")


def word_class(tag: Column) -> Column:
    expr = None
    for t, cls in WORD_CLASSES.items():
        expr = F.when(tag == t, F.lit(cls)) if expr is None else expr.when(tag == t, F.lit(cls))
    return expr


def filter_word_classes(tagged: DataFrame) -> DataFrame:
    """Keep adjective (JJ, JJR, JJS, WRB), adverb (RB, RBR, RBS) and base
    verb (VB) rows and name their class; other and null tags are dropped."""
    return (tagged.where(F.col("tag").isin(list(WORD_CLASSES)))
            .select("track_id", "word_id", "word_count",
                    word_class(F.col("tag")).alias("word_class")))


def top_words_per_track(kept: DataFrame, k: int = 2) -> DataFrame:
    """The k highest-count rows per track and class, ties by word id."""
    w = Window.partitionBy("track_id", "word_class").orderBy(
        F.desc("word_count"), F.asc("word_id"))
    return (kept.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("track_id", "word_class", "rank", "word_id", "word_count"))


def _class_slots(k: int, pad: bool) -> list[Column]:
    slots = []
    for cls in CLASS_ORDER:
        for r in range(1, k + 1):
            v = F.max(F.when((F.col("word_class") == cls) & (F.col("rank") == r),
                             F.col("word_id")))
            slots.append((F.coalesce(v, F.lit(0)) if pad else v).alias(f"{cls}{r}"))
    return slots


def song_lyric_vectors(top_words: DataFrame, k: int = 2) -> DataFrame:
    """Six word ids per track: its top two adjectives, adverbs and verbs.  A
    missing second rank is 0; a track missing a whole class is left out."""
    agg = top_words.groupBy("track_id").agg(
        *_class_slots(k, pad=False),
        *[F.max(F.when(F.col("word_class") == c, 1)).alias(f"has_{c}") for c in CLASS_ORDER])
    complete = F.lit(True)
    for c in CLASS_ORDER:
        complete = complete & F.col(f"has_{c}").isNotNull()
    cols = [F.coalesce(F.col(f"{c}{r}"), F.lit(0)) for c in CLASS_ORDER for r in range(1, k + 1)]
    return agg.where(complete).select("track_id", slot_vector(cols).alias("features"))


def user_lyric_words(plays: DataFrame, songs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every play joined to every kept lyric word of every track of its song.

    This fans out by design (plays x words per track); vectors are built by
    ``user_lyric_vectors_from_plays`` without materialising it.  Songs meet
    their words first (catalog-sized), so the plays shuffle only once.
    """
    song_words = songs.select("song_id", "track_id").join(kept, "track_id")
    return skew_aware_join(plays, song_words, "song_id").select(
        "user_id", "song_id", "track_id", "play_count", "word_id", "word_class", "word_count")


def _rank_by_count(partition: list[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(
        F.desc("word_count"), F.asc("word_id"), F.asc("track_id"))
    return F.row_number().over(w)


def user_lyric_vectors(user_words: DataFrame, k: int = 3) -> DataFrame:
    """Nine word ids per listener: the top three adjective, adverb and verb
    rows across all plays, ties by word id then track id.  Listeners with
    fewer than three rows in any class are left out."""
    ranked = (user_words.withColumn("rank", _rank_by_count(["user_id", "word_class"]))
              .where(F.col("rank") <= k))
    agg = ranked.groupBy("user_id").agg(*_class_slots(k, pad=False))
    names = [f"{c}{r}" for c in CLASS_ORDER for r in range(1, k + 1)]
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return agg.where(complete).select("user_id", slot_vector([F.col(n) for n in names])
                                      .alias("features"))


#: Marks a missing word among codes.
_NO_WORD = -2 ** 63


def user_lyric_vectors_from_plays(plays: DataFrame, songs: DataFrame, kept: DataFrame,
                                  k: int = 3) -> DataFrame:
    """``user_lyric_vectors(user_lyric_words(...))`` without the fan-out.

    Only a song's own top k rows per class can reach any listener's top k
    (the order key is the same), so they become columns of the song: a count and
    a word in one number, which sorts as they do.  A play stays one row, and
    lists of plays are merged as they pass.  The result is exactly the same.
    """
    names = [f"{c}{r}" for c in CLASS_ORDER for r in range(1, k + 1)]
    code = F.col("word_count").cast("long") * 2 ** 32 + (2 ** 32 - 1 - F.col("word_id").cast("long"))
    words = songs.select("song_id", "track_id").join(top_rows_per_track(kept, k), "track_id").select(
        "song_id", "word_class", code.alias("word_id"))
    order = Window.partitionBy("song_id", "word_class").orderBy(F.desc("word_id"))
    best = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("song_id").agg(
        *_class_slots(k, pad=False)).fillna(_NO_WORD, names)

    def merge(batches):
        held = None
        for batch in batches:
            rows = _merge_codes(batch if held is None else pd.concat([held, batch], ignore_index=True), names, k)
            # The next batch can go on with the last listener.
            held = rows.iloc[-1:]
            yield rows.iloc[:-1]
        if held is not None:
            yield held

    schema = "user_id string, " + ", ".join(f"{n} long" for n in names)
    played = skew_aware_join(plays.select("user_id", "song_id"), best, "song_id").select("user_id", *names)
    # Merged before the shuffle too, so a listener with a tenth of all plays sends few rows.
    merged = (played.mapInPandas(merge, schema).repartition("user_id").sortWithinPartitions("user_id")
              .mapInPandas(merge, schema))
    complete = F.least(*names) > _NO_WORD
    return merged.where(complete).select("user_id", slot_vector(
        [2 ** 32 - 1 - F.pmod(F.col(n), F.lit(2 ** 32)) for n in names]).alias("features"))


def _merge_codes(rows: pd.DataFrame, names: list[str], k: int) -> pd.DataFrame:
    """One row per listener with the k highest codes of each class."""
    at, users = pd.factorize(rows["user_id"], use_na_sentinel=False)
    codes, found = rows[names].to_numpy(), np.full((len(users), len(names)), _NO_WORD)
    who = np.repeat(at, k)
    for first in range(0, len(names), k):
        flat = codes[:, first:first + k].ravel()
        order = np.lexsort((~flat, who))
        owner = who[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = place < k
        found[owner[top], first + place[top]] = flat[order][top]
    return pd.DataFrame(found, columns=names).assign(user_id=users)[["user_id", *names]]


def top_rows_per_track(kept: DataFrame, k: int) -> DataFrame:
    """A track's k highest-count rows per class (ties by word id): the only
    rows of the track that can reach any pooled top k with the same order."""
    w = Window.partitionBy("track_id", "word_class").orderBy(
        F.desc("word_count"), F.asc("word_id"))
    return kept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def session_lyric_vectors(requests: DataFrame, kept: DataFrame, key: list[str],
                          k: int = 2, precut: bool = False) -> tuple[DataFrame, DataFrame]:
    """Six word ids per request, pooled over its distinct tracks.

    ``requests`` has the ``key`` columns and ``items`` (track ids).  Rows are
    pooled without summing counts and ranked per class by count, word id and
    track id; missing slots are 0.  Requests with no pooled row are returned
    as rejects with reason ``no_lyrics``.  Lyrics are cut to k rows per track
    and class before the join, which is exact for the same reason as above;
    ``precut`` says ``kept`` already is (a table served to many batches).
    """
    cut = kept if precut else top_rows_per_track(kept, k)
    tracks = requests.select(*key, F.explode(F.array_distinct("items")).alias("track_id"))
    pooled = tracks.join(cut, "track_id")
    ranked = pooled.withColumn("rank", _rank_by_count(key + ["word_class"])).where(
        F.col("rank") <= k)
    agg = ranked.groupBy(*key).agg(*_class_slots(k, pad=True))
    names = [f"{c}{r}" for c in CLASS_ORDER for r in range(1, k + 1)]
    vectors = agg.select(*key, slot_vector([F.col(n) for n in names]).alias("features"))
    rejects = requests.join(vectors.select(*key), key, "left_anti").withColumn(
        "reason", F.lit("no_lyrics"))
    return vectors, rejects
