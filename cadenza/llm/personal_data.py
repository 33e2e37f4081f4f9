"""Finding and removing personal data, and the words that give it away.

Patterns find e-mail and network addresses, card and phone numbers: the
protected entities.  A word that shares several texts with an entity, at any
distance, and is hardly anywhere else in the corpus reveals it even after the
entity is gone.  How strongly is the pointwise mutual information of word and
entity as a share of the entity's own information: 1 if every document with
the word has the entity too, 0 if they are independent.  In documents with that
entity, such words are removed, or generalised when they reveal less.

Everything runs as Spark expressions.  Places count code points from 0, ends
are exclusive."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import set_aside, small, written

#: Each finds what the plain pattern in the comment finds, leftmost first,
#: but starts only where a match can start and never backtracks.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+){3}
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A sign without which there is no such entity.
SIGNS = {"email": "@", "phone": "+"}
#: Different texts that must hold both a word and an entity.
SUPPORT = 3
#: Shares of an entity's information from which a word is generalised, removed.
GENERALISE, REMOVE = 0.8, 0.95

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _located(text, pattern, kind) -> F.Column:
    """All matches of a pattern with their places."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done, pair):
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(kind(pair["value"]).alias("kind"), begin.alias("start"), end.alias("end"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _luhn(digits) -> F.Column:
    def add(total, i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _genuine(kind: str, value) -> F.Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def entities(text) -> F.Column:
    """The protected entities of a text: by kind, then place.  A pattern is tried
    only on texts with a sign that it needs."""
    def of(kind: str) -> F.Column:
        found = F.filter(_located(text, F.lit(PATTERNS[kind]), lambda _: F.lit(kind)), lambda s: _genuine(kind, s["value"]))
        if kind not in SIGNS:
            return found
        return F.when(F.contains(text, F.lit(SIGNS[kind])), found).otherwise(F.array().cast(f"array<{SPAN}>"))

    return F.concat(*map(of, PATTERNS))


def _words(text) -> F.Column:
    """The distinct words of a text outside its addresses; the other entities
    hold no letters."""
    rest = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(rest), F.lit(r"\p{L}+"), F.lit(0)))


def _alike(rows: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """From ``(text_key, item)`` the items that occur in ``SUPPORT`` texts, those
    in exactly the same texts under one of them.

    Returns ``(item, first)`` and ``(first, n, text_key)``.  A log with thousands
    of addresses and words then makes one pair, not one of each with each."""
    rows = written(rows, purpose)
    mark = lambda seed: F.bit_xor(F.xxhash64("text_key", F.lit(seed)))
    sets = written(rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"), mark(0).alias("a"), mark(1).alias("b"))
                   .where(F.col("n") >= SUPPORT), f"{purpose}-sets")
    firsts = sets.groupBy("n", "a", "b").agg(F.min("item").alias("first"))
    places = rows.join(firsts.select("n", F.col("first").alias("item")), "item").withColumnRenamed("item", "first")
    return sets.join(firsts, ["n", "a", "b"]).select("item", "first"), written(places, f"{purpose}-places")


def texts_with_words(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``word, n_word``: how many different texts hold each word of the written
    table ``asked``.

    Each of ``k`` copies counts as a ``k``-th, so that words are added up where
    they are found and never dealt out by text."""
    copies = written(docs.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "copies")
    words = docs.join(small(copies), "text_key", "left").select("copies", F.explode(_words(F.col("text"))).alias("word"))
    return (words.join(small(asked), "word").groupBy("word", F.coalesce("copies", F.lit(1)).alias("copies"))
            .agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(F.sum(F.expr("n div copies")).alias("n_word")))


def revealing_words(docs: DataFrame) -> DataFrame | None:
    """``text_key, word, strength``: the words that reveal an entity of a text,
    from a table of ``text_key, text``; None if there are none.  Copies of a text
    prove nothing new and count as one."""
    held = docs.select("text_key", F.explode(F.transform(entities(F.col("text")), lambda s: F.lower(s["value"]))).alias("item"))
    _, entity_places = _alike(held.distinct(), "entities")
    if entity_places.isEmpty():
        return None
    keys = written(entity_places.select("text_key").distinct(), "entity-texts")
    words = docs.join(small(keys), "text_key", "left_semi").select("text_key", F.explode(_words(F.col("text"))).alias("item"))
    members, word_places = _alike(words.distinct(), "words")
    total = float(docs.select("text_key").distinct().count())

    def strength(n_both, n_word) -> F.Column:
        information = F.log2(total / F.col("n_entity"))
        return F.when(information > 0, F.log2(n_both * total / (F.col("n_entity") * n_word)) / information)

    # Words too common to reveal an entity, were they in all of its texts, go before pairs are counted.
    pairs = (entity_places.select("text_key", F.col("first").alias("entity"), F.col("n").alias("n_entity"))
             .join(word_places.select("text_key", "first", F.col("n").alias("n_held")), "text_key")
             .where(strength(F.least("n_entity", "n_held"), F.col("n_held")) >= GENERALISE)
             .groupBy("entity", "n_entity", "first", "n_held").agg(F.count(F.lit(1)).alias("n_both"))
             .where((F.col("n_both") >= SUPPORT) & (strength(F.col("n_both"), F.col("n_held")) >= GENERALISE)))
    pairs = written(pairs.join(members, "first").select("entity", "n_entity", "n_both", F.col("item").alias("word")), "pairs")
    if pairs.isEmpty():
        return None
    # Only these words are counted over the whole corpus.
    asked = written(pairs.select("word").distinct(), "asked-words")
    n_word = texts_with_words(docs, asked)
    found = pairs.join(n_word, "word").withColumn("strength", strength(F.col("n_both"), F.col("n_word")))
    places = entity_places.select("text_key", F.col("first").alias("entity"))
    return (found.where(F.col("strength") >= GENERALISE).join(places, "entity")
            .groupBy("text_key", "word").agg(F.max("strength").alias("strength")))


def _with_spans(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    revealed = revealing_words(docs.select(F.md5(text).alias("text_key"), text.alias("text")))
    found = docs.withColumn(name, entities(text))
    if revealed is None:
        return found
    by_text = written(revealed.groupBy(F.col("text_key").alias("_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "strength"))).alias("_words")), "revealing-words")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("_words"), "|"), F.lit(r")(?!\p{L})"))
    kind = lambda value: F.when(F.element_at("_words", F.lower(value)) >= REMOVE, "remove").otherwise("generalise")
    apart = lambda s: ~F.exists(name, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    more = F.filter(_located(text, pattern, kind), apart)
    by_kind = F.concat(name, F.filter(more, lambda s: s["kind"] == "generalise"), F.filter(more, lambda s: s["kind"] == "remove"))
    return (found.join(small(by_text), F.md5(text) == F.col("_key"), "left")
            .withColumn(name, F.when(F.col("_words").isNotNull(), by_kind).otherwise(F.col(name))).drop("_key", "_words"))


def find_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``spans``: entities, then revealing words as
    ``generalise`` and ``remove``, by kind, then place.

    A null text has no spans.  An input column named ``spans`` is kept as
    ``spans_in``."""
    return _with_spans(set_aside(docs, ["spans"]), text_column, "spans")


def _generalised(value) -> F.Column:
    """A word by its form alone: a name where it starts with a capital."""
    return F.when(value.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every span replaced: entities by their kind, such as
    ``[EMAIL]``, generalised words by their form, removed words by nothing.
    Spans that overlap are replaced together.  Null texts stay null."""
    spans = F.array_sort("_spans", lambda a, b: a["start"] - b["start"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col(text_column)

    def add(done, s):
        mark = (F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", _generalised(s["value"]))
                .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.when(s["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(gap, mark)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    clean = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return (_with_spans(docs, text_column, "_spans")
            .withColumn(text_column, F.when(F.size("_spans") > 0, clean).otherwise(text)).drop("_spans"))
