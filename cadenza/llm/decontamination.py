"""Finding benchmark passages in documents.

Where a document shares five words in a row with an item, the window of the
item's size that lines up with it gets a SimHash fingerprint of its words,
weighted by length.  Fingerprints of 64 bits are indexed by four blocks: two
that differ in at most ``RADIUS`` bits have a block that differs in at most a
quarter of them, so looking up every such variant of an item's blocks finds
all pairs within the radius.  Few alike pairs lie beyond it: those are found by
the rarest shingles of an item, one of which every alike window must hold.  The
exact weighted similarity of the five-word shingles decides in both cases.

Everything runs as Spark expressions.  Words are runs of letters and digits,
lower-cased.  Items and documents under five words match nothing."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import numbers, small, texts, written

WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16


def _words(text) -> F.Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _each_shingle(words, make) -> F.Column:
    """``make(i)`` for the start ``i`` (from 0) of every shingle."""
    last = F.size(words) - WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), make)).otherwise(F.array())


def _hashes(words) -> F.Column:
    return _each_shingle(words, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WORDS)]))


def _shingles(words) -> F.Column:
    return _each_shingle(words, lambda i: F.array_join(F.slice(words, i + 1, WORDS), " "))


def fingerprint(words) -> F.Column:
    """64 bits: each is the sign of a sum over the words, a word's length
    counting for or against as its hash has the bit or not."""
    hashed = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).alias("n")))

    def bit(b):
        one = F.lit(1).cast("long")
        total = F.aggregate(hashed, F.lit(0), lambda t, w: t + F.when(
            F.call_function("getbit", w["h"], b) == 1, w["n"]).otherwise(-w["n"]))
        return F.when(total > 0, F.call_function("shiftleft", one, b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda t, x: t.bitwiseOR(x))


def _blocks(bits) -> F.Column:
    return F.array(*[F.shiftrightunsigned(bits, BLOCK_BITS * k).bitwiseAND(2 ** BLOCK_BITS - 1)
                     for k in range(BLOCKS)])


def _variants() -> list[int]:
    """All masks that flip as many bits as the nearest block may differ in."""
    most = RADIUS // BLOCKS
    return [sum(1 << b for b in flipped) for n in range(most + 1) for flipped in combinations(range(BLOCK_BITS), n)]


def similarity(a, b) -> F.Column:
    """Characters in shared shingles over characters in all shingles."""
    weight = lambda s: F.aggregate(s, F.lit(0), lambda t, x: t + F.length(x))
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def rare_shingles(items: DataFrame) -> DataFrame:
    """``shingle, item, item_bits``: of each item the shingles that fewest items
    hold, just enough of them that a window without any is not alike.

    Phrases that many items share are thereby left out, wherever an item has
    enough words of its own."""
    each = items.select("item", "item_bits", F.explode(F.array_distinct(_shingles(F.col("words")))).alias("shingle"))
    each = each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "shingle")
    item, size = Window.partitionBy("item"), F.length("shingle")
    rarer = F.sum(size).over(item.orderBy("holders", "shingle")) - size
    # One character more than needed, for rounding.
    return each.withColumn("rarer", rarer).withColumn("all", F.sum(size).over(item)).where(
        F.col("rarer") <= F.col("all") * (1 - SIMILARITY) + 1).select("shingle", "item", "item_bits")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity``: every document and the items it holds
    with a similarity of 0.8 or more, at the best place.

    Documents without an id are not reported; null texts hold nothing."""
    items = written(benchmark.select("item_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
                    .where(F.size("words") >= WORDS)
                    .select("*", fingerprint(F.col("words")).alias("item_bits"), F.monotonically_increasing_id().alias("item")),
                    "benchmark-items")
    known = written(items.select(F.size("words").alias("length"), F.posexplode(_hashes(F.col("words"))).alias("offset", "hash"))
                    .distinct(), "benchmark-shingles")

    docs = texts(docs).where(F.col("doc_id").isNotNull())
    hashes = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.posexplode(_hashes(F.col("words"))).alias("place", "hash"))
    windows = written(hashes.join(small(known), "hash").select(
        "doc_id", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct(), "windows")

    wanted = written(windows.select("doc_id").distinct(), "window-documents")
    # Only documents with windows are read again, each with all of its windows.
    passages = written(
        docs.join(small(wanted), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("words"))
        .join(windows, "doc_id")
        .select("doc_id", F.slice("words", F.col("start") + 1, F.col("length")).alias("passage")).distinct()
        .withColumn("bits", fingerprint(F.col("passage"))), "passages")
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits")))

    # The variants carry fingerprints alone; words join once pairs are known.
    index = written(items.select("item_bits", F.posexplode(_blocks(F.col("item_bits"))).alias("block", "own"))
                    .withColumn("mask", F.explode(numbers(_variants())))
                    .select("item_bits", "block", F.col("own").bitwiseXOR(F.col("mask")).alias("value")).distinct(), "variants")
    near = (passages.select("*", F.posexplode(_blocks(F.col("bits"))).alias("block", "value"))
            .join(small(index), ["block", "value"]).where(apart <= RADIUS)
            .select("doc_id", "passage", "item_bits").distinct().join(items, "item_bits"))
    far = (passages.select("*", F.explode(F.array_distinct(_shingles(F.col("passage")))).alias("shingle"))
           .join(small(written(rare_shingles(items), "rare-shingles")), "shingle").where(apart > RADIUS)
           .select("doc_id", "passage", "item").distinct().join(items, "item"))
    pairs = near.select("doc_id", "passage", "item_id", "words").unionByName(far.select("doc_id", "passage", "item_id", "words"))
    scored = pairs.select(
        "doc_id", "item_id", similarity(_shingles(F.col("passage")), _shingles(F.col("words"))).alias("similarity"))
    return (scored.where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))
