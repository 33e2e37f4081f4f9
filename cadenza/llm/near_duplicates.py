"""Groups of texts whose word shingles overlap strongly, found exactly.

The shingles of a text are hashed into groups; the counts per group are a
point.  Two texts share at most the sum of the smaller counts, so an R-tree
over the points finds every text that could reach the wanted similarity, and
the shingles themselves decide about those.

One tree over a whole corpus would not fit anywhere.  Texts first meet by
keys that no linked pair can miss: if the shingles of two sets are dealt into
more parts than the sets can have differences, one part is the same in both.
A key stands for all shingles of a part, and each set goes without the keys that
most others hold, so strangers that share some phrases hardly meet, however many
texts there are.  Texts that share a key, directly or through others, form a
block, and each block gets its tree.  The points alone rule out most texts of a
block; only the texts left are read again for their shingles.  Equal sets count
as one text throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.components import components
from cadenza.llm.tables import slices, small, texts, written

#: Dimensions of the points, and entries of a tree node.
GROUPS, FAN = 64, 32
#: Shingles or points of a block that a task compares at once; larger blocks are
#: cut into tiles, and every pair of tiles is compared.  Small blocks share
#: tasks, each with an eighth of that.
TILE_SHINGLES, TILE_POINTS = 2_000_000, 16_000
#: Bytes of text taken apart at once; their shingles and keys take many times that.
TEXT_BYTES = 250_000
#: Sizes of sets are told apart in bands, each so much wider than the one before.
BAND = 1.4

_WORD = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
_BYTE = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(documents: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of UTF-8 texts, sorted within each text, and
    their number for each text.  A text with fewer words than a shingle has
    its whole sequence as the only one; without words it has none."""
    raw = np.frombuffer(b" ".join(documents) + b" ", np.uint8)
    inside = _WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(documents), np.int64)
    first = np.cumsum(sizes) - sizes
    power = np.multiply.accumulate(np.full(int(sizes.max()), _STEP, np.uint64))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    hashed = _mix(np.add.reduceat(_BYTE[raw[inside]] * power[place], first))
    ends = np.cumsum([len(d) + 1 for d in documents])
    owner = np.searchsorted(ends, starts, side="right")

    held = np.bincount(owner, minlength=len(documents))
    length = np.minimum(held, words)[owner]
    place = np.arange(len(owner)) - (np.cumsum(held) - held)[owner]
    whole = place + length <= held[owner]
    shingles = np.zeros(len(owner), np.uint64)
    for k, step in enumerate(_STEP * np.arange(1, words + 1, dtype=np.uint64)):
        shingles += np.where(k < length, _mix(np.roll(hashed, -k) + step), 0)
    shingles, owner = _mix(shingles[whole]), owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(documents))


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when ``most * shared >= least * together``, for the
    numbers of shingles in both texts and in either."""

    words: int = 5
    least: int = 80
    most: int = 100

    def differences(self, band: np.ndarray) -> np.ndarray:
        """Most shingles that two linked sets do not share, the larger of them in
        ``band``."""
        return 2 * (self.most - self.least) * (_BANDS[band] - 1) // (self.most + self.least)

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of sets with keys, and a number for each deal of a set: its band,
        and in the lower 32 bits how many of its keys it may spare.

        A set is dealt into parts once for every band that the larger set of a
        linked pair may be in.  Its filled parts are its keys.  In any order of
        keys that is the same for all sets, linked sets share one even without
        the last ones that each may spare: what remains is one more than there
        can be differences."""
        owner, mixed = np.repeat(np.arange(len(sizes)), sizes), _mix(shingles + _STEP)
        band, last = (np.searchsorted(_BANDS, n, side="right") for n in (sizes, sizes * self.most // self.least))
        while (asks := (band <= last) & (sizes > 0)).any():
            wanted = np.where(asks, self.differences(band) + 1, 0)
            # Some parts more, so that a set may spare its commonest keys.
            parts = np.where(asks, wanted + wanted // 4 + 2, 0)
            start, held = np.cumsum(parts) - parts, asks[owner]
            own = owner[held]
            at = start[own] + (shingles[held] % parts[own].astype(np.uint64)).astype(np.int64)
            content = np.zeros(parts.sum(), np.uint64)
            np.add.at(content, at, mixed[held])
            row = np.repeat(np.arange(len(sizes)), parts)
            place = np.arange(len(row)) - start[row]
            content = _mix(content + _mix((place + (band[row] << 32)).astype(np.uint64)))
            empty = np.bincount(at, minlength=len(row)) == 0
            filled = np.bincount(row[~empty], minlength=len(sizes))
            # Empty parts come last in the order of keys, and only count where others are too few.
            order = np.lexsort((content, empty, row))
            chosen = order[place < np.maximum(wanted, filled)[row]]
            yield row[chosen], content[chosen], (np.maximum(filled - wanted, 0) + (band << 32))[row[chosen]]
            band = band + 1


def _bands() -> np.ndarray:
    """The first size beyond each band."""
    ends = [1]
    while ends[-1] < 2 ** 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND)))
    return np.array(ends)


_BANDS = _bands()


class CountTree:
    """A packed R-tree over the group counts of sets; sets can be taken out."""

    def __init__(self, points: np.ndarray, similarity: Similarity):
        self.similarity = similarity
        self.points, self.sizes = points, points.sum(axis=1)
        self.order = np.concatenate(list(self._near(np.arange(len(points)))))
        self.place = np.argsort(self.order)
        high, small, alive = points[self.order], self.sizes[self.order], np.ones(len(points), np.int64)
        self.levels = [(high, small, alive)]
        while len(high) > FAN:
            at = np.arange(0, len(high), FAN)
            high, small, alive = np.maximum.reduceat(high, at), np.minimum.reduceat(small, at), np.add.reduceat(alive, at)
            self.levels.append((high, small, alive))

    def _near(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Rows in runs of near points, by splits at the median."""
        if len(rows) <= FAN:
            yield rows
            return
        own = np.column_stack([self.points[rows], self.sizes[rows]])
        side, middle = int(np.ptp(own, axis=0).argmax()), -(-len(rows) // 2 // FAN) * FAN
        if middle >= len(rows):
            middle = FAN
        split = np.argpartition(own[:, side], middle)
        yield from self._near(rows[split[:middle]])
        yield from self._near(rows[split[middle:]])

    def take_out(self, rows: np.ndarray) -> None:
        place = self.place[rows]
        for _, _, alive in self.levels:
            np.subtract.at(alive, place, 1)
            place = place // FAN

    def search(self, row: int) -> np.ndarray:
        """Rows left in the tree that may be linked with ``row``."""
        least, most = self.similarity.least, self.similarity.most
        point, size = self.points[row], self.sizes[row]
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, small, alive = self.levels[depth]
            nodes = nodes[alive[nodes] > 0]
            shared = np.minimum(high[nodes], point).sum(axis=1)
            nodes = nodes[shared * (most + least) >= least * (size + small[nodes])]
            if depth:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).reshape(-1)
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def count_points(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The number of shingles in each group, one row for each set."""
    place = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + (shingles % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(place, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)


def link(points: np.ndarray, similarity: Similarity, sets: list[np.ndarray] | None = None) -> list[int]:
    """For each set the row of the first set of its component.  Without
    ``sets``, those count as linked that may be so by their points.

    A component grows from one set: whatever the sets found so far are linked
    with leaves the tree and is searched from in turn, so that no pair inside
    a component is compared once both are found."""
    tree, root = CountTree(points, similarity), [-1] * len(points)
    for seed in range(len(points)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        tree.take_out(np.array([seed]))
        while queue:
            row = queue.pop()
            linked = tree.search(row)
            if sets and len(linked):
                shared = _shared(sets[row], [sets[i] for i in linked])
                together = tree.sizes[row] + tree.sizes[linked] - shared
                linked = linked[similarity.most * shared >= similarity.least * together]
            if len(linked):
                tree.take_out(linked)
                queue += linked.tolist()
                for i in linked.tolist():
                    root[i] = seed
    return root


def _shared(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each of ``others`` shares with ``own``."""
    sizes, other = np.array([len(s) for s in others]), np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other
    return np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _shingles_of(batch: pa.RecordBatch, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), similarity.words)


def _describe(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id, n_shingles, signature, point`` of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            shingles, sizes = _shingles_of(batch, similarity)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), pa.array(_signatures(shingles, sizes)),
                pa.array([p.tobytes() for p in count_points(shingles, sizes).astype(np.uint32)], pa.binary())],
                ["doc_id", "n_shingles", "signature", "point"])

    return texts(docs).mapInArrow(run, "doc_id long, n_shingles long, signature long, point binary")


def _signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(shingles + _STEP), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return _signed(_mix(running[ends] - running[ends - sizes] + sizes.astype(np.uint64)))


def _tiled(members: DataFrame, weight: Column, room: int) -> tuple[DataFrame, int]:
    """``members`` with the number of ``tiles`` of their block, so that each
    holds about ``room`` of ``weight``, and the number of tasks for small blocks."""
    totals = members.groupBy("block").agg(F.sum(weight).alias("total"))
    tasks = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0] * 8 // room + 1
    return members.join(totals.select("block", (F.floor(F.col("total") / room) + 1).alias("tiles")), "block"), tasks


def _compared(rows: DataFrame, tasks: int, roots: Callable[[list[bytes]], list[int]]) -> DataFrame:
    """``a, b``: signatures of sets and of the first set of their component, by
    ``roots`` from what the rows of a block have ``held``."""
    tile = F.pmod("signature", "tiles")
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                       lambda other: F.least(tile, other) * F.col("tiles") + F.greatest(tile, other))
    # Small blocks share tasks; each pair of tiles of a large one has its own.
    task = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks))).otherwise(F.xxhash64("block", "pair"))
    spread = rows.withColumn("pair", F.explode(pair)).withColumn("task", task)

    def compare(table: pa.Table) -> pa.Table:
        blocks, found = {}, []
        for block, pair, signature, held in zip(*(table[c].to_pylist() for c in ("block", "pair", "signature", "held"))):
            blocks.setdefault((block, pair), {})[signature] = held
        for own in blocks.values():
            names = list(own)
            found += [(names[i], names[r]) for i, r in enumerate(roots(list(own.values()))) if i != r]
        a, b = zip(*found) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return spread.select("task", "block", "pair", "signature", "held").groupBy("task").applyInArrow(compare, "a long, b long")


def _close(members: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``members`` that may be linked with another of their block, by the
    trees over their points."""
    tiled, tasks = _tiled(members, F.lit(1), TILE_POINTS)

    def roots(points: list[bytes]) -> list[int]:
        return link(np.frombuffer(b"".join(points), np.uint32).reshape(-1, GROUPS).astype(np.int64), similarity)

    near = _compared(tiled.withColumnRenamed("point", "held"), tasks, roots)
    return members.drop("point").join(near.select(F.explode(F.array("a", "b")).alias("signature")), "signature", "left_semi")


def _links(docs: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """``a, b``: signatures of sets and of a set of the same component, from
    the blocks in ``members`` (``doc_id, signature, n_shingles, block``)."""
    tiled, tasks = _tiled(members, F.col("n_shingles"), TILE_SHINGLES)
    placed = written(tiled.drop("n_shingles"), "placed")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            shingles, sizes = _shingles_of(batch, similarity)
            ends = np.cumsum(sizes)
            # An id may belong to several texts; only the described one counts.
            same = _signatures(shingles, sizes) == batch.column("signature").to_numpy()
            own = pa.array([shingles[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("tiles"), batch.column("signature"), own],
                                             ["block", "tiles", "signature", "held"]).filter(pa.array(same))

    def roots(held: list[bytes]) -> list[int]:
        sets = [np.frombuffer(h, np.uint64) for h in held]
        return link(count_points(np.concatenate(sets), np.array([len(s) for s in sets])), similarity, sets)

    sets = (texts(docs).join(small(placed), "doc_id").select("text", "block", "tiles", "signature")
            .mapInArrow(fetch, "block long, tiles long, signature long, held binary"))
    return _compared(sets, tasks, roots)


def _meetings(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``a, b``: signatures of sets that share a key with the first under it.

    Each set spares the keys that most others hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            shingles, sizes = _shingles_of(batch, similarity)
            signatures = _signatures(shingles, sizes)
            for row, key, deal in similarity.keys(shingles, sizes):
                yield pa.RecordBatch.from_arrays([pa.array(signatures[row]), pa.array(_signed(key)), pa.array(deal)], ["a", "key", "deal"])

    keys = texts(docs).mapInArrow(run, "a long, key long, deal long")
    under = Window.partitionBy("key")
    # A key that only equal sets hold leads nowhere and comes first in the order.
    shared = (keys.select("*", F.count(F.lit(1)).over(under).alias("n"), F.min("a").over(under).alias("least"),
                          F.max("a").over(under).alias("most"))
              .where("least != most").select("a", "key", "deal", "n").distinct())
    place = F.dense_rank().over(Window.partitionBy("a", "deal").orderBy(F.desc("n"), F.desc("key")))
    kept = shared.select("a", "key", (place > F.col("deal").bitwiseAND(2 ** 32 - 1)).alias("kept")).where("kept")
    return kept.select("a", F.min("a").over(under).alias("b")).where("a != b")


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of every text's set of
    shingles and the smallest id it is linked with, directly or through others.

    Null texts and texts without words have no shingles and are linked with
    nothing.  Rows without an id keep their own row; they are grouped with
    equal texts but lead to no others."""
    described = written(_describe(docs, similarity), "shingles")
    filled = described.where("n_shingles > 0")
    classes = written(filled.groupBy("signature", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("point").alias("point")), "classes")
    blocks = components(_meetings(docs, similarity)).withColumnsRenamed({"node": "signature", "component": "block"})
    members = written(_close(written(classes.join(blocks, "signature"), "blocks"), similarity), "members")
    # What follows reads the texts of documents that are close to another one.
    linked = components(_links(docs, members, similarity)).withColumnRenamed("node", "signature")
    named = classes.select("signature", "doc_id").join(linked, "signature", "left").select(
        "signature", "doc_id", F.coalesce("component", "signature").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(least, "component").select("signature", "component_id")
    return (filled.select("doc_id", "n_shingles", "signature").join(labels, "signature").drop("signature")
            .unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
