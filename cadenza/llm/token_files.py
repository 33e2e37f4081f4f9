"""Token ids in compressed files.

Ids are coded with one canonical Huffman code of limited length, built from
their counts over the whole corpus.  A file row is one independent block of
whole documents.  Its bit offsets, one for every ``STRIDE`` ids, let a reader
start anywhere and decode all stretches of a block side by side with one
table look-up for each id.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.byte_pairs import _Memory, byte_letters
from cadenza.llm.tables import numbers, slices, texts

#: Ids between two bit offsets.
STRIDE = 256
#: Ids after which a block closes; a longer document is one block.
BLOCK_IDS = 500_000
#: Longest code, unless the vocabulary needs more.
MAX_BITS = 16


# ------------------------------------------------------------- tokenising --
class WordTokens:
    """Encodes texts with a vocabulary that drops white space and folds case.

    No token crosses white space, so every word is encoded once and then
    remembered.  Plain Latin words skip the normaliser, which would only
    lower-case them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        #: Bytes of an id, the least that the vocabulary needs, and their kind.
        self.width, self.kind = (2, "H") if self.tokenizer.get_vocab_size() <= 2 ** 16 else (4, "I")
        self.model = self.tokenizer.model
        letters = {b: c for c, b in byte_letters().items()}
        self.written = {i: "".join(letters[b] for b in chr(i).encode()) for i in range(256)}
        self.plain = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
        #: Several marks in a row are one token.
        self.runs = re.compile(r"[^\w\s][.,] |_[.,] ")
        self.stems = _Memory(self._stem)
        self.words = _Memory(self._word)

    def _stem(self, stem: str) -> bytes:
        return self.packed([t.id for t in self.model.tokenize(stem.translate(self.written))])

    def _word(self, word: str) -> bytes:
        if m := self.plain.fullmatch(word):
            return self.stems[m[1].lower()] + (self.stems[m[2]] if m[2] else b"")
        return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind}", *ids)

    def encode(self, text: str) -> bytes:
        try:
            # In Latin letters, case folds sign by sign: one entry then serves a word in any case.
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
        text = text.replace("\n", " ")
        if not self.runs.search(text):
            # Marks behind words are tokens of their own; apart, each word needs one entry.
            text = text.replace(". ", " . ").replace(", ", " , ")
        return b"".join(map(self.words.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


TOKENS = "doc_id long, tokens binary, width int, counts array<struct<id:long,n:long>>"
_TOKENS = pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary()), ("width", pa.int32()),
                     ("counts", pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())])))])


def tokenize(docs: DataFrame, path: str | None = None, end_id: int = 1) -> DataFrame:
    """``doc_id, tokens, width, counts``: the ids of every whole text and
    ``end_id``, as little-endian unsigned integers of ``width`` bytes, the fewest
    that the vocabulary needs; a null text counts as empty.

    The last row of each task has no tokens, but how often each id occurs in all
    rows before it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokens(path)
        end, total = words.packed([end_id]), np.zeros(words.tokenizer.get_vocab_size(), np.int64)
        for batch in slices(batches, "text"):
            tokens = [words.encode(t) + end for t in batch.column("text").to_pylist()]
            own = np.bincount(np.frombuffer(b"".join(tokens), f"<u{words.width}"), minlength=len(total))
            own[:len(total)] += total
            total = own
            rows = len(tokens)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary()),
                                              pa.array([words.width] * rows, pa.int32()), pa.nulls(rows, _TOKENS.field("counts").type)],
                                             schema=_TOKENS)
        counts = [{"id": i, "n": total[i]} for i in np.flatnonzero(total)]
        yield pa.RecordBatch.from_pylist([{"counts": counts}], _TOKENS)

    return texts(docs).mapInArrow(encode, TOKENS)


# ----------------------------------------------------------------- coding --
def count_ids(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in a table from :func:`tokenize`.  The driver
    receives one number for each id of the vocabulary."""
    counted = tokens.where(F.col("counts").isNotNull()).select(F.inline("counts"))
    return {r["id"]: r["n"] for r in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code without a code over ``max_bits``, by
    merging packages of coins.  Symbols that never occur have length 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(np.ceil(np.log2(len(used)))))
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(max_bits):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(used))
        both = both[order][:len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    take, own = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for coins in reversed(levels):
        singles = int(coins[:take].sum())
        own[:singles] += 1
        take = 2 * (take - singles)
    lengths[used] = own
    return lengths


class Code:
    """The canonical code for given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.bits = max(1, int(lengths.max(initial=0)))
        room = 1 << (self.bits - lengths[order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(room) - room) >> (self.bits - lengths[order])
        table = np.repeat(order, room)
        # With a single id, half of the table stands for no code.
        self.table = np.concatenate([table, np.zeros((1 << self.bits) - len(table), np.int64)]).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits and the bit offset of every ``STRIDE``-th id."""
        size = self.lengths[ids]
        start = np.cumsum(size) - size
        total = int(start[-1] + size[-1]) if len(ids) else 0
        # A code, moved to its place within five bytes, touches no other's bits.
        moved = self.codes[ids] << (40 - size - (start & 7))
        packed = np.zeros((total + 7) // 8 + 5)
        for k in range(5 if self.bits > 25 else 4 if self.bits > 17 else 3):
            part = np.bincount(start >> 3, weights=(moved >> (32 - 8 * k)) & 255)
            packed[k:k + len(part)] += part
        return packed[:(total + 7) // 8].astype(np.uint8).tobytes(), start[::STRIDE]

    def decode(self, coded: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids of a block, every stretch between offsets at once."""
        if not n:
            return np.zeros(0, np.uint32)
        data = np.concatenate([np.frombuffer(coded, np.uint8), np.zeros(8, np.uint8)]).astype(np.uint64)
        window = data[:-4] << 32 | data[1:-3] << 24 | data[2:-2] << 16 | data[3:-1] << 8 | data[4:]
        at, last = offsets.astype(np.int64), 8 * len(coded)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        mask = np.uint64((1 << self.bits) - 1)
        for k in range(min(STRIDE, n)):
            shift = (40 - self.bits - (at & 7)).astype(np.uint64)
            found = self.table[(window[at >> 3] >> shift) & mask]
            out[k] = found
            # The last stretch may end early; what it reads beyond is cut off below.
            at = np.minimum(at + self.lengths[found], last)
        return out.T.reshape(-1)[:n]


# ------------------------------------------------------------------ files --
BLOCK = ("part int, before long, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
         "offsets array<long>, coded binary")


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write a table from :func:`tokenize` in ascending order of the ids of
    documents: ``path/blocks`` holds the coded blocks and ``path/code`` the code
    lengths.  The table is read twice, so store it first."""
    spark = tokens.sparkSession
    counts = count_ids(tokens)
    total = np.zeros(max(counts, default=0) + 1, np.int64)
    total[list(counts)] = list(counts.values())
    lengths = code_lengths(total)
    spark.range(1).select(F.posexplode(numbers(lengths)).alias("id", "bits")).coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(lengths), TaskContext.get().partitionId(), 0
        ids, docs, held = [], [], 0

        def close():
            every = np.concatenate(ids)
            coded, offsets = code.encode(every)
            row = {"part": part, "before": before, "doc_ids": docs, "doc_tokens": [len(i) for i in ids],
                   "n_ids": len(every), "offsets": offsets.tolist(), "coded": coded}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                ("offsets", pa.list_(pa.int64())), ("coded", pa.binary())]))

        for batch in batches:
            for doc, own, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "width"))):
                ids.append(np.frombuffer(own, f"<u{width}"))
                docs.append(doc)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    ids, docs, held, before = [], [], 0, before + held
        if docs:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.where(F.col("tokens").isNotNull()).select("doc_id", "tokens", "width").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "tokens")
     .mapInArrow(encode, BLOCK).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, tokens)`` from the files; ``start`` is the number of
    ids in all documents before this one."""
    bits = spark.read.parquet(f"{path}/code").orderBy("id").select("bits").collect()
    lengths = np.array([r["bits"] for r in bits], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One total for each part; a block knows what its own part holds before it.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = dict(zip([r["part"] for r in totals], np.cumsum([0] + [r["n"] for r in totals]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.decode(row["coded"], np.array(row["offsets"], np.int64), row["n_ids"])
                ends = np.cumsum(row["doc_tokens"])
                first = starts[row["part"]] + row["before"]
                begins = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(first + begins, pa.int64()),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "tokens"])

    return blocks.mapInArrow(decode, "doc_id long, start long, tokens binary")
