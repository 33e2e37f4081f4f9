"""Byte-pair encoding and decoding from a published vocabulary file.

A word's symbols form a doubly linked list and the possible merges a priority
queue by rank, then place.  A merge relinks two neighbours and queues the new
pairs; entries whose pair has changed since are skipped when they come up.
Decoding concatenates the vocabulary's byte strings.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cadenza.llm.tables import slices, texts

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words a worker remembers; the memory starts afresh beyond it.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _Memory(dict):
    """A dictionary that makes missing values, of bounded size."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class BytePairs:
    """Encoder and decoder for a byte-level vocabulary file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, vocabulary = byte_letters(), data["model"]["vocab"]
        self.strings = {i: bytes(letters[c] for c in word) for word, i in vocabulary.items()}
        self.of_byte = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, (left, right) in enumerate(data["model"]["merges"]):
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        # Marks such as an end-of-text string have one id wherever a text holds them.
        self.marks = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings |= {i: mark.encode() for mark, i in self.marks.items()}
        longest_first = sorted(self.marks, key=len, reverse=True)
        self.mark = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.marks else None
        self.words = _Memory(lambda word: np.array(self.merge(word.encode()), "<u4").tobytes())
        self.spaced = _Memory(lambda piece: self._pieces(" " + piece))

    def forget(self) -> None:
        """Free the memory of words, which an idle worker would keep."""
        self.words.clear()
        self.spaced.clear()

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.of_byte[b] for b in word]
        end = len(symbols)
        if end == 1:
            return symbols
        merges, after, before = self.merges, list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(hit[0], i) for i in range(end - 1) if (hit := merges.get((symbols[i], symbols[i + 1])))]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            right = after[i]
            if symbols[i] < 0 or right == end:
                continue
            hit = merges.get((symbols[i], symbols[right]))
            if hit is None or hit[0] != rank:
                continue
            symbols[i], symbols[right] = hit[1], -1
            after[i] = following = after[right]
            if following < end:
                before[following] = i
                if hit := merges.get((symbols[i], symbols[following])):
                    heappush(queue, (hit[0], i))
            left = before[i]
            if left >= 0 and (hit := merges.get((symbols[left], symbols[i]))):
                heappush(queue, (hit[0], left))
        return [s for s in symbols if s >= 0]

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def _plain(self, text: str) -> bytes:
        # Words can be looked up between single spaces.  Where a space stands
        # inside or at the end of a run of white space, the run must be seen whole.
        if re.search(r"\s (?:\s|\Z)", text):
            return self._pieces(text)
        first, *rest = text.split(" ")
        return self._pieces(first) + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if self.mark is None or not self.mark.search(text):
            return self._plain(text)
        return b"".join(np.array([self.marks[part]], "<u4").tobytes() if part in self.marks else self._plain(part)
                        for part in self.mark.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """Bytes that form no valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> BytePairs:
    return BytePairs(path)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, tokens)``: the ids of every whole text; a null text counts
    as empty and has no tokens."""
    path = path or vocabulary_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in slices(batches, "text"):
            tokens = [codec.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())],
                                             ["doc_id", "tokens"])
        codec.forget()

    return texts(docs).mapInArrow(encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, tokens, text)`` with the text that the tokens stand for."""
    path = path or vocabulary_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in slices(batches, "tokens"):
            decoded = [codec.decode(t) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tokens"),
                                              pa.array(decoded, pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, text string")
