"""Finding secrets in texts.

One pass of an Aho-Corasick automaton over a text finds every keyword that a
secret starts with.  Only there is a kind's regular expression tried, anchored
at the keyword.  Kinds whose secrets carry a checksum of their own count only
if it holds, so prose that merely looks like a key is left alone.

Places count code points from 0, ends are exclusive."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import slices, texts

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_digits(body: str) -> str:
    """The six base-62 digits of a text's CRC32."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _crc_holds(found: re.Match) -> bool:
    """The last six signs of an access token sign the rest."""
    return crc_digits(found[1][:-6]) == found[1][-6:]


def _base58_holds(found: re.Match) -> bool:
    """The last four bytes are the start of a double SHA-256 of the rest."""
    value = 0
    for sign in found[0]:
        value = value * 58 + BASE58.index(sign)
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Kind:
    """``keywords`` are in lower case and stand where ``pattern`` starts."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    genuine: Callable[[re.Match], bool]


#: Stands for any hexadecimal digit in the copy of a text that the automaton
#: reads for runs of them: so many of it are the keyword of such a run.
DIGIT, HEX_DIGITS = "#", 24

KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 6),
    Kind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= HEX_DIGITS),
    # Access tokens of code and package hosts.
    Kind("signed_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile("(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), _crc_holds),
    # Private keys of wallets.
    Kind("wallet_key", ("xprv",), re.compile(f"xprv[{BASE58}]{{107}}(?![0-9A-Za-z])"), _base58_holds),
)

#: One sign per code point, A-Z in lower case: places stay those of the text.
_FOLDED = bytes(range(256)).lower()
_DIGITS = bytes(ord(DIGIT) if chr(b) in "0123456789abcdef" else 32 for b in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for rank, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            found.add_word(keyword, (rank, len(keyword)))
    found.make_automaton()
    return found


def _hex_starts(signs: bytes) -> Iterator[int]:
    run = DIGIT.encode() * HEX_DIGITS
    at = signs.find(run)
    while at >= 0:
        yield at
        end = signs.find(b" ", at)
        at = signs.find(run, end) if end >= 0 else -1


def secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind as listed.

    Per kind, matches are the leftmost ones that do not overlap; one that is
    not genuine is dropped, and the search goes on behind it."""
    signs = text.encode("latin-1", "replace")
    starts = [(end + 1 - size, rank) for end, (rank, size) in _automaton().iter(signs.translate(_FOLDED).decode("latin-1"))]
    hex_rank = next(rank for rank, kind in enumerate(KINDS) if not kind.keywords)
    starts += [(at, hex_rank) for at in _hex_starts(signs.translate(_DIGITS))]
    found, free = [], [0] * len(KINDS)
    for start, rank in sorted(starts):
        if start >= free[rank] and (match := KINDS[rank].pattern.match(text, start)):
            free[rank] = match.end()
            if KINDS[rank].genuine(match):
                found.append((KINDS[rank].name, start, match.end()))
    return found


SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the secrets of every whole text.

    A null text counts as empty; rows with the same id, or without one, stay
    apart; other columns take no part."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secrets(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return texts(docs).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def without_secrets(text: str) -> str:
    """The text with every secret as ``[SECRET]``; those that overlap become one."""
    parts, at = [], 0
    for _, start, end in secrets(text):
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with their secrets replaced.  Null
    texts stay null."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            at = batch.schema.get_field_index(text_column)
            clean = [t if t is None else without_secrets(t) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array(clean, batch.schema.field(at).type), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(replace, docs.schema)


def describe(found: DataFrame) -> DataFrame:
    """Number, digest and places of the secrets of every document."""
    plain = [k.name for k in KINDS[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, plain),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
