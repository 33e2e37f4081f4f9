"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of slots, for good.  A small
versioned map says which shard holds each slot; rebalancing edits the map and
so moves whole slots, never single records.  Only the bytes and rows of each
slot reach the driver, so what it holds does not grow with the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import numbers, set_aside

#: Virtual slots; fixed for the life of a corpus.
SLOTS = 16_384
#: Bytes a record takes besides its text.
RECORD_OVERHEAD = 8
#: Text bytes that one file of a shard aims at, and about what a task sorts.
FILE_BYTES = 32_000_000


def record_size(text) -> F.Column:
    """UTF-8 bytes of the text (none if null) plus the record's overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def slot_of(id_column, text, slots: int = SLOTS) -> F.Column:
    """The virtual slot of a record: a hash of its id, or of its text where
    the id is null, so that rows without an id spread as well."""
    key = F.when(id_column.isNotNull(), F.xxhash64(id_column)).otherwise(F.xxhash64(text))
    return F.pmod(key, F.lit(slots)).cast("int")


def slot_loads(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bytes of every slot, summed map-side first."""
    text = F.col(text_column)
    found = (docs.groupBy(slot_of(F.col(id_column), text, slots).alias("slot"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum(record_size(text)).alias("bytes"))
             .collect())
    rows, size = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    for r in found:
        rows[r["slot"]], size[r["slot"]] = r["rows"], r["bytes"]
    return rows, size


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The map of an empty corpus: slots dealt out in turn."""
    return np.arange(slots) % shards


def rebalance(slot_map: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot-to-shard map until the shards' bytes are near equal.

    The fullest shard repeatedly gives the emptiest one the slot, or swaps a
    pair of slots, that narrows the gap between the two most.  It ends when no
    such edit helps or the gap is under a ten-thousandth of a shard."""
    slot_map = slot_map.copy()
    load = np.bincount(slot_map, weights=size, minlength=shards).astype(np.int64)
    while True:
        full, low = int(load.argmax()), int(load.argmin())
        gap = int(load[full] - load[low])
        ours, theirs = np.flatnonzero(slot_map == full), np.flatnonzero(slot_map == low)
        theirs = theirs[np.argsort(size[theirs], kind="stable")]
        # A move equals a swap with a slot of no bytes.
        other = np.concatenate([[0], size[theirs]])
        want = size[ours] - gap // 2
        at = np.clip(np.searchsorted(other, want), 1, len(other) - 1) if len(other) > 1 \
            else np.zeros(len(ours), int)
        best = None
        for pick in (at, np.maximum(at - 1, 0)):
            left = np.abs(gap - 2 * (size[ours] - other[pick]))
            k = int(left.argmin())
            if best is None or left[k] < best[0]:
                best = int(left[k]), int(ours[k]), int(pick[k])
        if best[0] >= gap or gap * 10_000 * shards < load.sum():
            return slot_map
        moved = int(size[best[1]] - other[best[2]])
        slot_map[best[1]] = low
        if best[2]:
            slot_map[theirs[best[2] - 1]] = full
        load[full] -= moved
        load[low] += moved


def save_map(spark: SparkSession, slot_map: np.ndarray, path: str, version: int) -> None:
    """Add one version of the map to the table at ``path``; earlier versions
    stay, so records can be found by the map they were written under."""
    rows = spark.range(1).select(F.posexplode(numbers(slot_map, "int")).alias("slot", "shard"))
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> np.ndarray:
    """A version of the map; the newest one by default."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").select("shard").collect()
    return np.array([r[0] for r in rows], np.int64)


def _piece_rows(docs: DataFrame, pieces: np.ndarray, rows: np.ndarray, id_column: str, text_column: str) -> np.ndarray:
    """Rows of every piece of every slot; only slots in several pieces are
    counted again, so the driver gets one number for each of their files."""
    found = np.repeat(np.where(pieces == 1, rows, 0), pieces)
    split = np.flatnonzero(pieces > 1)
    if len(split):
        slot = slot_of(F.col(id_column), F.col(text_column), len(pieces))
        table = docs.withColumn("_slot", slot).where(F.col("_slot").isin(split.tolist())).withColumn(
            "_piece", _piece(F.col("_slot"), pieces, id_column, text_column))
        for r in table.groupBy("_piece").agg(F.count(F.lit(1)).alias("n")).collect():
            found[r["_piece"]] = r["n"]
    return found


def _piece(slot, pieces: np.ndarray, id_column: str, text_column: str) -> F.Column:
    """The piece of a record's slot, counted over all slots."""
    first, own = numbers(np.cumsum(pieces) - pieces), numbers(pieces)
    key = F.xxhash64(F.lit("piece"), id_column, text_column)
    return (F.get(first, slot) + F.pmod(key, F.get(own, slot))).cast("int")


def write_shards(docs: DataFrame, slot_map: np.ndarray, rows: np.ndarray, size: np.ndarray,
                 path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the records to one folder per shard, in files of bounded size, and
    return them as written.

    Added columns: ``virtual_slot``, ``position`` (the record's place in its
    shard, gapless from 0: by slot, then id; a slot larger than a file is dealt
    out to several, one after the other) and the folder column ``shard``;
    input columns of these names are kept as ``<name>_in``.  ``rows`` and
    ``size`` are the slots' loads from :func:`slot_loads`."""
    pieces = np.maximum(1, -(-size // FILE_BYTES))
    held = _piece_rows(docs, pieces, rows, id_column, text_column)
    shard_of, bytes_of = np.repeat(slot_map, pieces), np.repeat(size // pieces, pieces)
    first, file = np.zeros(len(held), np.int64), np.zeros(len(held), np.int64)
    files = 0
    for shard in np.unique(slot_map):
        own = np.flatnonzero(shard_of == shard)
        first[own] = np.cumsum(held[own]) - held[own]
        number = (np.cumsum(bytes_of[own]) - bytes_of[own]) // FILE_BYTES
        file[own] = files + number
        files += int(number.max()) + 1
    spark = docs.sparkSession
    # One row per slot and further file: safe to copy to every executor.
    places = spark.range(1).select(F.posexplode(F.arrays_zip(
        numbers(shard_of).alias("shard"), numbers(file).alias("file"),
        numbers(first).alias("first"))).alias("_at", "_place"))
    docs = set_aside(docs, ["virtual_slot", "position", "shard"])
    order = Window.partitionBy("shard", "_file", "_piece").orderBy(
        F.col(id_column), F.xxhash64(F.col(text_column)))
    slot = slot_of(F.col(id_column), F.col(text_column), len(slot_map))
    # Without larger slots, a slot is its own piece.
    piece = _piece(F.col("virtual_slot"), pieces, id_column, text_column) if len(held) > len(slot_map) else F.col("virtual_slot")
    placed = (docs.withColumn("virtual_slot", slot).withColumn("_piece", piece)
              .join(F.broadcast(places), F.col("_piece") == F.col("_at"))
              .withColumns({"shard": F.col("_place.shard").cast("int"), "_file": F.col("_place.file"),
                            "_first": F.col("_place.first")}).drop("_at", "_place")
              .repartition(max(files, 1), "_file")
              .withColumn("position", F.col("_first") + F.row_number().over(order) - 1)
              .drop("_first", "_file", "_piece"))
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
