"""Formatting conversations as training text with a loss mask.

A template declares the marks around a turn, which roles may follow which and
whose texts are learned.  The machine's state is the role of the turn before,
so every turn is checked and formatted on its own row and a conversation of
any length never has to fit in memory.  Strings in a text that read like a
mark are escaped with a backslash, so the original turns can be read back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``opening + role + naming + text + closing`` is one turn."""

    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>\n"
    #: Strings that are escaped wherever a text holds them.
    control: tuple[str, ...] = ("### ", "</turn>")
    #: Role before (none at the start) to the roles that may follow.
    follows: dict = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


def _escape(text, control: tuple[str, ...]) -> F.Column:
    """A backslash before each backslash and each start of a control string."""
    starts = [rf"\Q{c[0]}\E" + (rf"(?=\Q{c[1:]}\E)" if c[1:] else "") for c in control]
    return F.regexp_replace(text, "|".join([r"\\", *starts]), r"\\$0")


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: ``conv_id, place`` (from 0), ``allowed`` (whether the
    role may stand here) and ``segments``, an array of text and loss flag.

    Rows go by ``turn``; rows with the same turn by role, then text, and equal
    rows stay.  Null texts and roles count as empty; an unknown role is
    formatted like any other, but not allowed."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    known = [F.struct(F.lit(a), F.lit(b)) for a, then in template.follows.items() for b in then]
    body = _escape(F.col("text"), template.control)
    name = _escape(F.col("role"), (*template.control, template.naming[0]))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return (rows.withColumns({"place": F.row_number().over(order) - 1,
                              "before": F.lag("role", 1, "").over(order)})
            .select("conv_id", "place", F.struct("before", "role").isin(known).alias("allowed"),
                    F.array(segment(F.concat(F.lit(template.opening), name, F.lit(template.naming)), F.lit(False)),
                            segment(body, F.col("role").isin(list(template.learned))),
                            segment(F.lit(template.closing), F.lit(False))).alias("segments")))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long, well_ordered boolean")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted turns and describe every conversation: number of turns,
    digests of its turns and of the learned text, lengths, and whether all
    roles stood where the template allows them.

    Turns stream past in order; only the running digests are held."""
    turn = re.compile(re.escape(template.opening) + rf"((?:[^\\{re.escape(template.naming[0])}]|\\.)*)"
                      + re.escape(template.naming) + "(.*)" + re.escape(template.closing), re.DOTALL)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None

        def close(c):
            return {"conv_id": c["id"], "n_turns": c["n"], "turns_sha256": c["turns"].hexdigest(),
                    "loss_chars": c["loss_chars"], "loss_sha256": c["loss"].hexdigest(),
                    "formatted_chars": c["chars"], "well_ordered": c["ordered"]}

        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                            ("formatted_chars", pa.int64()), ("well_ordered", pa.bool_())])
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now["id"] != row["conv_id"]:
                    if now is not None:
                        done.append(close(now))
                    now = {"id": row["conv_id"], "n": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256(),
                           "loss_chars": 0, "chars": 0, "ordered": True}
                text = "".join(s["text"] for s in row["segments"])
                role, body = turn.fullmatch(text).groups()
                now["turns"].update(f"{_unescape(role)}\n{_unescape(body)}\n".encode())
                for s in row["segments"]:
                    if s["loss"]:
                        learned = _unescape(s["text"])
                        now["loss"].update(learned.encode())
                        now["loss_chars"] += len(learned)
                now["n"] += 1
                now["chars"] += len(text)
                now["ordered"] &= row["allowed"]
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([close(now)], schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "allowed", "segments").mapInArrow(digest, DIGESTS))
