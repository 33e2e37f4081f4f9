"""Validation of JSON person and city payloads.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON value
types: ``5`` is BIGINT, ``5.0`` a DECIMAL, ``"5"`` a STRING, so integers can
be told from numbers with fractions and from numeric strings.  All element
checks are array expressions over one payload row, so validation needs no
shuffle: a payload's fate is decided inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Number field of each payload kind and its inclusive value range.
NUMBER_FIELDS = {
    "person": ("age", -(2**31), 2**31 - 1),
    "city": ("population", -(2**63), 2**63 - 1),
}


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)




def _check(kind: Column, is_array: Column):
    """A lambda ``(element, index) -> struct`` judging one element."""
    def check(e: Column, i: Column) -> Column:
        prefix = F.when(is_array, F.concat(F.lit("["), i.cast("string"), F.lit("]"))
                        ).otherwise(F.lit(""))
        dot = F.when(is_array, F.lit(".")).otherwise(F.lit(""))
        is_obj = F.coalesce(_type(e).startswith("OBJECT"), F.lit(False))
        name_v = F.try_variant_get(e, "$.name", "variant")
        name_ok = F.coalesce(_type(name_v) == "STRING", F.lit(False))
        person = kind == "person"
        num_v = F.when(person, F.try_variant_get(e, "$.age", "variant")).otherwise(
            F.try_variant_get(e, "$.population", "variant"))
        num = F.try_variant_get(num_v, "$", "bigint")
        lo, hi = NUMBER_FIELDS["person"][1:], NUMBER_FIELDS["city"][1:]
        in_range = F.when(person, num.between(lo[0], lo[1])).otherwise(num.between(hi[0], hi[1]))
        num_ok = F.coalesce((_type(num_v) == "BIGINT") & in_range, F.lit(False))
        field = F.when(person, F.lit("age")).otherwise(F.lit("population"))
        errors = F.when(~is_obj, F.array(F.when(is_array, prefix).otherwise(F.lit("$"))))
        errors = errors.otherwise(F.filter(F.array(
            F.when(~name_ok, F.concat(prefix, dot, F.lit("name"))),
            F.when(~num_ok, F.concat(prefix, dot, field))), lambda x: x.isNotNull()))
        return F.struct(
            (i + 1).cast("int").alias("position"),
            (is_obj & name_ok & num_ok).alias("ok"),
            F.try_variant_get(name_v, "$", "string").alias("name"),
            num.alias("value"), errors.alias("errors"))
    return check


def judge_payloads(payloads: DataFrame) -> DataFrame:
    """Per payload: ``shape_ok`` (an object or an array), ``checks`` (one
    struct per element) and ``valid`` (every element passes)."""
    # Each step is its own projection, so the body is parsed once per row.
    parsed = payloads.select("payload_id", "kind", "received_at", "body",
                             F.try_parse_json("body").alias("_v"))
    typed = parsed.select("*", _type(F.col("_v")).alias("_t"))
    shaped = typed.select(
        "*", F.coalesce(F.col("_t").startswith("ARRAY"), F.lit(False)).alias("_is_array"),
        F.coalesce(F.col("_t").startswith("OBJECT"), F.lit(False)).alias("_is_object"))
    elements = shaped.select(
        "payload_id", "kind", "received_at", "body", "_is_array",
        (F.col("_is_array") | F.col("_is_object")).alias("shape_ok"),
        F.when(F.col("_is_array"), F.try_variant_get(F.col("_v"), "$", "array<variant>"))
         .when(F.col("_is_object"), F.array(F.col("_v"))).alias("_elements"))
    checked = elements.select(
        "payload_id", "kind", "received_at", "body", "shape_ok",
        F.transform("_elements", _check(F.col("kind"), F.col("_is_array"))).alias("checks"))
    # A one-row generator keeps later filters on ``valid`` from being pushed
    # below it and re-running the checks.
    return checked.select(F.inline(F.array(F.struct(
        "payload_id", "kind", "received_at", "body", "shape_ok", "checks",
        (F.col("shape_ok") & F.coalesce(F.forall("checks", lambda c: c["ok"]), F.lit(True)))
        .alias("valid")))))


def validate_json_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict validation: a payload is accepted only when it is an object or
    an array of objects and every element has a string ``name`` and an
    integer number field.  Returns the elements of accepted payloads and the
    rejected payloads with every failing field path."""
    judged = judge_payloads(payloads)
    accepted = judged.where("valid").select(
        "payload_id", "kind", F.explode("checks").alias("c")).select(
        "payload_id", "c.position", "kind", "c.name", "c.value")
    rejected = judged.where(~F.col("valid")).select(
        "payload_id", "kind", "body",
        F.when(F.col("shape_ok"), F.flatten(F.transform("checks", lambda c: c["errors"])))
        .otherwise(F.array(F.lit("$"))).alias("errors"))
    return accepted, rejected


def ingest_json_payloads_lenient(payloads: DataFrame) -> DataFrame:
    """Keep every valid element, drop invalid ones, skip payloads that are
    not an object or an array; ``created`` is the payload's receive time in
    epoch milliseconds."""
    judged = judge_payloads(payloads).where("shape_ok")
    return judged.select(
        "payload_id", "kind", F.unix_millis("received_at").alias("created"),
        F.explode("checks").alias("c")).where("c.ok").select(
        "payload_id", "c.position", "kind", "c.name", "c.value", "created")


def find_by_name(rows: DataFrame) -> DataFrame:
    """Number the rows of each kind and exact name, newest first."""
    w = Window.partitionBy("kind", "name").orderBy(
        F.desc("created"), F.desc("payload_id"), F.asc("position"))
    return rows.select("kind", "name", F.row_number().over(w).alias("rank"),
                       "payload_id", "position", "value", "created")
