"""Vector arithmetic on ``array<double>`` columns, JVM-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences, in doubles."""
    diffs = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    """Dot product in doubles."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def centres_literal(centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """A literal ``array<struct<cluster_id int, center array<double>>>``.

    Centres are bounded by the k of a k-means model, so they travel inside
    the plan itself, like a broadcast variable, and need no join.
    """
    items = [F.struct(F.lit(int(cid)).alias("cluster_id"),
                      F.array(*[F.lit(float(v)) for v in center]).alias("center"))
             for cid, center in sorted(centres)]
    if not items:
        return F.array().cast("array<struct<cluster_id:int,center:array<double>>>")
    return F.array(*items)


def nearest_centre(features: Column, centres: Column) -> Column:
    """``struct(d2, cluster_id)`` of the nearest centre; ties go to the
    lowest cluster id because structs compare field by field."""
    scored = F.transform(centres, lambda c: F.struct(
        squared_distance(features, c["center"]).alias("d2"),
        c["cluster_id"].alias("cluster_id")))
    return F.array_min(scored)
