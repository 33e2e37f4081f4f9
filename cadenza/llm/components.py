"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import written


def _hook(pairs: DataFrame) -> DataFrame:
    """``(a, b)`` with the smallest ``b`` of every ``a`` as ``least``."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the numbers in the columns ``a`` and ``b``;
    a component is named by its smallest node.

    Every round links the neighbours of each node to the smallest of them:
    first the larger neighbours, then the smaller ones.  Stars form after a
    number of rounds that grows with the logarithm of the graph.  Each round
    is written, so a lost executor costs no earlier round."""
    down = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_hook(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                 .distinct())
        small = _hook(large)
        small = (small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        small = written(small, "edges")
        # Stars: every node has one edge, to a node without one of its own.
        changed = small.select(F.count(F.lit(1)), F.count_distinct("a")).first()
        inner = small.join(small.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        down = small
        if changed[0] == changed[1] and not inner:
            break
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
