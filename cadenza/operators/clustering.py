"""k-means segmentation: fitting, stand-in centres, assignment and cost.

Centres are bounded by k, so they are the only model values that reach the
driver; assignment then runs as a projection with the centres inside the
plan, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StructField,
                               StructType)

from cadenza.functions.vectors import centres_literal, nearest_centre

Centres = list[tuple[int, list[float]]]

CENTRES_SCHEMA = StructType([
    StructField("cluster_id", IntegerType()),
    StructField("center", ArrayType(DoubleType())),
])


def standin_centres(vectors: DataFrame, id_col: str, k: int) -> Centres:
    """The first k distinct feature vectors, ordered by the smallest entity id
    holding each, numbered from 0.  A deterministic replacement for a fit
    that makes assignment and ranking checkable exactly."""
    firsts = vectors.groupBy("features").agg(F.min(id_col).alias("_first"))
    rows = firsts.orderBy("_first").limit(k).collect()
    return [(i, [float(v) for v in r["features"]]) for i, r in enumerate(rows)]


def fit_kmeans(vectors: DataFrame, k: int, max_iter: int, seed: int = 42,
               tol: float = 1e-4) -> Centres:
    """Euclidean k-means (k-means|| initialisation, Lloyd iterations).

    Fewer than k centres come back when there are fewer distinct vectors.
    """
    return fit_kmeans_with_iterations(vectors, k, max_iter, seed, tol)[0]


def fit_kmeans_with_iterations(vectors: DataFrame, k: int, max_iter: int, seed: int = 42,
                               tol: float = 1e-4) -> tuple[Centres, int]:
    """``fit_kmeans`` plus the number of Lloyd iterations it ran; a fit that
    stopped before ``max_iter`` converged to a fixed point."""
    data = vectors.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol,
                   featuresCol="features", distanceMeasure="euclidean").fit(data)
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return centres, int(model.summary.numIter)


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    return spark.createDataFrame([(int(i), list(map(float, c))) for i, c in centres],
                                 CENTRES_SCHEMA)


def centres_from_frame(frame: DataFrame) -> Centres:
    """Collect a saved centre table (k rows) back into a list."""
    return sorted((int(r["cluster_id"]), [float(v) for v in r["center"]])
                  for r in frame.collect())


def assign_clusters(vectors: DataFrame, centres: Sequence[tuple[int, Sequence[float]]],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Nearest centre of every vector (ties to the lowest id) and the
    Euclidean distance to it; ``d2`` is the squared distance.  One row per
    input row: vectors are never joined back on their value."""
    near = nearest_centre(F.col("features"), centres_literal(centres))
    return vectors.select(
        *keep, F.col("features"),
        near["cluster_id"].cast("int").alias("cluster_id"),
        F.sqrt(near["d2"]).alias("distance"), near["d2"].alias("d2"))


def clustering_cost(assigned: DataFrame, model: str) -> DataFrame:
    """Members and within-cluster sum of squared distances per cluster."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("d2").alias("cost")).select(
        F.lit(model).alias("model"), "cluster_id", "members", "cost")
