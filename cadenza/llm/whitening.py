"""Whitening of embeddings: uncorrelated components of variance one.

Every task keeps the eigenvalues and eigenvectors of what it has read.  More
vectors come in as centred rank-one updates: each solves a secular equation for
the new eigenvalues, and directions that an update hardly touches are left out.
A batch is first reduced to as many vectors as it has dimensions, with the same
scatter.  Spectra of tasks are joined by further rank-one updates, a few at a
time, and a last pass over all vectors refines the directions by the
Rayleigh-Ritz method.  Whatever the number of vectors, a task holds two square
matrices and the driver one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import written

EPS = np.finfo(float).eps
#: Spectra that one task joins.
FAN_IN = 32


def update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors @ diag(values) @ vectors.T + outer(added, added)``.

    ``values`` ascend and ``vectors`` holds the eigenvectors as columns."""
    z = vectors.T @ added
    slack = 8 * EPS * max(values[-1], z @ z)
    vectors, live, last = vectors.copy(), np.abs(z) * np.linalg.norm(z) > slack, None
    for i in np.flatnonzero(live):
        # Of directions with equal values, one can take the whole update.
        if last is not None and values[i] - values[last] <= slack:
            both = np.hypot(z[last], z[i])
            c, s = z[i] / both, z[last] / both
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i], live[last] = 0, both, False
        last = i
    if not live.any():
        return values, vectors
    d, w = values[live], z[live]
    # One root lies above each old value.  It is found as the distance to the nearer pole.
    upper = np.append(d[1:], d[-1] + w @ w)
    middle = (upper - d) / 2
    left = 1 + (w ** 2 / (d - d[:, None] - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    pole = np.where(left, d, upper)
    low, high = np.where(left, 0, -middle), np.where(left, np.append(middle[:-1], w @ w), 0)
    gaps = d - pole[:, None]
    root = (low + high) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(80):
            # Newton's method on the equation times the distance, which is smooth at the pole.
            term = w ** 2 / (gaps - root[:, None])
            rest, slope = 1 + term.sum(axis=1), (term / (gaps - root[:, None])).sum(axis=1)
            low, high = np.where(rest >= 0, low, root), np.where(rest >= 0, root, high)
            step = root - root * rest / (rest + root * slope)
            step = np.where((step >= low) & (step <= high) & (step != 0), step, (low + high) / 2)
            if (np.abs(step - root) <= 1e-12 * np.abs(step)).all():
                break
            root = step
    beyond = root[:, None] - gaps
    # The update that has exactly these roots; its eigenvectors are orthogonal to rounding.
    apart = np.abs(d - d[:, None])
    np.fill_diagonal(apart, 1)
    w = np.sign(w) * np.exp((np.log(np.abs(beyond)).sum(axis=0) - np.log(apart).sum(axis=0)) / 2)
    turned = w / beyond
    vectors[:, live] = vectors[:, live] @ (turned / np.linalg.norm(turned, axis=1)[:, None]).T
    values = values.copy()
    values[live] = pole + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as a spectrum."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def join(self, n: int, mean: np.ndarray, centred: np.ndarray) -> Spectrum:
        """With ``n`` more vectors of this mean; the rows of ``centred`` have
        the scatter of those about their mean."""
        apart, both = mean - self.mean, self.n + n
        values, vectors = self.values, self.vectors
        for row in np.vstack([centred, np.sqrt(self.n * n / both) * apart]):
            values, vectors = update(values, vectors, row)
        return Spectrum(both, self.mean + apart * (n / both), values, vectors)

    def add(self, rows: np.ndarray) -> Spectrum:
        mean = rows.mean(axis=0)
        centred = rows - mean
        if len(rows) > len(mean):
            centred = np.linalg.qr(centred, mode="r")
        return self.join(len(rows), mean, centred)

    def merge(self, other: Spectrum) -> Spectrum:
        return self.join(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


SPECTRUM = "part int, n long, mean array<double>, values array<double>, vectors array<double>"
_SPECTRUM = pa.schema([("part", pa.int32()), ("n", pa.int64()), *[(c, pa.list_(pa.float64())) for c in ("mean", "values", "vectors")]])


def _row(part: int, s: Spectrum) -> dict:
    return {"part": part, "n": s.n, "mean": s.mean, "values": s.values, "vectors": s.vectors.ravel()}


def _spectrum(row) -> Spectrum:
    size = len(row["mean"])
    return Spectrum(int(row["n"]), np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of a table's column ``vector``; never empty."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                own = own.add(_matrix(batch.column(0)).astype(float))
        yield pa.RecordBatch.from_pylist([_row(0, own)] if own.n else [], _SPECTRUM)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        own = Spectrum.empty(size)
        for row in rows.to_dict("records"):
            own = own.merge(_spectrum(row))
        return pd.DataFrame([_row(int(rows["part"].iloc[0]) // FAN_IN, own)])

    found = vectors.select("vector").mapInArrow(read, SPECTRUM).withColumn("part", F.spark_partition_id())
    found, parts = written(found, "spectra"), vectors.rdd.getNumPartitions()
    while parts > 1:
        found = found.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, SPECTRUM)
        parts = -(-parts // FAN_IN)
    return _spectrum(found.first())


# -------------------------------------------------------------- whitening --
def _sums(vectors: DataFrame, column: str, make) -> np.ndarray:
    """The sum of ``make(matrix)``, an array of fixed size, over all batches
    of ``column``: one row per task, added up in pairs of positions."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(make(_matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    kind = "long" if make is _exact else "double"
    rows = vectors.select(column).mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def _exact(rows: np.ndarray) -> np.ndarray:
    return rows.sum(axis=0)


@dataclass
class Whitening:
    """``components`` holds unit eigenvectors as columns, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is whole: not null, without null, infinite or undefined
    entries, and of the length that most of those have (the longest of such)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    whole = vectors.where(F.col("vector").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
    sizes = whole.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    return whole.where(F.size("vector") == (sizes["size"] if sizes else 0))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn a whitening from the column ``vector`` of whole numbers; None
    without rows.  Directions without variance can't be whitened and are left
    out, so there may be fewer components."""
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    found = spectrum(vectors, first[0])
    sums = _sums(vectors, "vector", _exact)
    mean, basis = sums / found.n, found.vectors[:, ::-1]

    def projected(rows: np.ndarray) -> np.ndarray:
        turned = (rows - mean) @ basis
        return turned.T @ turned

    ritz = _sums(vectors, "vector", projected).reshape(len(mean), -1) / found.n
    variances, turn = np.linalg.eigh((ritz + ritz.T) / 2)
    variances, turn = variances[::-1], turn[:, ::-1]
    kept = variances[:components] > len(mean) * EPS * variances[0]
    return Whitening(found.n, sums, basis @ turn[:, :components][:, kept], variances[:components][kept], float(np.trace(ritz)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, vector`` and ``whitened``, one number for each component."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = model.apply(_matrix(batch.column("vector")).astype(float))
                lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel()) \
                    if rows.shape[1] else pa.array([[]] * len(rows), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists],
                                                 ["vec_id", "vector", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, vector array<long>, whitened array<double>")


def identity_error(whitened: DataFrame, n: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the
    identity matrix."""
    mean = _sums(whitened, "whitened", lambda rows: rows.sum(axis=0)) / n
    if not len(mean):
        return 0.0
    products = _sums(whitened, "whitened", lambda rows: (rows - mean).T @ (rows - mean)).reshape(len(mean), -1)
    return float(np.abs(products / n - np.eye(len(mean))).max())
