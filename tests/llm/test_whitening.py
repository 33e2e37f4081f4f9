"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from cadenza.llm import jobs, whitening


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(500, 12)) * np.arange(1, 13) + 1e5,
    np.random.default_rng(2).normal(size=(4, 9)), np.ones((30, 5)),
    np.repeat(np.random.default_rng(3).integers(0, 5, (60, 3)), 3, axis=1).astype(float)], ids=["many", "few", "equal", "dependent"])
def test_updates_and_merges_keep_the_scatter(rows):
    size, centred = rows.shape[1], rows - rows.mean(axis=0)
    parts = [whitening.Spectrum.empty(size) for _ in range(3)]
    for i in range(0, len(rows), 7):
        parts[i % 3] = parts[i % 3].add(rows[i:i + 7])
    for found in (parts[0].merge(parts[1]).merge(parts[2]), whitening.Spectrum.empty(size).add(rows)):
        scatter = centred.T @ centred
        assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-10 * max(1, np.abs(scatter).max()))
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-10) and (np.diff(found.values) >= 0).all()


def table(spark, path, rows):
    """Vectors with a few that take no part: null, with a null, an infinite or an undefined entry, too short."""
    odd = [(900, None), (901, [None] + [0.0] * 11), (902, [float("inf")] * 12), (903, [float("nan")] * 12), (904, [1.0])]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + odd
    spark.createDataFrame([(*r, 1) for r in data], "vec_id long, embedding array<float>, n int").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_job_equals_dense_decomposition(spark, tmp_path):
    rows = (np.random.default_rng(5).normal(size=(400, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows[300:] = rows[0]
    whole = np.floor(1024 * rows.astype(float)).astype(np.int64) + 100_000
    centred = whole - whole.mean(axis=0)
    variances, basis = np.linalg.eigh(centred.T @ centred / len(rows))
    want = (centred @ basis / np.sqrt(variances))[:, ::-1][:, :8]
    deviation = ((len(rows) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    got, found = np.zeros_like(want), jobs.whiten_embeddings(spark, table(spark, tmp_path, rows)).collect()
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 400 and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert abs(r["explained"] - variances[-r["component"]] / variances.sum()) < 1e-9
    assert len(found) == want.size and np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)


@pytest.mark.parametrize("rows, components", [(np.zeros((0, 12)), 0), (np.ones((3, 12)), 0), (np.eye(12)[:3], 2)])
def test_directions_without_variance_are_left_out(spark, tmp_path, rows, components):
    found = jobs.whiten_embeddings(spark, table(spark, tmp_path, rows))
    assert found.count() == components * len(rows)
