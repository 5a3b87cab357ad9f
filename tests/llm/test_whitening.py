"""Whitening against a dense eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from retail_marts.llm import jobs, whitening
from retail_marts.llm.whitening import Spectrum, secular_roots


def test_roots_solve_the_secular_equation():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 40):
        poles = np.sort(rng.normal(size=size)) * 10.0 ** rng.integers(-6, 6)
        weights = rng.random(size) ** 8 + 1e-12
        want = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
        roots, gaps = secular_roots(poles, weights)
        assert np.allclose(roots, want, rtol=1e-7, atol=1e-7 * np.abs(want).max())
        assert np.allclose(gaps, poles - roots[:, None])


@pytest.mark.parametrize("kind", ["plain", "repeated", "few", "flat", "far"])
def test_spectra_equal_dense_solutions(kind):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3 if kind == "few" else 200, 9))
    if kind == "repeated":
        rows[::2] = rows[0]
    if kind == "flat":
        rows[:, 4:] = rows[:, :5] * 2
    if kind == "far":
        rows = np.round(100 * rows) + 1e6
    whole = Spectrum.empty(9)
    for part in np.array_split(rows, 4):
        own = Spectrum.empty(9)
        for row in part:
            own.add_vector(row)
        whole.add_spectrum(Spectrum.unpacked(own.packed(), 9))
    centred = rows - rows.mean(0)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, atol=1e-8 * max(1, whole.values[-1]))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(len(whole.values)), atol=1e-12)


def test_whitened_vectors_equal_a_dense_solution(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(500, 6)) * [3, 1, 2, 1, 0.5, 4]).astype(np.float32)
    rows[400:] = rows[0]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    df = spark.createDataFrame([(n, v, 7.0) for n, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>, whitened double")
    df.repartition(18).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_vectors(spark, str(tmp_path), 4).toPandas()
    assert len(got) == 4 * len(rows)
    x = np.floor(1024 * rows.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    for component in range(1, 5):
        own = got[got["component"] == component].sort_values("vec_id")
        want = centred @ vectors[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(own["whitened"] - want).max(), np.abs(own["whitened"] + want).max()) < 1e-9
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert own["deviation"].tolist() == deviation.tolist() and set(own["n"]) == {len(x)}
    assert got["identity_error"].max() < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    df = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, None)], "id long, v array<double>")
    for rows, n in ((df, 2), (df.where("id = 1"), 1), (df.where("id = 3"), 0)):
        model = whitening.learn_whitening(rows, "v", 2)
        assert (model.count, model.axes.shape[1]) == (n, 0)
        assert [r["whitened"] for r in whitening.whiten(df, model, "v", ["id"]).orderBy("id").collect()] == [[], [], None]
