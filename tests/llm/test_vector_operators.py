"""Vector operators against full comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from retail_marts.llm.inner_products import blocks_reached, top_inner_products
from retail_marts.llm.neighbours import SmallWorld, links_within, near_vectors


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, near and exact copies, one scaled, and some that take no part."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 12))
    near = base[:40] + rng.normal(size=(40, 12)) * 0.02
    rows = [*base.tolist(), *near.tolist(), *base[:5].tolist(), (3 * base[7]).tolist()]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11]]
    return [(n, v, 9) for n, v in enumerate([*rows, *odd])], len(rows)


def test_links_equal_full_comparison(spark, vectors):
    rows, valid = vectors
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, n_links int")
    got = {r["vec_id"]: r for r in near_vectors(df, "vec_id", "v", 0.95).collect()}
    x = np.array([v for _, v, _ in rows[:valid]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95 - 1e-12
    least = np.arange(valid)
    for _ in range(valid):
        least = np.where(linked, least, valid).min(1)
    for n, _, _ in rows:
        want = (linked[n].sum() - 1, least[n]) if n < valid else (0, n)
        assert (got[n]["n_links"], got[n]["component_id"], got[n]["kept"]) == (*want, want[1] == n)


def test_beams_widen_until_links_between_different_vectors_are_found():
    class Narrow(SmallWorld):
        """Below a beam of 64 it finds only the query itself."""

        def search(self, queries, beam, layer=0, filled=None):
            cosines = queries @ self.vectors.T
            places = np.argsort(-cosines, axis=1)[:, :beam]
            cosines = np.take_along_axis(cosines, places, 1)
            if beam < 64:
                cosines[:, 1:] = -2
            return places, cosines

    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    x[300:303] = x[:3] + 0.001
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = links_within(Narrow(x, []), x, 0.95, np.arange(len(x)), audited=600)
    assert {(a, b) for query, place, _ in found for a, b in zip(query.tolist(), place.tolist())} == {(a, b) for n in range(3) for a, b in ((n, n + 300), (n + 300, n))}


def test_dense_groups_lose_no_link(spark):
    """Five thousand made-up near copies of one vector, a looser group at the border, and vectors that are alone."""
    rng = np.random.default_rng(9)
    centre, loose = rng.normal(size=(2, 32))
    x = np.vstack([centre + rng.normal(size=(5000, 32)) * 0.01, loose + rng.normal(size=(600, 32)) * 0.23, rng.normal(size=(1000, 32))])
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "v": list(x)}))
    got = near_vectors(df, "vec_id", "v", 0.95).toPandas().sort_values("vec_id")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert 50 < links[5000:5600].mean() < 550
    assert got["n_links"].tolist() == links.tolist()
    assert (got["component_id"][:5000] == 0).all()


def test_best_matches_equal_full_comparison(spark, vectors):
    rows, valid = vectors
    steps = [(n, v and [x if x is None or not np.isfinite(x) else float(np.floor(4 * x)) for x in v]) for n, v, _ in rows]
    df = spark.createDataFrame(steps, "vec_id long, v array<double>")
    got = top_inner_products(df.where("vec_id % 10 = 0"), df, "vec_id", "v", 5, block_rows=100, query_rows=20, leading=3).collect()
    kept = {n: np.array(v) for n, v in steps if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for n in (n for n in kept if n % 10 == 0):
        order = sorted((-int(v @ kept[n]), m) for m, v in kept.items() if m != n)[:5]
        want |= {(n, k + 1, m, -score) for k, (score, m) in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_best_matches_of_vectors_of_unequal_length(spark):
    """Lengths from 1 to some thousands, many of them equal, a zero vector and repeated ones."""
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(3000, 8)) * 2.0 ** rng.integers(1, 10, (3000, 1)))
    x[::7], x[5], x[100:160] = np.floor(8 * np.eye(8)[rng.integers(0, 8, 429)]), 0, x[100]
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "v": list(x)}))
    got = top_inner_products(df.where("vec_id % 5 = 0"), df, "vec_id", "v", 4, block_rows=200, query_rows=50, leading=3).toPandas()
    assert len(got) == 4 * 600
    for query, rows in got.groupby("query_id"):
        scores = (x @ x[query]).astype(int)
        want = [m for m in np.lexsort((np.arange(len(x)), -scores)) if m != query][:4]
        rows = rows.sort_values("rank")
        assert rows["vec_id"].tolist() == want and rows["score"].tolist() == scores[want].tolist()


def test_short_candidates_are_not_reached():
    longest = np.array([100.0, 50.0, 50.0, 2.0])
    floor = np.array([-np.inf, 60.0, 50.0, 1000.0, 0.0, 1.0])
    assert blocks_reached(np.array([1.0, 1.0, 1.0, 1.0, 0.0, 0.0]), floor, longest).tolist() == [4, 1, 3, 0, 4, 0]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "vec_id long, v array<float>")
    assert near_vectors(df, "vec_id", "v", 0.9).count() == 0
    assert top_inner_products(df, df, "vec_id", "v", 3).count() == 0
