"""Core assortment against plain greedy cover, influence against a dense solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from retail_marts.operators import leading_products


def plain_cover(rows, share):
    baskets = {}
    for basket, product in rows:
        if basket is not None and product is not None:
            baskets.setdefault(basket, set()).add(product)
    left, out, total = dict(baskets), [], len(baskets)
    while total and (total - len(left)) / total < share:
        gains = {}
        for products in left.values():
            for p in products:
                gains[p] = gains.get(p, 0) + 1
        best = min(gains, key=lambda p: (-gains[p], p))
        left = {b: ps for b, ps in left.items() if best not in ps}
        out.append((len(out) + 1, best, gains[best], total - len(left), (total - len(left)) / total))
    return out


@pytest.mark.parametrize("candidates", [2000, 7])
def test_assortment_equals_plain_greedy_cover(spark, monkeypatch, candidates):
    """Made-up baskets with many ties; few candidates need several rounds."""
    monkeypatch.setattr(leading_products, "CANDIDATES", candidates)
    rng = random.Random(7)
    rows = [(rng.choice([None, *range(400)]), rng.choice([None, *[int(60 * rng.random() ** 2) for _ in range(9)]])) for _ in range(900)]
    df = spark.createDataFrame(rows, "transaction_id long, product_id long")
    got = [tuple(r) for r in leading_products.core_assortment(df, 0.8).orderBy("position").collect()]
    assert got == plain_cover(rows, 0.8) and len(got) > 10


def test_baskets_are_not_written_in_every_round(spark, monkeypatch):
    """Made-up baskets; however many rounds there are, all that is written is less than twice the baskets."""
    monkeypatch.setattr(leading_products, "CANDIDATES", 5)
    rows_written = []

    def written(df, job):
        kept = df.localCheckpoint()
        rows_written.append(kept.count())
        return kept

    monkeypatch.setattr(leading_products, "written", written)
    rng = random.Random(3)
    rows = [(basket, product) for basket in range(300) for product in {int(50 * rng.random() ** 2) for _ in range(2)}]
    df = spark.createDataFrame(rows, "transaction_id long, product_id long")
    got = [tuple(r) for r in leading_products.core_assortment(df, 0.9).orderBy("position").collect()]
    assert got == plain_cover(rows, 0.9)
    assert sum(rows_written) < 2 * 300


def test_no_baskets(spark):
    df = spark.createDataFrame([(1, None)], "transaction_id long, product_id long")
    assert leading_products.core_assortment(df).count() == 0


def test_influence_equals_a_dense_solution(spark):
    """Made-up purchases; product 9 is never bought on a later day, so it passes nothing on."""
    rng = random.Random(5)
    first = dt.date(2024, 1, 1)
    rows = [(rng.randrange(25), rng.randrange(9), first + dt.timedelta(rng.randrange(1, 9)), rng.choice([1, 2, 0, None])) for _ in range(300)]
    rows += [(n, 9, first, 1) for n in range(5)] + [(None, 1, first, 1), (1, None, first, 1), (1, 2, None, 1)]
    df = spark.createDataFrame(rows, "customer_id long, product_id long, sale_date date, quantity long")
    days = {}
    for c, p, d, q in rows:
        if None not in (c, p, d, q) and q > 0:
            days.setdefault(c, {}).setdefault(d, set()).add(p)
    gives = np.zeros((10, 10))
    for own in days.values():
        order = sorted(own)
        for one, other in zip(order, order[1:]):
            for b in own[other]:
                for a in own[one]:
                    gives[b, a] += 1 / len(own[one])
    out = gives.sum(1, keepdims=True)
    move = np.where(out > 0, gives / np.where(out > 0, out, 1), 0.1)
    want = np.linalg.solve(np.eye(10) - 0.85 * move.T, np.full(10, 0.15 / 10))
    got = {r["product_id"]: (r["credit"], r["influence"]) for r in leading_products.product_influence(df).collect()}
    assert got == {p: (pytest.approx(gives[:, p].sum()), pytest.approx(want[p], rel=1e-6)) for p in range(10)}
    assert leading_products.product_influence(df.where("false")).count() == 0
