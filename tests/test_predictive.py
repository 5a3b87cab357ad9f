"""Predictive jobs: shape, ranges and the forecast rule against a direct computation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from retail_marts import jobs
from retail_marts.operators import predictive
from retail_marts.sources.raw import RawTables


def test_segments(spark, small_dir):
    out = jobs.customer_segments(spark, small_dir)
    rows = out.collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(1, 6))
    means = defaultdict(list)
    for r in rows:
        means[r["segment"]].append(r["monetary"])
    avg = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert avg == sorted(avg, reverse=True)


def test_recommendations(spark, small_dir):
    out = jobs.product_recommendations(spark, small_dir).collect()
    assert out and all(1 <= r["rank"] <= 5 for r in out)
    sales = pq.read_table(os.path.join(small_dir, "raw_sales.parquet"), columns=["customer_id", "product_id"]).to_pylist()
    bought = {(r["customer_id"], r["product_id"]) for r in sales}
    catalog = set(pq.read_table(os.path.join(small_dir, "raw_products.parquet"), columns=["product_id"]).column(0).to_pylist())
    assert all((r["customer_id"], r["product_id"]) not in bought and r["product_id"] in catalog for r in out)
    per = defaultdict(list)
    for r in out:
        per[r["customer_id"]].append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_forecast_shares_out_the_recent_level(spark, odd_dir):
    out = {(r["product_id"], r["store_id"]): r for r in jobs.weekly_demand_forecast(spark, odd_dir).collect()}
    rows = pq.read_table(os.path.join(odd_dir, "raw_sales.parquet")).to_pylist()
    base, recent = defaultdict(int), 0
    for r in rows:
        d, q = r["sale_date"], r["quantity"]
        # The last week that ends by 31 December ends on the 29th.
        if None in (r["product_id"], r["store_id"], d, q) or q <= 0 or not dt.date(2024, 1, 1) <= d <= dt.date(2024, 12, 29):
            continue
        base[(r["product_id"], r["store_id"])] += q
        recent += q if d >= dt.date(2024, 12, 2) else 0
    assert set(out) == set(base)
    for k, v in base.items():
        assert out[k]["forecast_units"] == pytest.approx(recent / 4 * v / sum(base.values()), rel=1e-9)


@pytest.mark.parametrize("job", ["churn_propensity", "clv_prediction"])
def test_scores_every_current_customer(spark, small_dir, job):
    out = getattr(jobs, job)(spark, small_dir)
    rows = out.collect()
    ids = {r["customer_id"] for r in rows}
    current = {r["customer_id"] for r in pq.read_table(os.path.join(small_dir, "raw_customers.parquet")).to_pylist()
               if r["is_current"]}
    assert ids == current and len(rows) == len(ids)
    if job == "churn_propensity":
        assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    else:
        assert all(r["predicted_spend"] >= 0 for r in rows)


def test_predicted_spend_is_close_to_a_hidden_quarter(spark):
    raw = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    as_of, days = dt.date(2024, 9, 30), 91
    predicted = predictive.clv_prediction(raw.sales, raw.customers, as_of, days, history_days=273)
    total = predicted.agg({"predicted_spend": "sum"}).first()[0]
    hidden = raw.sales.where(f"customer_id IS NOT NULL AND sale_date > '{as_of}' AND sale_date <= '{as_of + dt.timedelta(days)}'")
    actual = hidden.agg({"amount": "sum"}).first()[0]
    assert 0.6 < total / actual < 1.4
