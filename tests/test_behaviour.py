"""Purchase sequences, repeat purchases, elasticities, reach and revenue levels against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_rows
from retail_marts import jobs
from retail_marts.operators import behaviour, sequences
from retail_marts.plans import reach


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_curves_and_elasticities(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(jobs.repeat_purchase_curves(spark, folder), behaviour.REPEAT_PURCHASE_CURVES_SQL, folder)
    assert_same_rows(jobs.price_elasticity(spark, folder), behaviour.PRICE_ELASTICITY_SQL, folder)


def test_sequences_equal_brute_force(spark):
    """Made-up purchases: few products, repeats, several on one day, returns and missing values."""
    rng = random.Random(2)
    rows = [
        (rng.choice([None, *range(30)]), rng.choice([None, *range(6)]), rng.choice([None, *[dt.date(2024, 1, d) for d in range(1, 12)]]), rng.choice([1, 1, 2, 0, -1, None]))
        for _ in range(700)
    ]
    df = spark.createDataFrame(rows, "customer_id long, product_id long, sale_date date, quantity long")
    first: dict[int, dict[int, dt.date]] = {}
    for c, p, d, q in rows:
        if None not in (c, p, d, q) and q > 0:
            own = first.setdefault(c, {})
            own[p] = min(own.get(p, d), d)
    want = {}
    for size in range(1, 7):
        for products in itertools.permutations(range(6), size):
            days = [[own.get(p) for p in products] for own in first.values()]
            n = sum(None not in d and all(a < b for a, b in zip(d, d[1:])) for d in days)
            if n >= max(2, len(first) * 0.1):
                want[products] = (size, n, n / len(first))
    got = {tuple(r["products"]): (r["length"], r["customers"], r["support"]) for r in sequences.purchase_sequences(df, 0.1).collect()}
    assert got == want and max(map(len, want)) >= 3
    assert sequences.purchase_sequences(df.where("false")).count() == 0


def test_reach_is_close_to_exact_counts_for_any_days(spark, odd_dir):
    got = jobs.store_reach_by_period(spark, odd_dir).collect()
    exact = {}
    for period in reach.PERIODS:
        sql = f"""SELECT store_id, date_trunc('{period}', sale_date)::DATE, count(*), count(DISTINCT customer_id)
                  FROM raw_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2"""
        exact |= {(s, period, d): (n, c) for s, d, n, c in duckdb_rows(odd_dir, sql)[1]}
    assert {(r["store_id"], r["period"], r["period_start"]): r["lines"] for r in got} == {k: n for k, (n, _) in exact.items()}
    errors = []
    for r in got:
        customers = exact[r["store_id"], r["period"], r["period_start"]][1]
        assert abs(r["approx_customers"] - customers) <= max(2, 0.05 * customers)
        errors += [abs(r["approx_customers"] - customers) / customers] if customers else []
    assert sum(errors) / len(errors) < 0.02
    first, last = dt.date(2024, 2, 10), dt.date(2024, 5, 3)
    summaries = reach.daily_reach(spark.read.parquet(f"{odd_dir}/raw_sales.parquet"))
    sql = f"""SELECT store_id, count(*), count(DISTINCT customer_id) FROM raw_sales
              WHERE sale_date BETWEEN '{first}' AND '{last}' AND store_id IS NOT NULL GROUP BY 1"""
    between = {r["store_id"]: (r["lines"], r["approx_customers"]) for r in reach.reach_between(summaries, first, last).collect()}
    for store, lines, customers in duckdb_rows(odd_dir, sql)[1]:
        assert between[store][0] == lines and abs(between[store][1] - customers) <= max(2, 0.05 * customers)


def test_levels_cost_least_of_all_divisions():
    rng = np.random.default_rng(1)
    for _ in range(40):
        n, least = int(rng.integers(6, 14)), int(rng.integers(2, 4))
        series = np.round(rng.normal(size=n) + 3 * (np.arange(n) > n // 2), 2)
        penalty = float(rng.choice([0.1, 1, 5]))

        def cost(starts):
            ends = [*starts[1:], n]
            return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends)) + penalty * (len(starts) - 1)

        every = [(0, *cut) for k in range(n // least) for cut in itertools.combinations(range(least, n - least + 1), k)]
        every = [s for s in every if all(b - a >= least for a, b in zip(s, [*s[1:], n]))]
        found = behaviour.level_starts(series, least, penalty)
        assert tuple(found) in every and cost(found) <= min(map(cost, every)) + 1e-9


def test_levels_join_and_keep_all_revenue(spark, odd_dir):
    got = jobs.revenue_level_shifts(spark, odd_dir).orderBy("store_id", "level_start").collect()
    totals: dict[int, float] = {}
    for one, other in zip(got, [*got[1:], None]):
        assert (one["level_end"] - one["level_start"]).days + 1 == one["days"]
        if other and other["store_id"] == one["store_id"]:
            assert (other["level_start"] - one["level_end"]).days == 1 and min(one["days"], other["days"]) >= 28
        totals[one["store_id"]] = totals.get(one["store_id"], 0) + one["days"] * one["mean_revenue"]
    sql = "SELECT store_id, coalesce(sum(amount), 0) FROM raw_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1"
    assert totals == pytest.approx(dict(duckdb_rows(odd_dir, sql)[1]))
