"""Baskets, sketches, samples and identity clusters: SQL, brute force or error bounds."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duckdb_rows
from retail_marts import jobs
from retail_marts.operators import approx, baskets, quality


def _baskets(folder):
    rows = pq.read_table(os.path.join(folder, "raw_sales.parquet"), columns=["transaction_id", "product_id"]).to_pylist()
    out = defaultdict(set)
    for r in rows:
        if r["product_id"] is not None:
            out[r["transaction_id"]].add(r["product_id"])
    return list(out.values())


def _brute_itemsets(folder, share=0.0005):
    bs = _baskets(folder)
    n = len(bs)
    min_count = max(2, math.ceil(share * n))
    counts = Counter()
    for b in bs:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    return {s: c for s, c in counts.items() if c >= min_count}, n


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_pair_affinity_matches_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(jobs.product_pair_affinity(spark, folder), baskets.PRODUCT_PAIR_AFFINITY_SQL, folder)


def test_frequent_itemsets_and_rules_match_brute_force(spark, odd_dir):
    expected, n = _brute_itemsets(odd_dir)
    got = {tuple(r["items"]): (r["support_count"], r["size"], r["support"]) for r in jobs.frequent_itemsets(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for s, c in expected.items():
        assert got[s][0] == c and got[s][1] == len(s) and math.isclose(got[s][2], c / n)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in jobs.association_rules(spark, odd_dir).collect()}
    want = {}
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / expected[x]
            if conf >= 0.1:
                want[(x, y)] = (c / n, conf, conf / (expected[(y,)] / n))
    assert set(rules) == set(want)
    for k, (sup, conf, lift) in want.items():
        r = rules[k]
        assert math.isclose(r["support"], sup) and math.isclose(r["confidence"], conf) and math.isclose(r["lift"], lift)


def test_approx_store_reach_within_bounds(spark, odd_dir):
    _, exact = duckdb_rows(odd_dir, "SELECT store_id, count(*), count(DISTINCT customer_id) FROM raw_sales "
                                    "WHERE store_id IS NOT NULL GROUP BY 1")
    got = {r["store_id"]: r for r in jobs.approx_store_reach(spark, odd_dir).collect()}
    rel = []
    for store, lines, distinct in exact:
        r = got[store]
        assert r["lines"] == lines
        assert abs(r["approx_customers"] - distinct) <= max(2, 0.05 * distinct)
        rel.append(abs(r["approx_customers"] - distinct) / max(distinct, 1))
    assert sum(rel) / len(rel) <= 0.02


def test_amount_quantiles_rank_bounds(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, "SELECT p.category, s.amount FROM raw_sales s JOIN raw_products p "
                                   "ON s.product_id = p.product_id WHERE s.amount IS NOT NULL")
    by_cat = defaultdict(list)
    for cat, amount in rows:
        by_cat[cat].append(amount)
    got = {r["category"]: r for r in jobs.approx_amount_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(by_cat)
    for cat, amounts in by_cat.items():
        amounts.sort()
        n = len(amounts)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50_amount"), (0.9, "p90_amount")):
            v = got[cat][col]
            lo = sum(a < v for a in amounts) + 1
            hi = sum(a <= v for a in amounts)
            assert v in amounts and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, odd_dir):
    assert_same_rows(jobs.heavy_hitter_products(spark, odd_dir), approx.HEAVY_HITTER_PRODUCTS_SQL, odd_dir)


def test_stratified_sample_bounds(spark, odd_dir):
    from retail_marts.sources.raw import RawTables

    sales = RawTables(spark, odd_dir).sales
    sample = jobs.stratified_sales_sample(spark, odd_dir)
    assert sample.exceptAll(sales).count() == 0
    assert sample.where("store_id IS NULL").count() == 0
    kept = {r[0]: r[1] for r in sample.groupBy("store_id").count().collect()}
    for store, n in sales.where("store_id IS NOT NULL").groupBy("store_id").count().collect():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n) + 1
    again = approx.stratified_sales_sample(quality.numbered_copies(sales.repartition(6)))
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def _norm(s):
    if s is None:
        return None
    s = re.sub(r"\s+", " ", s.strip().lower())
    return s or None


def test_identity_clusters_match_union_find(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "raw_customers.parquet")).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        cid = r["customer_id"]
        find(cid)
        keys = []
        e = r["email"].strip().lower() if r["email"] is not None else None
        if e:
            keys.append(("e", e))
        nm = _norm(r["customer_name"])
        if nm and r["signup_date"] is not None:
            keys.append(("n", nm, r["signup_date"]))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = cid
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    expected = {cid: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for cid in g}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.customer_identity_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_every_pair_of_a_lone_basket_counts(spark):
    lines = spark.createDataFrame([(1, n) for n in range(100)], "transaction_id long, product_id long")
    assert baskets.product_pair_affinity(lines, min_baskets=1).count() == 100 * 99 // 2


def test_identity_clusters_on_a_long_chain(spark):
    # Made-up customers linked alternately by a shared name and a shared email,
    # so the 40 ids form a single chain.
    from retail_marts.operators import identity

    rows = [(i, f"Person {(i + 1) // 2}", f"link{i // 2}@example.com") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, email string").selectExpr(
        "*", "DATE'2024-01-01' AS signup_date")
    out = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.customer_identity_clusters(df).collect()}
    assert out == {i: (1, 40) for i in range(1, 41)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_identity_clusters_match_sql(spark, which):
    from retail_marts.operators import identity

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(jobs.customer_identity_clusters(spark, folder), identity.CUSTOMER_IDENTITY_CLUSTERS_SQL, folder)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_itemsets_and_rules_match_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(jobs.frequent_itemsets(spark, folder), baskets.FREQUENT_ITEMSETS_SQL, folder)
    assert_same_rows(jobs.association_rules(spark, folder), baskets.ASSOCIATION_RULES_SQL, folder)
