"""Data-quality reports against their reference SQL, and the write paths."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows
from retail_marts import jobs
from retail_marts.operators import quality as Q
from retail_marts.sources.raw import RawTables

CASES = {
    "sales_dedup": Q.SALES_DEDUP_SQL,
    "sales_quarantine": Q.SALES_QUARANTINE_SQL,
    "orphan_key_report": Q.ORPHAN_KEY_REPORT_SQL,
    "amount_consistency_check": Q.AMOUNT_CONSISTENCY_CHECK_SQL,
    "price_deviation_audit": Q.PRICE_DEVIATION_AUDIT_SQL,
    "late_arrival_report": Q.LATE_ARRIVAL_REPORT_SQL,
    "column_profile": Q.COLUMN_PROFILE_SQL,
    "email_normalized_duplicates": Q.EMAIL_NORMALIZED_DUPLICATES_SQL,
    "customers_without_purchases": Q.CUSTOMERS_WITHOUT_PURCHASES_SQL,
    "products_never_sold": Q.PRODUCTS_NEVER_SOLD_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def test_quarantine_partitions_the_input(spark, odd_dir, tmp_path):
    from retail_marts.plans.quality_tables import write_quarantine
    from retail_marts.sources.raw import RawTables

    raw = RawTables(spark, odd_dir)
    clean, bad = write_quarantine(raw.sales, raw.customers, raw.stores, raw.products, str(tmp_path / "q"))
    assert clean.count() + bad.count() == raw.sales.count()
    assert clean.subtract(raw.sales).count() == 0
    # Every repeated line keeps exactly one copy outside the "repeated" reason.
    _, rows = duckdb_rows(odd_dir, "SELECT count(*) - count(DISTINCT (transaction_id, customer_id, store_id, "
                          "product_id, sale_date, quantity, unit_price, amount, loaded_at)) FROM raw_sales")
    assert bad.where("array_contains(reasons, 'repeated')").count() == rows[0][0]


def test_numbered_copies_in_chunks(spark, monkeypatch):
    # Made-up lines: one repeated 25 times, one once; a small chunk forces several chunks.
    from retail_marts.operators import quality
    from retail_marts import schemas

    monkeypatch.setattr(quality, "COPY_CHUNK", 4)
    row = (1, 2, 3, 4, None, 1, 1.5, 1.5, None)
    df = spark.createDataFrame([row] * 25 + [(9, 9, 9, 9, None, 1, 2.0, 2.0, None)], schemas.SALES_DELIVERED)
    copies = sorted(r["_copy"] for r in quality.numbered_copies(df).where("transaction_id = 1").collect())
    assert copies == list(range(1, 26))
    assert [r["_copy"] for r in quality.numbered_copies(df).where("transaction_id = 9").collect()] == [1]


def test_lines_without_copies_stay_where_they_are(spark, small_dir):
    plan = Q.numbered_copies(RawTables(spark, small_dir).sales)._jdf.queryExecution().executedPlan().toString()
    kept = plan[plan.index("LeftAnti"):]
    assert "Exchange" not in kept[: kept.index("Scan parquet")]
