"""Metric models, fact totals, staging and checks against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from retail_marts import jobs
from retail_marts.operators import checks, metrics, staging
from retail_marts.sources import raw as raw_source

CASES = {
    "customer_sales": (jobs.customer_sales, metrics.CUSTOMER_SALES_SQL),
    "store_sales": (jobs.store_sales, metrics.STORE_SALES_SQL),
    "product_sales": (jobs.product_sales, metrics.PRODUCT_SALES_SQL),
    "customer_metrics": (jobs.customer_metrics, metrics.CUSTOMER_METRICS_SQL),
    "store_metrics": (jobs.store_metrics, metrics.STORE_METRICS_SQL),
    "product_metrics": (jobs.product_metrics, metrics.PRODUCT_METRICS_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_stores": (jobs.stg_stores, staging.STG_STORES_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_sales": (jobs.stg_sales, staging.STG_SALES_SQL),
    "current_customers": (jobs.current_customers, staging.CURRENT_CUSTOMERS_SQL),
    "check_unique_email": (jobs.check_unique_email, checks.CHECK_UNIQUE_EMAIL_SQL),
    "check_not_null_email": (jobs.check_not_null_email, checks.CHECK_NOT_NULL_EMAIL_SQL),
    "parquet_scan": (jobs.parquet_scan, raw_source.PARQUET_SCAN_SQL),
    "typed_load": (jobs.typed_load, staging.STG_SALES_SQL),
    "raw_table_replace": (jobs.raw_table_replace, staging.STG_SALES_SQL),
    "source_scan": (jobs.source_scan, raw_source.SOURCE_SCAN_SQL),
    "table_counts": (jobs.table_counts, checks.TABLE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
