"""The sales fact stored by customer."""

from __future__ import annotations

import uuid

from conftest import assert_same_rows, normalized
from pyspark.sql import functions as F

from retail_marts.operators.metrics import CUSTOMER_METRICS, CUSTOMER_METRICS_SQL, customer_metrics, fact_totals
from retail_marts.plans.bucketed import open_by_customer, store_by_customer
from retail_marts.sources.raw import RawTables


def test_metrics_from_buckets(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    stored = store_by_customer(raw.sales, str(tmp_path / "sales"), f"sales_{uuid.uuid4().hex}", 8)
    assert normalized(stored.lines.select(*raw.sales.columns).collect()) == normalized(raw.sales.collect())
    assert_same_rows(stored.customer_metrics(raw.customers), CUSTOMER_METRICS_SQL, odd_dir)
    totals = fact_totals(stored.bucketed, CUSTOMER_METRICS)
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
    again = open_by_customer(spark, str(tmp_path / "sales"), f"sales_{uuid.uuid4().hex}", 8)
    assert_same_rows(again.customer_metrics(raw.customers), CUSTOMER_METRICS_SQL, odd_dir)
    assert "Exchange" not in fact_totals(again.bucketed, CUSTOMER_METRICS)._jdf.queryExecution().executedPlan().toString()


def test_a_customer_with_a_third_of_all_lines_is_stored_apart(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    hot = raw.customers.where("is_current").agg(F.min("customer_id")).first()[0]
    sales = raw.sales.withColumn("customer_id", F.when(F.crc32(F.col("transaction_id").cast("string")) % 3 == 0, hot).otherwise(F.col("customer_id")))
    stored = store_by_customer(sales, str(tmp_path / "sales"), f"sales_{uuid.uuid4().hex}", 8)
    assert stored.bucketed.where(F.col("customer_id") == hot).isEmpty()
    assert normalized(stored.customer_metrics(raw.customers).collect()) == normalized(customer_metrics(sales, raw.customers).collect())
