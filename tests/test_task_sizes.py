"""What one task holds or reads stays a share of the input: plans make no copies of lines for each count, and no task gets a whole month."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from retail_marts import jobs, schemas
from retail_marts.operators import metrics
from retail_marts.plans.incremental import MonthlySales, batch_bounds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", ["product_sales", "product_metrics", "column_profile", "monthly_category_revenue_rollup", "store_type_location_cube"]
)
def test_distinct_counts_make_no_copies_of_the_lines(spark, small_dir, job):
    copies = [line for line in _plan(getattr(jobs, job)(spark, small_dir)).splitlines() if "Expand [" in line]
    assert not [line for line in copies if "transaction_id" in line]


def test_metric_views_make_no_copies_of_the_lines(spark):
    for table, schema in (("stg_sales", schemas.SALES_DELIVERED), ("stg_products", schemas.PRODUCTS)):
        spark.createDataFrame([], schema).write.mode("overwrite").saveAsTable(f"default.{table}")
    assert "Expand [" not in _plan(spark.sql(metrics.metric_view_sql(metrics.PRODUCT_METRICS, "default")))


def test_backtest_holds_the_many_sums_of_one_pair_at_a_time(spark, small_dir):
    plan = _plan(jobs.demand_forecast_backtest(spark, small_dir))
    assert not re.search(r"HashAggregate\(keys=\[product_id#\d+L?, store_id#\d+L?\]", plan)


def test_stored_lines_are_not_dealt_out_by_month(spark, tmp_path):
    """Spark has no size for the list of months here, and would choose a shuffle by month."""
    moment = dt.datetime(2024, 3, 1)
    rows = [(n, 1, 1, 1, dt.date(2024, 1 + n % 2, 3), 1, 2.0, 2.0, moment + dt.timedelta(days=40 * (n // 3))) for n in range(6)]
    sales = spark.createDataFrame(rows, schemas.SALES_DELIVERED)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = MonthlySales(spark, str(tmp_path / "monthly"))
        stored.run(sales, batch_bounds(sales))
        result = stored.result()
        assert sorted(r["transaction_id"] for r in result.collect()) == list(range(6))
        assert "SortMergeJoin" not in _plan(result)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
