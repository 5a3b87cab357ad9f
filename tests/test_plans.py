"""Physical plans stay Spark-native and scale out.

Every job's executed plan is checked for: no Cartesian product or nested-loop
join, no Python UDF evaluation, and no window without a partition key except
over the small per-range or per-cluster tables the library builds itself.
"""

from __future__ import annotations

import inspect
import re

import pytest

from retail_marts import jobs

# Jobs that write tables or run streams; their returned frames read results back.
WRITERS = {
    "load_raw_tables", "publish_models", "warehouse_refresh", "parquet_export", "sales_dedup",
    "sales_quarantine", "scd2_customer_merge", "streaming_sales_ingest", "streaming_store_daily_revenue",
    "streaming_customer_updates_merge", "incremental_customer_metrics", "incremental_daily_revenue_upsert",
    "price_lookup",
}
# Unpartitioned windows are allowed only over these bounded helper columns.
BOUNDED_WINDOW = re.compile(r"_part|_cluster|_mean")

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS
)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and re.search(r"\], \[\], \[", line):
            assert BOUNDED_WINDOW.search(line), line
