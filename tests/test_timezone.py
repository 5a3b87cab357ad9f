"""Rules defined on UTC days give the same answers whatever the session time zone."""

from __future__ import annotations

import pytest

from retail_marts.operators import quality, scd2
from retail_marts.plans import incremental
from retail_marts.sources.raw import RawTables

CASES = {
    "late_arrival_report": lambda r: quality.late_arrival_report(r.sales),
    "scd2_customer_merge": lambda r: scd2.scd2_customer_merge(r.customers, r.customer_updates),
    "latest_customer_update": lambda r: scd2.latest_customer_update(r.customer_updates),
}


def _run(spark, folder, name, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = CASES[name](RawTables(spark, folder)).collect()
        # Timestamps are compared as instants.
        return sorted((tuple(v.timestamp() if hasattr(v, "timestamp") and hasattr(v, "hour") else v
                             for v in r) for r in rows), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_any_zone(spark, odd_dir, name):
    assert _run(spark, odd_dir, name, "UTC") == _run(spark, odd_dir, name, "America/Los_Angeles")


def test_batch_bounds_cover_all_lines_in_any_zone(spark, odd_dir):
    sales = RawTables(spark, odd_dir).sales
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        bounds = incremental.batch_bounds(sales, "month")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    last = sales.selectExpr("max(unix_micros(loaded_at))").first()[0]
    assert bounds == sorted(bounds) and bounds[-1] > last
