"""Repair, erasure, backfill, mart and revenue explanations: reference SQL and the laws they keep."""

from __future__ import annotations

import os

import pytest

from conftest import normalized
from retail_marts import jobs
from retail_marts.operators import scd2, upkeep
from retail_marts.plans import incremental
from retail_marts.sources.raw import RawTables


def test_repaired_history_has_no_defect_left(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    repaired = upkeep.scd2_history_repair(raw.customers)
    found = scd2.scd2_integrity_check(repaired, raw.stores).where("table_name = 'raw_customers'")
    assert {r["violation"] for r in found.collect()} <= {"no_current"}
    assert normalized(upkeep.scd2_history_repair(repaired).collect()) == normalized(repaired.collect())


def test_erasing_again_changes_nothing(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    history, feed = upkeep.customer_erasure(raw.customers, raw.customer_updates)
    again, feed_again = upkeep.customer_erasure(history, feed)
    assert normalized(again.collect()) == normalized(history.collect())
    assert normalized(feed_again.collect()) == normalized(feed.collect())


def test_reconciliation_adds_up(spark, small_dir):
    for r in jobs.metrics_reconciliation(spark, small_dir).collect():
        explained = r["fact_revenue"] - r["null_key_revenue"] - r["unknown_revenue"] - r["retired_revenue"] + r["repeated_revenue"]
        assert explained == pytest.approx(r["model_revenue"], abs=0.005)


def test_backfill_rewrites_only_the_months_of_its_lines(spark, small_dir, tmp_path):
    sales = RawTables(spark, small_dir).sales
    job = incremental.MonthlySales(spark, str(tmp_path))
    bounds = incremental.batch_bounds(sales)
    cut_off, end = bounds[len(bounds) // 2], bounds[-1]
    late = sales.where(f"unix_micros(loaded_at) >= {cut_off} AND (month(sale_date) = 3 OR sale_date IS NULL)")
    early = sales.where(f"unix_micros(loaded_at) < {cut_off}")
    every = early.unionByName(late)
    for _ in range(2):  # the second run finds nothing new
        job.run(every, [cut_off, end])
        assert normalized(job.result().collect()) == normalized(every.collect())
    moved = {r["month"] for r in job.tables.read("months", job.tables.latest()).collect() if r["version"] == 1}
    assert moved == {(r[0].isoformat()[:7] if r[0] else "none") for r in late.select("sale_date").distinct().collect()}
