"""Streams and incremental tables: batch sizes, restarts and repeats do not change results."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from retail_marts import jobs, schemas
from retail_marts.operators import analytics, metrics, quality, scd2
from retail_marts.plans import incremental
from retail_marts.sources.raw import RawTables
from retail_marts.streaming import customer_updates, sales_stream, visits


def _split(src: str, dest: str, parts: int, order: str) -> None:
    """Cut a table into ``parts`` files in ``order``, as if it had landed in pieces."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def _counted(df):
    """The same rows, and an accumulator of how many were read from them so far."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_jobs_match_reference(spark, small_dir):
    assert_same_rows(jobs.streaming_sales_ingest(spark, small_dir), quality.SALES_DEDUP_SQL, small_dir)
    assert_same_rows(
        jobs.streaming_store_daily_revenue(spark, small_dir),
        sales_stream.STREAMING_STORE_DAILY_REVENUE_SQL, small_dir,
    )
    assert_same_rows(jobs.incremental_customer_metrics(spark, small_dir), metrics.CUSTOMER_METRICS_SQL, small_dir)
    assert_same_rows(
        jobs.incremental_daily_revenue_upsert(spark, small_dir), analytics.DAILY_STORE_REVENUE_SQL, small_dir
    )


def test_ingest_survives_restart_in_small_batches(spark, odd_dir, tmp_path):
    pieces = str(tmp_path / "pieces")
    _split(os.path.join(odd_dir, "raw_sales.parquet"), pieces, 6, "loaded_at")
    names = sorted(os.listdir(pieces))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for name in names[:3]:
        os.link(os.path.join(pieces, name), os.path.join(landing, name))
    table, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    sales_stream.start_sales_ingest(
        sales_stream.read_sales_stream(spark, landing, max_files_per_trigger=1), table, ckpt
    ).awaitTermination()
    # The job stops; the rest lands; the restart reads only the new files.
    for name in names[3:]:
        os.link(os.path.join(pieces, name), os.path.join(landing, name))
    sales_stream.start_sales_ingest(
        sales_stream.read_sales_stream(spark, landing, max_files_per_trigger=2), table, ckpt
    ).awaitTermination()
    out = sales_stream.read_clean_sales(spark, table)
    raw = RawTables(spark, odd_dir).sales
    assert out.count() == raw.distinct().count()
    assert out.exceptAll(raw.distinct()).count() == 0


def test_first_batch_of_the_ingest_is_read_once(spark, tmp_path):
    """Made-up lines: one delivered twice, one without any value, one that comes again in the second batch."""
    line = lambda n: (n, 1, 1, 1, date(2024, 1, n), 1, 2.0, 2.0, datetime(2024, 1, n, 12))
    nothing, table = (None,) * 9, str(tmp_path / "clean")
    batch, read = _counted(spark.createDataFrame([line(1), line(1), line(2), nothing], schemas.SALES_DELIVERED))
    sales_stream.append_new_rows(batch, 0, "loaded_at", sales_stream.CLEAN_SALES, table)
    assert read.value == 4
    again = spark.createDataFrame([line(2), line(3), nothing], schemas.SALES_DELIVERED)
    sales_stream.append_new_rows(again, 1, "loaded_at", sales_stream.CLEAN_SALES, table)
    got = [tuple(r) for r in sales_stream.read_clean_sales(spark, table).collect()]
    assert sorted(got, key=str) == sorted([line(1), line(2), line(3), nothing], key=str)


def test_store_daily_revenue_in_small_batches(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _split(os.path.join(odd_dir, "raw_sales.parquet"), landing, 5, "loaded_at")
    job = sales_stream.StoreDailyRevenue(spark, str(tmp_path / "state"))
    sales_stream.start_store_daily_revenue(
        sales_stream.read_sales_stream(spark, landing, max_files_per_trigger=1), job, str(tmp_path / "ckpt")
    ).awaitTermination()
    assert_same_rows(job.result(), sales_stream.STREAMING_STORE_DAILY_REVENUE_SQL, odd_dir)
    late = job.late_lines().count()
    total = RawTables(spark, odd_dir).sales.where("store_id IS NOT NULL AND sale_date IS NOT NULL").count()
    assert 0 < late < total


def test_customer_updates_stream_matches_batch_merge(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "feed")
    # Files cut in a shuffled order of customer ids, so changes arrive out of time order.
    _split(os.path.join(odd_dir, "raw_customer_updates.parquet"), landing, 4, "customer_name")
    raw = RawTables(spark, odd_dir)
    job = customer_updates.CustomerHistoryMerge(spark, raw.customers, str(tmp_path / "state"))
    stream = customer_updates.read_updates_stream(spark, landing, max_files_per_trigger=1)
    customer_updates.start_customer_history_merge(stream, job, str(tmp_path / "ckpt")).awaitTermination()
    got = job.result()
    expected = scd2.scd2_customer_merge(raw.customers, raw.customer_updates)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("unit", ["month"])
def test_incremental_repeat_and_resume(spark, odd_dir, tmp_path, unit):
    raw = RawTables(spark, odd_dir)
    bounds = incremental.batch_bounds(raw.sales, unit)
    job = incremental.IncrementalDailyRevenue(spark, str(tmp_path / "daily"))
    half = len(bounds) // 2
    job.run(raw.sales, bounds[:half])
    assert not job.apply_batch(raw.sales, bounds[half - 1])  # a repeated batch is skipped
    again = incremental.IncrementalDailyRevenue(spark, str(tmp_path / "daily"))  # restart
    again.run(raw.sales, bounds)
    assert_same_rows(again.result(), analytics.DAILY_STORE_REVENUE_SQL, odd_dir)
    cm = incremental.IncrementalCustomerMetrics(spark, str(tmp_path / "cm"), raw.customers)
    cm.run(raw.sales, bounds)
    cm.run(raw.sales, bounds)
    assert_same_rows(cm.result(), metrics.CUSTOMER_METRICS_SQL, odd_dir)


def test_lines_of_waiting_batches_are_read_once(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    lines = raw.sales.count()
    sales, read = _counted(raw.sales)
    bounds = incremental.batch_bounds(sales)
    assert read.value == lines
    for due in (bounds[: len(bounds) // 2], bounds):
        sales, read = _counted(raw.sales)
        job = incremental.IncrementalCustomerMetrics(spark, str(tmp_path / "waiting"), raw.customers)
        job.run(sales, due)
        assert read.value == lines
    assert_same_rows(job.result(), metrics.CUSTOMER_METRICS_SQL, odd_dir)


@pytest.mark.parametrize("runs", [(3,), (1, 3), (2, 3), (1, 2, 3)])
def test_baskets_split_over_batches_count_once(spark, tmp_path, runs):
    """Made-up lines: a basket in three batches, one without a number, one shared by two customers, one late with an old number."""
    line = lambda day, basket, customer, amount: (basket, customer, 1, 1, date(2024, 1, day), 1, amount, amount, datetime(2024, 1, day, 12))
    rows = [line(1, 10, 1, 2.0), line(2, 10, 1, 3.0), line(3, 10, 1, None), line(2, None, 1, 1.0), line(3, None, 1, 1.0), line(2, 10, 2, 5.0), line(3, 4, 2, 7.5)]
    sales = spark.createDataFrame(rows, schemas.SALES_DELIVERED)
    customers = spark.createDataFrame([(n, f"made-up {n}", True) for n in (1, 2, 3)], "customer_id long, customer_name string, is_current boolean")
    customers = customers.selectExpr("*", "'' as email", "'' as tier", "date'2023-01-01' as signup_date")
    job = incremental.IncrementalCustomerMetrics(spark, str(tmp_path / "split"), customers)
    for due in runs:
        job.run(sales, incremental.batch_bounds(sales, "day")[:due])
    got = {r["customer_id"]: (r["total_purchases"], r["lifetime_value"], r["first_purchase_date"]) for r in job.result().collect()}
    assert got == {1: (1, 7.0, date(2024, 1, 1)), 2: (2, 12.5, date(2024, 1, 2)), 3: (0, 0.0, None)}


def test_store_daily_revenue_resumes_after_a_stop(spark, odd_dir, tmp_path):
    pieces = str(tmp_path / "pieces")
    _split(os.path.join(odd_dir, "raw_sales.parquet"), pieces, 6, "loaded_at")
    names = sorted(os.listdir(pieces))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for name in names[:2]:
        os.link(os.path.join(pieces, name), os.path.join(landing, name))
    ckpt, state = str(tmp_path / "ckpt"), str(tmp_path / "state")
    job = sales_stream.StoreDailyRevenue(spark, state)
    sales_stream.start_store_daily_revenue(
        sales_stream.read_sales_stream(spark, landing, max_files_per_trigger=1), job, ckpt
    ).awaitTermination()
    # The job stops; more files land; a new job over the same state and checkpoint resumes.
    for name in names[2:]:
        os.link(os.path.join(pieces, name), os.path.join(landing, name))
    resumed = sales_stream.StoreDailyRevenue(spark, state)
    sales_stream.start_store_daily_revenue(
        sales_stream.read_sales_stream(spark, landing, max_files_per_trigger=2), resumed, ckpt
    ).awaitTermination()
    assert_same_rows(resumed.result(), sales_stream.STREAMING_STORE_DAILY_REVENUE_SQL, odd_dir)


def test_ingest_keeps_lines_that_land_newest_first(spark, odd_dir, tmp_path):
    folder = tmp_path / "raw" / "raw_sales.parquet"
    _split(os.path.join(odd_dir, "raw_sales.parquet"), str(folder), 4, "loaded_at")
    for age, name in enumerate(sorted(os.listdir(folder), reverse=True)):
        os.utime(folder / name, (1_700_000_000 + age, 1_700_000_000 + age))
    table = str(tmp_path / "clean")
    stream = sales_stream.read_sales_stream(spark, str(folder), max_files_per_trigger=1)
    sales_stream.start_sales_ingest(stream, table, str(tmp_path / "ckpt")).awaitTermination()
    raw = RawTables(spark, odd_dir).sales.distinct()
    out = sales_stream.read_clean_sales(spark, table)
    assert out.count() == raw.count() and out.exceptAll(raw).count() == 0


def test_stream_jobs_read_tables_stored_as_folders_and_resume(spark, small_dir, tmp_path):
    for name in ("raw_sales", "raw_customer_updates"):
        _split(os.path.join(small_dir, f"{name}.parquet"), str(tmp_path / f"{name}.parquet"), 3, "loaded_at" if name == "raw_sales" else "updated_at")
    shutil.copyfile(os.path.join(small_dir, "raw_customers.parquet"), tmp_path / "raw_customers.parquet")
    last = tmp_path / "raw_sales.parquet" / "part-002.parquet"
    waiting = tmp_path / "waiting.parquet"
    last.rename(waiting)
    assert jobs.streaming_sales_ingest(spark, str(tmp_path)).count() > 0
    waiting.rename(last)
    assert_same_rows(jobs.streaming_sales_ingest(spark, str(tmp_path)), quality.SALES_DEDUP_SQL, small_dir)
    assert_same_rows(
        jobs.streaming_store_daily_revenue(spark, str(tmp_path)), sales_stream.STREAMING_STORE_DAILY_REVENUE_SQL, small_dir
    )
    merged = jobs.streaming_customer_updates_merge(spark, str(tmp_path))
    assert merged.exceptAll(jobs.scd2_customer_merge(spark, small_dir)).count() == 0


def test_batches_read_their_own_lines_only(spark, small_dir, tmp_path, capsys):
    sales = RawTables(spark, small_dir).sales
    job = incremental.IncrementalDailyRevenue(spark, str(tmp_path / "daily"))
    seen = []
    job._merge = lambda batch, *_: seen.append(batch)
    bounds = incremental.batch_bounds(sales)
    job._state = (0, bounds[0])
    job.apply_batch(sales, bounds[1])
    seen[0].explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan


def test_visits_do_not_depend_on_order_batches_or_restarts(spark, odd_dir, tmp_path):
    events = pq.read_table(os.path.join(odd_dir, "events.parquet"))
    order = np.random.default_rng(1).permutation(len(events))
    source, root = tmp_path / "events.parquet", str(tmp_path / "visits")
    os.makedirs(source)
    for n in range(4):
        pq.write_table(events.take(order[n::4]), source / f"part-{n:03}.parquet")
    late = source / "part-003.parquet"
    waiting = tmp_path / "waiting.parquet"
    late.rename(waiting)
    visits.start_visits(visits.read_events_stream(spark, str(source), 1), root).awaitTermination()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Another time zone after the restart, and one file delivered twice.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        waiting.rename(late)
        shutil.copyfile(source / "part-000.parquet", source / "part-004.parquet")
        visits.start_visits(visits.read_events_stream(spark, str(source), 1), root).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(visits.read_visits(spark, root), visits.VISIT_SESSIONS_SQL, odd_dir)


def test_lines_delivered_again_after_a_restart_in_another_time_zone_are_dropped(spark, small_dir, tmp_path):
    source, table, checkpoint = tmp_path / "raw_sales.parquet", str(tmp_path / "clean"), str(tmp_path / "checkpoint")
    os.makedirs(source)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for n, other in enumerate(("UTC", "Asia/Tokyo", "America/Los_Angeles")):
            spark.conf.set("spark.sql.session.timeZone", other)
            shutil.copyfile(os.path.join(small_dir, "raw_sales.parquet"), source / f"part-{n}.parquet")
            sales_stream.start_sales_ingest(sales_stream.read_sales_stream(spark, str(source)), table, checkpoint).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    distinct = spark.read.parquet(os.path.join(small_dir, "raw_sales.parquet")).distinct().count()
    assert sales_stream.read_clean_sales(spark, table).count() == distinct
