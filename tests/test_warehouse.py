"""Loading, publishing, refreshing and exporting the warehouse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from retail_marts import jobs, schemas
from retail_marts.plans import warehouse as W
from retail_marts.sources.raw import RawTables, typed_load
from retail_marts.sources.sinks import parquet_export, raw_table_replace

CASES = {
    "load_raw_tables": W.LOAD_RAW_TABLES_SQL,
    "publish_models": W.PUBLISH_MODELS_SQL,
    "warehouse_refresh": W.WAREHOUSE_REFRESH_SQL,
    "parquet_export": W.PARQUET_EXPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_reports_match(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def test_typed_load_binds_by_name_and_rejects_missing(spark, small_dir):
    sales = RawTables(spark, small_dir).sales
    shuffled = sales.select(*reversed(sales.columns))
    assert typed_load(shuffled, schemas.SALES).columns == schemas.column_names(schemas.SALES)
    with pytest.raises(ValueError):
        typed_load(sales.drop("amount"), schemas.SALES)


def test_reload_is_idempotent_and_views_follow(spark, small_dir, odd_dir, tmp_path):
    root = str(tmp_path / "wh")
    W.load_raw_tables(spark, small_dir, root, namespace="raw_t")
    W.publish_models(spark, raw_namespace="raw_t", namespace="analytics_t")
    first = spark.table("analytics_t.stg_sales").count()
    W.load_raw_tables(spark, small_dir, root, namespace="raw_t")
    assert spark.table("analytics_t.stg_sales").count() == first
    # Reload with other rows: the published view now returns them.
    W.load_raw_tables(spark, odd_dir, root, namespace="raw_t")
    assert spark.table("analytics_t.stg_sales").count() == RawTables(spark, odd_dir).sales.count()
    assert spark.table("analytics_t.customer_metrics").count() == (
        RawTables(spark, odd_dir).customers.where("is_current").count()
    )


def test_failed_load_keeps_previous_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    raw = RawTables(spark, small_dir)
    raw_table_replace(raw.typed("raw_products"), "raw_products", root, "raw_f")
    before = spark.table("raw_f.raw_products").count()
    failing = raw.typed("raw_products").withColumn(
        "product_id", F.when(F.col("product_id") > 0, F.raise_error(F.lit("load failed")))
    )
    with pytest.raises(Exception):
        raw_table_replace(failing, "raw_products", root, "raw_f")
    assert spark.table("raw_f.raw_products").count() == before


def test_failing_check_keeps_views(spark, odd_dir, tmp_path):
    W.load_raw_tables(spark, odd_dir, str(tmp_path / "wh"), namespace="raw_c")
    report = {r["check_name"]: r for r in W.warehouse_refresh(spark, "raw_c", "analytics_c").collect()}
    assert report["not_null"]["failures"] > 0 and not report["not_null"]["passed"]
    assert spark.catalog.tableExists("analytics_c.customer_metrics")
    again = {r["check_name"]: r["failures"] for r in W.email_checks(spark, "analytics_c").collect()}
    assert again == {k: v["failures"] for k, v in report.items()}


def test_export_round_trip(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    tables = {name: raw.typed(name) for name in schemas.RAW_TABLES}
    out = str(tmp_path / "export")
    parquet_export(tables, out)
    parquet_export(tables, out)  # writing twice leaves the same content
    for name, df in tables.items():
        back = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_metric_views_equal_the_models(spark, odd_dir, tmp_path):
    W.load_raw_tables(spark, odd_dir, str(tmp_path / "wh"), namespace="raw_v")
    W.publish_models(spark, raw_namespace="raw_v", namespace="analytics_v")
    for name in W.METRIC_VIEWS:
        view = spark.table(f"analytics_v.{name}")
        model = getattr(jobs, name)(spark, odd_dir)
        assert view.columns == model.columns
        assert view.exceptAll(model).count() == 0 and model.exceptAll(view).count() == 0
