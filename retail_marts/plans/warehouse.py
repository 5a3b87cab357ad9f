"""The warehouse build: load raw tables, publish models as views, run checks.

    raw Parquet files -> raw.<table> (replaced whole)
                      -> analytics.stg_* views (declared columns)
                      -> analytics.<model>_metrics views
                      -> unique and not-null checks on customer_metrics.email

Views are SQL text over the catalog, so a reader always sees the rows of the
raw tables as they are now; reloading a raw table changes what every view
returns without publishing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators import checks, metrics, staging
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import raw_table_replace, view_publish

STAGING_VIEWS = ("stg_customers", "stg_stores", "stg_products", "stg_sales")
METRIC_VIEWS = ("customer_metrics", "store_metrics", "product_metrics")


def load_raw_tables(
    spark: SparkSession, folder: str, location_root: str, namespace: str = "raw"
) -> DataFrame:
    """Load the four raw Parquet inputs into ``namespace`` tables, each conformed to
    its declared schema by name and replaced whole; report rows and current rows."""
    raw = RawTables(spark, folder)
    for name in schemas.RAW_TABLES:
        raw_table_replace(raw.typed(name), name, location_root, namespace)
    loaded = {name: spark.table(f"{namespace}.{name}") for name in schemas.RAW_TABLES}
    return checks.table_counts(loaded)


def publish_models(
    spark: SparkSession, raw_namespace: str = "raw", namespace: str = "analytics", location_root: str | None = None
) -> DataFrame:
    """Publish the staging views, then the metric views over them; report the rows
    each view returns right after publishing."""
    for view in STAGING_VIEWS:
        view_publish(spark, view, staging.staging_sql(view).format(raw=raw_namespace), namespace, location_root)
    for view in METRIC_VIEWS:
        view_publish(spark, view, metrics.metric_view_sql(metrics.MODELS[view], namespace), namespace, location_root)
    parts = [
        spark.table(f"{namespace}.{view}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(namespace).alias("namespace"), F.lit(view).alias("view_name"), "row_count")
        for view in STAGING_VIEWS + METRIC_VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_checks(spark: SparkSession, namespace: str = "analytics") -> DataFrame:
    """The unique and not-null checks on customer_metrics.email, one row each."""
    model = spark.table(f"{namespace}.customer_metrics").select("email")
    unique = checks.check_unique(model, "email").agg(F.count(F.lit(1)).alias("failures"))
    not_null = checks.check_not_null(model, "email").agg(F.count(F.lit(1)).alias("failures"))
    rows = [(unique, "unique"), (not_null, "not_null")]
    out = None
    for df, name in rows:
        part = df.select(
            F.lit("customer_metrics").alias("model"),
            F.lit("email").alias("column_name"),
            F.lit(name).alias("check_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_refresh(
    spark: SparkSession, raw_namespace: str = "raw", namespace: str = "analytics", location_root: str | None = None
) -> DataFrame:
    """Publish all seven models, then evaluate both checks and report them.

    A failing check is reported, never acted on: the views stay as published.
    """
    publish_models(spark, raw_namespace, namespace, location_root)
    return email_checks(spark, namespace)


# Reference SQL (DuckDB) for what the build reports over the given raw tables.
LOAD_RAW_TABLES_SQL = checks.TABLE_COUNTS_SQL

PUBLISH_MODELS_SQL = """
SELECT 'analytics' AS namespace, 'stg_customers' AS view_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'analytics', 'stg_stores', count(*) FROM raw_stores
UNION ALL SELECT 'analytics', 'stg_products', count(*) FROM raw_products
UNION ALL SELECT 'analytics', 'stg_sales', count(*) FROM raw_sales
UNION ALL SELECT 'analytics', 'customer_metrics', count(*) FROM raw_customers WHERE is_current
UNION ALL SELECT 'analytics', 'store_metrics', count(*) FROM raw_stores WHERE is_current
UNION ALL SELECT 'analytics', 'product_metrics', count(*) FROM raw_products
"""

WAREHOUSE_REFRESH_SQL = """
WITH m AS (SELECT email FROM raw_customers WHERE is_current), c AS (
    SELECT 'unique' AS check_name,
           (SELECT count(*) FROM (SELECT email FROM m WHERE email IS NOT NULL
                                  GROUP BY email HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null', (SELECT count(*) FROM m WHERE email IS NULL)
)
SELECT 'customer_metrics' AS model, 'email' AS column_name, check_name, failures,
       failures = 0 AS passed
FROM c
"""

PARQUET_EXPORT_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_stores', count(*) FROM raw_stores
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_sales', count(*) FROM raw_sales
"""
