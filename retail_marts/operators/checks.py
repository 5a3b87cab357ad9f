"""Data checks and table counts.

A check returns its violations as a DataFrame; an empty result means it
passed. Checks are plain aggregations, so they run where the data is and only
their (small) results travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators.metrics import CUSTOMER_METRICS_SQL


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value seen more than once, with its number of rows.

    Comparison is exact: case, surrounding spaces and Unicode form all matter.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, unchanged; an empty string passes."""
    return df.where(F.col(column).isNull())


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, and rows with a true ``is_current`` for the history tables."""
    parts = []
    for name, df in tables.items():
        current = (
            F.count_if(F.col("is_current"))
            if name in schemas.HISTORY_TABLES
            else F.lit(None).cast("long")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), current.alias("current_count")).select(
                F.lit(name).alias("table_name"), "row_count", "current_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB). ``customer_metrics`` is the model's own reference SQL.
def check_unique_sql(model_sql: str, column: str) -> str:
    return f"""
SELECT {column}, count(*) AS occurrences
FROM ({model_sql}) m
WHERE {column} IS NOT NULL
GROUP BY {column}
HAVING count(*) > 1
"""


def check_not_null_sql(model_sql: str, column: str) -> str:
    return f"SELECT * FROM ({model_sql}) m WHERE {column} IS NULL"


TABLE_COUNTS_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE is_current) AS current_count FROM raw_customers
UNION ALL
SELECT 'raw_stores', count(*), count(*) FILTER (WHERE is_current) FROM raw_stores
UNION ALL
SELECT 'raw_products', count(*), NULL::BIGINT FROM raw_products
UNION ALL
SELECT 'raw_sales', count(*), NULL::BIGINT FROM raw_sales
"""


CHECK_UNIQUE_EMAIL_SQL = check_unique_sql(CUSTOMER_METRICS_SQL, "email")
CHECK_NOT_NULL_EMAIL_SQL = check_not_null_sql(CUSTOMER_METRICS_SQL, "email")
