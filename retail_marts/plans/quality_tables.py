"""Jobs that write cleaned sales tables.

The quarantine job validates every line once and writes clean and quarantined
lines in the same pass, as two partitions (``route=clean`` and
``route=quarantine``) of one dataset, so the input is read a single time and
clean plus quarantined lines always add up to the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.functions.dates import month_start
from retail_marts.functions.money import money_total
from retail_marts.functions.text import normalized_code
from retail_marts.operators import quality
from retail_marts.operators.scd2 import attach_in_force, in_force_sql
from retail_marts.sources.sinks import write_table


def write_deduplicated_sales(sales: DataFrame, path: str) -> DataFrame:
    """Write one copy of every distinct sales line at ``path`` and read it back."""
    return write_table(quality.sales_dedup(sales), path)


def write_quarantine(
    sales: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Validate lines and write them routed to clean and quarantine; return both
    as read back: (clean lines, quarantined lines with reasons)."""
    validated = quality.sales_validation(sales, customers, stores, products)
    route = F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
    validated.withColumn("route", route).write.mode("overwrite").partitionBy("route").parquet(path)
    schema = T.StructType(validated.schema.fields + [T.StructField("route", T.StringType())])
    stored = validated.sparkSession.read.schema(schema).parquet(path)
    clean = stored.where(F.col("route") == "clean").select(*quality.SALES_COLUMNS)
    quarantined = stored.where(F.col("route") == "quarantine").drop("route")
    return clean, quarantined


def write_trusted_sales(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame, root: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write a sales mart that holds valid lines only: (mart, its lines, quarantined lines).

    Each valid line gets the customer's tier and the store's type on the day of
    sale and the product's category, without case and surrounding spaces. The mart
    sums lines by month and these three; a missing value is a group of its own.
    """
    clean, quarantined = write_quarantine(sales, customers, stores, products, os.path.join(root, "routed_sales"))
    lines = attach_in_force(clean, customers, "customer_id", "tier", "tier")
    lines = attach_in_force(lines, stores, "store_id", "store_type", "store_type")
    lines = lines.join(products.select("product_id", "category"), "product_id", "left")
    attributes = ["tier", "store_type", "category"]
    plain = [F.nullif(normalized_code(c), F.lit("")).alias(c) for c in attributes]
    lines = write_table(lines.select(*quality.SALES_COLUMNS, *plain), os.path.join(root, "trusted_sales"))
    mart = lines.groupBy(month_start("sale_date").alias("sale_month"), *attributes).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").alias("units"),
        money_total("amount").alias("revenue"),
    )
    return write_table(mart, os.path.join(root, "sales_mart")), lines, quarantined


def _plain_sql(value: str) -> str:
    return rf"nullif(lower(regexp_replace({value}, '^\s+|\s+$', '', 'g')), '')"


TRUSTED_SALES_MART_SQL = f"""
WITH s AS ({quality.CLEAN_SALES_SQL}), l AS (
    SELECT date_trunc('month', s.sale_date)::DATE AS sale_month, s.transaction_id, s.quantity, s.amount,
           {_plain_sql(in_force_sql("raw_customers", "customer_id", "tier"))} AS tier,
           {_plain_sql(in_force_sql("raw_stores", "store_id", "store_type"))} AS store_type,
           {_plain_sql("(SELECT p.category FROM raw_products p WHERE p.product_id = s.product_id)")} AS category
    FROM s
)
SELECT sale_month, tier, store_type, category, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       sum(quantity)::BIGINT AS units, sum(amount::DECIMAL(18,2))::DOUBLE AS revenue
FROM l GROUP BY sale_month, tier, store_type, category
"""
