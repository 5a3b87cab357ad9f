"""Approximate and sampled views of the sales fact, cheap at any scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are built per task and merged, so a hot store or category is
summarised by many tasks and only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.draws import draw_uniform

SALES_LINE = [
    "transaction_id", "customer_id", "store_id", "product_id", "sale_date",
    "quantity", "unit_price", "amount", "loaded_at",
]


def approx_store_reach(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store: exact lines and an estimate of distinct customers (HyperLogLog++)."""
    return (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )


def approx_amount_quantiles(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate median and 90th percentile
    amount (rank error at most ``n / accuracy``)."""
    lines = sales.where(F.col("amount").isNotNull()).select("product_id", "amount").join(
        products.select("product_id", "category"), "product_id"
    )
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        lines.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p90_amount"))
    )


def heavy_hitter_products(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all lines that name a product.

    Per-product counts are combined map-side, so the shuffle carries one row
    per product and task; the counts reported are exact.
    """
    lines = sales.where(F.col("product_id").isNotNull())
    n = lines.count()
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("est_lines"))
        .where(F.col("est_lines") >= F.lit(share * n))
    )


HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS est_lines FROM raw_sales WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, est_lines FROM c
WHERE est_lines >= 0.001 * (SELECT count(*) FROM raw_sales WHERE product_id IS NOT NULL)
"""


def stratified_sales_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each line that has a store with probability ``fraction``, decided by a
    hash of the seed and the line itself, so each store is sampled at the same
    rate and the sample does not depend on partitioning. Exact copies are drawn
    apart if they are numbered (``quality.numbered_copies``)."""
    line = [F.col(c) for c in (*SALES_LINE, "_copy") if c in sales.columns]
    keep = draw_uniform(seed, "sample", *line) < F.lit(fraction)
    return sales.where(F.col("store_id").isNotNull() & keep).select(*SALES_LINE)
