"""The order in which customers take up products.

Sequences grow from their beginnings. Every customer that supports a sequence is
kept with the day of its last product; joined with the customer's later products
they give all longer sequences, of which only frequent ones are followed. As a
product counts on its first day only, a customer supports a sequence in at most one way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import written


def purchase_sequences(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Every sequence of products that at least ``share`` of all buying customers, and two of them, took up in that order.

    A customer takes up a product on the day of its first purchase; the days must
    rise along the sequence, and other products may lie between.
    """
    bought = sales.where("quantity > 0").select("customer_id", "product_id", "sale_date").dropna()
    taken_up = written(bought.groupBy("customer_id", "product_id").agg(F.min("sale_date").alias("day")), "purchase_sequences")
    customers = taken_up.select("customer_id").distinct().count()
    # Shares are hundredths or the like; rounding takes away what a double adds to their product.
    least = max(2, -int(-round(share * customers, 6) // 1))
    frequent = taken_up.groupBy("product_id").count().where(F.col("count") >= least).select("product_id")
    later = written(taken_up.join(frequent, "product_id").select("customer_id", "product_id", "day"), "purchase_sequences")
    held = later.select("customer_id", F.array("product_id").alias("products"), F.col("day").alias("last_day"))
    found = []
    while True:
        counts = written(held.groupBy("products").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least), "purchase_sequences")
        found.append(counts)
        if counts.isEmpty():
            break
        followed = written(held.join(counts.select("products"), "products"), "purchase_sequences")
        grown = followed.join(later, "customer_id").where(F.col("day") > F.col("last_day"))
        held = grown.select("customer_id", F.array_append("products", F.col("product_id")).alias("products"), F.col("day").alias("last_day"))
    support = F.col("customers") / F.lit(float(max(1, customers)))
    return reduce(DataFrame.unionByName, found).select("products", F.size("products").alias("length"), "customers", support.alias("support"))
