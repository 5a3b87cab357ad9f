"""Hot keys: one customer and one store hold a third of all lines; results stay exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import analytics, metrics


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up sales lines: customer 1 and store 1 each take every third line.
    n = 60_000
    hot = F.col("id") % 3 == 0
    return spark.range(n).select(
        F.floor(F.col("id") / 2).cast("long").alias("transaction_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("customer_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 13 + 2).cast("long").alias("store_id"),
        (F.col("id") % 211).alias("product_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 366).cast("int")).alias("sale_date"),
        (F.col("id") % 5 + 1).alias("quantity"),
        ((F.col("id") % 1000) / 100 + 1).alias("unit_price"),
        ((F.col("id") % 1000) / 100 + 1).alias("amount"),
        F.timestamp_seconds(F.lit(1_704_100_000) + F.col("id")).alias("loaded_at"),
    )


def test_customer_totals_exact(skewed):
    got = {r["customer_id"]: r for r in metrics.customer_sales(skewed).collect()}
    pdf = skewed.toPandas()
    pdf["cents"] = (pdf["amount"] * 100).round().astype("int64")
    want = pdf.groupby("customer_id").agg(
        tx=("transaction_id", "nunique"), cents=("cents", "sum"), first=("sale_date", "min")
    )
    assert set(got) == set(want.index)
    for cid, row in want.iterrows():
        g = got[cid]
        assert g["total_purchases"] == row["tx"]
        assert g["lifetime_value"] == row["cents"] / 100
        assert g["first_purchase_date"] == row["first"]


def test_store_days_exact(skewed):
    got = {(r["store_id"], r["sale_date"]): r for r in analytics.daily_store_revenue(skewed).collect()}
    pdf = skewed.toPandas()
    want = pdf.groupby(["store_id", "sale_date"]).agg(lines=("transaction_id", "size"), tx=("transaction_id", "nunique"))
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got[key]["lines"] == row["lines"] and got[key]["transactions"] == row["tx"]
