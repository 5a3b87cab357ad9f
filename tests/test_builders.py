"""Builders and pricing: reference SQL where the output is fixed, laws otherwise."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from retail_marts import jobs

START = dt.date(2024, 12, 31) - dt.timedelta(days=365)


def _cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_price_lookup_fails_on_unknown_products(spark, small_dir):
    with pytest.raises(Exception, match="unknown product_id"):
        jobs.price_lookup(spark, small_dir).collect()


def test_catalog_ids_have_no_gaps_in_a_large_catalog(spark):
    items = spark.range(300_000).selectExpr("concat('item ', id) AS product_name", "'toys' AS category", "1.0D AS base_price", "id AS position")
    from retail_marts.operators.ordering import row_positions

    rows = row_positions(items, [F.col("product_name")], "product_id").select("product_id", "product_name", "category", "position")
    ids = rows.toPandas()["product_id"]
    assert sorted(ids) == list(range(1, 300_001))
