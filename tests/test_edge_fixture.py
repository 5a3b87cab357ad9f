"""Metric semantics on a small fixture whose answers are worked out by hand.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from retail_marts.operators import checks, metrics

D = dt.date

CUSTOMERS = [
    (1, "Ann", "a@example.com", D(2023, 1, 1), "bronze", D(2023, 1, 1), D(2023, 6, 1), False),
    (1, "Ann", "a@example.com", D(2023, 1, 1), "gold", D(2023, 6, 1), None, True),
    (2, "Ben", "b@example.com", D(2023, 1, 1), "silver", D(2023, 1, 1), None, True),
    (3, "Cy", "b@example.com", D(2023, 1, 1), "gold", D(2023, 1, 1), None, True),
    (4, "Di", None, D(2023, 1, 1), "bronze", D(2023, 1, 1), None, True),
    (5, "Ed", "e@example.com", D(2023, 1, 1), "gold", D(2023, 1, 1), D(2023, 9, 1), False),
    (6, "Fay", "f@example.com", D(2023, 1, 1), "gold", D(2023, 1, 1), None, None),
    (7, "Gus", None, D(2023, 1, 1), "silver", D(2023, 1, 1), None, True),
]
CUSTOMER_DDL = ("customer_id long, customer_name string, email string, signup_date date, tier string, "
                "valid_from date, valid_to date, is_current boolean")
STORES = [
    (10, "North", "Town, ST", "pop_up", D(2022, 1, 1), D(2022, 1, 1), D(2023, 1, 1), False),
    (10, "North", "Town, ST", "mall", D(2023, 1, 1), D(2023, 1, 1), None, True),
    (20, "South", "City, ST", "outlet", D(2022, 1, 1), D(2022, 1, 1), None, True),
    (30, "Port", "Port, ST", "airport", D(2022, 1, 1), D(2022, 1, 1), None, True),
]
STORE_DDL = ("store_id long, store_name string, location string, store_type string, opened_date date, "
             "valid_from date, valid_to date, is_current boolean")
PRODUCTS = [(100, "Kettle", "Home", 10.0), (200, "Mug", "Home", 4.0), (300, "Lamp", "Home", None)]
PRODUCT_DDL = "product_id long, product_name string, category string, base_price double"
SALES = [
    (1000, 1, 10, 100, D(2024, 1, 5), 2, 10.0, 20.0),
    (1000, 1, 10, 200, D(2024, 1, 5), 1, 4.0, 4.0),
    (1001, 1, 20, 100, D(2024, 3, 1), 1, 9.75, 9.75),
    (1002, 3, 20, 200, D(2024, 2, 10), 3, None, None),
    (1003, 5, 10, 100, D(2024, 4, 1), 3, 10.0, 30.0),
    (1004, None, 20, 100, D(2024, 5, 1), 1, 10.0, 10.0),
    (1005, 4, 99, 999, D(2024, 6, 1), 1, 7.0, 7.0),
]
SALES_DDL = ("transaction_id long, customer_id long, store_id long, product_id long, sale_date date, "
             "quantity long, unit_price double, amount double")


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL),
        "stores": spark.createDataFrame(STORES, STORE_DDL),
        "products": spark.createDataFrame(PRODUCTS, PRODUCT_DDL),
        "sales": spark.createDataFrame(SALES, SALES_DDL),
    }


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_metrics(tables):
    out = _by_key(metrics.customer_metrics(tables["sales"], tables["customers"]), "customer_id")
    assert set(out) == {1, 2, 3, 4, 7}
    assert out[1]["tier"] == "gold"
    assert (out[1]["total_purchases"], out[1]["lifetime_value"], out[1]["avg_purchase_amount"]) == (2, 33.75, 11.25)
    assert (out[1]["first_purchase_date"], out[1]["last_purchase_date"]) == (D(2024, 1, 5), D(2024, 3, 1))
    assert (out[2]["total_purchases"], out[2]["lifetime_value"], out[2]["first_purchase_date"]) == (0, 0.0, None)
    assert (out[3]["total_purchases"], out[3]["lifetime_value"], out[3]["avg_purchase_amount"]) == (1, 0.0, 0.0)
    assert out[3]["first_purchase_date"] == D(2024, 2, 10)
    assert (out[4]["lifetime_value"], out[4]["avg_purchase_amount"]) == (7.0, 7.0)
    assert out[7]["avg_purchase_amount"] == 0.0


def test_store_metrics(tables):
    out = _by_key(metrics.store_metrics(tables["sales"], tables["stores"]), "store_id")
    assert set(out) == {10, 20, 30}
    assert out[10]["store_type"] == "mall"
    assert (out[10]["total_sales"], out[10]["unique_customers"], out[10]["total_revenue"], out[10]["avg_sale_amount"]) == (2, 2, 54.0, 18.0)
    assert (out[20]["total_sales"], out[20]["unique_customers"], out[20]["total_revenue"], out[20]["avg_sale_amount"]) == (3, 2, 19.75, 9.875)
    assert (out[30]["total_sales"], out[30]["total_revenue"], out[30]["first_sale_date"]) == (0, 0.0, None)


def test_product_metrics(tables):
    out = _by_key(metrics.product_metrics(tables["sales"], tables["products"]), "product_id")
    assert tuple(out[100][k] for k in ("times_sold", "total_quantity_sold", "total_revenue", "unique_customers", "stores_sold_in")) == (4, 7, 69.75, 2, 2)
    assert tuple(out[200][k] for k in ("times_sold", "total_quantity_sold", "total_revenue", "unique_customers", "stores_sold_in")) == (2, 4, 4.0, 2, 2)
    assert out[300]["base_price"] is None and out[300]["times_sold"] == 0 and out[300]["total_revenue"] == 0.0


def test_checks(tables):
    model = metrics.customer_metrics(tables["sales"], tables["customers"])
    assert [tuple(r) for r in checks.check_unique(model, "email").collect()] == [("b@example.com", 2)]
    assert sorted(r["customer_id"] for r in checks.check_not_null(model, "email").collect()) == [4, 7]


def test_variants(spark, tables):
    no_sales = tables["sales"].limit(0)
    out = _by_key(metrics.customer_metrics(no_sales, tables["customers"]), "customer_id")
    assert set(out) == {1, 2, 3, 4, 7} and all(r["total_purchases"] == 0 and r["last_purchase_date"] is None for r in out.values())
    empty = metrics.customer_metrics(tables["sales"], tables["customers"].limit(0))
    assert empty.count() == 0 and len(empty.columns) == 10
    twice = tables["customers"].unionByName(tables["customers"].where("customer_id = 1 AND is_current"))
    rows = [r for r in metrics.customer_metrics(tables["sales"], twice).collect() if r["customer_id"] == 1]
    assert len(rows) == 2 and all(r["lifetime_value"] == 33.75 for r in rows)
    repeated = tables["sales"].unionByName(tables["sales"].where("transaction_id = 1001"))
    one = _by_key(metrics.customer_metrics(repeated, tables["customers"]), "customer_id")[1]
    assert (one["total_purchases"], one["lifetime_value"], one["avg_purchase_amount"]) == (2, 43.5, 10.875)
