"""Declared schemas of the raw layer.

Each raw table has a fixed column list. Loads conform incoming data to these
schemas by column name, so an extra column (such as ``loaded_at``) is dropped
and a missing one is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("tier", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("opened_date", T.DateType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# Sales lines as delivered: the declared columns plus the arrival time.
SALES_DELIVERED = T.StructType(
    SALES.fields + [T.StructField("loaded_at", T.TimestampType())]
)

CUSTOMER_UPDATES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The four tables of the warehouse, by raw table name.
RAW_TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_stores": STORES,
    "raw_products": PRODUCTS,
    "raw_sales": SALES,
}

# The two tables that keep type 2 history and carry an ``is_current`` flag.
HISTORY_TABLES = ("raw_customers", "raw_stores")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
