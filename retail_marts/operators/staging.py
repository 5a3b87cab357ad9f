"""Staging models: the declared columns of each raw table, every row kept.

Staging fixes column names and order and nothing else: no filter, cast or
deduplication. ``current_rows`` is the one predicate the metric models apply
to a type 2 dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts import schemas

STG_COLUMNS = {
    "stg_customers": schemas.column_names(schemas.CUSTOMERS),
    "stg_stores": schemas.column_names(schemas.STORES),
    "stg_products": schemas.column_names(schemas.PRODUCTS),
    "stg_sales": schemas.column_names(schemas.SALES),
}

# Raw table under each staging model.
STG_SOURCE = {
    "stg_customers": "raw_customers",
    "stg_stores": "raw_stores",
    "stg_products": "raw_products",
    "stg_sales": "raw_sales",
}


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(*STG_COLUMNS["stg_customers"])


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(*STG_COLUMNS["stg_stores"])


def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(*STG_COLUMNS["stg_products"])


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.select(*STG_COLUMNS["stg_sales"])


def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows whose flag is true; false and NULL flags are dropped."""
    return dim.where(F.col(flag))


def staging_sql(model: str) -> str:
    """SQL text of a staging model over its raw table, for a catalog view."""
    return f"SELECT {', '.join(STG_COLUMNS[model])} FROM {{raw}}.{STG_SOURCE[model]}"


STG_CUSTOMERS_SQL = "SELECT " + ", ".join(STG_COLUMNS["stg_customers"]) + " FROM raw_customers"
STG_STORES_SQL = "SELECT " + ", ".join(STG_COLUMNS["stg_stores"]) + " FROM raw_stores"
STG_PRODUCTS_SQL = "SELECT " + ", ".join(STG_COLUMNS["stg_products"]) + " FROM raw_products"
STG_SALES_SQL = "SELECT " + ", ".join(STG_COLUMNS["stg_sales"]) + " FROM raw_sales"
CURRENT_CUSTOMERS_SQL = "SELECT * FROM raw_customers WHERE is_current"
