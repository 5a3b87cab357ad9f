"""Upkeep of the customer history: repair of its versions and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.scd2 import DIMENSION_COLUMNS, LATEST_CUSTOMER_UPDATE_SQL, latest_customer_update


def scd2_history_repair(customers: DataFrame) -> DataFrame:
    """The history with at most one version of a customer in force on any day.

    Versions that end before they begin go. Of several with one first day, the
    current one stays, else the one that ends last. Each version then ends where
    the next begins, and only a last one without an end, or marked as current, is
    current. A retired customer's last version keeps its end.
    """
    last_end_first = F.struct(
        F.coalesce("is_current", F.lit(False)).alias("current"), F.col("valid_to").isNull().alias("open"),
        "valid_to", "tier", "email", "customer_name", "signup_date",
    )
    kept = (
        customers.where("valid_to IS NULL OR valid_to > valid_from")
        .groupBy("customer_id", "valid_from")
        .agg(F.max(last_end_first).alias("_v"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    stays = F.col("_next").isNull() & (F.col("_v.current") | F.col("_v.open"))
    return kept.withColumn("_next", following).select(
        "customer_id", "_v.customer_name", "_v.email", "_v.signup_date", "_v.tier", "valid_from",
        F.when(~stays, F.coalesce("_next", "_v.valid_to")).alias("valid_to"),
        stays.alias("is_current"),
    )


SCD2_HISTORY_REPAIR_SQL = """
WITH one AS (
    SELECT * FROM raw_customers WHERE valid_to IS NULL OR valid_to > valid_from
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY coalesce(is_current, false) DESC,
        valid_to DESC NULLS FIRST, tier DESC NULLS LAST, email DESC NULLS LAST, customer_name DESC NULLS LAST,
        signup_date DESC NULLS LAST) = 1
), n AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS following FROM one
)
SELECT customer_id, customer_name, email, signup_date, tier, valid_from,
       CASE WHEN following IS NOT NULL THEN following WHEN is_current THEN NULL ELSE valid_to END AS valid_to,
       following IS NULL AND (coalesce(is_current, false) OR valid_to IS NULL) AS is_current
FROM n
"""


def deleted_customers(updates: DataFrame) -> DataFrame:
    """Ids of customers whose latest change is a delete."""
    return latest_customer_update(updates).where(F.col("change_type") == "delete").select("customer_id")


def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """All rows; those of ``erased`` customers (one row for each id) lose their name and email."""
    marked = rows.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    personal = ("customer_name", "email")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns])


def customer_erasure(customers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customer history and the change feed without names and emails of deleted customers.

    Keys and all other columns stay, so sales totals do not change.
    """
    erased = deleted_customers(updates)
    return without_personal_data(customers.select(*DIMENSION_COLUMNS), erased), without_personal_data(updates, erased)


CUSTOMER_ERASURE_SQL = f"""
WITH erased AS (SELECT customer_id FROM ({LATEST_CUSTOMER_UPDATE_SQL}) WHERE change_type = 'delete')
SELECT customer_id,
       CASE WHEN customer_id NOT IN (FROM erased) THEN customer_name END AS customer_name,
       CASE WHEN customer_id NOT IN (FROM erased) THEN email END AS email,
       signup_date, tier, valid_from, valid_to, is_current
FROM raw_customers
"""
