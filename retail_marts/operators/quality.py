"""Data quality over the raw layer: re-deliveries, invalid lines, orphan keys,
pricing audits, late arrivals and column profiles.

Lookups against a dimension use the dimension's distinct keys (one row per
key), so joining them to the fact never multiplies lines. Where a report only
needs counts per key, the fact is aggregated per key first and the dimension
joined to that.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.functions.dates import MICROS_PER_HOUR, hours_after_day_start, day_start_micros
from retail_marts.functions.money import as_money, line_amount, round_cents
from retail_marts.functions.text import normalized_email
from retail_marts.operators.staging import current_rows
from retail_marts.session import written

SALES_COLUMNS = schemas.column_names(schemas.SALES_DELIVERED)
_SALES_COLS_SQL = ", ".join(SALES_COLUMNS)


# ---- re-deliveries -----------------------------------------------------------


def sales_dedup(sales: DataFrame) -> DataFrame:
    """One copy of every distinct line, comparing all columns (NULL equals NULL)."""
    return sales.select(*SALES_COLUMNS).distinct()


SALES_DEDUP_SQL = "SELECT DISTINCT * FROM raw_sales"


# ---- validation and quarantine -----------------------------------------------


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """The dimension's distinct keys, written first so that Spark joins them by their real size."""
    return written(dim.select(key).distinct().withColumn(flag, F.lit(True)), "known_keys")


# Copies of one line expanded by a single task at most.
COPY_CHUNK = 100_000


def numbered_copies(sales: DataFrame) -> DataFrame:
    """Every line with ``_copy``, its number among the exact copies of that line.

    Only 8-byte hashes of the lines are counted at first. A line whose hash stands alone has no
    copy and keeps number 1 where it is. The others are counted per distinct row. A
    line with many copies is expanded in chunks of ``COPY_CHUNK`` numbers that
    are spread over tasks first, so even a line repeated a billion times is
    expanded in parallel.
    """
    hashed = sales.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias("_hash"))
    # Written, so that Spark joins the repeated hashes by their real size.
    repeated = written(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "repeated_lines")
    single = hashed.join(repeated, "_hash", "left_anti").select(*SALES_COLUMNS, F.lit(1).cast("long").alias("_copy"))
    counted = hashed.join(repeated, "_hash", "left_semi").groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.select(
        *SALES_COLUMNS, "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"),
    )
    spread = chunks.repartition(*[F.col(c) for c in SALES_COLUMNS], F.col("_chunk"))
    first = F.col("_chunk") * COPY_CHUNK + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * COPY_CHUNK)
    many = spread.select(*SALES_COLUMNS, F.explode(F.sequence(first, last)).alias("_copy"))
    return single.unionByName(many)


def sales_validation(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Every line with ``reasons``: the sorted codes of the rules it breaks.

    Codes: missing_key, unknown_customer, unknown_store, unknown_product,
    missing_measure, zero_quantity, amount_mismatch, repeated. A NULL customer
    (walk-in sale) and a negative quantity (a return) are valid. ``repeated``
    marks every copy of an exactly repeated line but one.

    Lines with copies are counted with a hash aggregate over the whole row and expanded
    back to one row per copy (``numbered_copies``); dimension keys are looked up
    in their distinct key sets.
    """
    lines = (
        numbered_copies(sales)
        .join(_known_keys(customers, "customer_id", "_c"), "customer_id", "left")
        .join(_known_keys(stores, "store_id", "_s"), "store_id", "left")
        .join(_known_keys(products, "product_id", "_p"), "product_id", "left")
    )
    c = F.col
    measures_present = c("quantity").isNotNull() & c("unit_price").isNotNull() & c("amount").isNotNull()
    mismatch = F.abs(as_money("amount") - as_money("unit_price") * c("quantity").cast("decimal(18,0)"))
    rules = [
        ("missing_key", c("store_id").isNull() | c("product_id").isNull() | c("sale_date").isNull()),
        ("unknown_customer", c("customer_id").isNotNull() & c("_c").isNull()),
        ("unknown_store", c("store_id").isNotNull() & c("_s").isNull()),
        ("unknown_product", c("product_id").isNotNull() & c("_p").isNull()),
        ("missing_measure", ~measures_present),
        ("zero_quantity", c("quantity") == 0),
        ("amount_mismatch", measures_present & (mismatch > F.lit(Decimal("0.005")))),
        ("repeated", c("_copy") > 1),
    ]
    reasons = F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    )
    return lines.select(*SALES_COLUMNS, reasons.alias("reasons"))


_VALIDATED_SQL = f"""
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY {_SALES_COLS_SQL}) AS copy_no FROM raw_sales
), r AS (
    SELECT {_SALES_COLS_SQL}, list_sort(list_distinct([
        CASE WHEN store_id IS NULL OR product_id IS NULL OR sale_date IS NULL THEN 'missing_key' END,
        CASE WHEN customer_id IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id) THEN 'unknown_customer' END,
        CASE WHEN store_id IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM raw_stores t WHERE t.store_id = s.store_id) THEN 'unknown_store' END,
        CASE WHEN product_id IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM raw_products p WHERE p.product_id = s.product_id) THEN 'unknown_product' END,
        CASE WHEN quantity IS NULL OR unit_price IS NULL OR amount IS NULL THEN 'missing_measure' END,
        CASE WHEN quantity = 0 THEN 'zero_quantity' END,
        CASE WHEN abs(amount::DECIMAL(18,2) - unit_price::DECIMAL(18,2) * quantity) > 0.005
             THEN 'amount_mismatch' END,
        CASE WHEN copy_no > 1 THEN 'repeated' END
    ])) AS reasons
    FROM s
)
SELECT * FROM r
"""
SALES_QUARANTINE_SQL = f"SELECT * FROM ({_VALIDATED_SQL}) WHERE len(reasons) > 0"
CLEAN_SALES_SQL = f"SELECT {_SALES_COLS_SQL} FROM ({_VALIDATED_SQL}) WHERE len(reasons) = 0"


# ---- referential health ------------------------------------------------------


def orphan_key_report(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Per foreign key of the fact: NULL, unknown and retired lines, unknown ids."""

    def one(key: str, dim: DataFrame, history: bool) -> DataFrame:
        per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
        status = dim.groupBy(key).agg(
            (F.count_if(F.col("is_current")) > 0 if history else F.lit(True)).alias("_current")
        )
        j = per_key.join(status, key, "left")
        unknown = F.col(key).isNotNull() & F.col("_current").isNull()
        retired = (
            F.coalesce(F.sum(F.when(F.col("_current") == F.lit(False), F.col("_lines"))), F.lit(0))
            if history
            else F.lit(None)
        )
        return j.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_lines"))), F.lit(0)).alias("null_lines"),
            F.coalesce(F.sum(F.when(unknown, F.col("_lines"))), F.lit(0)).alias("unknown_lines"),
            F.count_if(unknown).alias("unknown_ids"),
            retired.cast("long").alias("retired_lines"),
        ).select(F.lit(key).alias("key_column"), "*")

    return (
        one("customer_id", customers, True)
        .unionByName(one("store_id", stores, True))
        .unionByName(one("product_id", products, False))
    )


def _orphan_sql(key: str, dim: str, history: bool) -> str:
    current = "bool_or(coalesce(is_current, false))" if history else "true"
    retired = (
        f"count(*) FILTER (WHERE d.k IS NOT NULL AND NOT d.cur)" if history else "NULL::BIGINT"
    )
    return f"""
SELECT '{key}' AS key_column,
       count(*) FILTER (WHERE s.{key} IS NULL) AS null_lines,
       count(*) FILTER (WHERE s.{key} IS NOT NULL AND d.k IS NULL) AS unknown_lines,
       count(DISTINCT s.{key}) FILTER (WHERE s.{key} IS NOT NULL AND d.k IS NULL) AS unknown_ids,
       {retired} AS retired_lines
FROM raw_sales s LEFT JOIN (SELECT {key} AS k, {current} AS cur FROM {dim} GROUP BY {key}) d
  ON s.{key} = d.k"""


ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    [
        _orphan_sql("customer_id", "raw_customers", True),
        _orphan_sql("store_id", "raw_stores", True),
        _orphan_sql("product_id", "raw_products", False),
    ]
)


# ---- pricing audits --------------------------------------------------------


def amount_consistency_check(sales: DataFrame) -> DataFrame:
    """Lines whose amount differs from unit price times quantity, rounded to cents,
    by more than half a cent."""
    expected = line_amount("unit_price", "quantity")
    return (
        sales.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("amount").isNotNull())
        .select("transaction_id", "product_id", "quantity", "unit_price", "amount", expected.alias("_exp"))
        .where(F.abs(as_money("amount") - F.col("_exp")) > F.lit(Decimal("0.005")))
        .select(
            "transaction_id", "product_id", "quantity", "unit_price", "amount",
            F.col("_exp").cast("double").alias("expected_amount"),
        )
    )


AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT transaction_id, product_id, quantity, unit_price, amount,
       round(unit_price::DECIMAL(18,2) * quantity, 2)::DOUBLE AS expected_amount
FROM raw_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND amount IS NOT NULL
  AND abs(amount::DECIMAL(18,2) - round(unit_price::DECIMAL(18,2) * quantity, 2)) > 0.005
"""


def price_deviation_audit(sales: DataFrame, products: DataFrame, low: str = "0.9") -> DataFrame:
    """Lines priced below ``low`` times list price (rounded to cents) or above list price."""
    prices = products.where(F.col("base_price").isNotNull()).select("product_id", "base_price")
    lines = sales.where(F.col("unit_price").isNotNull()).select("transaction_id", "product_id", "unit_price")
    floor = round_cents(as_money("base_price") * F.lit(Decimal(low)))
    unit = as_money("unit_price")
    return (
        lines.join(prices, "product_id")
        .where((unit < floor) | (unit > as_money("base_price")))
        .select(
            "transaction_id", "product_id", "unit_price", "base_price",
            (F.col("unit_price") / F.col("base_price")).alias("price_ratio"),
        )
    )


PRICE_DEVIATION_AUDIT_SQL = """
SELECT s.transaction_id, s.product_id, s.unit_price, p.base_price,
       s.unit_price / p.base_price AS price_ratio
FROM raw_sales s JOIN raw_products p ON s.product_id = p.product_id
WHERE s.unit_price IS NOT NULL AND p.base_price IS NOT NULL
  AND (s.unit_price::DECIMAL(18,2) < round(p.base_price::DECIMAL(18,2) * 0.9, 2)
       OR s.unit_price::DECIMAL(18,2) > p.base_price::DECIMAL(18,2))
"""


# ---- arrival times -----------------------------------------------------------


def late_arrival_report(sales: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per trading day: lines, lines that arrived more than ``late_hours`` after the
    day began (UTC), their share, and the longest delay in hours."""
    delay_micros = F.unix_micros("loaded_at") - day_start_micros("sale_date")
    late = delay_micros > F.lit(late_hours * MICROS_PER_HOUR)
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.max(hours_after_day_start("loaded_at", "sale_date")).alias("max_delay_hours"),
        )
        .select(
            "sale_date", "lines", "late_lines",
            (F.col("late_lines") / F.col("lines")).alias("late_share"),
            "max_delay_hours",
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
    SELECT sale_date,
           epoch_us(loaded_at) - (sale_date - DATE '1970-01-01')::BIGINT * 86400000000 AS us
    FROM raw_sales WHERE sale_date IS NOT NULL
)
SELECT sale_date, count(*) AS lines, count(*) FILTER (WHERE us > 48 * 3600000000) AS late_lines,
       count(*) FILTER (WHERE us > 48 * 3600000000) / count(*) AS late_share,
       max(us / 3600000000.0) AS max_delay_hours
FROM d GROUP BY sale_date
"""


# ---- profiles ----------------------------------------------------------------


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs and exact distinct non-NULL values.

    Each column is read and counted by itself, so a task holds values of one column only.
    """
    counts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count")
        for name, df in tables.items()
        for c in df.columns
    ]
    return reduce(DataFrame.unionByName, counts)


PROFILED_TABLES = {
    "raw_customers": schemas.column_names(schemas.CUSTOMERS),
    "raw_stores": schemas.column_names(schemas.STORES),
    "raw_products": schemas.column_names(schemas.PRODUCTS),
    "raw_sales": schemas.column_names(schemas.SALES_DELIVERED),
    "raw_customer_updates": schemas.column_names(schemas.CUSTOMER_UPDATES),
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in PROFILED_TABLES.items()
    for c in cols
)


def email_normalized_duplicates(customers: DataFrame) -> DataFrame:
    """Addresses shared by several current customers once case and surrounding
    white space are ignored."""
    keyed = (
        current_rows(customers)
        .select("customer_id", "email", normalized_email("email").alias("normalized_email"))
        .where(F.col("normalized_email").isNotNull())
    )
    return (
        keyed.groupBy("normalized_email")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("email").alias("variants"),
        )
        .where(F.col("customers") > 1)
    )


EMAIL_NORMALIZED_DUPLICATES_SQL = r"""
WITH e AS (
    SELECT customer_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email
    FROM raw_customers WHERE is_current AND email IS NOT NULL
)
SELECT normalized_email, count(DISTINCT customer_id) AS customers, count(DISTINCT email) AS variants
FROM e WHERE normalized_email <> ''
GROUP BY normalized_email HAVING count(DISTINCT customer_id) > 1
"""


def customers_without_purchases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Current customers with no sales line, with their earliest signup date."""
    buyers = sales.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        current_rows(customers)
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .join(buyers, "customer_id", "left_anti")
    )


CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT customer_id, min(signup_date) AS signup_date
FROM raw_customers c
WHERE is_current AND NOT EXISTS (SELECT 1 FROM raw_sales s WHERE s.customer_id = c.customer_id)
GROUP BY customer_id
"""


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalog products that no sales line refers to."""
    sold = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.select("product_id", "product_name", "category", "base_price").join(
        sold, "product_id", "left_anti"
    )


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name, category, base_price FROM raw_products p
WHERE NOT EXISTS (SELECT 1 FROM raw_sales s WHERE s.product_id = p.product_id)
"""
