"""The three metric models and the per-key sales totals under them.

Every model has the same shape: aggregate the sales fact by one key, then
left-join a dimension to those totals and turn missing measures into zeros.

    Project [attributes, zero-filled measures]
    +- Join LeftOuter on key
       :- Filter is_current <- Scan dimension
       +- Aggregate by key  <- Scan sales (needed columns only)

The aggregate is written below the join on purpose: Catalyst does not push an
aggregate under a join, and aggregating first shrinks the fact to one row per
key before any join. The fact side is pre-aggregated map-side; a distinct count
is planned by Spark as a partial aggregate on (key, distinct column), so a
hot key is spread over many tasks before the final merge. Each distinct count has
an aggregate of its own: several in one would make a copy of every line for each,
and a task would hold them all at once. The join is left to
Spark's planner and adaptive execution: the totals side has one row per key, so
it is broadcast only when the runtime size is under the broadcast threshold,
and sort-merge joined otherwise.

Measures are SQL expression strings so that one definition serves both the
DataFrame code and the catalog views published over the staging layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import MONEY_MEAN_SQL as _MONEY_MEAN
from retail_marts.functions.money import MONEY_SUM_SQL as _MONEY_SUM
from retail_marts.operators.staging import current_rows


@dataclass(frozen=True)
class Measure:
    name: str
    sql: str
    # Literal SQL put in place of NULL after the dimension join; None keeps NULL.
    fill: str | None


@dataclass(frozen=True)
class MetricModel:
    name: str
    key: str
    dimension: str
    attributes: tuple[str, ...]
    measures: tuple[Measure, ...]
    current_only: bool

    @property
    def aggregates(self) -> list[list[Measure]]:
        """The measures by aggregate: one distinct count in each, all others with the first."""
        distinct = [m for m in self.measures if "DISTINCT" in m.sql]
        plain = [m for m in self.measures if m not in distinct]
        return [distinct[:1] + plain, *[[m] for m in distinct[1:]]]

    @property
    def fills(self) -> dict[str, str]:
        return {m.name: m.fill for m in self.measures if m.fill is not None}


CUSTOMER_METRICS = MetricModel(
    name="customer_metrics",
    key="customer_id",
    dimension="stg_customers",
    attributes=("customer_name", "email", "tier", "signup_date"),
    measures=(
        Measure("total_purchases", "count(DISTINCT transaction_id)", "0"),
        Measure("lifetime_value", _MONEY_SUM, "0.0D"),
        Measure("first_purchase_date", "min(sale_date)", None),
        Measure("last_purchase_date", "max(sale_date)", None),
        Measure("avg_purchase_amount", _MONEY_MEAN, "0.0D"),
    ),
    current_only=True,
)

STORE_METRICS = MetricModel(
    name="store_metrics",
    key="store_id",
    dimension="stg_stores",
    attributes=("store_name", "location", "store_type", "opened_date"),
    measures=(
        Measure("total_sales", "count(DISTINCT transaction_id)", "0"),
        Measure("unique_customers", "count(DISTINCT customer_id)", "0"),
        Measure("total_revenue", _MONEY_SUM, "0.0D"),
        Measure("avg_sale_amount", _MONEY_MEAN, "0.0D"),
        Measure("first_sale_date", "min(sale_date)", None),
        Measure("last_sale_date", "max(sale_date)", None),
    ),
    current_only=True,
)

PRODUCT_METRICS = MetricModel(
    name="product_metrics",
    key="product_id",
    dimension="stg_products",
    attributes=("product_name", "category", "base_price"),
    measures=(
        Measure("times_sold", "count(DISTINCT transaction_id)", "0"),
        Measure("total_quantity_sold", "sum(quantity)", "0"),
        Measure("total_revenue", _MONEY_SUM, "0.0D"),
        Measure("unique_customers", "count(DISTINCT customer_id)", "0"),
        Measure("stores_sold_in", "count(DISTINCT store_id)", "0"),
    ),
    current_only=False,
)

MODELS = {m.name: m for m in (CUSTOMER_METRICS, STORE_METRICS, PRODUCT_METRICS)}


def fact_totals(sales: DataFrame, model: MetricModel) -> DataFrame:
    """Per-key totals over the sales fact alone, one row per key value (NULL included)."""
    totals, *others = [
        sales.groupBy(model.key).agg(*[F.expr(m.sql).alias(m.name) for m in measures]) for measures in model.aggregates
    ]
    for other in others:
        other = other.withColumnRenamed(model.key, "_key")
        totals = totals.join(other, F.col(model.key).eqNullSafe(F.col("_key"))).drop("_key")
    return totals.select(model.key, *[m.name for m in model.measures])


def customer_sales(sales: DataFrame) -> DataFrame:
    """Per customer: distinct transactions, money total and mean, first and last day."""
    return fact_totals(sales, CUSTOMER_METRICS)


def store_sales(sales: DataFrame) -> DataFrame:
    """Per store: distinct transactions and customers, money total and mean, dates."""
    return fact_totals(sales, STORE_METRICS)


def product_sales(sales: DataFrame) -> DataFrame:
    """Per product: distinct transactions, customers and stores; units and revenue."""
    return fact_totals(sales, PRODUCT_METRICS)


def dimension_left_join(dim: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Keep every dimension row; attach its key's totals, NULL when it has none."""
    return dim.join(totals, on=key, how="left")


def zero_fill(df: DataFrame, fills: dict[str, str]) -> DataFrame:
    """Replace NULL with the given literal in the named columns only."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.expr(fills[c])).alias(c) if c in fills else F.col(c)
            for c in df.columns
        ]
    )


def dimension_metrics(totals: DataFrame, dim: DataFrame, model: MetricModel) -> DataFrame:
    """Attach per-key totals to the members of a dimension, as the metric model states."""
    members = current_rows(dim) if model.current_only else dim
    members = members.select(model.key, *model.attributes)
    filled = zero_fill(dimension_left_join(members, totals, model.key), model.fills)
    return filled.select(model.key, *model.attributes, *[m.name for m in model.measures])


def metric_model(sales: DataFrame, dim: DataFrame, model: MetricModel) -> DataFrame:
    """Evaluate a metric model over a sales fact and its dimension."""
    return dimension_metrics(fact_totals(sales, model), dim, model)


def customer_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime value and purchase history of every current customer row."""
    return metric_model(sales, customers, CUSTOMER_METRICS)


def store_metrics(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, customer reach and trading dates of every current store row."""
    return metric_model(sales, stores, STORE_METRICS)


def product_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Volume, revenue and reach of every catalog product."""
    return metric_model(sales, products, PRODUCT_METRICS)


def metric_view_sql(model: MetricModel, namespace: str) -> str:
    """Spark SQL text of a metric model over the staging views in ``namespace``."""
    totals = [
        f"(SELECT {model.key}, {', '.join(f'{m.sql} AS {m.name}' for m in measures)}\n"
        f"    FROM {namespace}.stg_sales GROUP BY {model.key}) t{n}"
        for n, measures in enumerate(model.aggregates)
    ]
    joined = "".join(f"\nLEFT JOIN {t} ON d.{model.key} = t{n}.{model.key}" for n, t in enumerate(totals))
    source = {m.name: f"t{n}" for n, measures in enumerate(model.aggregates) for m in measures}
    outputs = ",\n    ".join(
        f"coalesce({source[m.name]}.{m.name}, {m.fill}) AS {m.name}" if m.fill is not None else f"{source[m.name]}.{m.name}"
        for m in model.measures
    )
    where = "WHERE d.is_current" if model.current_only else ""
    attrs = ", ".join(f"d.{a}" for a in (model.key, *model.attributes))
    return f"""
SELECT {attrs},
    {outputs}
FROM {namespace}.{model.dimension} d{joined}
{where}
"""


# Reference SQL (DuckDB) for the models and the fact totals.
CUSTOMER_SALES_SQL = """
SELECT customer_id,
       count(DISTINCT transaction_id) AS total_purchases,
       sum(amount::DECIMAL(18,2))::DOUBLE AS lifetime_value,
       min(sale_date) AS first_purchase_date,
       max(sale_date) AS last_purchase_date,
       sum(amount::DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_purchase_amount
FROM raw_sales
GROUP BY customer_id
"""

STORE_SALES_SQL = """
SELECT store_id,
       count(DISTINCT transaction_id) AS total_sales,
       count(DISTINCT customer_id) AS unique_customers,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
       sum(amount::DECIMAL(18,2))::DOUBLE / nullif(count(amount), 0) AS avg_sale_amount,
       min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date
FROM raw_sales
GROUP BY store_id
"""

PRODUCT_SALES_SQL = """
SELECT product_id,
       count(DISTINCT transaction_id) AS times_sold,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT store_id) AS stores_sold_in
FROM raw_sales
GROUP BY product_id
"""

CUSTOMER_METRICS_SQL = f"""
WITH t AS ({CUSTOMER_SALES_SQL})
SELECT c.customer_id, c.customer_name, c.email, c.tier, c.signup_date,
       coalesce(t.total_purchases, 0)::BIGINT AS total_purchases,
       coalesce(t.lifetime_value, 0.0) AS lifetime_value,
       t.first_purchase_date, t.last_purchase_date,
       coalesce(t.avg_purchase_amount, 0.0) AS avg_purchase_amount
FROM raw_customers c LEFT JOIN t ON c.customer_id = t.customer_id
WHERE c.is_current
"""

STORE_METRICS_SQL = f"""
WITH t AS ({STORE_SALES_SQL})
SELECT s.store_id, s.store_name, s.location, s.store_type, s.opened_date,
       coalesce(t.total_sales, 0)::BIGINT AS total_sales,
       coalesce(t.unique_customers, 0)::BIGINT AS unique_customers,
       coalesce(t.total_revenue, 0.0) AS total_revenue,
       coalesce(t.avg_sale_amount, 0.0) AS avg_sale_amount,
       t.first_sale_date, t.last_sale_date
FROM raw_stores s LEFT JOIN t ON s.store_id = t.store_id
WHERE s.is_current
"""

PRODUCT_METRICS_SQL = f"""
WITH t AS ({PRODUCT_SALES_SQL})
SELECT p.product_id, p.product_name, p.category, p.base_price,
       coalesce(t.times_sold, 0)::BIGINT AS times_sold,
       coalesce(t.total_quantity_sold, 0)::BIGINT AS total_quantity_sold,
       coalesce(t.total_revenue, 0.0) AS total_revenue,
       coalesce(t.unique_customers, 0)::BIGINT AS unique_customers,
       coalesce(t.stores_sold_in, 0)::BIGINT AS stores_sold_in
FROM raw_products p LEFT JOIN t ON p.product_id = t.product_id
"""
