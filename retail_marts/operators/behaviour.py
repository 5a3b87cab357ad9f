"""How customers come back, how demand follows prices, and when a store's trade changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import cents_sum, from_cents
from retail_marts.operators.analytics import customer_first_store


def repeat_purchase_curves(sales: DataFrame) -> DataFrame:
    """For each store, the share of its new customers who haven't bought again after so many days (a product-limit estimate).

    A customer belongs to the store of the first purchase and returns with the next day of
    purchase at any store. One who hasn't returned counts as at risk up to the last
    day of all sales, so that recent customers don't make the store look worse.
    """
    lines = sales.select("customer_id", "sale_date").dropna()
    first = customer_first_store(sales).select("customer_id", "first_sale_date", "first_store_id")
    days = lines.distinct()
    second = days.join(first, "customer_id").where(F.col("sale_date") > F.col("first_sale_date"))
    second = second.groupBy("customer_id").agg(F.min("sale_date").alias("next_sale_date"))
    last_day = sales.agg(F.max("sale_date")).first()[0]
    time = F.datediff(F.coalesce("next_sale_date", F.lit(last_day).cast("date")), "first_sale_date")
    counts = (
        first.join(second, "customer_id", "left")
        .groupBy("first_store_id", time.alias("days"))
        .agg(F.count(F.lit(1)).alias("left"), F.count("next_sale_date").alias("returned"))
    )
    store = Window.partitionBy("first_store_id").orderBy("days")
    at_risk = F.sum("left").over(store.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # A product over rows is a sum of logarithms; once all have returned, it is 0.
    stay = 1 - F.col("returned") / F.col("at_risk")
    upto = store.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.when(F.min(stay).over(upto) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(stay > 0, F.ln(stay))).over(upto)))
    rows = counts.withColumn("at_risk", at_risk).withColumn("not_returned", share).where("returned > 0")
    return rows.select("first_store_id", "days", "at_risk", "returned", "not_returned")


REPEAT_PURCHASE_CURVES_SQL = """
WITH lines AS (SELECT * FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
first AS (
    SELECT customer_id, sale_date AS first_day, store_id FROM lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, loaded_at, transaction_id, store_id NULLS LAST) = 1
),
times AS (
    SELECT f.store_id, f.customer_id, min(l.sale_date) IS NOT NULL AS back,
           coalesce(min(l.sale_date), (SELECT max(sale_date) FROM raw_sales)) - any_value(f.first_day) AS days
    FROM first f LEFT JOIN lines l ON l.customer_id = f.customer_id AND l.sale_date > f.first_day
    GROUP BY f.store_id, f.customer_id
),
counts AS (SELECT store_id, days, count(*) AS n, count(*) FILTER (back) AS returned FROM times GROUP BY store_id, days),
risks AS (SELECT *, sum(n) OVER (PARTITION BY store_id ORDER BY days DESC)::BIGINT AS at_risk FROM counts)
SELECT a.store_id AS first_store_id, a.days::INT AS days, a.at_risk, a.returned,
       (SELECT product(1 - b.returned / b.at_risk) FROM risks b
        WHERE b.store_id IS NOT DISTINCT FROM a.store_id AND b.days <= a.days) AS not_returned
FROM risks a WHERE a.returned > 0
"""


def price_elasticity(sales: DataFrame, least_weeks: int = 3) -> DataFrame:
    """By how many percent a product's weekly units change when its price rises by one percent.

    The slope of the least-squares line through the logarithms of units and mean
    price of its weeks. NULL if its price hardly ever moved. Products sold in fewer than ``least_weeks`` weeks are left out.
    """
    sold = sales.where("quantity > 0 AND unit_price > 0").where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
    weekly = sold.groupBy("product_id", F.trunc("sale_date", "week").alias("week")).agg(
        F.sum("quantity").alias("units"), (cents_sum(F.col("unit_price") * F.col("quantity")) / 100 / F.sum("quantity")).alias("price")
    )
    slope = F.round(F.regr_slope(F.ln("units"), F.ln("price")), 4)
    moved = F.max("price") >= F.min("price") * (1 + 1e-6)
    return (
        weekly.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("weeks"), F.when(moved, slope).alias("elasticity"))
        .where(F.col("weeks") >= least_weeks)
    )


PRICE_ELASTICITY_SQL = """
WITH weekly AS (
    SELECT product_id, date_trunc('week', sale_date) AS week, sum(quantity) AS units,
           sum(unit_price::DECIMAL(18,2) * quantity)::DOUBLE / sum(quantity) AS price
    FROM raw_sales WHERE quantity > 0 AND unit_price > 0 AND product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY product_id, week
)
SELECT product_id, count(*) AS weeks,
       CASE WHEN max(price) >= min(price) * (1 + 1e-6) THEN round(regr_slope(ln(units), ln(price)), 4) END AS elasticity
FROM weekly GROUP BY product_id HAVING count(*) >= 3
"""


def level_starts(revenue: np.ndarray, least_days: int, penalty: float) -> list[int]:
    """Where the levels of a series begin that together cost least: squared distances from their means, and a penalty for each further level."""
    n = len(revenue)
    centred = revenue - revenue.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    cost, before = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(min(n, least_days), n + 1):
        start = np.arange(0, max(1, end - least_days + 1))
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        costs = cost[start] + spread + penalty
        # Of equal divisions, that with the earliest last start has no more levels.
        before[end] = int(np.flatnonzero(costs <= costs.min() + 1e-11 * (1 + squares[-1]))[0])
        cost[end] = costs[before[end]]
    starts, end = [], n
    while end:
        end = int(before[end])
        starts.append(end)
    return starts[::-1]


def revenue_level_shifts(sales: DataFrame, least_days: int = 28, weight: float = 3.0) -> DataFrame:
    """Periods in which a store's usual daily revenue stayed at one level.

    Every day from a store's first to its last sale counts, days without lines as 0. A level lasts
    ``least_days`` or more; a further one must explain more than ``weight`` times the
    logarithm of the number of days, measured in the usual variation from one day to the next. A
    store is one series of its days, however many lines it has.
    """
    daily = sales.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy("store_id", "sale_date").agg(
        F.coalesce(cents_sum("amount"), F.lit(0)).alias("cents")
    )
    series = daily.groupBy("store_id").agg(
        F.min("sale_date").alias("first_day"), F.array_sort(F.collect_list(F.struct(F.unix_date("sale_date").alias("day"), "cents"))).alias("days")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for store, first, days in zip(*(c.to_pylist() for c in batch.columns)):
                cents = np.zeros(days[-1]["day"] - days[0]["day"] + 1)
                cents[[d["day"] - days[0]["day"] for d in days]] = [d["cents"] for d in days]
                steps = np.diff(cents)
                starts = [0]
                if len(cents) >= 2 * least_days:
                    starts = level_starts(cents, least_days, weight * (steps @ steps / len(steps) / 2) * np.log(len(cents)))
                out += [(store, a, b - a, cents[a:b].sum() / (b - a), first) for a, b in zip(starts, [*starts[1:], len(cents)])]
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.date32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["store_id", "start", "days", "mean", "first_day"])

    levels = series.mapInArrow(run, "store_id long, start int, days int, mean double, first_day date")
    begin = F.date_add("first_day", F.col("start"))
    return levels.select(
        "store_id", begin.alias("level_start"), F.date_add(begin, F.col("days") - 1).alias("level_end"), "days", from_cents("mean").alias("mean_revenue")
    )
