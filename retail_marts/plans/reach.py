"""How many different customers a store reached in any range of days, from stored daily summaries.

Customers of several days can't be added up, since many come back. Each store and day
therefore keeps a sketch of its customers. Sketches of any days can be united, and the
union estimates how many different customers they hold. Sales lines are read
once, when their day is summarised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.session import written

# A sketch of 2^14 registers is off by 0.8 % as a rule; one of few customers is small and exact.
REGISTERS_LOG2 = 14
PERIODS = ("month", "quarter", "year")


def daily_reach(sales: DataFrame) -> DataFrame:
    """(store_id, day, lines, customers): lines of every store and day, and the sketch of their customers."""
    known = sales.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    return known.groupBy("store_id", F.col("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("customers")
    )


def _reach() -> tuple[Column, Column]:
    approx = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return F.sum("lines").alias("lines"), approx.alias("approx_customers")


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(store_id, lines, approx_customers) of every store with lines from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(first, last)).groupBy("store_id").agg(*_reach())


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """The reach of every store in each month, quarter and year with lines.

    Quarters and years are united from months, so each daily sketch is read once.
    """
    month = F.trunc("day", "month").cast("date").alias("day")
    union = F.hll_union_agg("customers").alias("customers")
    monthly = written(summaries.groupBy("store_id", month).agg(F.sum("lines").alias("lines"), union), "store_reach")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).cast("date").alias("period_start")) for p in PERIODS])
    every = monthly.select("store_id", F.explode(starts).alias("_p"), "lines", "customers").select("store_id", "_p.*", "lines", "customers")
    return every.groupBy("store_id", "period", "period_start").agg(*_reach())


def store_reach_by_period(sales: DataFrame) -> DataFrame:
    """Store the daily summaries, then tell the reach by month, quarter and year from them."""
    return reach_by_period(written(daily_reach(sales), "daily_reach"))
