"""Incremental maintenance of metric tables as sales lines arrive.

Batches are consecutive ranges of ``loaded_at``. Exact distinct counts cannot
be updated from totals alone, so each job keeps, next to its output, the
per-basket partial aggregates of every batch. These are append-only: a batch writes
only the partials of its own lines.

* Customer metrics keep one row per (customer, basket) and batch. A batch adds its
  sums to the totals. Earlier baskets only tell which of its own are new, so just
  their keys are read, and only from files whose baskets lie in the batch's range.
  Where several batches wait, one pass over the lines sums the baskets of them all.
* Store-day revenue keeps one row per (store, day, basket) and batch, partitioned by
  sale month. The store-days that a batch touches are derived again from the
  partials of their months, and only their output rows are replaced.

Every batch is a new
version with its upper ``loaded_at`` bound recorded in the commit; a batch at
or below the recorded bound is skipped, so repeating a batch or restarting
after a stop leaves the same final tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts import schemas
from retail_marts.functions.dates import month_start
from retail_marts.functions.money import cents_sum, from_cents, money_total
from retail_marts.operators.metrics import CUSTOMER_METRICS
from retail_marts.operators.staging import current_rows
from retail_marts.sources.versioned import VersionedTables

# Money partials are kept in whole cents.
_DEC = T.LongType()


def batch_bounds(sales: DataFrame, unit: str = "month") -> list[int]:
    """Upper ``loaded_at`` bounds (epoch microseconds, exclusive) of consecutive
    batches that together cover the table, one per calendar ``unit`` (day or
    month) with arrivals. Only the bounds reach the driver: one value per batch."""
    start = F.unix_micros(F.date_trunc(unit, F.col("loaded_at")))
    units = sales.groupBy(start.alias("start")).agg(F.max(F.unix_micros("loaded_at")).alias("last")).orderBy("start").collect()
    if not units:
        return []
    return [r["start"] for r in units[1:]] + [units[-1]["last"] + 1]


def _moment(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _arrived(sales: DataFrame, lower: int, upper: int) -> DataFrame:
    """Lines loaded from ``lower`` (all earlier ones if negative) to before ``upper``.

    Bounds as timestamps reach the Parquet scan, which can skip other lines.
    """
    lines = sales.where(F.col("loaded_at") < _moment(upper))
    return lines.where(F.col("loaded_at") >= _moment(lower)) if lower >= 0 else lines


class _BatchedJob:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = VersionedTables(spark, root)
        self._state: tuple[int | None, int] | None = None

    def high_water(self) -> tuple[int | None, int]:
        """(last committed version, its upper loaded_at bound), read once per run."""
        if self._state is None:
            v = self.tables.latest()
            self._state = (None, -1) if v is None else (v, int(self.tables.meta(v)["high_water"]))
        return self._state

    def run(self, sales: DataFrame, bounds: list[int]) -> None:
        """Apply every batch whose upper bound is above the recorded one, in order."""
        self._state = None
        for upper in bounds:
            self.apply_batch(sales, upper)

    def apply_batch(self, sales: DataFrame, upper: int) -> bool:
        version, lower = self.high_water()
        if upper <= lower:
            return False
        new_version = 0 if version is None else version + 1
        self._merge(_arrived(sales, lower, upper), version, new_version, upper)
        self._state = (new_version, upper)
        return True

    def _merge(self, batch: DataFrame, version: int | None, new_version: int, upper: int) -> None:
        raise NotImplementedError


# ---- customer metrics -----------------------------------------------------------

CUSTOMER_BASKETS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("amount_sum", _DEC),
        T.StructField("amount_count", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("is_new", T.BooleanType()),
    ]
)


# Baskets of several batches: the upper bound of each one's batch, and whether it is the first of them with this basket.
WAITING_BASKETS = T.StructType(
    [*CUSTOMER_BASKETS.fields[:-1], T.StructField("is_first", T.BooleanType()), T.StructField("batch", T.LongType())]
)


def _customer_basket_partials(lines: DataFrame, *by: str) -> DataFrame:
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_id", *by)
        .agg(
            cents_sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


class IncrementalCustomerMetrics(_BatchedJob):
    """The customer_metrics table, kept up to date one batch of arrivals at a time."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        super().__init__(spark, root)
        self.members = current_rows(customers).select("customer_id", *CUSTOMER_METRICS.attributes)

    def _totals(self, baskets: DataFrame, before: DataFrame | None = None) -> DataFrame:
        """Each customer's totals with a batch added to those before it; a basket counts in the batch that brings its first line."""
        added = baskets.select(
            "customer_id",
            F.col("is_new").cast("long").alias("total_purchases"),
            F.col("amount_sum").alias("_sum"),
            F.col("amount_count").alias("_n"),
            F.col("first_date").alias("first_purchase_date"),
            F.col("last_date").alias("last_purchase_date"),
        )
        return (added if before is None else before.unionByName(added)).groupBy("customer_id").agg(
            *[F.sum(c).alias(c) for c in ("total_purchases", "_sum", "_n")],
            F.min("first_purchase_date").alias("first_purchase_date"),
            F.max("last_purchase_date").alias("last_purchase_date"),
        )

    def _metrics_for(self, totals: DataFrame) -> DataFrame:
        """Totals with the customers' attributes of today, which change without any sale."""
        j = self.members.join(totals, "customer_id", "left")
        value = from_cents("_sum")
        return j.select(
            "customer_id", *CUSTOMER_METRICS.attributes,
            F.coalesce(F.col("total_purchases"), F.lit(0).cast("long")).alias("total_purchases"),
            F.coalesce(value, F.lit(0.0)).alias("lifetime_value"),
            "first_purchase_date", "last_purchase_date",
            F.coalesce(F.try_divide(value, F.col("_n").cast("double")), F.lit(0.0)).alias("avg_purchase_amount"),
        )

    def run(self, sales: DataFrame, bounds: list[int]) -> None:
        """Apply every batch whose upper bound is above the recorded one, in order.

        Files may hold lines of many batches, so the lines of several batches are read
        once and their baskets stored by batch.
        """
        self._state = None
        stored, lower = self.high_water()
        bounds = sorted({upper for upper in bounds if upper > lower})
        if len(bounds) < 2:
            super().run(sales, bounds)
            return
        waiting = self._waiting_baskets(sales, lower, bounds, 0 if stored is None else stored + 1)
        for upper in bounds:
            version, _ = self.high_water()
            new_version = 0 if version is None else version + 1
            batch = waiting.where(F.col("batch") == upper)
            baskets = self._mark_new(batch, batch, stored).withColumn("is_new", F.col("is_new") & F.col("is_first"))
            self._add(baskets.drop("is_first", "batch"), version, new_version, upper)
            self._state = (new_version, upper)

    def _waiting_baskets(self, sales: DataFrame, lower: int, bounds: list[int], new_version: int) -> DataFrame:
        loaded, (first, *others) = F.col("loaded_at"), bounds
        batch = reduce(lambda c, upper: c.when(loaded < _moment(upper), upper), others, F.when(loaded < _moment(first), first))
        baskets = _customer_basket_partials(_arrived(sales, lower, bounds[-1]).withColumn("batch", batch), "batch")
        first_batch = F.min("batch").over(Window.partitionBy("customer_id", "transaction_id"))
        baskets = baskets.withColumn("is_first", F.col("batch") == first_batch)
        self.tables.write("waiting", new_version, baskets.hint("rebalance", "batch"), partition_by="batch")
        return self.tables.read("waiting", new_version, WAITING_BASKETS)

    def _mark_new(self, baskets: DataFrame, batch: DataFrame, version: int | None) -> DataFrame:
        """Baskets of a batch with ``is_new``: no batch up to ``version`` has brought a line of it."""
        numbered = F.col("transaction_id").isNotNull()
        if version is None:
            return baskets.withColumn("is_new", numbered)
        first, last = batch.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        earlier = self.tables.read_all("partials", CUSTOMER_BASKETS, version).where(
            F.col("is_new") & F.col("transaction_id").between(first, last)
        )
        known = earlier.select("customer_id", "transaction_id", F.lit(True).alias("known"))
        return baskets.join(known, ["customer_id", "transaction_id"], "left").withColumn("is_new", F.col("known").isNull() & numbered).drop("known")

    def _merge(self, batch: DataFrame, version: int | None, new_version: int, upper: int) -> None:
        self._add(self._mark_new(_customer_basket_partials(batch), batch, version), version, new_version, upper)

    def _add(self, baskets: DataFrame, version: int | None, new_version: int, upper: int) -> None:
        self.tables.write("partials", new_version, baskets)
        before = None if version is None else self.tables.read("totals", version)
        totals = self._totals(self.tables.read("partials", new_version, CUSTOMER_BASKETS), before)
        self.tables.commit(new_version, {"totals": totals}, high_water=upper)

    def result(self) -> DataFrame:
        v = self.tables.latest()
        if v is None:
            return self._metrics_for(self._totals(self.spark.createDataFrame([], CUSTOMER_BASKETS)))
        return self._metrics_for(self.tables.read("totals", v))


# ---- store-by-day revenue --------------------------------------------------------

DAY_BASKETS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", _DEC),
    ]
)

DAY_PARTIALS = T.StructType(DAY_BASKETS.fields + [T.StructField("sale_month", T.DateType())])

_DAY_KEY = ["store_id", "sale_date"]


def _day_basket_partials(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy(*_DAY_KEY, "transaction_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            cents_sum("amount").alias("revenue"),
        )
    )


def _daily_from(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(*_DAY_KEY).agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"),
        F.coalesce(from_cents(F.sum("revenue")), F.lit(0.0)).alias("revenue"),
    )


class IncrementalDailyRevenue(_BatchedJob):
    """A stored store-by-day revenue table, merged batch by batch."""

    def _merge(self, batch: DataFrame, version: int | None, new_version: int, upper: int) -> None:
        new = _day_basket_partials(batch).withColumn("sale_month", F.trunc("sale_date", "month"))
        self.tables.write("partials", new_version, new, partition_by="sale_month")
        new = self.tables.read("partials", new_version, DAY_PARTIALS)
        daily = _daily_from(self.spark.createDataFrame([], DAY_BASKETS)) if version is None else (
            self.tables.read("daily", version)
        )
        months = [r[0] for r in new.select("sale_month").distinct().collect()]
        touched = new.select(*_DAY_KEY).distinct()
        history = self.tables.read_all("partials", DAY_PARTIALS, new_version).where(
            F.col("sale_month").isin(months)
        )
        merged = (
            history.join(touched, _DAY_KEY, "left_semi")
            .groupBy(*_DAY_KEY, "transaction_id")
            .agg(
                F.sum("lines").alias("lines"),
                F.sum("units").alias("units"),
                F.sum("revenue").cast(_DEC).alias("revenue"),
            )
        )
        self.tables.commit(
            new_version,
            {"daily": daily.join(touched, _DAY_KEY, "left_anti").unionByName(_daily_from(merged))},
            high_water=upper,
        )

    def result(self) -> DataFrame:
        v = self.tables.latest()
        if v is None:
            return _daily_from(self.spark.createDataFrame([], DAY_BASKETS))
        return self.tables.read("daily", v)


# ---- sales lines by month -------------------------------------------------------

MONTHLY_LINES = T.StructType(
    [*schemas.SALES_DELIVERED.fields, T.StructField("month", T.StringType()), T.StructField("version", T.LongType())]
)


class MonthlySales(_BatchedJob):
    """Sales lines as delivered, stored by the month of their sale date; lines without one form a month.

    A batch writes the months its lines belong to, whole, as a new version. A
    commit lists the version that holds each month, so other months stay where
    they are, and a batch that was stopped leaves the earlier table readable.
    Lists of months are short and are sent to the lines; a shuffle by month would bring
    all lines of a month to one task.
    """

    def lines(self, version: int) -> DataFrame:
        stored = self.spark.read.schema(MONTHLY_LINES).parquet(os.path.join(self.tables.root, "lines"))
        return stored.join(F.broadcast(self.tables.read("months", version)), ["month", "version"])

    def _merge(self, batch: DataFrame, version: int | None, new_version: int, upper: int) -> None:
        month = F.coalesce(F.substring(F.col("sale_date").cast("string"), 1, 7), F.lit("none"))
        columns = schemas.column_names(schemas.SALES_DELIVERED)
        whole = batch.select(*columns, month.alias("month"))
        months = touched = whole.select("month").distinct().withColumn("version", F.lit(new_version).cast("long"))
        if version is not None:
            whole = whole.unionByName(self.lines(version).join(F.broadcast(touched.select("month")), "month", "left_semi").select(*columns, "month"))
            months = touched.unionByName(self.tables.read("months", version).join(touched, "month", "left_anti"))
        self.tables.write("lines", new_version, whole.hint("rebalance", "month"), partition_by="month")
        self.tables.commit(new_version, {"months": months}, high_water=upper)

    def result(self) -> DataFrame:
        v = self.tables.latest()
        if v is None:
            return self.spark.createDataFrame([], schemas.SALES_DELIVERED)
        return self.lines(v).select(*schemas.column_names(schemas.SALES_DELIVERED))


def months_changed(lines: DataFrame, cut_off: int) -> DataFrame:
    """Per sale month: lines and revenue, those loaded from ``cut_off`` (epoch microseconds) on, and the revenue before."""
    late = F.unix_micros("loaded_at") >= cut_off
    return lines.groupBy(month_start("sale_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        money_total(F.when(~late, F.col("amount"))).alias("revenue_before"),
        money_total("amount").alias("revenue"),
    )


LATE_SALES_BACKFILL_SQL = """
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2025-01-01') AS late_lines,
       coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE loaded_at < TIMESTAMP '2025-01-01'), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM raw_sales GROUP BY 1
"""
