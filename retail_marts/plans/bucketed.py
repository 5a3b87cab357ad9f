"""The sales fact stored by customer, so that building customer metrics moves no sales line.

A build of customer metrics from plain files sends all lines over the network to
bring each customer's together. Here that happens once, when the lines are
stored: each bucket holds all lines of its customers, sorted, and every later build reads a
bucket in one task and adds it up there.

A bucket can't be divided, so lines that would overfill one are stored apart, in
no particular order: those without a customer, and those of customers with more
lines than ``LARGEST`` average buckets. Their totals are added up the usual way.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.operators.metrics import CUSTOMER_METRICS, customer_metrics, dimension_metrics, fact_totals
from retail_marts.sources.sinks import ensure_namespace

LARGEST = 0.5
KEY = "customer_id"


@dataclass(frozen=True)
class SalesByCustomer:
    """A stored fact: the catalog table of its buckets, and the folder of the lines stored apart."""

    spark: SparkSession
    table: str
    apart: str

    @property
    def bucketed(self) -> DataFrame:
        return self.spark.table(self.table)

    @property
    def lines(self) -> DataFrame:
        """All sales lines."""
        return self.bucketed.unionByName(self.spark.read.schema(self.bucketed.schema).parquet(self.apart))

    def customer_metrics(self, customers: DataFrame) -> DataFrame:
        """The customer metric model over the stored fact."""
        apart = self.spark.read.schema(self.bucketed.schema).parquet(self.apart).where(F.col(KEY).isNotNull())
        if apart.isEmpty():
            return customer_metrics(self.bucketed, customers)
        totals = fact_totals(self.bucketed, CUSTOMER_METRICS).unionByName(fact_totals(apart, CUSTOMER_METRICS))
        return dimension_metrics(totals, customers, CUSTOMER_METRICS)


def _large_customers(sales: DataFrame, buckets: int) -> DataFrame:
    """Customers with more than ``LARGEST`` average buckets of lines; there are fewer than ``buckets / LARGEST``."""
    counts = sales.groupBy(KEY).agg(F.count(F.lit(1)).alias("lines")).where(F.col(KEY).isNotNull())
    return counts.where(F.col("lines") > LARGEST * sales.count() / buckets).select(KEY, F.lit(True).alias("_large"))


def store_by_customer(
    sales: DataFrame, folder: str, table: str, buckets: int | None = None, namespace: str = "warehouse", location_root: str | None = None
) -> SalesByCustomer:
    """Store all lines by customer in a new ``folder`` and name its buckets ``namespace.table`` in the catalog.

    Another session can name the same folder again with ``open_by_customer``.
    """
    spark = sales.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = sales.join(F.broadcast(_large_customers(sales, buckets)), KEY, "left").select(*sales.columns, "_large")
    is_apart = F.col(KEY).isNull() | F.col("_large").isNotNull()
    marked.where(is_apart).drop("_large").write.parquet(os.path.join(folder, "apart"))
    ensure_namespace(spark, namespace, location_root)
    # Dealt by the same hash as the buckets, each task writes one file.
    own = marked.where(~is_apart).drop("_large").repartition(buckets, KEY)
    own.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", os.path.join(folder, "buckets")).saveAsTable(f"{namespace}.{table}")
    return SalesByCustomer(spark, f"{namespace}.{table}", os.path.join(folder, "apart"))


def open_by_customer(spark: SparkSession, folder: str, table: str, buckets: int, namespace: str = "warehouse") -> SalesByCustomer:
    """Name a stored fact in this session's catalog; ``buckets`` must be the number it was stored with."""
    ensure_namespace(spark, namespace)
    path = os.path.join(folder, "buckets")
    columns = spark.read.parquet(os.path.join(folder, "apart")).schema.toDDL()
    spark.sql(
        f"CREATE TABLE {namespace}.{table} ({columns}) USING parquet "
        f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return SalesByCustomer(spark, f"{namespace}.{table}", os.path.join(folder, "apart"))
