"""Structured Streaming over landed sales files.

Sales files are read as a stream with the declared schema, in micro-batches of
whatever size the source delivers. Progress lives in the query's checkpoint
folder, so a stopped job resumes where it left off.

``start_sales_ingest`` drops re-deliveries (rows equal in all columns, which
includes ``loaded_at``), however late they come: each batch is compared with the
clean lines that arrived on the same days, and only those days are read. A batch
writes its own folder, so one that is replayed after a stop replaces what it
wrote before.

``start_store_daily_revenue`` keeps one running total per open store-day. A
line counts when it arrives (``loaded_at``) within 96 hours of the start of its
sale day (UTC); later lines go to a side table. A store-day closes once the
stream has seen an arrival at or past that deadline, and closed days are
emitted once. Open days are state, stored as versioned tables next to the
query's checkpoint, keyed by batch id, so a replayed batch rewrites the same
state and emits the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_marts import schemas
from retail_marts.functions.dates import MICROS_PER_HOUR, day_start_micros, utc_day
from retail_marts.functions.money import cents_sum, from_cents
from retail_marts.session import stream_path
from retail_marts.sources.versioned import VersionedTables

SALES_COLUMNS = schemas.column_names(schemas.SALES_DELIVERED)
# The clean table is partitioned by the batch that wrote a line and the day it arrived.
CLEAN_SALES = T.StructType(
    [*schemas.SALES_DELIVERED.fields, T.StructField("batch", T.LongType()), T.StructField("arrival_day", T.DateType())]
)


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales lines of a table, which is a file or a folder of files."""
    reader = spark.readStream.schema(schemas.SALES_DELIVERED).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def append_new_rows(batch: DataFrame, batch_id: int, arrived: str, schema: T.StructType, table_path: str) -> None:
    """Append the rows of a batch that the table doesn't hold yet, each once, to its folder for the batch.

    Equal rows have the same time in column ``arrived``, so only the UTC days
    of the batch are compared, whatever the session's time zone. The first batch
    has nothing to be compared with, so its days are not looked up.
    """
    columns = batch.columns
    rows = batch.select("*", F.coalesce(utc_day(arrived), F.lit(dt.date(1970, 1, 1))).alias("arrival_day"))
    marked = rows.withColumn("_known", F.lit(False))
    if batch_id > 0:
        days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
        earlier = batch.sparkSession.read.schema(schema).parquet(table_path).where(
            (F.col("batch") < batch_id) & F.col("arrival_day").isin(days)
        )
        marked = marked.unionByName(earlier.drop("batch").withColumn("_known", F.lit(True)))
    fresh = marked.groupBy(*columns, "arrival_day").agg(F.max("_known").alias("_known")).where(~F.col("_known"))
    fresh.drop("_known").write.mode("overwrite").partitionBy("arrival_day").parquet(os.path.join(table_path, f"batch={batch_id}"))


def start_sales_ingest(
    stream: DataFrame, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Append each new distinct sales line to the clean table at ``table_path``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch.select(*SALES_COLUMNS), batch_id, "loaded_at", CLEAN_SALES, table_path)

    return (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_clean_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table's lines."""
    return spark.read.schema(CLEAN_SALES).parquet(table_path).select(*SALES_COLUMNS)


# ---- live daily revenue ---------------------------------------------------------

OPEN_DAYS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.LongType()),  # whole cents
    ]
)
CLOSED_DAYS = OPEN_DAYS


class StoreDailyRevenue:
    """State and outputs of the live store-by-day revenue stream under one root."""

    def __init__(self, spark: SparkSession, root: str, close_after_hours: int = 96):
        self.spark = spark
        self.root = root
        self.tables = VersionedTables(spark, os.path.join(root, "state"))
        self.close_after = close_after_hours * MICROS_PER_HOUR

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        deadline = day_start_micros("sale_date") + F.lit(self.close_after)
        on_time = F.unix_micros("loaded_at") < deadline
        prev = self.tables.latest(before=batch_id)
        if prev is None:
            open_days = self.spark.createDataFrame([], OPEN_DAYS)
            watermark = None
        else:
            open_days = self.tables.read("open_days", prev, OPEN_DAYS)
            stored = self.tables.meta(prev).get("watermark_micros")
            watermark = stored if stored is not None and stored >= 0 else None
        arrived = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        if arrived is not None:
            watermark = arrived if watermark is None else max(watermark, arrived)
        new = lines.where(on_time).groupBy("store_id", "sale_date").agg(
            F.count(F.lit(1)).alias("lines"), cents_sum("amount").alias("revenue")
        )
        totals = (
            open_days.unionByName(new.select([F.col(f.name).cast(f.dataType) for f in OPEN_DAYS.fields]))
            .groupBy("store_id", "sale_date")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(OPEN_DAYS["revenue"].dataType).alias("revenue"))
        )
        closes = day_start_micros("sale_date") + F.lit(self.close_after) <= F.lit(watermark if watermark is not None else -1)
        closed = totals.where(closes)
        self.tables.commit(
            batch_id,
            {
                "open_days": totals.where(~closes),
                "closed_days": closed,
                "late_lines": lines.where(~on_time).select(*SALES_COLUMNS),
            },
            watermark_micros=watermark if watermark is not None else -1,
        )

    def result(self) -> DataFrame:
        """Closed days emitted so far plus the days still open, one row each."""
        last = self.tables.latest()
        if last is None:
            return self.spark.createDataFrame([], OPEN_DAYS).withColumn("revenue", from_cents("revenue"))
        emitted = self.tables.read_all("closed_days", CLOSED_DAYS, last)
        still_open = self.tables.read("open_days", last, OPEN_DAYS)
        both = emitted.unionByName(still_open)
        return both.groupBy("store_id", "sale_date").agg(
            F.sum("lines").alias("lines"),
            F.coalesce(from_cents(F.sum("revenue")), F.lit(0.0)).alias("revenue"),
        )

    def late_lines(self) -> DataFrame:
        last = self.tables.latest()
        return self.tables.read_all("late_lines", schemas.SALES_DELIVERED, last if last is not None else -1)


def start_store_daily_revenue(stream: DataFrame, job: StoreDailyRevenue, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(job.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


STREAMING_STORE_DAILY_REVENUE_SQL = """
SELECT store_id, sale_date, count(*) AS lines,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM raw_sales
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
  AND epoch_us(loaded_at) < (sale_date - DATE '1970-01-01')::BIGINT * 86400000000 + 96 * 3600000000
GROUP BY store_id, sale_date
"""
