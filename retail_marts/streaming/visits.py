"""Visits of users, kept up to date from a stream of events that may come late, twice or out of order.

Each batch adds the events that are new to a table of events, and the visits that
they make up among themselves to a table of fragments. Fragments of a user less than the quiet time
apart belong to one visit, whichever batches they came in, so the visits
follow from the fragments alone. Nothing is ever too late, and a batch that is repeated after a stop
replaces what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retail_marts.functions.money import cents, from_cents
from retail_marts.session import stream_path
from retail_marts.streaming.sales_stream import append_new_rows

EVENTS = (
    T.StructType()
    .add("event_id", T.LongType())
    .add("ts", T.TimestampType())
    .add("user_id", T.LongType())
    .add("event_type", T.StringType())
    .add("value", T.DoubleType())
    .add("props", T.StringType())
)
# New events are stored by the batch that brought them and the day they happened.
NEW_EVENTS = T.StructType([*EVENTS.fields, T.StructField("batch", T.LongType()), T.StructField("arrival_day", T.DateType())])
FRAGMENTS = (
    T.StructType()
    .add("user_id", T.LongType())
    .add("visit_start", T.TimestampType())
    .add("visit_end", T.TimestampType())
    .add("events", T.LongType())
    .add("purchases", T.LongType())
    .add("cents", T.LongType())
    .add("batch", T.LongType())
)
QUIET_MINUTES = 30


def read_events_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The events of a table, which is a file or a folder of files."""
    reader = spark.readStream.schema(EVENTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def merged_visits(fragments: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Join the fragments of each user that begin less than the quiet time after all earlier ones ended."""
    by_start = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    ended = F.max(F.unix_micros("visit_end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("visit_start") - ended >= quiet_minutes * 60_000_000, F.lit(True))
    numbered = fragments.withColumn("_begins", begins.cast("int")).withColumn(
        "_visit", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        *[F.sum(name).alias(name) for name in ("events", "purchases", "cents")],
    ).drop("_visit")


def start_visits(stream: DataFrame, root: str, quiet_minutes: int = QUIET_MINUTES) -> StreamingQuery:
    """Add the new events of the stream, and their fragments of visits, to the tables under ``root``."""
    events, fragments = os.path.join(root, "events"), os.path.join(root, "fragments")

    def add(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch.select(*EVENTS.fieldNames()).dropna(subset=["user_id", "ts"]), batch_id, "ts", NEW_EVENTS, events)
        own = batch.sparkSession.read.schema(NEW_EVENTS).parquet(events).where(F.col("batch") == batch_id)
        bought = F.col("event_type") == "purchase"
        single = own.select(
            "user_id", F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"), F.lit(1).cast("long").alias("events"),
            F.coalesce(bought, F.lit(False)).cast("long").alias("purchases"),
            F.coalesce(F.when(bought, cents("value")), F.lit(0)).cast("long").alias("cents"),
        )
        merged_visits(single, quiet_minutes).write.mode("overwrite").parquet(os.path.join(fragments, f"batch={batch_id}"))

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()


def read_visits(spark: SparkSession, root: str, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """One row for each visit of the events added so far."""
    fragments = spark.read.schema(FRAGMENTS).parquet(os.path.join(root, "fragments"))
    return merged_visits(fragments.drop("batch"), quiet_minutes).select(
        "user_id", "visit_start", "visit_end", "events", "purchases", from_cents("cents").alias("purchase_value")
    )


VISIT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true)::INT AS begins
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value::DECIMAL(18,2)) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_value
FROM numbered GROUP BY user_id, visit
"""
