"""Keep the customer history current by merging the change feed as it arrives.

Each micro-batch of the feed is appended to a stored copy of the feed, then
only the customers it touches are re-derived: their rows of the base
dimension merged with every stored change of theirs
(``retail_marts.operators.scd2.scd2_customer_merge``). A change that arrives
after a later one for the same customer is therefore still placed by its
``updated_at``, and re-delivered rows change nothing. Untouched customers are
carried over from the previous version. Versions are keyed by batch id, so a
restarted query that replays a batch rewrites that same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_marts import schemas
from retail_marts.operators.scd2 import DIMENSION_COLUMNS, scd2_customer_merge
from retail_marts.session import stream_path
from retail_marts.sources.versioned import VersionedTables


def read_updates_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The changes in a feed table, which is a file or a folder of files."""
    reader = spark.readStream.schema(schemas.CUSTOMER_UPDATES).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


class CustomerHistoryMerge:
    """Merges feed batches into versions of the customer history under ``root``."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.spark = spark
        self.base = base.select(*DIMENSION_COLUMNS)
        self.tables = VersionedTables(spark, root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.tables.latest(before=batch_id)
        history = self.base if prev is None else self.tables.read("dimension", prev, schemas.CUSTOMERS)
        # The batch's rows first, so the merge below sees them with earlier ones.
        self.tables.write("feed", batch_id, batch.select(*schemas.column_names(schemas.CUSTOMER_UPDATES)))
        feed = self.tables.read_all("feed", schemas.CUSTOMER_UPDATES, batch_id)
        touched = batch.select("customer_id").distinct()
        merged = scd2_customer_merge(
            self.base.join(touched, "customer_id", "left_semi"),
            feed.join(touched, "customer_id", "left_semi"),
        )
        untouched = history.join(touched, "customer_id", "left_anti")
        self.tables.commit(batch_id, {"dimension": untouched.unionByName(merged)})

    def result(self) -> DataFrame:
        last = self.tables.latest()
        if last is None:
            return self.base
        return self.tables.read("dimension", last, schemas.CUSTOMERS)


def start_customer_history_merge(stream: DataFrame, job: CustomerHistoryMerge, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(job.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
