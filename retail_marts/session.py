"""Spark session settings and the shared work folder.

Jobs that keep state between runs (incremental tables, streaming progress,
lineage cuts of iterative algorithms) write under the folder named by the
cluster's ``spark.checkpoint.dir`` setting, which must be shared storage that
every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions. Shuffles start
# wide and are coalesced to about the advisory size, so one setting serves
# small and very large inputs; scans split files into 256 MB tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "retail-marts", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that keep state need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "retail_marts", job, run or uuid.uuid4().hex)


def run_of(folder: str) -> str:
    """The run id of jobs that keep state between calls: the same for the same input folder."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:32]


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, computed once and kept as Parquet in a fresh work folder.

    This cuts the lineage in a way that survives lost executors. Spark also
    knows the size of the result, so it can choose joins by it, and assumes no
    partitioning, so adaptive execution may split a hot key's rows.
    """
    folder = work_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stream_path(table: str) -> str:
    """A table's path for a file stream, whether the table is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    folder, name = os.path.split(table.rstrip("/"))
    return os.path.join(folder, "{" + name + "}")
