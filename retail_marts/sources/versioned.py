"""Versioned Parquet tables with a commit log, for jobs that keep state.

A job writes every table of version ``k`` under ``<root>/<table>/version=k``
(replacing any partial earlier attempt at ``k``) and only then records the
commit row ``<root>/_commits/version=k``. Readers use the newest committed
version, so a job stopped part-way leaves the previous state intact, and
re-running a version rewrites the same folders with the same rows.

Everything goes through Spark's own readers and writers, so the root can be on
any file system the cluster reaches (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"version={version}")

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(os.path.join(self.root, "_commits"))
        except AnalysisException:
            return None

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, optionally only among those below ``before``."""
        log = self.commits()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.agg(F.max("version")).first()[0]

    def meta(self, version: int) -> dict:
        row = self.commits().where(F.col("version") == version).first()
        return row.asDict() if row else {}

    def read(self, name: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self._path(name, version))

    def read_all(self, name: str, schema: T.StructType, upto: int) -> DataFrame:
        """Every committed version of an append-only table up to ``upto``, together."""
        try:
            rows = self.spark.read.schema(
                T.StructType(schema.fields + [T.StructField("version", T.LongType())])
            ).parquet(os.path.join(self.root, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return rows.where(F.col("version") <= upto).drop("version")

    def write(self, name: str, version: int, df: DataFrame, partition_by: str | None = None) -> None:
        """Write one table of a version that is not committed yet."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self._path(name, version))

    def commit(self, version: int, tables: dict[str, DataFrame], **meta) -> None:
        for name, df in tables.items():
            self.write(name, version, df)
        row = {"version": version, "committed": 1, **meta}
        self.spark.createDataFrame([tuple(row.values())], list(row)).drop("version").write.mode(
            "overwrite"
        ).parquet(self._path("_commits", version))
