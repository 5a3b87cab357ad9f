"""Writing tables: Parquet exports, catalog tables replaced whole, and views.

Every write produces a folder of part files written in parallel by the
executors; nothing is coalesced into one file or passed through the driver.

A catalog table is replaced by writing the new rows to a fresh folder and only
then pointing the table at it. A load that fails part-way leaves the previous
folder, and so the previous table, untouched and readable. Earlier folders are
left in place; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_export(tables: dict[str, DataFrame], directory: str) -> DataFrame:
    """Write each table to ``<directory>/<name>.parquet``; report the rows read back."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(directory, f"{name}.parquet"))
    parts = [
        spark.read.parquet(os.path.join(directory, f"{name}.parquet"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def ensure_namespace(spark: SparkSession, namespace: str, location_root: str | None = None) -> None:
    """Create the namespace when missing, under ``location_root`` when given."""
    where = f" LOCATION '{os.path.join(location_root, namespace + '.db')}'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")


def raw_table_replace(df: DataFrame, table: str, location_root: str, namespace: str = "raw") -> str:
    """Replace catalog table ``namespace.table`` with the rows of ``df``.

    Creates the namespace when missing. The rows go to a new folder under
    ``location_root``; the table is then created there, or re-pointed there
    when it already exists with the same schema (dependent views see the new
    rows). On a schema change the entry is dropped and created again. Returns
    the new folder.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, location_root)
    path = os.path.join(location_root, namespace, table, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    name = f"{namespace}.{table}"
    if _table_exists(spark, namespace, table):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return path
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return path


def view_publish(
    spark: SparkSession, name: str, query: str, namespace: str = "analytics", location_root: str | None = None
) -> None:
    """Create or replace the catalog view ``namespace.name`` defined by SQL text."""
    ensure_namespace(spark, namespace, location_root)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
