"""Reading the raw layer.

Tables are Parquet datasets. A scan keeps the schema stored in the files, so
Catalyst can push filters and column pruning down to the reader; callers
select only the columns they need and the rest are never decoded.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts import schemas


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset (a file or a folder of parts) with its stored schema."""
    return spark.read.parquet(path)


def typed_load(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform ``df`` to a declared schema, binding columns by name.

    Columns are selected in declared order and cast to the declared types.
    Extra columns are dropped; a missing column raises ``ValueError`` before
    any data is read.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing column(s) {missing}; table has {df.columns}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def source_scan(spark: SparkSession, table: str, namespace: str = "raw") -> DataFrame:
    """Read a raw table by its catalog name, such as ``raw.raw_sales``."""
    return spark.table(f"{namespace}.{table}")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass
class RawTables:
    """The five raw inputs of the warehouse, read lazily from one folder.

    ``sales`` keeps ``loaded_at``; ``typed(name)`` gives a table conformed to
    its declared schema.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = parquet_scan(self.spark, table_path(self.folder, name))
        return self._cache[name]

    @property
    def sales(self) -> DataFrame:
        return self._read("raw_sales")

    @property
    def customers(self) -> DataFrame:
        return self._read("raw_customers")

    @property
    def stores(self) -> DataFrame:
        return self._read("raw_stores")

    @property
    def products(self) -> DataFrame:
        return self._read("raw_products")

    @property
    def customer_updates(self) -> DataFrame:
        return self._read("raw_customer_updates")

    def table(self, name: str) -> DataFrame:
        return self._read(name)

    def typed(self, name: str) -> DataFrame:
        return typed_load(self._read(name), schemas.RAW_TABLES[name])


def nonnull(*cols: str) -> Column:
    """A predicate that holds when every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Reference SQL (DuckDB) for the raw-layer reads.
PARQUET_SCAN_SQL = "SELECT * FROM raw_sales"
SOURCE_SCAN_SQL = "SELECT * FROM raw_customers"
