"""Ranks, positions and running totals over a whole table, without one task.

``Window.orderBy(...)`` with no partition moves every row into a single task.
These helpers instead range-partition the rows by the ordering, compute a
running total inside each range, and add the totals of all earlier ranges.
Only one row per range (a few hundred at most) is ever gathered, and it is
broadcast back. Ranks are computed on the distinct values with their counts,
so a value shared by many rows costs one row in the ordering step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.session import written


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(
    df: DataFrame,
    order: list[Column],
    weights: dict[str, Column],
    parts: int | None = None,
) -> DataFrame:
    """Add one column per ``weights`` entry: the sum of that weight over all rows
    up to and including this one in ``order``.

    The order should be total (break ties with a key) for the result to be
    deterministic row by row.
    """
    n = _parts(df, parts)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    names = list(weights)
    # Written before the branches below: Spark samples the ranges anew for each
    # use of the partitioning, and may then cut them elsewhere.
    ranged = written(ranged.select("*", *[weights[k].alias(f"_w_{k}") for k in names]), "ordering")
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "*", *[F.sum(f"_w_{k}").over(upto).alias(f"_local_{k}") for k in names]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(*[F.sum(f"_w_{k}").alias(f"_range_{k}") for k in names])
        .select("_part", *[F.sum(f"_range_{k}").over(before).alias(f"_offset_{k}") for k in names])
    )
    joined = local.join(F.broadcast(offsets), "_part")
    for k in names:
        local_type = joined.schema[f"_local_{k}"].dataType
        joined = joined.withColumn(
            k, F.col(f"_local_{k}") + F.coalesce(F.col(f"_offset_{k}"), F.lit(0).cast(local_type))
        )
    helpers = ["_part"] + [f"_{p}_{k}" for k in names for p in ("w", "local", "offset")]
    return joined.drop(*helpers)


def running_total(
    df: DataFrame, order: list[Column], weight: Column, out: str, parts: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to this one in ``order``."""
    return running_totals(df, order, {out: weight}, parts)


def row_positions(df: DataFrame, order: list[Column], out: str, parts: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps in a total order."""
    return running_total(df, order, F.lit(1).cast("long"), out, parts)


def _value_ranks(df: DataFrame, value: str, descending: bool, dense: bool, out: str) -> DataFrame:
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()]
    weight = F.lit(1).cast("long") if dense else F.col("_n")
    cum = running_total(hist, order, weight, "_upto")
    rank = F.col("_upto") if dense else F.col("_upto") - F.col("_n") + 1
    ranks = cum.select(value, rank.alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks[value])).drop(ranks[value])


def rank_all(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = 1 + the number of rows whose ``value`` comes strictly earlier."""
    return _value_ranks(df, value, descending, dense=False, out=out)


def dense_rank_all(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = the position of ``value`` among the distinct values, from 1."""
    return _value_ranks(df, value, descending, dense=True, out=out)


def quantile_bucket(
    df: DataFrame, value: str, buckets: int, n: int, higher_is_better: bool = True
) -> Column:
    """An expression giving ``1 + floor(buckets * w / n)`` for each row, where ``w``
    counts the ``n`` rows whose ``value`` is strictly worse (lower when higher is
    better, else higher); equal values share a bucket.

    The bucket only changes at ``buckets - 1`` cut points, found exactly from
    the running counts over the distinct values; just those cut points reach
    the driver, and rows are bucketed by comparing with them, without a join.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).asc_nulls_first() if higher_is_better else F.col(value).desc_nulls_last()]
    cum = running_total(hist, order, F.col("_n"), "_upto").withColumn("_worse", F.col("_upto") - F.col("_n"))
    pick = F.min if higher_is_better else F.max
    cuts = cum.agg(
        *[pick(F.when(F.col("_worse") * buckets >= F.lit(s * n), F.col(value))).alias(f"_c{s}") for s in range(1, buckets)]
    ).first()
    bucket = F.lit(1)
    for s in range(1, buckets):
        cut = cuts[f"_c{s}"]
        if cut is None:
            continue
        reached = F.col(value) >= F.lit(cut) if higher_is_better else F.col(value) <= F.lit(cut)
        bucket = bucket + reached.cast("int")
    return bucket.cast("int")
