"""Exact top-k search by inner product over vectors sorted by length.

All vectors are rotated onto the principal directions of a sample, so that a few
leading components carry most of an inner product. Candidates are taken by
descending length. By the Cauchy-Schwarz inequality no later candidate can beat
a query's k-th score once |query| |candidate| falls below it, and a candidate is
passed over when its leading partial sum plus the product of the two remaining
lengths does. What is left is computed in full, on the vectors as given.

Queries and candidates meet in blocks of bounded size, each pair of blocks in a
task of its own; only k rows for each query leave a block. Candidates are dealt to
blocks by length. All queries meet the block of the longest first. Their k-th scores there
tell which other blocks can still hold something better; a query goes to no
others, and a block only to where such queries are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.vectors import is_finite, matrix
from retail_marts.session import written

STEP = 1024
# Classes of length for each doubling, and what covers rounding, so that no tie is lost.
CLASSES = 64
SLACK = 1e-9


def rotation(sample: np.ndarray, width: int) -> np.ndarray:
    """Orthonormal columns, the direction of most spread first."""
    if not len(sample):
        return np.eye(width)
    return np.linalg.svd(sample, full_matrices=True)[2].T


def best_matches(
    queries: np.ndarray,
    query_ids: np.ndarray,
    floor: np.ndarray,
    others: np.ndarray,
    ids: np.ndarray,
    turn: np.ndarray,
    k: int,
    leading: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries, ids and scores of each query's k best others that reach its ``floor``; ties go to the smaller id."""
    lengths = np.linalg.norm(others, axis=1)
    order = np.argsort(-lengths, kind="stable")
    others, ids, lengths = others[order], ids[order], lengths[order]
    turned_q, turned = queries @ turn, others @ turn
    length_q = np.linalg.norm(queries, axis=1)
    rest_q, rest = (np.linalg.norm(x[:, leading:], axis=1) for x in (turned_q, turned))
    floor = floor.copy()
    row, found, score = np.zeros(0, np.int64), np.zeros(0, ids.dtype), np.zeros(0)
    active = np.arange(len(queries))
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        slack = SLACK * length_q * lengths[start] + SLACK
        active = active[length_q[active] * lengths[start] + slack[active] >= floor[active]]
        if not len(active):
            break
        bound = turned_q[active, :leading] @ turned[part, :leading].T + np.outer(rest_q[active], rest[part])
        q, c = np.nonzero(bound + slack[active, None] >= floor[active, None])
        exact = (queries[active] @ others[part].T)[q, c] if 8 * len(q) > bound.size else np.einsum("ij,ij->i", queries[active[q]], others[start + c])
        q, c = active[q], start + c
        good = (exact >= floor[q]) & (ids[c] != query_ids[q])
        row, found, score = (np.concatenate(x) for x in ((row, q[good]), (found, ids[c[good]]), (score, exact[good])))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, found, score, place = (x[place < k] for x in (row, found, score, place))
        floor[row[place == k - 1]] = score[place == k - 1]
    return row, found, score


def blocks_reached(length: np.ndarray, floor: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """In how many of the blocks, whose ``longest`` vectors fall in length, a query of some ``length`` may reach its ``floor``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        least = (floor - SLACK) / (length * (1 + SLACK))
    least = np.where(length > 0, least, np.where(floor <= 0, -np.inf, np.inf))
    return np.searchsorted(-longest, -least, side="right")


def _dealt(df: DataFrame, kind: str, rows: int, out: str) -> tuple[DataFrame, np.ndarray]:
    """All rows with ``out``, a block of about ``rows`` rows, and the highest ``kind`` of each block.

    The first block has the highest kinds. Only the number of rows of each kind reaches the
    driver. The rows of a kind are dealt at random to the blocks that share it.
    """
    counts = df.groupBy(kind).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc(kind)).collect()
    kinds, n = np.array([r[0] for r in counts], np.int64), np.array([r[1] for r in counts], np.int64)
    ends = np.cumsum(n)
    places = df.sparkSession.createDataFrame(pa.table({kind: kinds, "_before": ends - n, "_n": n}))
    place = F.col("_before") + F.floor(F.rand(seed=1) * F.col("_n"))
    dealt = df.join(F.broadcast(places), kind).withColumn(out, F.floor(place / rows)).drop("_before", "_n")
    return dealt, kinds[np.searchsorted(ends, np.arange(0, n.sum(), rows), side="right")]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    vector: str,
    k: int,
    block_rows: int = 16_384,
    query_rows: int = 4_096,
    sample_rows: int = 4_096,
    leading: int = 24,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best candidates.

    Both tables have a whole-number ``key`` and a ``vector`` of whole numbers
    whose inner products stay below 2**53, so scores are exact. A candidate with
    the query's own key is left out. Vectors that are null, empty or hold null
    or non-finite components take no part; shorter vectors end in zeros. A query
    gets fewer rows if there are fewer candidates. The principal directions are
    taken from ``sample_rows`` vectors; they change the speed, not the result.
    A few numbers for each block of ``block_rows`` candidates reach the driver.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    own = lambda df: df.where(is_finite(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    queries, candidates = own(queries), own(candidates)
    measure = lambda df: df.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    (n_queries, width_q), (n, width) = measure(queries), measure(candidates)
    width = max(width, width_q, 1)
    some = candidates.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, sample_rows / max(n, 1)))
    turn = rotation(matrix(some.limit(2 * sample_rows).select("v").toArrow().column("v"), width), width)

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors, floor = table.column("id").to_numpy(), matrix(table.column("v"), width), table.column("floor").to_numpy()
        row, found, score = best_matches(vectors[asks], ids[asks], floor[asks], vectors[~asks], ids[~asks], turn, k, min(leading, width))
        return pa.table({"query_id": ids[asks][row], key: found, "score": score.astype(np.int64)})

    def matches(asking: DataFrame, asked: DataFrame) -> DataFrame:
        """The best matches within each pair of a group ``q`` of queries and a block ``c`` of candidates."""
        left = asking.select("id", "v", "floor", F.lit(True).alias("asks"), "q", "c")
        right = asked.select("id", "v", F.lit(0.0).alias("floor"), F.lit(False).alias("asks"), "q", "c")
        return left.unionByName(right).groupBy("q", "c").applyInArrow(search, f"query_id long, `{key}` long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
        places = found.select("query_id", F.row_number().over(order).alias("rank"), key, "score")
        return places.where(F.col("rank") <= k)

    kind = F.floor(CLASSES * F.log2(F.greatest(length, F.lit(1.0))))
    candidates, kinds = _dealt(candidates.withColumn("kind", kind), "kind", block_rows, "c")
    longest = 2.0 ** ((kinds + 1) / CLASSES) * (1 + SLACK)
    if len(longest) > 1:  # dealt at random, so both searches must see the same blocks
        candidates = written(candidates, "top_k")
    groups = 1 + n_queries // query_rows
    first = matches(
        queries.select("*", F.lit(float("-inf")).alias("floor"), F.floor(F.rand(seed=2) * groups).alias("q"), F.lit(0).cast("long").alias("c")),
        candidates.where("c = 0").withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))),
    )
    if len(longest) <= 1:
        return ranked(first)

    first = written(ranked(first), "top_k")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    reached = F.pandas_udf(lambda size, floor: pd.Series(blocks_reached(size.to_numpy(), floor.to_numpy(), longest)), "long")
    known = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    further = written(known.withColumn("reach", reached(length, "floor")).where("reach > 1"), "top_k")
    further, reaches = _dealt(further, "reach", query_rows, "q")
    # The groups of queries with the furthest reach come first, so a block goes to the first few.
    blocks = np.arange(1, len(longest))
    wanted = pa.table({"c": blocks, "groups": np.searchsorted(-reaches, -blocks, side="left")})
    asked = candidates.join(F.broadcast(candidates.sparkSession.createDataFrame(wanted)), "c").where("groups > 0")
    second = matches(
        further.withColumn("c", F.explode(F.expr("sequence(1L, reach - 1)"))),
        asked.withColumn("q", F.explode(F.expr("sequence(0L, groups - 1)"))),
    )
    return ranked(first.drop("rank").unionByName(second))
