"""Seeded pseudo-random draws that do not depend on partitioning.

``F.rand(seed)`` depends on which partition a row lands in, so its values
change when the data is split differently. Here a draw is a 64-bit hash of the
seed, a field name and the row's identifying columns, so the same row always
gets the same value for the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw_bits(seed: int, field: str, *keys: str | Column) -> Column:
    """A stable non-negative 53-bit integer for (seed, field, keys)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(field), *_cols(keys)), 11)


def draw_uniform(seed: int, field: str, *keys: str | Column) -> Column:
    """A stable uniform double in [0, 1)."""
    return draw_bits(seed, field, *keys) / F.lit(_TWO_POW_53)


def draw_int(seed: int, field: str, lo: int, hi: int, *keys: str | Column) -> Column:
    """A stable integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(draw_bits(seed, field, *keys), F.lit(hi - lo + 1))).cast("int")


def draw_below(seed: int, field: str, n: Column | int, *keys: str | Column) -> Column:
    """A stable long in [0, n) for a positive column or literal ``n``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(draw_bits(seed, field, *keys), n_col.cast("long"))


def draw_choice(seed: int, field: str, values: list[str], *keys: str | Column) -> Column:
    """A stable pick from a literal list."""
    idx = draw_int(seed, field, 1, len(values), *keys)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
