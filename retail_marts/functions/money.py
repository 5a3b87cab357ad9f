"""Money arithmetic.

Prices and amounts are stored as doubles that hold whole cents. Summing the
doubles directly gives totals that depend on row order, so a total would
change with the partitioning of the data. Money is therefore summed as whole
cents in 64-bit integers, which is exact, order-free and as fast as a plain
sum, and turned back into a double at the end by one division. The result is
the double nearest to the exact decimal total, the same as summing exact
decimals and casting.

Line-level rules that round (price times quantity, discount bands) use exact
decimals with halves rounded away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Places kept for money: whole cents.
MONEY_SCALE = 2
_UNITS = 10**MONEY_SCALE
# Decimal type for one money value; 16 integer digits.
MONEY = T.DecimalType(18, MONEY_SCALE)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A money value as a whole number of cents (halves away from zero)."""
    v = _col(c)
    return (F.signum(v) * F.floor(F.abs(v) * _UNITS + 0.5)).cast("long")


def cents_sum(c: str | Column) -> Column:
    """Exact sum of a money column in cents; NULL when every value is NULL."""
    return F.sum(cents(c))


def from_cents(c: str | Column) -> Column:
    """Cents back to a money double."""
    return _col(c) / F.lit(float(_UNITS))


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column as a double; NULL when every value is NULL."""
    return from_cents(cents_sum(c))


def money_total(c: str | Column) -> Column:
    """Exact sum of a money column as a double; 0.0 when there is nothing to sum."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values of a money column; NULL when there are none."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast(T.DoubleType()))


def as_money(c: str | Column) -> Column:
    """A money value as an exact decimal."""
    return _col(c).cast(MONEY)


def round_cents(c: Column) -> Column:
    """Round a decimal expression to cents, halves away from zero, as a decimal."""
    return F.round(c, MONEY_SCALE).cast(MONEY)


def line_amount(unit_price: str | Column, quantity: str | Column) -> Column:
    """``unit_price * quantity`` rounded to cents, computed exactly in decimals."""
    return round_cents(as_money(unit_price) * _col(quantity).cast(T.DecimalType(18, 0)))


# The same sums as SQL text, for view definitions.
CENTS_SUM_SQL = "sum(CAST(signum(amount) * floor(abs(amount) * 100 + 0.5) AS BIGINT))"
MONEY_SUM_SQL = f"({CENTS_SUM_SQL} / 100.0D)"
MONEY_MEAN_SQL = f"try_divide({MONEY_SUM_SQL}, CAST(count(amount) AS DOUBLE))"
