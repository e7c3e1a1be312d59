"""Exact means rounded to two decimals, halves away from zero.

Delays are summed as decimals with sixteen places, so a total does not depend
on the order of its rows, and the rounded mean comes from the exact ratio of
sum to count.  A floating-point ``avg`` followed by ``round`` can round a
near-tie the wrong way once a group holds billions of rows; a DECIMAL ``avg``
rounds twice, which is worse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 16)


def exact_sum(value: Column | str) -> Column:
    """Aggregate: the exact sum of the non-NULL values of a DOUBLE.

    NULL if there are none, or if a value or the sum has more than 22 digits
    before the point; one such value never stops a job.
    """
    col = F.col(value) if isinstance(value, str) else value
    exact = col.try_cast(EXACT)
    return F.when(F.count(col) == F.count(exact), F.try_sum(exact)).cast(EXACT)


def add_exact(a: Column, b: Column) -> Column:
    """The sum of two exact sums; NULL if one is, or if it has too many digits."""
    one_digit_less = T.DecimalType(37, 16)  # Spark would cut decimal places to make room for a carry
    return a.try_cast(one_digit_less) + b.try_cast(one_digit_less)


def rounded_ratio(total: str, count: str) -> Column:
    """``total / count`` rounded to 0.01 with halves away from zero.

    The arguments name an exact sum and a BIGINT column.  Whole minutes and the
    hundredths of the remainder are found by integer division, so nothing is
    rounded before; the sign is applied to the integer, so zero is 0.0, never
    -0.0.  A DOUBLE has no hundredths from 10**15 on, and the plain ratio is
    returned there.  NULL when the total is NULL or the count is zero or NULL.
    """
    t, n = f"abs(`{total}`)", f"`{count}`"
    hundredths = f"(100 * ({t} div {n}) + (200 * cast({t} % {n} AS DECIMAL(32,16)) + {n}) div (2 * {n}))"
    return F.expr(
        f"CASE WHEN {n} > 0 AND cast({t} AS DOUBLE) / {n} >= 1e15 THEN cast(`{total}` AS DOUBLE) / {n} "
        f"WHEN {n} > 0 THEN cast(CASE WHEN `{total}` < 0 THEN -{hundredths} ELSE {hundredths} END AS DOUBLE) / 100.0D END")


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a single DOUBLE to ``scale`` places, halves away from zero.

    Spark's ``round`` rounds the shortest decimal form of the double, so
    ``1.005`` gives 1.01.  Adding 0.0 turns a -0.0 result into 0.0.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.round(col, scale) + F.lit(0.0)
