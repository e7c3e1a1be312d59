"""Strict text-to-value conversions for flight fields.

Spark's own casts are lenient (``' 12'`` becomes 12, ``'NaN'`` a double,
``'2020-1-5'`` a date), so each conversion first checks the text against the
exact form the data promises and only then casts.  ``try_cast`` never
throws, so a malformed value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: an ISO date, an optionally signed digit string for
# clock times, and an optionally signed decimal number for delays.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def to_date(text: Column) -> Column:
    """A valid ``YYYY-MM-DD`` date, else NULL (``2021-02-30`` is NULL)."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_int(text: Column) -> Column:
    """An optionally signed digit string as INT (``0805`` is 805), else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """An optionally signed decimal number as DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_invalid(text: Column, value: Column) -> Column:
    """True when text is present but did not convert."""
    return text.isNotNull() & value.isNull()
