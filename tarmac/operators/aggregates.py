"""Grouped counts, sums and means.

Each is one ``groupBy().agg()``, which Spark plans as a partial aggregate in
every map task, a shuffle of one row per group per task, and a final
aggregate.  The shuffle therefore scales with the number of groups, not the
number of rows, and a hot key (one hub airport holding a large share of all
flights) is combined inside each map task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import exact_sum, rounded_ratio


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _without_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "flights") -> DataFrame:
    """Rows per key; rows with a NULL key part are not counted."""
    k = _keys(keys)
    return _without_null_keys(df, k).groupBy(*k).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str,
           name: str | None = None) -> DataFrame:
    """Sum of the non-NULL ``value`` per key; NULL for a key with none."""
    k = _keys(keys)
    return _without_null_keys(df, k).groupBy(*k).agg(F.sum(value).alias(name or f"total_{value}"))


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str,
            name: str | None = None, count_name: str | None = "flights") -> DataFrame:
    """Unrounded mean of the non-NULL ``value`` per key, with the row count."""
    k = _keys(keys)
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.avg(value).alias(name or f"avg_{value}"))
    return _without_null_keys(df, k).groupBy(*k).agg(*aggs)


def rounded_mean_by(df: DataFrame, keys: str | Sequence[str], value: str,
                    name: str | None = None, missing: str = "skip",
                    count_name: str | None = None) -> DataFrame:
    """Mean of ``value`` per key, rounded to 0.01 with halves away from zero.

    ``missing="zero"`` counts a NULL value as 0; ``missing="skip"`` ignores it
    (a key whose values are all NULL gets a NULL mean).  The mean is computed
    from the exact total, see ``tarmac.functions.rounding``; a key with a value
    of more than 22 digits before the point gets a NULL mean.  ``count_name``
    adds the number of rows, missing values included.
    """
    if missing not in ("zero", "skip"):
        raise ValueError("missing must be 'zero' or 'skip'")
    k = _keys(keys)
    counted = F.coalesce(value, F.lit(0.0)) if missing == "zero" else F.col(value)
    sums = (_without_null_keys(df, k).groupBy(*k)
            .agg(exact_sum(counted).alias("_total"), F.count(counted).alias("_n"),
                 F.count(F.lit(1)).alias("_rows")))
    rows = [F.col("_rows").alias(count_name)] if count_name else []
    return sums.select(*k, *rows, rounded_ratio("_total", "_n").alias(name or f"avg_{value}"))


def join_aggregates(counts: DataFrame, sums: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of two per-key aggregates.

    Both sides have one row per key, so the join never multiplies rows; the
    optimizer broadcasts a side only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``, otherwise both sides are
    shuffled on the key.
    """
    return counts.join(sums, on=_keys(keys), how="inner")
