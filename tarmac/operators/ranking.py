"""Sorting, top-k and numbering.

``top_k`` and ``bottom_k`` are ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each task keeps only its own best k rows and a
single task merges those, so nothing but k rows per task moves.  Numbering
(``with_rank``) runs after the cut, on at most k rows.

``with_position`` numbers every row of a sorted table without pulling the
table into one partition: it range-partitions and sorts, counts the rows of
each partition, and adds each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's index within its partition below it.
_PARTITION_SHIFT = 33


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def sort_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Ascending sort by the composite key (binary string order)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in _cols(keys)])


def sort_by_measure(df: DataFrame, measure: str, ascending: bool = True,
                    tie_keys: str | Sequence[str] = ()) -> DataFrame:
    """Sort by ``measure``; ``tie_keys`` order equal measures ascending."""
    first = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(first, *[F.col(k).asc_nulls_last() for k in _cols(tie_keys)])


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int = 10,
          reverse: bool = False) -> DataFrame:
    """The k largest ``(measure, key)`` pairs; ties go to the larger key.

    Rows with a NULL measure are excluded.  ``reverse`` lists the kept rows
    from smallest to largest.
    """
    key_cols = _cols(keys)
    best = (df.where(F.col(measure).isNotNull())
            .orderBy(F.col(measure).desc(), *[F.col(c).desc() for c in key_cols])
            .limit(k))
    if reverse:
        return best.orderBy(F.col(measure).asc(), *[F.col(c).asc() for c in key_cols])
    return best


def bottom_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int = 10) -> DataFrame:
    """The k smallest ``(measure, key)`` pairs; ties go to the smaller key."""
    key_cols = _cols(keys)
    return (df.where(F.col(measure).isNotNull())
            .orderBy(F.col(measure).asc(), *[F.col(c).asc() for c in key_cols])
            .limit(k))


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order``; ties get different numbers.

    Meant for an already cut top-k: the window has no partition key, so it
    runs in one task and must only ever see a bounded number of rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in ``order``, without a single-task window.

    ``order`` must be a total order (include the key columns) so positions
    are reproducible.  The sorted table is checkpointed once to the shared
    folder, so the per-partition counts and the numbered rows come from the
    same partitioning even if an executor is lost and work is recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    located = (ordered
               .withColumn("_part", F.shiftright(F.col("_row_id"), _PARTITION_SHIFT))
               .withColumn("_local", F.col("_row_id")
                           - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)))
    # One row per partition: the offset is the count of all earlier rows.
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    # The offsets table has one row per partition of the sort, a count fixed by
    # the shuffle configuration rather than by the data, so broadcasting it is safe.
    numbered = located.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local") + 1).cast("int").alias(name))
