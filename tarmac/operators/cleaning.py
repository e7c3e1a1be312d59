"""Cleaning raw flight lines into typed flight rows.

Every step is a narrow projection or filter, so cleaning never shuffles: on a
cluster each file split is parsed by the task that reads it.  The rules:

* a line is split at commas; fields after the eleventh are ignored;
* every double quote is removed from a field, and a field that is then
  empty, whitespace-only or the text ``null`` is missing (NULL);
* a line is rejected, first rule winning, as ``header`` (first field names
  ``AirlineID``), ``field_count`` (fewer than eleven fields), ``incomplete``
  (completion missing) or ``bad_value`` (a date, clock time or delay present
  but malformed).

The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casting import is_invalid, to_date, to_double, to_int
from tarmac.functions.fields import (clean_field, field, is_header, repair_field, split_fields,
                                     strip_quotes, unwrap_quotes)
from tarmac.functions.fields import blank_to_null as blank_expr
from tarmac.schema import DATE_FIELDS, DELAY_FIELDS, FLIGHT_FIELDS, TIME_FIELDS

_FIELDS = "_fields"
_TEXT = "_text_"


def _converter(name: str):
    if name in DATE_FIELDS:
        return to_date
    if name in TIME_FIELDS:
        return to_int
    if name in DELAY_FIELDS:
        return to_double
    return None


def parse_flights(lines: DataFrame, value: str = "value",
                  keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The eleven positional text fields of each line, plus ``n_fields``.

    A field wrapped in double quotes loses that one pair; other text is kept
    exactly (``null`` stays text).  Missing trailing fields are NULL.
    """
    split = lines.select(*keep, split_fields(F.col(value)).alias(_FIELDS))
    return split.select(
        *keep,
        *[unwrap_quotes(field(F.col(_FIELDS), i)).alias(name)
          for i, name in enumerate(FLIGHT_FIELDS)],
        F.size(_FIELDS).cast("int").alias("n_fields"),
    )


def drop_headers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Remove every CSV header line, wherever it appears in the files."""
    first = field(split_fields(F.col(value)), 0)
    return lines.where(~is_header(first))


def blank_to_null(parsed: DataFrame, cols: Sequence[str] = tuple(FLIGHT_FIELDS)) -> DataFrame:
    """Strip all double quotes from the text fields, then mark blanks missing."""
    return parsed.select(*[blank_expr(strip_quotes(F.col(c))).alias(c) if c in cols else F.col(c)
                           for c in parsed.columns])


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Remove parsed lines whose completion field is missing."""
    return parsed.where(clean_field(F.col("completion")).isNotNull())


def cast_flights(text_fields: DataFrame) -> DataFrame:
    """Convert date, clock times and delays to typed values; bad text is NULL."""
    out = []
    for c in text_fields.columns:
        convert = _converter(c)
        out.append(convert(F.col(c)).alias(c) if convert else F.col(c))
    return text_fields.select(*out)


def drop_any_null(flights: DataFrame, cols: Sequence[str] = tuple(FLIGHT_FIELDS)) -> DataFrame:
    """Keep only rows where none of ``cols`` is NULL (tested per column)."""
    return flights.dropna(how="any", subset=list(cols))


def strip_line_quotes(lines: DataFrame, value: str = "value") -> DataFrame:
    """Remove every double quote from the raw line text."""
    return lines.withColumn(value, strip_quotes(F.col(value)))


def classify_lines(lines: DataFrame, value: str = "value", need_completion: bool = True) -> DataFrame:
    """Every input column, the eleven typed flight columns and ``reason``.

    ``reason`` is NULL for a kept line, else the first rejection rule that
    applies.  This is the single pass that both the kept flights and the
    quarantine are filtered from.  Without ``need_completion`` a line may lack
    its completion, as cancelled flights do.

    Each layer below is its own projection, so every field is split, cleaned
    and converted once per line.  The last layer emits its row through a
    one-row ``inline`` generator: a filter on ``reason`` then stays above it
    instead of being pushed down into the scan with every aliased expression
    copied into it (which would split the line dozens of times per row).
    """
    carried = [F.col(c) for c in lines.columns]
    names = list(lines.columns)
    split = lines.select(*carried, split_fields(F.col(value)).alias(_FIELDS))
    text = split.select(
        *carried,
        F.size(_FIELDS).alias("_n_fields"),
        field(F.col(_FIELDS), 0).alias("_first"),
        *[clean_field(field(F.col(_FIELDS), i)).alias(_TEXT + name)
          for i, name in enumerate(FLIGHT_FIELDS)],
    )
    typed_cols, flags = [], []
    for name in FLIGHT_FIELDS:
        raw = F.col(_TEXT + name)
        convert = _converter(name)
        typed_cols.append((raw if convert is None else convert(raw)).alias(name))
    typed = text.select(*[F.col(c) for c in names], "_n_fields", "_first",
                        *[F.col(_TEXT + n) for n in FLIGHT_FIELDS], *typed_cols)
    for name in FLIGHT_FIELDS:
        if _converter(name) is not None:
            flags.append(is_invalid(F.col(_TEXT + name), F.col(name)))
    any_invalid = flags[0]
    for flag in flags[1:]:
        any_invalid = any_invalid | flag
    reason = (F.when(is_header(F.col("_first")), F.lit("header"))
              .when(F.col("_n_fields") < len(FLIGHT_FIELDS), F.lit("field_count"))
              .when(F.lit(need_completion) & F.col(_TEXT + "completion").isNull(), F.lit("incomplete"))
              .when(any_invalid, F.lit("bad_value")))
    row = F.struct(*[F.col(n) for n in FLIGHT_FIELDS], reason.alias("reason"))
    # Input columns pass beside the generator, so a query that does not use
    # them (the raw text, say) lets column pruning drop them from the scan.
    return typed.select(*[F.col(c) for c in names], F.inline(F.array(row)))


def refine_flights(lines: DataFrame, value: str = "value",
                   keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed flight rows of the kept lines, with the ``keep`` columns first.

    Repeated lines are kept each time; nothing is deduplicated.
    """
    classified = classify_lines(lines, value)
    return classified.where(F.col("reason").isNull()).select(*keep, *FLIGHT_FIELDS)


def refine_rejects(lines: DataFrame, value: str = "value",
                   keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The rejected lines: ``keep`` columns, the raw text and the reason."""
    classified = classify_lines(lines, value)
    return classified.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


def repair_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Put the fields of raw lines in their usual spelling (see ``repair_field``).

    Short lines stay as they are, and fields after the eleventh go; the cleaning
    rules then decide as usual which lines are kept.
    """
    fields = split_fields(F.col(value))
    repaired = F.concat_ws(",", *[repair_field(F.get("_fields", i), name) for i, name in enumerate(FLIGHT_FIELDS)])
    return (lines.withColumn("_fields", fields)
            .withColumn(value, F.when(F.size("_fields") >= len(FLIGHT_FIELDS), repaired).otherwise(F.col(value))).drop("_fields"))
