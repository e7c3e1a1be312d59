"""Row-level transforms of flight rows: filters, derived columns, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import flight_label, label_head, label_tail, route_label
from tarmac.functions.rounding import round_half_up as round_column


def within_delay_band(flights: DataFrame, minutes: float = 30) -> DataFrame:
    """Keep rows with both delays in ``[-minutes, minutes]``; NULL fails."""
    m = float(minutes)
    return flights.where(F.col("dep_delay").between(-m, m) & F.col("arr_delay").between(-m, m))


def with_arrival_airport(flights: DataFrame, name: str = "airport") -> DataFrame:
    """The destination, or the origin when the destination is missing."""
    return flights.withColumn(name, F.coalesce(F.col("dest"), F.col("origin")))


def fill_missing_delay(flights: DataFrame, col: str = "dep_delay", value: float = 0.0) -> DataFrame:
    """Treat a missing delay in ``col`` as ``value`` minutes."""
    return flights.fillna({col: float(value)})


def with_labels(flights: DataFrame) -> DataFrame:
    """Add ``route`` (``ORIGIN-DEST``) and ``flight`` (``CARRIER-NUMBER``).

    A label is NULL when either part is; parts are joined exactly as they are.
    """
    return flights.withColumns({"route": route_label(), "flight": flight_label()})


def split_label(df: DataFrame, col: str = "route",
                names: Sequence[str] = ("origin", "dest"), sep: str = "-") -> DataFrame:
    """Split a composite label at its first separator into two columns.

    The second part is empty text when nothing follows the separator, so
    ``head + sep + tail`` rebuilds the label.
    """
    head, tail = names
    return df.withColumns({head: label_head(col, sep), tail: label_tail(col, sep)})


def explode_tokens(df: DataFrame, col: str = "value", sep: str = " ",
                   name: str = "word", keep: Sequence[str] = ("ts",)) -> DataFrame:
    """One row per token of ``col`` split at ``sep``, empty tokens dropped.

    Only the exact separator splits; other whitespace, such as a tab, stays
    inside its token.  NULL and empty values give no rows.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    tokens = df.select(*keep, F.explode(F.split(F.col(col), pattern, -1)).alias(name))
    return tokens.where(F.col(name) != F.lit(""))


def message_records(messages: DataFrame, col: str = "value", name: str = "record",
                    keep: Sequence[str] = ("ts",)) -> DataFrame:
    """One row per line break separated record of each message.

    A carriage return before a break is dropped, and so are empty pieces
    (such as the one after a trailing break).  NULL values give no rows.
    """
    pieces = messages.select(*keep, F.explode(F.split(F.col(col), "\r?\n", -1)).alias(name))
    return pieces.where(F.col(name) != F.lit(""))


def round_half_up(df: DataFrame, col: str, scale: int = 2) -> DataFrame:
    """Round ``col`` to ``scale`` places, halves away from zero, never -0.0.

    For a mean that must be exact whatever the row count, aggregate with
    ``tarmac.operators.rounded_mean_by`` instead, which rounds the exact
    ratio of an integer total to a count.
    """
    return df.withColumn(col, round_column(col, scale))
