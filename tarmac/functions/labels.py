"""Composite labels: routes ``ORIGIN-DEST`` and flights ``CARRIER-NUMBER``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "-"


def join_label(left: Column | str, right: Column | str,
               sep: str = LABEL_SEPARATOR) -> Column:
    """``left + sep + right``; NULL when either part is NULL."""
    return F.concat(F.col(left) if isinstance(left, str) else left, F.lit(sep),
                    F.col(right) if isinstance(right, str) else right)


def route_label(origin: Column | str = "origin", dest: Column | str = "dest") -> Column:
    return join_label(origin, dest)


def flight_label(carrier: Column | str = "carrier",
                 number: Column | str = "flight_num") -> Column:
    return join_label(carrier, number)


def label_head(label: Column | str, sep: str = LABEL_SEPARATOR) -> Column:
    """Text before the first separator (the whole label if there is none)."""
    return F.substring_index(label, sep, 1)


def label_tail(label: Column | str, sep: str = LABEL_SEPARATOR) -> Column:
    """Text after the first separator; empty when nothing follows it."""
    col = F.col(label) if isinstance(label, str) else label
    head = label_head(col, sep)
    return F.substring(col, F.length(head) + len(sep) + 1, 2147483647)
