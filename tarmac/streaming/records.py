"""Flight records carried by topic messages, and their time batches.

A message may carry several CSV records separated by line breaks; each
record is cleaned by the same rules as a line of a CSV file.  Reports on a
stream group records into epoch-aligned two-second batches of their own
message time, so a replay of the same messages gives the same batches no
matter how the engine happens to cut micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import refine_flights
from tarmac.operators.transforms import message_records

BATCH_SECONDS = 2
_MICROS = 1_000_000

# Topics that carry flight records; other topics on the same source (such
# as audit copies) are not read by the reports.
FLIGHT_TOPICS = ["ontime-east", "ontime-west"]


def batch_index(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Index of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * _MICROS)).cast("long")


def batch_start(index: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Start time of the interval with the given index."""
    col = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(col * F.lit(seconds * _MICROS))


def flight_records(messages: DataFrame, keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Cleaned flight rows of the records in ``messages`` (``value, ts``).

    Rejected records (headers, short, incomplete or malformed) are dropped.
    """
    records = message_records(messages, keep=keep)
    return refine_flights(records, value="record", keep=keep)
