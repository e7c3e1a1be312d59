"""Streaming flight legs: clean records from topics and upsert them by key.

Within the stream, the leg from the latest two-second batch of message time
wins for its key (ties: the greater message time, then the greater record
text), and a late record never overwrites a newer one.  The legs table is
partitioned by flight date, so a micro-batch rewrites only the dates its
records touch.  Each micro-batch commits a table version named after its
batch id, which makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.cleaning import refine_flights
from tarmac.operators.transforms import message_records
from tarmac.plans.reports import flight_legs
from tarmac.schema import LEG_COLUMNS, LEG_KEY, LEG_SCHEMA
from tarmac.sinks.tables import VersionedTable
from tarmac.streaming.records import batch_index
from tarmac.streaming.upserts import stream_upsert

# Columns that order competing versions of one leg.
LEG_ORDER = ["_batch", "_ts", "_record"]

STREAM_LEG_SCHEMA = T.StructType(list(LEG_SCHEMA.fields) + [
    T.StructField("_batch", T.LongType()),
    T.StructField("_ts", T.TimestampType()),
    T.StructField("_record", T.StringType()),
])


def message_legs(messages: DataFrame) -> DataFrame:
    """Legs of the records in ``messages``, with their ordering columns."""
    records = message_records(messages)
    flights = refine_flights(records.withColumn("_record", F.col("record")), value="record",
                             keep=("ts", "_record"))
    legs = flight_legs(flights, keep=("ts", "_record"))
    return legs.select(*LEG_COLUMNS, batch_index("ts").alias("_batch"),
                       F.col("ts").alias("_ts"), "_record")


def stream_leg_base(store: DataFrame) -> DataFrame:
    """Stored legs (no stream history) in the streaming legs table's columns."""
    return store.select(*LEG_COLUMNS, F.lit(None).cast("long").alias("_batch"),
                        F.lit(None).cast("timestamp").alias("_ts"),
                        F.lit(None).cast("string").alias("_record"))


def start_leg_upsert_stream(messages: DataFrame, table_path: str, checkpoint: str,
                            store: DataFrame | None = None,
                            trigger: dict | None = None,
                            keep_versions: int | None = 10) -> StreamingQuery:
    """Upsert the legs of every micro-batch into the legs table at ``table_path``.

    ``store`` holds the legs served before the stream started; they are read
    in place and replaced date by date as the stream rewrites dates.  Date
    folders replaced more than ``keep_versions`` batches ago are deleted.
    """
    base = stream_leg_base(store) if store is not None else None
    return stream_upsert(messages, table_path, LEG_KEY, STREAM_LEG_SCHEMA, checkpoint,
                         order=LEG_ORDER, partition_by="flight_date", base=base,
                         prepare=message_legs, trigger=trigger,
                         keep_versions=keep_versions)


def read_leg_table(spark: SparkSession, table_path: str,
                   store: DataFrame | None = None) -> DataFrame:
    """The legs as currently served (``store`` as given to the stream)."""
    base = stream_leg_base(store) if store is not None else None
    table = VersionedTable(spark, table_path, STREAM_LEG_SCHEMA, partition_by="flight_date",
                           base=base)
    current = table.read()
    if current is None:
        current = table.empty()
    return current.select(*LEG_COLUMNS)
