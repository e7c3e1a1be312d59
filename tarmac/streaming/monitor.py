"""Monitoring and archiving streams: previews and cleaned-record append.

``start_preview`` shows up to ten messages of every two-second batch of
message time.  The cut is a ``row_number() <= n`` filter, which Spark plans
with a partial group limit in every map task, so a crowded batch sends at
most n rows per task to the final step.

``start_route_preview`` shows all flight records by route and carrier, so that
one busy route can be watched.

``start_refine_stream`` appends every cleaned record to a parquet folder.
The file sink records each committed micro-batch in its metadata log, so a
restart from the checkpoint neither loses nor repeats a record.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.labels import route_label
from tarmac.operators.cleaning import refine_flights
from tarmac.operators.transforms import message_records
from tarmac.schema import FLIGHT_FIELDS
from tarmac.sinks.tables import VersionedTable
from tarmac.streaming.records import batch_index, batch_start, flight_records
from tarmac.streaming.runner import run_checkpointed

log = logging.getLogger(__name__)

PREVIEW_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def first_per_batch(messages: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` messages of each two-second batch (``batch_start, value, ts``)."""
    rows = messages.where(F.col("value").isNotNull()).select(
        batch_start(batch_index("ts")).alias("batch_start"), "value", "ts")
    order = Window.partitionBy("batch_start").orderBy("ts", "value")
    picked = rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    return picked.drop("_rn")


def preview_batch_writer(capture_path: str | None, n: int = 10, show: bool = True):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        preview = first_per_batch(batch, n)
        if show:
            log.info("preview of micro-batch %d", batch_id)
            preview.orderBy("batch_start", "ts").show(n, truncate=False)
        if capture_path:
            VersionedTable(batch.sparkSession, capture_path, PREVIEW_SCHEMA).commit(
                preview, batch_id)
    return write_batch


def start_preview(messages: DataFrame, checkpoint: str, capture_path: str | None = None,
                  n: int = 10, show: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Print (and optionally capture) up to ``n`` messages per batch."""
    writer = messages.writeStream.foreachBatch(preview_batch_writer(capture_path, n, show))
    return run_checkpointed(writer, checkpoint, trigger=trigger)


def read_preview(spark: SparkSession, capture_path: str, n: int = 10) -> DataFrame:
    """The captured previews, cut again to ``n`` per batch across micro-batches."""
    captured = VersionedTable(spark, capture_path, PREVIEW_SCHEMA).read_all()
    return first_per_batch(captured.drop("batch_start", "_version"), n).select(
        "batch_start", "value")


ROUTE_PREVIEW_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("record", T.StringType()),
])


def route_records(messages: DataFrame) -> DataFrame:
    """Kept flight records with their route, carrier and two-second batch."""
    records = message_records(messages).withColumn("text", F.col("record"))
    flights = refine_flights(records, value="record", keep=("ts", "text"))
    return (flights.select(batch_start(batch_index("ts")).alias("batch_start"), route_label().alias("route"),
                           "carrier", "ts", F.col("text").alias("record"))
            .dropna(subset=["route", "carrier"]))


def route_batch_writer(capture_path: str, show: bool = True):
    """The ``foreachBatch`` function that captures, and prints the start of, each micro-batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = route_records(batch)
        VersionedTable(batch.sparkSession, capture_path, ROUTE_PREVIEW_SCHEMA).commit(rows, batch_id)
        if show:
            log.info("routes of micro-batch %d", batch_id)
            rows.orderBy("batch_start", "route", "carrier", "ts", "record").show(truncate=False)
    return write_batch


def start_route_preview(messages: DataFrame, checkpoint: str, capture_path: str, show: bool = True,
                        trigger: dict | None = None) -> StreamingQuery:
    """Capture the flight records of every micro-batch for ``read_route_preview``."""
    return run_checkpointed(messages.writeStream.foreachBatch(route_batch_writer(capture_path, show)), checkpoint,
                            trigger=trigger)


def read_route_preview(spark: SparkSession, capture_path: str) -> DataFrame:
    """The captured records, numbered within each two-second batch, route and carrier.

    Numbers follow message time, then the record's text.  They are given on
    reading, so a record that arrives late gets the place its time asks for.
    """
    captured = VersionedTable(spark, capture_path, ROUTE_PREVIEW_SCHEMA).read_all()
    order = Window.partitionBy("batch_start", "route", "carrier").orderBy("ts", "record")
    return captured.select("batch_start", "route", "carrier", F.row_number().over(order).alias("position"), "ts", "record")


def start_refine_stream(messages: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the cleaned flight records of ``messages`` to ``output``."""
    flights = flight_records(messages).select("ts", *FLIGHT_FIELDS)
    writer = flights.writeStream.format("parquet").option("path", output).outputMode("append")
    return run_checkpointed(writer, checkpoint, trigger=trigger)
