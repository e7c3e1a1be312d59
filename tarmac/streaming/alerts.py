"""Alerts while many departures from an airport run late.

Every five minutes each airport's departures of the last half hour are checked.
It is late if at least ``LEAST`` of them, and at least one in ``ONE_IN``, leave
more than ``LATE_MINUTES`` late; an alert is an unbroken run of late checks.

The stream keeps counts per airport and five-minute pane under a watermark, so
its state holds only the panes that late messages can still reach.  Changed
counts go to a log with one version per micro-batch; a batch that is replayed
after a stop finds its version there and changes nothing.  Alerts are built from
the newest counts on reading, so the order in which messages came doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.sinks.tables import VersionedTable, latest_by_key
from tarmac.streaming.records import batch_index, batch_start, flight_records
from tarmac.streaming.runner import run_checkpointed

PANE_SECONDS = 300
PANES_PER_CHECK = 6
LATE_MINUTES = 30
LEAST = 3
ONE_IN = 5

PANE_SCHEMA = T.StructType([
    T.StructField("pane_end", T.TimestampType()),
    T.StructField("origin", T.StringType()),
    T.StructField("departures", T.LongType()),
    T.StructField("late", T.LongType()),
])


def departures_per_pane(messages: DataFrame, lateness_seconds: int = 1800) -> DataFrame:
    """All and late departures per airport and pane; messages may come ``lateness_seconds`` late."""
    flights = flight_records(messages).dropna(subset=["origin", "dep_delay"])
    end = batch_start(batch_index("ts", PANE_SECONDS) + 1, PANE_SECONDS)
    return (flights.select(end.alias("pane_end"), "origin", "dep_delay")
            .withWatermark("pane_end", f"{lateness_seconds + PANE_SECONDS} seconds")
            .groupBy("pane_end", "origin")
            .agg(F.count("*").alias("departures"), F.count_if(F.col("dep_delay") > LATE_MINUTES).alias("late")))


def alerts_of_panes(panes: DataFrame) -> DataFrame:
    """``origin, raised_at, cleared_at, peak_late`` from one row per pane and airport.

    An alert whose ``cleared_at`` lies ahead stands unless more late departures come in.
    """
    last = batch_index("pane_end", PANE_SECONDS)
    checks = (panes.select("origin", "departures", "late", F.explode(F.sequence(last, last + PANES_PER_CHECK - 1)).alias("check"))
              .groupBy("origin", "check").agg(F.sum("departures").alias("departures"), F.sum("late").alias("late"))
              .where((F.col("late") >= LEAST) & (F.col("late") * ONE_IN >= F.col("departures"))))
    # Neighbouring checks share the distance between their time and their place.
    run = F.col("check") - F.row_number().over(Window.partitionBy("origin").orderBy("check"))
    return (checks.withColumn("run", run).groupBy("origin", "run")
            .agg(F.min("check").alias("first"), F.max("check").alias("last"), F.max("late").alias("peak_late"))
            .select("origin", batch_start("first", PANE_SECONDS).alias("raised_at"),
                    batch_start(F.col("last") + 1, PANE_SECONDS).alias("cleared_at"), "peak_late"))


def start_delay_alerts(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep the pane counts behind ``read_delay_alerts`` current from a stream of flight messages."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, table_path, PANE_SCHEMA).commit(batch, batch_id)

    writer = departures_per_pane(messages).writeStream.outputMode("update").foreachBatch(write_batch)
    return run_checkpointed(writer, checkpoint, trigger=trigger, state_partitions=state_partitions, spark=messages.sparkSession)


def read_delay_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts so far, those that still stand included."""
    counts = VersionedTable(spark, table_path, PANE_SCHEMA).read_all()
    return alerts_of_panes(latest_by_key(counts, ["pane_end", "origin"], order=["_version"]))
