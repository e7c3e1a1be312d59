"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The micro-batch interval of the flight streams.
DEFAULT_INTERVAL = "2 seconds"


def run_checkpointed(writer: DataStreamWriter, checkpoint: str,
                     interval: str | None = DEFAULT_INTERVAL,
                     trigger: dict | None = None,
                     state_partitions: int | None = None,
                     spark: SparkSession | None = None) -> StreamingQuery:
    """Start ``writer`` with its own checkpoint folder.

    By default the query runs a micro-batch every ``interval``; pass
    ``trigger={"availableNow": True}`` to process everything available and
    stop (a bounded replay).  Restarting with the same ``checkpoint`` resumes
    after the last committed batch, so no input is lost or read twice.  Give
    every query its own checkpoint folder.

    ``state_partitions`` sets the number of partitions of the query's
    stateful operators (``spark`` is then its session).  The query keeps its
    own copy of the session settings from the moment it is created, so the
    setting applies to this query only and the session is left as it was; on
    a restart the number recorded in the checkpoint wins.
    """
    chosen = trigger or {"processingTime": interval or DEFAULT_INTERVAL}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**chosen)
    if state_partitions is None or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
