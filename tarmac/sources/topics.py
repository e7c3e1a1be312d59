"""Topic sources: a message broker, or a folder of message files offline.

A topic folder holds parquet files with ``topic, msg_key, value, ts``
columns, either partitioned as ``topic=<name>/`` (as ``publish_lines``
writes them) or with the topic as a plain column.  A file stream over it
behaves like a topic subscription: each new file is read once, the offsets
live in the query's checkpoint, and ``maxFilesPerTrigger`` paces batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import MESSAGE_SCHEMA
from tarmac.session import fresh_path


def topic_list(topics: str | list[str]) -> list[str]:
    """A comma-separated topic list as a list of names."""
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def read_topic(spark: SparkSession, source: str, topics: str | list[str],
               stream: bool = True, fmt: str = "files", schema=MESSAGE_SCHEMA,
               **options: str) -> DataFrame:
    """Subscribe to ``topics`` and keep each message's ``value`` and ``ts``.

    ``fmt="kafka"`` reads a broker (``source`` is the bootstrap server list;
    the connector package must be on the classpath).  ``fmt="files"`` reads
    a topic folder of parquet files; ``options`` pass through to the reader
    (``maxFilesPerTrigger``, ``pathGlobFilter``, ...).  The key is dropped.
    """
    names = topic_list(topics)
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        raw = (reader.format("kafka")
               .option("kafka.bootstrap.servers", source)
               .option("subscribe", ",".join(names))
               .options(**options).load())
        return raw.select(F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("ts"))
    reader = spark.readStream if stream else spark.read
    raw = reader.schema(schema).options(**options).parquet(source)
    return raw.where(F.col("topic").isin(names)).select("value", "ts")


def store_in_time_order(messages: DataFrame, folder: str, minutes: int = 15) -> None:
    """Write stored messages to a topic folder so that a file stream meets them by their time.

    A file stream reads the oldest files first and a watermark drops what comes
    much later than the rest.  Files of a stored table may each span its whole
    period; here a file holds at most ``minutes`` of it, and files of later times
    are finished later.  Rows are shuffled once; then each stretch of time is a
    small job of its own, since only the order of those jobs fixes the files' ages.
    """
    spark = messages.sparkSession
    cut = fresh_path(spark, "by-time")
    stretch = F.floor(F.unix_seconds("ts") / (60 * minutes)).cast("long")
    messages.withColumn("_stretch", stretch).hint("rebalance", "_stretch").write.partitionBy("_stretch").parquet(cut)
    rows = spark.read.parquet(cut)
    for (number,) in sorted(rows.select("_stretch").distinct().collect()):
        rows.where(F.col("_stretch") == number).drop("_stretch").write.mode("append").parquet(folder)
