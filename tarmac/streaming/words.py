"""Sliding-window word counts over messages, by message time.

Windows are ``length`` long, start every ``slide``, are aligned to the epoch
and half-open; a word occurrence counts in every window that holds its
message time.

Both forms count each word once per ``slide``-long pane and build the windows
from those counts, which avoids the 300-fold fan-out of raw tokens: only the
points where a word's window count changes are kept, and running sums of those
changes give stretches of window ends with a constant count.

Streaming (``start_sliding_word_count``) keeps the pane counts in Spark's
stateful aggregation with a watermark: the state store holds only panes that
late data can still reach, and ``update`` mode emits each changed count.  Each
micro-batch's changes are committed as one version of a change log named after
the batch id, so a replayed batch changes nothing.  Readers take the newest
count of every pane and word and build the windows (``read_word_counts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.transforms import explode_tokens
from tarmac.sinks.tables import VersionedTable, latest_by_key
from tarmac.streaming.runner import run_checkpointed

_MICROS = 1_000_000

PANE_COUNT_SCHEMA = T.StructType([
    T.StructField("pane_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])


def message_words(messages: DataFrame) -> DataFrame:
    """``ts, word`` per word occurrence; words split at single spaces."""
    return explode_tokens(messages, col="value", sep=" ", name="word", keep=("ts",))


def sliding_word_count(messages: DataFrame, length_seconds: int = 600,
                       slide_seconds: int = 2, chunk_windows: int = 6) -> DataFrame:
    """Word counts per sliding window over a bounded set of messages."""
    words = message_words(messages)
    panes = (words.groupBy(_pane(slide_seconds).alias("pane"), "word")
             .agg(F.count(F.lit(1)).alias("n")))
    return windows_of_panes(panes, length_seconds, slide_seconds, chunk_windows)


def _pane(slide_seconds: int) -> Column:
    """Number of the ``slide``-long pane since the epoch that holds ``ts``."""
    return F.floor(F.unix_micros("ts") / F.lit(slide_seconds * _MICROS)).cast("long")


def windows_of_panes(panes: DataFrame, length_seconds: int = 600, slide_seconds: int = 2,
                     chunk_windows: int = 6) -> DataFrame:
    """Word counts per sliding window from counts per pane (``pane, word, n``).

    A word's count in the window ending at pane ``e`` changes only where one
    of its panes enters (``pane + 1``) or leaves (``pane + 1 + K``, with K
    panes per window).  The job therefore keeps just those change points,
    takes running sums to get each stretch of window ends with a constant
    count, and emits one row per window end of each stretch, so the work is
    proportional to the output instead of K times the input.

    Running sums are taken per word within time chunks of ``chunk_windows``
    windows: each chunk starts from a carry (the sum of all earlier changes of
    the word), so a very common word is spread over many tasks, and no task
    holds more than one chunk's change points of one word.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    per_window = length_seconds // slide_seconds
    chunk = per_window * max(int(chunk_windows), 1)
    slide_us = slide_seconds * _MICROS
    changes = panes.select("word", F.inline(F.array(
        F.struct((F.col("pane") + 1).alias("pos"), F.col("n").alias("d")),
        F.struct((F.col("pane") + 1 + per_window).alias("pos"), (-F.col("n")).alias("d")))))
    changes = (changes.groupBy("word", "pos").agg(F.sum("d").alias("d"))
               .withColumn("chunk", F.floor(F.col("pos") / F.lit(chunk)).cast("long")))
    # Carry into each chunk: one row per (word, chunk), so the per-word window
    # below sees a row count bounded by the time span, not by the data.
    totals = changes.groupBy("word", "chunk").agg(F.sum("d").alias("total"))
    by_chunk = Window.partitionBy("word").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carry = totals.select("word", "chunk",
                          (F.sum("total").over(by_chunk) - F.col("total")).alias("carry"))
    starts = carry.select("word", "chunk", (F.col("chunk") * chunk).alias("pos"),
                          F.lit(0).cast("long").alias("d"))
    points = (changes.unionByName(starts).groupBy("word", "chunk", "pos")
              .agg(F.sum("d").alias("d"))
              .join(carry, on=["word", "chunk"]))
    within = Window.partitionBy("word", "chunk").orderBy("pos")
    stretches = points.select(
        "word", "pos",
        (F.col("carry") + F.sum("d").over(within.rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow))).alias("n"),
        F.coalesce(F.lead("pos").over(within), (F.col("chunk") + 1) * chunk).alias("stop"))
    ends = (stretches.where(F.col("n") > 0)
            .select(F.explode(F.sequence("pos", F.col("stop") - 1)).alias("end_pane"), "word", "n"))
    return ends.select(
        F.timestamp_micros((F.col("end_pane") - per_window) * slide_us).alias("window_start"),
        F.timestamp_micros(F.col("end_pane") * slide_us).alias("window_end"),
        "word", F.col("n").cast("long").alias("n"))


def _seconds(duration: str) -> int:
    """Whole seconds of a duration such as ``"10 minutes"`` or ``"2 seconds"``."""
    number, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(number) * scale


def pane_counts(messages: DataFrame, slide: str = "2 seconds",
                lateness: str = "30 minutes") -> DataFrame:
    """The streaming aggregate: counts per pane and word under a watermark.

    The watermark is set on the pane's end, so its delay is ``lateness`` plus
    one pane; panes older than that are evicted from state.
    """
    slide_s = _seconds(slide)
    end = F.timestamp_micros((_pane(slide_s) + 1) * F.lit(slide_s * _MICROS))
    return (message_words(messages).select(end.alias("pane_end"), "word")
            .withWatermark("pane_end", f"{_seconds(lateness) + slide_s} seconds")
            .groupBy("pane_end", "word").agg(F.count(F.lit(1)).alias("n")))


def pane_count_batch_writer(table_path: str):
    """The ``foreachBatch`` function appending each batch's changed counts.

    The batch id names the version, so a replayed batch is skipped.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, table_path, PANE_COUNT_SCHEMA).commit(batch, batch_id)
    return write_batch


def start_sliding_word_count(messages: DataFrame, table_path: str, checkpoint: str,
                             slide: str = "2 seconds",
                             lateness: str = "30 minutes", trigger: dict | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Count the words of a message stream into a change log of panes.

    ``read_word_counts`` turns the log into sliding windows of any length that
    is a multiple of ``slide``.

    ``lateness`` is how far behind the newest message a message may arrive
    and still be counted in all of its windows.  ``state_partitions`` sizes
    the state store (default: the session's shuffle partitions).
    """
    counts = pane_counts(messages, slide, lateness)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        pane_count_batch_writer(table_path))
    return run_checkpointed(writer, checkpoint, trigger=trigger,
                            state_partitions=state_partitions, spark=messages.sparkSession)


def read_word_counts(spark: SparkSession, table_path: str, length: str = "10 minutes",
                     slide: str = "2 seconds") -> DataFrame:
    """Current count per (window, word), from the newest count of each pane.

    ``slide`` is the one that the stream was started with.
    """
    slide_s = _seconds(slide)
    changes = VersionedTable(spark, table_path, PANE_COUNT_SCHEMA).read_all()
    newest = latest_by_key(changes, ["pane_end", "word"], order=["_version"])
    pane = F.floor(F.unix_micros("pane_end") / F.lit(slide_s * _MICROS)).cast("long") - 1
    return windows_of_panes(newest.select(pane.alias("pane"), "word", "n"),
                            _seconds(length), slide_s)
