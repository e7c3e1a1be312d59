"""Streaming mean departure delays per origin/carrier, origin/dest or route/carrier.

Each micro-batch is cleaned and aggregated on its own, then merged into a
keyed serving table inside ``foreachBatch``:

* per-batch reports (the default) keep, for every key, the mean of its
  records in the latest two-second batch of message time that holds the
  key; a later batch replaces an earlier one, and records of the same batch
  that arrive in different micro-batches are combined;
* cumulative reports keep the running mean over everything received.

The serving table stores the count and exact total behind each mean, so the
merge is exact and order-independent, and the table itself is the only
state: it holds one row per key whatever the stream's length, and late
records need no watermark.  Every micro-batch commits one table version
named after its batch id, so a batch replayed after a failure is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.labels import route_label
from tarmac.functions.rounding import EXACT, add_exact, exact_sum, rounded_ratio
from tarmac.sinks.tables import VersionedTable, upsert_to_store
from tarmac.streaming.records import batch_index, batch_start, flight_records
from tarmac.streaming.runner import run_checkpointed

# Key columns of each delay report.
REPORT_KEYS = {
    "origin_carrier": ["origin", "carrier"],
    "origin_dest": ["origin", "dest"],
    "route_carrier": ["route", "carrier"],
}


def delay_table_schema(report: str) -> T.StructType:
    """Serving table columns: keys, the mean, and the batch, count and total."""
    fields = [T.StructField(k, T.StringType()) for k in REPORT_KEYS[report]]
    fields += [
        T.StructField("avg_dep_delay", T.DoubleType()),
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", EXACT),
    ]
    return T.StructType(fields)


def _keyed(flights: DataFrame, report: str) -> DataFrame:
    keys = REPORT_KEYS[report]
    if report == "route_carrier":
        flights = flights.withColumn("route", route_label())
    return flights.dropna(how="any", subset=keys)


def batch_sums(messages: DataFrame, report: str, cumulative: bool = False) -> DataFrame:
    """Per key: the batch, record count and delay total this input contributes.

    Per-batch reports keep only each key's latest batch of message time in
    this input; cumulative reports sum everything.  Missing delays count as 0.
    """
    keys = REPORT_KEYS[report]
    rows = _keyed(flight_records(messages), report).select(
        *keys, batch_index("ts").alias("_batch"),
        F.coalesce("dep_delay", F.lit(0.0)).alias("_delay"))
    if cumulative:
        return rows.groupBy(*keys).agg(F.max("_batch").alias("_batch"),
                                       F.count(F.lit(1)).alias("n"),
                                       exact_sum("_delay").alias("total"))
    per_batch = rows.groupBy(*keys, "_batch").agg(F.count(F.lit(1)).alias("n"),
                                                  exact_sum("_delay").alias("total"))
    latest = per_batch.groupBy(*keys).agg(F.max(F.struct("_batch", "n", "total")).alias("_l"))
    return latest.select(*keys, "_l._batch", "_l.n", "_l.total")


def merge_delays(stored: DataFrame | None, fresh: DataFrame, report: str,
                 cumulative: bool = False) -> DataFrame:
    """Combine stored key rows with one input's ``batch_sums``."""
    keys = REPORT_KEYS[report]
    fresh = fresh.select(*keys, F.col("_batch").alias("f_batch"), F.col("n").alias("f_n"),
                         F.col("total").alias("f_total"))
    if stored is None:
        joined = fresh.select(*keys, F.lit(None).cast("long").alias("s_batch"),
                              F.lit(None).cast("long").alias("s_n"),
                              F.lit(None).cast(EXACT).alias("s_total"), "f_batch", "f_n",
                              "f_total")
    else:
        old = stored.select(*keys, batch_index("batch_start").alias("s_batch"),
                            F.col("n").alias("s_n"), F.col("total").alias("s_total"))
        joined = old.join(fresh, on=keys, how="full_outer")
    s_batch, f_batch = F.col("s_batch"), F.col("f_batch")
    both = add_exact(F.col("s_total"), F.col("f_total"))
    if cumulative:
        n = F.coalesce(F.col("s_n"), F.lit(0)) + F.coalesce(F.col("f_n"), F.lit(0))
        total = (F.when(F.col("s_n").isNull(), F.col("f_total")).when(F.col("f_n").isNull(), F.col("s_total"))
                 .otherwise(both))
        batch = F.greatest(s_batch, f_batch)
    else:
        take_fresh = s_batch.isNull() | (f_batch > s_batch)
        combine = f_batch == s_batch
        n = (F.when(f_batch.isNull(), F.col("s_n")).when(take_fresh, F.col("f_n"))
             .when(combine, F.col("s_n") + F.col("f_n")).otherwise(F.col("s_n")))
        total = (F.when(f_batch.isNull(), F.col("s_total")).when(take_fresh, F.col("f_total"))
                 .when(combine, both).otherwise(F.col("s_total")))
        batch = F.greatest(s_batch, f_batch)
    merged = joined.select(*keys, batch.alias("_batch"), n.cast("long").alias("n"),
                           total.cast(EXACT).alias("total"))
    return merged.select(*keys, rounded_ratio("total", "n").alias("avg_dep_delay"),
                         batch_start("_batch").alias("batch_start"), "n", "total")


def delay_batch_writer(table_path: str, report: str, cumulative: bool = False,
                       keep_versions: int = 10, store: dict | None = None):
    """The ``foreachBatch`` function that merges one micro-batch into the table.

    Each batch writes a full new version of the (key-bounded) table; the
    writer deletes the versions it wrote itself beyond the newest
    ``keep_versions``, so a long-running stream does not pile up copies.

    ``store`` holds the arguments of ``upsert_to_store``: the means that a
    batch changed then also go to that connector's table.  A replayed batch
    sends its rows again, which leaves the same rows there.
    """
    state: dict[str, VersionedTable] = {}
    opened: dict[str, VersionedTable] = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = state.get("table")
        if table is None:
            table = state["table"] = VersionedTable(spark, table_path, delay_table_schema(report))
        version = batch_id + 1
        fresh = batch_sums(batch, report, cumulative)
        if not table.has_version(version):
            table.commit(merge_delays(table.read(), fresh, report, cumulative), version)
            table.drop_own_old_versions(keep_versions)
        if store:
            keys = REPORT_KEYS[report]
            changed = table.read().join(fresh.select(*keys), keys, "left_semi")
            upsert_to_store(changed.select(*keys, "avg_dep_delay"), opened=opened, **store)
    return write_batch


def start_delay_stream(messages: DataFrame, report: str, table_path: str, checkpoint: str,
                       cumulative: bool = False, trigger: dict | None = None,
                       query_name: str | None = None,
                       store: dict | None = None) -> StreamingQuery:
    """Start the streaming delay report ``report`` over ``messages``.

    ``messages`` is a streaming DataFrame with ``value`` and ``ts`` (see
    ``tarmac.sources.read_topic``).  ``trigger`` defaults to two-second
    micro-batches; pass ``{"availableNow": True}`` to process what is there
    and stop.  The query resumes from ``checkpoint`` after a stop.  ``store``
    is passed to ``delay_batch_writer``.
    """
    if report not in REPORT_KEYS:
        raise ValueError(f"unknown report {report!r}")
    writer = messages.writeStream.foreachBatch(
        delay_batch_writer(table_path, report, cumulative, store=store))
    if query_name:
        writer = writer.queryName(query_name)
    return run_checkpointed(writer, checkpoint, trigger=trigger)


def start_delays_to_store(messages: DataFrame, state_path: str, checkpoint: str, stores: dict[str, dict],
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep several delay tables of an external store current with one stream.

    ``stores`` has, for each report, the arguments of ``upsert_to_store``.  Every
    micro-batch is received once and saved to all of them; the counts behind the
    means stay in tables under ``state_path``.  A batch that was cut short is
    saved again after a restart, which leaves the same rows in the store.
    """
    writers = [delay_batch_writer(f"{state_path}/{report}", report, store=store) for report, store in stores.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return run_checkpointed(messages.writeStream.foreachBatch(write_batch), checkpoint, trigger=trigger)


def read_delay_table(spark: SparkSession, table_path: str, report: str) -> DataFrame:
    """The report as currently served: keys and ``avg_dep_delay``."""
    table = VersionedTable(spark, table_path, delay_table_schema(report))
    current = table.read()
    if current is None:
        current = table.empty()
    return current.select(*REPORT_KEYS[report], "avg_dep_delay")
