"""Keyed upserts of every micro-batch into a versioned serving table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.sinks.tables import VersionedTable, upsert_table
from tarmac.streaming.runner import run_checkpointed


def upsert_batch_writer(table_path: str, keys: Sequence[str], schema: T.StructType,
                        order: Sequence[str] | None = None, partition_by: str | None = None,
                        base: DataFrame | None = None,
                        prepare: Callable[[DataFrame], DataFrame] | None = None,
                        keep_versions: int | None = 10):
    """A ``foreachBatch`` function upserting each micro-batch by ``keys``.

    ``prepare`` turns the raw micro-batch into table rows.  With ``order``,
    rows compete by those columns and a stored row that orders after an
    update survives, so a late update never overwrites a newer one.  The
    batch id names the table version, so a replayed batch is skipped.

    Whatever newer versions have replaced is deleted from the versions this
    writer wrote, except its newest ``keep_versions`` (None keeps all), so
    readers list few more versions than the table has partitions.
    """
    state: dict[str, VersionedTable] = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = state.get("table")
        if table is None:
            table = state["table"] = VersionedTable(spark, table_path, schema, partition_by,
                                                    base=base)
        rows = prepare(batch) if prepare else batch
        upsert_table(spark, table_path, rows, keys, schema, order=order,
                     partition_by=partition_by, version=batch_id + 1,
                     keep_newer=bool(order), table=table)
        if keep_versions:
            table.drop_own_old_versions(keep_versions)
    return write_batch


def stream_upsert(stream: DataFrame, table_path: str, keys: Sequence[str],
                  schema: T.StructType, checkpoint: str, order: Sequence[str] | None = None,
                  partition_by: str | None = None, base: DataFrame | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  trigger: dict | None = None,
                  keep_versions: int | None = 10) -> StreamingQuery:
    """Upsert every micro-batch of ``stream`` into the table at ``table_path``."""
    writer = stream.writeStream.foreachBatch(
        upsert_batch_writer(table_path, keys, schema, order, partition_by, base, prepare,
                            keep_versions))
    return run_checkpointed(writer, checkpoint, trigger=trigger)
