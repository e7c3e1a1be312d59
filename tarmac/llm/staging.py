"""Cut a job's lineage with a table in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tarmac.session import fresh_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under ``spark.checkpoint.dir`` and read it back.

    Later stages then re-read files instead of recomputing, also after the
    loss of an executor.  What was shuffled for the table is of no more use, so
    Spark drops it from the executors' disks as soon as the table is written.
    """
    path = fresh_path(df.sparkSession, name)
    return _written(df, path)


@contextmanager
def staged_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same for a table that is only read inside the ``with`` block, which then deletes its files."""
    path = fresh_path(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
