"""Keyed serving tables kept as versioned parquet folders.

A serving table holds one row per key; an upsert replaces the stored row of
every key it carries and keeps all other rows.  Without a table format such
as Delta on the classpath, a table is a folder of versions::

    <table>/_v=0000000003_<attempt>/part-*.parquet     (unpartitioned)
    <table>/_v=0000000004_<attempt>/flight_date=.../   (partitioned)

Each commit writes a brand-new attempt folder, so a table is never
overwritten while it is read, and the Hadoop committer's ``_SUCCESS`` marker
makes the version visible only once every task has finished.  A failed
attempt stays invisible.  Readers take the newest committed version; for a
partitioned table each partition is taken from the newest version that
wrote it, so a commit rewrites only the partitions it touches.  A commit may
name its version (a stream passes its batch id), and committing a version
that already exists does nothing, which makes replays idempotent.

Listing version folders is a metadata call on the driver; no data passes
through it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import fresh_path

_VERSION_PREFIX = "_v="


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _matching(spark: SparkSession, root: str, pattern: str) -> list[list[str]]:
    """Paths under ``root`` that match ``pattern``, as lists of their parts below it.

    The listing crosses to Python as one text, so its price hardly grows with
    the number of folders.
    """
    fs, jpath = _hadoop_fs(spark, f"{root}/{pattern}")
    found = fs.globStatus(jpath)
    if found is None or not len(found):
        return []
    # A job's list of input paths is the form in which Hadoop joins and escapes them.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    job = hadoop.mapred.JobConf(False)
    hadoop.mapred.FileInputFormat.setInputPaths(job, hadoop.fs.FileUtil.stat2Paths(found))
    paths = re.split(r"(?<!\\),", job.get("mapreduce.input.fileinputformat.inputdir"))
    depth = pattern.count("/") + 1
    return [re.sub(r"\\(.)", r"\1", path).rsplit("/", depth)[1:] for path in paths]


def _delete(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def _partition_value(text: str, dtype: T.DataType):
    """A partition folder's value as a Python literal of the column's type."""
    import datetime
    from urllib.parse import unquote
    text = unquote(text)
    if isinstance(dtype, T.DateType):
        return datetime.date.fromisoformat(text)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(text)
    return text


def distribute_for_write(df: DataFrame, column: str) -> DataFrame:
    """Arrange rows so a write partitioned by ``column`` makes few, even files.

    Adaptive execution sizes the tasks from the rows it sees, and splits a hot
    value (one date holding a third of the rows) over several of them.
    """
    return df.hint("rebalance", column)


class VersionedTable:
    """A keyed serving table stored as versioned parquet folders."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str | None = None, base: DataFrame | None = None):
        """``base`` is the table's content before its first version (for
        example an existing store); it is read in place, never copied.  A
        partition that no version has rewritten is read from it."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.base = base.select(*schema.names) if base is not None else None
        self.written: list[str] = []

    # -- versions -------------------------------------------------------
    def committed(self, version: int | None = None) -> dict[int, str]:
        """Committed versions, or the one asked for, and their folders (first attempt wins)."""
        number = "*" if version is None else f"{version:010d}_*"
        names = sorted(name for name, _ in _matching(self.spark, self.path, f"{_VERSION_PREFIX}{number}/_SUCCESS"))
        found: dict[int, str] = {}
        for name in names:
            found.setdefault(int(name[len(_VERSION_PREFIX):].split("_", 1)[0]), f"{self.path}/{name}")
        return found

    def latest_version(self) -> int | None:
        return max(self.committed(), default=None)

    def has_version(self, version: int) -> bool:
        return bool(self.committed(version))

    def _partitions(self) -> dict[str, set[str]]:
        """The partition folders of every version folder."""
        found: dict[str, set[str]] = {}
        for version, partition in _matching(self.spark, self.path, f"{_VERSION_PREFIX}*/{self.partition_by}=*"):
            found.setdefault(f"{self.path}/{version}", set()).add(partition)
        return found

    # -- reading --------------------------------------------------------
    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, only: Sequence | None = None) -> DataFrame | None:
        """The current rows, or None if nothing was ever committed.

        ``only`` names the partitions to read of a partitioned table; nothing
        of the others is listed or opened.
        """
        versions = self.committed()
        if self.partition_by is None:
            if not versions:
                return self.base
            return self.spark.read.schema(self.schema).parquet(versions[max(versions)])
        if not versions and self.base is None:
            return None
        column = F.col(self.partition_by)
        base = self.base
        if base is not None and only is not None:
            base = base.where(column.isin(list(only)))
        held = self._partitions() if versions else {}
        owner = {name: versions[number] for number in sorted(versions) for name in held.get(versions[number], ())}
        ptype = self.schema[self.partition_by].dataType
        value = {name: _partition_value(name.split("=", 1)[1], ptype) for name in owner}
        if base is not None and owner:
            base = base.where(~column.isin(list(value.values())) | column.isNull())
        wanted = None if only is None else set(only)
        folders = [f"{folder}/{name}" for name, folder in sorted(owner.items()) if wanted is None or value[name] in wanted]
        if not folders:
            return base if base is not None else self.empty()
        # One scan of just these folders, however many versions they lie in.
        schema = T.StructType([*self.schema.fields, T.StructField(_VERSION_PREFIX[:-1], T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*self.schema.names)
        return rows if base is None else base.unionByName(rows)

    def read_all(self) -> DataFrame:
        """Every committed version's rows, with the version number as ``_version``.

        One scan reads all versions of an unpartitioned table.
        """
        versions = self.committed()
        if not versions:
            return self.empty().withColumn("_version", F.lit(None).cast("long"))
        number = F.regexp_extract(F.col("_metadata.file_path"), f"/{_VERSION_PREFIX}([0-9]+)_[^/]*/[^/]*$", 1)
        return (self.spark.read.schema(self.schema).parquet(*versions.values())
                .withColumn("_version", number.cast("long")))

    # -- writing --------------------------------------------------------
    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version; returns the version number.

        For a partitioned table ``df`` holds only the partitions it replaces.
        An existing committed ``version`` is left as it is.
        """
        if version is None:
            version = max(self.committed(), default=-1) + 1
        elif self.has_version(version):
            return version
        folder = f"{self.path}/{_VERSION_PREFIX}{version:010d}_{uuid.uuid4().hex[:8]}"
        writer = df.select(*self.schema.names).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(folder)
        self.written.append(folder)
        return version

    def drop_own_old_versions(self, keep: int = 10) -> None:
        """Delete what has been replaced in versions this object wrote, except its newest ``keep``.

        Every version of an unpartitioned table replaces the ones before it.
        In a partitioned table a partition's folder goes once a newer version
        has that partition, and a version goes with its last partition.
        Versions written by other runs or writers are never touched.
        """
        old = self.written[:max(len(self.written) - keep, 0)]
        if not old:
            return
        if self.partition_by is None:
            for folder in old:
                _delete(self.spark, folder)
                self.written.remove(folder)
            return
        newer: set[str] = set()
        held = self._partitions()
        for _, folder in sorted(self.committed().items(), reverse=True):
            names = held.get(folder, set())
            if folder in old:
                if names <= newer:
                    _delete(self.spark, folder)
                    self.written.remove(folder)
                else:
                    for name in names & newer:
                        _delete(self.spark, f"{folder}/{name}")
            newer |= names


def latest_by_key(rows: DataFrame, keys: Sequence[str],
                  order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Written as ``max(struct(order..., rest...))`` per key, an aggregate with a
    partial step in every map task, so a key repeated millions of times is
    reduced before the shuffle instead of landing whole in one task.  Without
    ``order`` the greatest full row wins, which is still deterministic.
    """
    keys = list(keys)
    order = list(order or [])
    rest = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def upsert(current: DataFrame | None, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str] | None = None, keep_newer: bool = False,
           unique: bool = False) -> DataFrame:
    """Merge ``updates`` into ``current`` by key; an update replaces a row.

    Updates with a NULL key part are dropped; several updates of one key are
    reduced to the greatest by ``order``.  The result has one row per key:
    every reduced update, plus every current row whose key is not updated
    (a left anti join shuffled on the key).  With ``keep_newer`` the
    ``order`` columns are part of the table, and a stored row survives when
    its order is greater than the update's (a late, older update loses).
    Running the same merge again on its own result gives the same rows.
    ``unique`` declares that ``updates`` already hold one row per key (a
    grouped report, say), which skips the reduction.
    """
    keys = list(keys)
    order = list(order or [])
    clean = updates.dropna(how="any", subset=keys)
    newest = clean if unique else latest_by_key(clean, keys, order)
    if current is None:
        return newest
    columns = current.columns
    if keep_newer:
        touched = current.join(newest.select(*keys), on=keys, how="left_semi")
        newest = latest_by_key(newest.select(*columns).unionByName(touched), keys, order)
    kept = current.join(newest.select(*keys), on=keys, how="left_anti")
    return newest.select(*columns).unionByName(kept)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 schema: T.StructType, order: Sequence[str] | None = None,
                 base: DataFrame | None = None, partition_by: str | None = None,
                 version: int | None = None, keep_newer: bool = False,
                 unique: bool = False, table: VersionedTable | None = None) -> VersionedTable:
    """Upsert ``updates`` into the serving table at ``path``.

    Columns are matched by name.  ``base`` is the table's content before
    its first version (for example an existing store), read in place.  With
    ``partition_by`` only the partitions that receive updates are read and
    rewritten.  ``version`` makes the call idempotent: a version already committed is not written again.  ``table``
    reuses a table object across calls, so it remembers what it wrote.
    """
    if table is None:
        table = VersionedTable(spark, path, schema, partition_by, base=base)
    if version is not None and table.has_version(version):
        return table
    clean = updates.dropna(how="any", subset=list(keys))
    newest = clean if unique else latest_by_key(clean, keys, order).select(*clean.columns)
    staged = None
    current = None
    if not partition_by:
        current = table.read()
    elif table.base is not None or table.committed():
        # A partitioned table is the large case (a row per flight): the
        # reduced updates feed the touched partitions, the anti join and the
        # union, so they are written to the shared folder once instead of
        # recomputing the source for each branch.  The touched partitions are
        # as few as the folders this commit writes; as literals they keep the
        # scan from opening any other.
        staged = fresh_path(spark, "updates")
        newest.write.parquet(staged)
        newest = spark.read.schema(newest.schema).parquet(staged)
        touched = [r[0] for r in newest.select(partition_by).dropna().distinct().collect()]
        current = table.read(only=touched)
    merged = upsert(current, newest, keys, order, keep_newer, unique=True)
    if partition_by:
        merged = distribute_for_write(merged, partition_by)
    table.commit(merged.select(*schema.names), version)
    if staged:
        _delete(spark, staged)
    return table


FILE_STORE = "files"


def upsert_to_store(df: DataFrame, fmt: str, keys: Sequence[str],
                    rename: dict[str, str] | None = None,
                    opened: dict[str, VersionedTable] | None = None, **options: str) -> None:
    """Upsert rows into table ``options["table"]`` of an external keyed store.

    ``fmt`` names the store's Spark connector, which must be on the classpath.
    Stores such as Cassandra replace a row with the same primary key on write,
    so an append is an upsert.  ``"files"`` keeps tables as parquet folders under
    ``options["path"]`` instead and replaces rows by key itself.  ``rename`` maps
    column names to the store's, so columns are always written by name; rows with
    a NULL in ``keys`` are left out.  A caller that saves again and again passes
    the same dict as ``opened``, so that file tables drop the versions it has
    replaced.  Example: ``fmt="org.apache.spark.sql.
    cassandra", keyspace="ontime", table="origin_carrier"``.
    """
    rename = rename or {}
    rows = df.dropna(how="any", subset=list(keys))
    rows = rows.select(*[F.col(c).alias(rename.get(c, c)) for c in rows.columns])
    if fmt == FILE_STORE:
        path = f"{options['path']}/{options['table']}"
        opened = {} if opened is None else opened
        opened[path] = upsert_table(df.sparkSession, path, rows, [rename.get(k, k) for k in keys], rows.schema,
                                    unique=True, table=opened.get(path))
        opened[path].drop_own_old_versions()
    else:
        rows.write.format(fmt).mode("append").options(**options).save()


def read_from_store(spark: SparkSession, fmt: str, schema: T.StructType, **options: str) -> DataFrame:
    """The rows of a store's table, with the arguments of ``upsert_to_store``; empty before the first save."""
    if fmt == FILE_STORE:
        table = VersionedTable(spark, f"{options['path']}/{options['table']}", schema)
        return table.read() if table.committed() else table.empty()
    return spark.read.format(fmt).options(**options).load().select(*schema.names)
