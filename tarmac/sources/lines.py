"""Reading folders of raw CSV deliveries as one row per line."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_path


def files_with_byte_order_mark(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` that start with a UTF-8 byte-order mark, as ``_file``.

    The tasks read three bytes of each file, never its contents.  A file on a
    filesystem that pyarrow cannot open fails the job.
    """
    def marked(batches):
        import pyarrow.fs as pafs

        for frame in batches:
            flags = []
            for uri in frame["_file"]:
                filesystem, name = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                with filesystem.open_input_stream(name) as stream:
                    flags.append(stream.read(3) == b"\xef\xbb\xbf")
            yield frame[flags]

    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(path).select(F.col("_metadata.file_path").alias("_file")))
    found = fresh_path(spark, "marked-files")
    listing.mapInPandas(marked, "_file string").write.parquet(found)
    return spark.read.schema("_file string").parquet(found)


def _exact_path(uri: str) -> str:
    """A file's URI as a path that a reader takes literally, not as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def scan_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Every line of every file under ``path`` (searched recursively).

    One row per line with the text in ``value``; lines are not trimmed and
    an empty line gives an empty value.  Large files are split across tasks
    at line boundaries.  ``with_path`` adds the source file as ``path``.

    Hadoop's line reader drops a UTF-8 byte-order mark at the start of a
    file.  Files that begin with one are found by reading their first three
    bytes and read on their own, through a small Arrow-batched step that puts the
    mark back on the first line; all other files are read as usual.
    A filesystem that pyarrow cannot open raises an error.
    """
    def read(paths: str | list[str]) -> DataFrame:
        return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
                .select("value", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start")))

    raw = read(path)
    # Some of the file names that the scan's own listing holds anyway.
    found = files_with_byte_order_mark(spark, path)
    marked_files = [row["_file"] for row in found.collect()]

    def restore_first_mark(batches):
        # Rows of one split arrive in file order, so the first row seen with
        # _start == 0 for a file is its first line.
        seen: set[str] = set()
        for frame in batches:
            first_split = frame[frame["_start"] == 0]
            heads = first_split.drop_duplicates("_file")
            heads = heads[~heads["_file"].isin(seen)]
            frame.loc[heads.index, "value"] = "\ufeff" + frame.loc[heads.index, "value"]
            seen.update(first_split["_file"].unique())
            yield frame

    if marked_files:
        # A broadcast keeps the lines in file order.
        plain = raw.join(F.broadcast(found), "_file", "left_anti")
        marked = read([_exact_path(uri) for uri in marked_files]).mapInPandas(
            restore_first_mark, "value string, _file string, _start long")
        raw = plain.unionByName(marked)
    if with_path:
        return raw.select("value", F.col("_file").alias("path"))
    return raw.select("value")


def scan_year(spark: SparkSession, root: str, year: int,
              year_folder: str = "{year}") -> DataFrame:
    """Lines of the files in one year's delivery folder.

    ``year_folder`` names the folder under ``root``: ``{year}`` for plain
    delivery folders (``ontime/2022/``), ``year={year}`` for a Hive-style
    layout.  Only that folder is listed and read; other years' files are
    never opened.
    """
    folder = year_folder.format(year=f"{int(year):04d}")
    return scan_lines(spark, f"{root.rstrip('/')}/{folder}")


def read_partitioned_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Rows of one ``year=`` partition of a table written by year.

    The filter on the partition column prunes the listing to that folder
    (``PartitionFilters`` in the plan), so other years are not read.
    """
    return spark.read.parquet(path).where(F.col("year") == int(year))
