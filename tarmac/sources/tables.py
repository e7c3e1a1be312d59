"""Readers for the flight tables kept as parquet.

Each reader applies an explicit schema, so nothing is inferred and a column
projection or filter downstream is pushed into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.schema import (DELAY_STORE_SCHEMA, FLIGHT_LINES_SCHEMA, LEG_SCHEMA,
                           MESSAGE_SCHEMA, WORD_MESSAGE_SCHEMA)

# Session setting: partitions to spread raw lines over before they are parsed.
INPUT_PARTITIONS = "spark.tarmac.inputPartitions"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "flight_lines": FLIGHT_LINES_SCHEMA,
    "flight_messages": MESSAGE_SCHEMA,
    "word_messages": WORD_MESSAGE_SCHEMA,
    "leg_store": LEG_SCHEMA,
    "delay_store": DELAY_STORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight lines: ``line_id, path, line_no, value``, all read as given."""
    return read_table(spark, tables_dir, "flight_lines")


def spread_input(df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as the setting ``INPUT_PARTITIONS`` says.

    Unsplittable inputs (a gzip CSV, a parquet file written as one row group)
    are read by one task per file, which leaves most cores idle while lines
    are parsed.  Set it where that is so, at the price of a shuffle of the
    raw text.  Unset, the input stays as it is read.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def lines_of_year(lines: DataFrame, year: int, root: str = "ontime") -> DataFrame:
    """Lines delivered under ``<root>/<year>/``, the delivery folder's year."""
    from pyspark.sql import functions as F
    return lines.where(F.col("path").startswith(f"{root}/{int(year):04d}/"))
