"""Shared fixtures: a local Spark session, the table folders, a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["flight_lines", "flight_messages", "word_messages", "leg_store", "delay_store"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("tarmac-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               # Small tables: let all cores parse the lines and write the date folders.
               .config("spark.tarmac.inputPartitions", "8")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tarmac-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch(spark) -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="tarmac-test-")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_sort_key)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert that a DataFrame holds exactly the rows (as a multiset) of the SQL."""
    result = duck(tables_dir).execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = sorted_rows(result.fetchall())
    assert df.columns == expected_cols
    actual = sorted_rows(df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
    return len(actual)
