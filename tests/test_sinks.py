"""Round trips through the text writers, serving tables and topic folders."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from tarmac.operators import cleaning
from tarmac.plans import pipelines
from tarmac.schema import LEG_SCHEMA
from tarmac.sinks import tables as serving
from tarmac.sources.lines import read_partitioned_year

DELAYS = "origin string, dest string, avg_dep_delay double"


def _lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    schema = pipelines.REPORT_TABLES["origin_dest_delay"][1]
    path = os.path.join(scratch, "table")
    first = spark.createDataFrame([("A", "B", 1.0), ("A", "C", 2.0)], DELAYS)
    second = spark.createDataFrame([("A", "C", 5.0), ("D", "E", None)], DELAYS)
    pipelines.upsert_report(spark, path, "origin_dest_delay", first)
    table = pipelines.upsert_report(spark, path, "origin_dest_delay", second)
    expected = [("A", "B", 1.0), ("A", "C", 5.0), ("D", "E", None)]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(expected, key=str)
    pipelines.upsert_report(spark, path, "origin_dest_delay", second)
    again = serving.VersionedTable(spark, path, schema).read()
    assert sorted(map(tuple, again.collect()), key=str) == sorted(expected, key=str)


def test_named_version_is_written_once(spark, scratch):
    schema = pipelines.REPORT_TABLES["origin_dest_delay"][1]
    path = os.path.join(scratch, "table")
    table = serving.VersionedTable(spark, path, schema)
    table.commit(spark.createDataFrame([("A", "B", 1.0)], DELAYS), version=3)
    table.commit(spark.createDataFrame([("A", "B", 9.0)], DELAYS), version=3)
    assert [tuple(r) for r in table.read().collect()] == [("A", "B", 1.0)]
    assert table.committed().keys() == {3}


def test_duplicate_updates_resolved_by_order(spark):
    updates = spark.createDataFrame([("k", 1, "old"), ("k", 5, "new"), ("j", 2, "only")],
                                    "key string, seq long, v string")
    merged = serving.upsert(None, updates, ["key"], order=["seq"])
    assert sorted((r["key"], r["v"]) for r in merged.collect()) == [("j", "only"), ("k", "new")]


def test_keep_newer_ignores_late_updates(spark):
    current = spark.createDataFrame([("k", 5, "stored")], "key string, seq long, v string")
    late = spark.createDataFrame([("k", 3, "late"), ("j", 1, "fresh")],
                                 "key string, seq long, v string")
    merged = serving.upsert(current, late, ["key"], order=["seq"], keep_newer=True)
    assert sorted((r["key"], r["v"]) for r in merged.collect()) == [("j", "fresh"), ("k", "stored")]


def test_partitioned_table_rewrites_only_touched_dates(spark, scratch):
    path = os.path.join(scratch, "legs")
    day1, day2 = datetime.date(2022, 1, 1), datetime.date(2022, 1, 2)
    store = spark.createDataFrame(
        [(day1, "A-B", "X-1", 900, 1.0, 1000, 2.0), (day2, "A-B", "X-1", 900, 3.0, 1000, 4.0)],
        LEG_SCHEMA)
    updates = spark.createDataFrame(
        [(day2, "A-B", "X-1", 900, 7.0, 1000, 8.0, 10), (day2, "A-B", "X-1", 900, 5.0, 1000, 6.0, 9),
         (day2, "C-D", "Y-2", 100, 0.0, 200, 0.0, 1)],
        "flight_date date, route string, flight string, dep_time int, dep_delay double, "
        "arr_time int, arr_delay double, line_id long")
    table = pipelines.upsert_legs(spark, path, updates, base=store)
    rows = sorted(tuple(r) for r in table.read().collect())
    assert rows == [(day1, "A-B", "X-1", 900, 1.0, 1000, 2.0),
                    (day2, "A-B", "X-1", 900, 7.0, 1000, 8.0),
                    (day2, "C-D", "Y-2", 100, 0.0, 200, 0.0)]
    (version_folder,) = table.committed().values()
    written = sorted(n for n in os.listdir(version_folder.replace("file:", ""))
                     if n.startswith("flight_date="))
    assert written == ["flight_date=2022-01-02"]


def test_partition_by_year_reads_one_year(spark, scratch, sf0001):
    from tarmac.sources import tables as sources
    path = pipelines.partition_flights_by_year(sources.flight_lines(spark, sf0001),
                                               os.path.join(scratch, "by-year"))
    year = read_partitioned_year(spark, path, 2021)
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2021" in plan
    lines = sources.flight_lines(spark, sf0001)
    expected = cleaning.refine_flights(
        lines.where(F.col("path").startswith("ontime/2021/"))).count()
    assert year.count() == expected


def test_run_reports_counts(spark, scratch, sf0001):
    from tarmac.sources import tables as sources
    lines = sources.flight_lines(spark, sf0001)
    out = os.path.join(scratch, "reports")
    summary = dict((r["report"], r["rows"])
                   for r in pipelines.run_reports(spark, lines, out).collect())
    assert summary["lines"] == lines.count()
    assert summary["top_airports"] == 10 and summary["worst_carriers"] == 10
    assert summary["origin_carrier_delay"] == len(_lines(spark, f"{out}/text/origin_carrier_delay"))
    keys, schema = pipelines.REPORT_TABLES["route_carrier_delay"]
    served = serving.VersionedTable(spark, f"{out}/tables/route_carrier_delay", schema).read()
    assert served.count() == summary["route_carrier_delay"]


def test_run_reports_from_a_folder_of_csv_files(spark, scratch):
    from golden import GOLDEN_LINES
    folder = os.path.join(scratch, "ontime", "2008", "01")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(GOLDEN_LINES) + "\n")
    out = os.path.join(scratch, "reports")
    summary = dict((r["report"], r["rows"]) for r in pipelines.run_reports(
        spark, os.path.join(scratch, "ontime"), out).collect())
    assert summary == {"lines": 12, "top_airports": 4, "worst_carriers": 3,
                       "origin_carrier_delay": 4, "origin_dest_delay": 3,
                       "route_carrier_delay": 4}
    assert _lines(spark, f"{out}/text/top_airports") == ["ATL,1,4", "LAX,4,1", "ORD,1,3", "SFO,1,2"]


def test_replaced_versions_go_but_not_other_writers(spark, scratch):
    path = os.path.join(scratch, "shared")
    days = [datetime.date(2022, 1, d) for d in (1, 2)]
    mine = serving.VersionedTable(spark, path, LEG_SCHEMA, "flight_date")
    theirs = serving.VersionedTable(spark, path, LEG_SCHEMA, "flight_date")
    mine.commit(spark.createDataFrame([(day, "A-B", "X-1", 900, 1.0, 1000, 2.0) for day in days], LEG_SCHEMA))
    theirs.commit(spark.createDataFrame([(days[0], "C-D", "Y-2", 800, 3.0, 950, 4.0)], LEG_SCHEMA))
    mine.commit(spark.createDataFrame([(days[0], "E-F", "Z-3", 700, 5.0, 850, 6.0)], LEG_SCHEMA))
    before = sorted(tuple(r) for r in mine.read().collect())
    own_first, foreign = mine.written[0], theirs.written[0]
    mine.drop_own_old_versions(keep=1)
    assert sorted(tuple(r) for r in mine.read().collect()) == before
    assert [r.route for r in mine.read(only=[days[1]]).collect()] == ["A-B"]
    assert sorted(n for n in os.listdir(own_first) if "=" in n) == ["flight_date=2022-01-02"]
    assert os.path.isdir(os.path.join(foreign, "flight_date=2022-01-01"))


def test_a_file_store_replaces_rows_by_key(spark, scratch):
    from tarmac.sinks.tables import read_from_store, upsert_to_store
    schema = "origin string, carrier string, avg_dep_delay double"
    opened = {}
    for rows in ([("ORD", "AA", 1.5), ("LAX", "AA", 4.0)], [("ORD", "AA", 2.5), (None, "UA", 2.0)], [("ORD", "AA", 2.5)]):
        upsert_to_store(spark.createDataFrame(rows, schema), "files", ["origin", "carrier"], rename={"origin": "airport"},
                        opened=opened, table="delays", path=scratch)
    stored = read_from_store(spark, "files", spark.createDataFrame([], "airport string, carrier string, avg_dep_delay double").schema,
                             table="delays", path=scratch)
    assert sorted(tuple(r) for r in stored.collect()) == [("LAX", "AA", 4.0), ("ORD", "AA", 2.5)]


def test_upsert_to_store_writes_named_columns(spark, scratch):
    from tarmac.sinks.tables import upsert_to_store
    rows = spark.createDataFrame([("ORD", "AA", 1.5), (None, "UA", 2.0)],
                                 "origin string, carrier string, avg_dep_delay double")
    path = os.path.join(scratch, "store")
    # The generic parquet format stands in for a keyed store's connector.
    upsert_to_store(rows, "parquet", ["origin", "carrier"],
                    rename={"origin": "orig_airport", "avg_dep_delay": "mean_delay"}, path=path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["orig_airport", "carrier", "mean_delay"]
    assert [tuple(r) for r in stored.collect()] == [("ORD", "AA", 1.5)]


def _null_first(value):
    return (value is not None, value)


def test_latest_by_key_matches_brute_force(spark):
    # Repeated keys, a NULL key, NULL versions and a tie on the version.
    rows = [("a", 1, "p"), ("a", 3, "q"), ("a", 2, "r"),
            ("b", 5, "x"), ("b", 5, "y"), ("b", None, "z"),
            ("c", None, "m"), ("c", 1, None),
            (None, 2, "n1"), (None, 4, "n2"),
            ("d", None, None)]
    df = spark.createDataFrame(rows, "k string, ver int, payload string").repartition(5)
    got = {r["k"]: (r["ver"], r["payload"])
           for r in serving.latest_by_key(df, ["k"], order=["ver"]).collect()}
    expected = {}
    for k, ver, payload in rows:
        rank = (_null_first(ver), _null_first(payload))
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, (ver, payload))
    assert got == {k: best for k, (_, best) in expected.items()}
    assert got == {"a": (3, "q"), "b": (5, "y"), "c": (1, None), None: (4, "n2"),
                   "d": (None, None)}


def test_report_also_goes_to_a_connector_store(spark, scratch):
    from tarmac.plans.pipelines import deliver_report
    rows = spark.createDataFrame([("KKK", "AA", 1.5), ("JJJ", "AA", 4.0)],
                                 "origin string, carrier string, avg_dep_delay double")
    store = {"fmt": "parquet", "keys": ["origin", "carrier"], "path": f"{scratch}/store",
             "rename": {"origin": "airport", "avg_dep_delay": "mean"}}
    deliver_report(spark, rows, f"{scratch}/out", order=["origin", "carrier"], store=store)
    got = spark.read.parquet(f"{scratch}/store").select("airport", "carrier", "mean").collect()
    assert sorted(tuple(r) for r in got) == [("JJJ", "AA", 4.0), ("KKK", "AA", 1.5)]
