"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from tarmac.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _flights(spark, tables_dir):
    from tarmac.operators import cleaning
    from tarmac.sources import tables as sources
    return cleaning.refine_flights(sources.flight_lines(spark, tables_dir))


def test_no_python_in_any_batch_report(spark, sf0001):
    from tarmac.plans import reports
    from tarmac.sources import tables as sources
    from tarmac.streaming import words
    flights = _flights(spark, sf0001)
    built = [flights, reports.top_airports(flights), reports.best_carriers(flights),
             reports.origin_carrier_delay(flights), reports.route_carrier_delay(flights),
             reports.flight_legs(flights), reports.punctual_legs(flights),
             words.sliding_word_count(sources.read_table(spark, sf0001, "word_messages")),
             jobs.sort_by_key(spark, sf0001)]
    for df in built:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text


def test_top_k_is_take_ordered(spark, sf0001):
    from tarmac.plans import reports
    text = plan(reports.top_airports(_flights(spark, sf0001)))
    assert "TakeOrderedAndProject" in text


def test_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    from tarmac.plans import reports
    text = plan(reports.origin_carrier_delay(_flights(spark, sf0001)))
    assert "partial_try_sum" in text and "partial_count" in text


def test_year_filter_and_columns_reach_the_scan(spark, sf0001):
    from tarmac.operators import cleaning
    from tarmac.plans import reports
    from tarmac.sources import tables as sources
    lines = sources.lines_of_year(sources.flight_lines(spark, sf0001), 2021)
    text = plan(reports.flight_legs(cleaning.refine_flights(lines)))
    assert "StringStartsWith(path,ontime/2021/)" in text
    assert "ReadSchema: struct<path:string,value:string>" in text


def test_preview_limits_rows_before_the_shuffle(spark):
    import datetime
    from tarmac.streaming.monitor import first_per_batch
    start = datetime.datetime(2022, 12, 31)
    rows = [(f"m{i}", start + datetime.timedelta(seconds=i / 7)) for i in range(100)]
    df = spark.createDataFrame(rows, "value string, ts timestamp")
    text = plan(first_per_batch(df, 10))
    assert "WindowGroupLimit" in text


def test_input_is_spread_only_where_the_setting_says(spark):
    from tarmac.sources.tables import INPUT_PARTITIONS, spread_input
    rows = spark.range(100).coalesce(1)
    before = spark.conf.get(INPUT_PARTITIONS, None)
    try:
        spark.conf.unset(INPUT_PARTITIONS)
        assert spread_input(rows) is rows
        spark.conf.set(INPUT_PARTITIONS, "4")
        assert spread_input(rows).rdd.getNumPartitions() == 4
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
        if before:
            spark.conf.set(INPUT_PARTITIONS, before)


def test_byte_order_marks_are_kept(spark, tmp_path):
    from tarmac.sources.lines import scan_lines
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "with mark.csv").write_bytes(b"\xef\xbb\xbfa\nb\n")
    (tmp_path / "in" / "plain.csv").write_bytes(b"c\nd\n")
    # A name that is a pattern, and a file that the pattern would also match.
    (tmp_path / "in" / "odd[1]*.csv").write_bytes(b"\xef\xbb\xbfe\n")
    (tmp_path / "in" / "odd1 twin.csv").write_bytes(b"f\n")
    got = sorted(r.value for r in scan_lines(spark, str(tmp_path / "in")).collect())
    assert got == ["b", "c", "d", "f", "\ufeffa", "\ufeffe"]


def test_upsert_reads_only_touched_dates(spark, tmp_path, monkeypatch):
    import datetime
    from pyspark.sql import types as T
    from tarmac.sinks import tables
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("key", T.StringType())])
    days = [datetime.date(2022, 1, d) for d in (1, 2)]
    path, files = str(tmp_path / "table"), []
    tables.upsert_table(spark, path, spark.createDataFrame([(d, "a") for d in days], schema),
                        ["day", "key"], schema, partition_by="day")
    spread = tables.distribute_for_write
    monkeypatch.setattr(tables, "distribute_for_write", lambda df, column: files.extend(df.inputFiles()) or spread(df, column))
    table = tables.upsert_table(spark, path, spark.createDataFrame([(days[1], "b")], schema),
                                ["day", "key"], schema, partition_by="day")
    opened = [name for name in files if "/table/" in name]
    assert opened and all("day=2022-01-02" in name for name in opened)
    assert sorted(tuple(r) for r in table.read().collect()) == [(days[0], "a"), (days[1], "a"), (days[1], "b")]
