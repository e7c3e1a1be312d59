"""Cleaning rules on the golden file, odd lines, and the stored lines."""

from __future__ import annotations

import datetime

from golden import EXPECTED_REASONS, ODD_LINES, golden, lines_frame
from tarmac.operators import cleaning
from tarmac.schema import FLIGHT_FIELDS
from tarmac.sources import tables as sources


def _reasons(df):
    return {r["line_id"]: r["reason"] for r in cleaning.classify_lines(df).collect()}


def test_golden_reasons(spark):
    assert _reasons(golden(spark)) == EXPECTED_REASONS


def test_odd_line_reasons(spark):
    df = lines_frame(spark, [line for line, _ in ODD_LINES])
    got = _reasons(df)
    assert got == {i + 1: reason for i, (_, reason) in enumerate(ODD_LINES)}


def test_refined_values(spark):
    rows = {r["line_id"]: r for r in cleaning.refine_flights(golden(spark)).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 7, 9, 10]
    first = rows[2]
    assert first["carrier"] == "AA" and first["flight_num"] == "10"
    assert first["flight_date"] == datetime.date(2008, 1, 3)
    assert first["dep_time"] == 805 and first["arr_time"] == 1030
    assert first["dep_delay"] == 5.0 and first["arr_delay"] == 10.0
    assert rows[7]["dep_time"] == 2400 and rows[7]["arr_time"] == 230
    assert rows[9]["dep_delay"] is None
    assert rows[10]["dest"] is None and rows[10]["origin"] == "ATL"


def test_text_kept_exactly(spark):
    df = lines_frame(spark, ["5,nk ,9,2021-02-03,MIA, ,1148,-3.00,,,1.00",
                             '4,"B6","７",2021-02-02,"JFK","BOS","1148",-3.00,"1518",-5.00,0.00'])
    rows = {r["line_id"]: r for r in cleaning.refine_flights(df).collect()}
    assert rows[1]["carrier"] == "nk " and rows[1]["dest"] is None
    assert rows[1]["arr_time"] is None and rows[1]["arr_delay"] is None
    assert rows[2]["flight_num"] == "７"


def test_parse_keeps_inner_text(spark):
    df = lines_frame(spark, ['1,"AA",null, x ,"q"uote"', ""])
    rows = {r["line_id"]: r for r in cleaning.parse_flights(df).collect()}
    assert rows[1]["carrier"] == "AA" and rows[1]["flight_num"] == "null"
    assert rows[1]["flight_date"] == " x " and rows[1]["origin"] == 'q"uote'
    assert rows[1]["dest"] is None and rows[1]["n_fields"] == 5
    assert rows[2]["airline_id"] == "" and rows[2]["n_fields"] == 1


def test_blank_to_null_and_cast(spark):
    df = lines_frame(spark, ['1,"AA","",2020-01-01,"  ",null,"0805",-1.50,"",+3,0.00'])
    text = cleaning.blank_to_null(cleaning.parse_flights(df).drop("n_fields"))
    row = text.collect()[0]
    assert row["flight_num"] is None and row["origin"] is None and row["dest"] is None
    assert row["dep_time"] == "0805"
    typed = cleaning.cast_flights(text).collect()[0]
    assert typed["dep_time"] == 805 and typed["dep_delay"] == -1.5
    assert typed["arr_time"] is None and typed["arr_delay"] == 3.0


def test_drop_headers_and_incomplete(spark):
    df = golden(spark)
    kept = {r["line_id"] for r in cleaning.drop_headers(df).collect()}
    assert kept == set(range(1, 13)) - {1, 8}
    complete = {r["line_id"] for r in cleaning.drop_incomplete(cleaning.parse_flights(df)).collect()}
    assert 6 not in complete and 12 not in complete and 1 in complete


def test_drop_any_null(spark):
    flights = cleaning.refine_flights(golden(spark))
    assert {r["line_id"] for r in cleaning.drop_any_null(flights).collect()} == {2, 3, 4, 5, 7}


def test_kept_and_rejected_partition_the_input(spark, sf0001):
    lines = sources.flight_lines(spark, sf0001)
    kept = {r["line_id"] for r in cleaning.refine_flights(lines).collect()}
    rejected = {r["line_id"] for r in cleaning.refine_rejects(lines).collect()}
    every = {r["line_id"] for r in lines.collect()}
    assert not kept & rejected
    assert kept | rejected == every


def test_partition_count_does_not_change_result(spark, sf0001):
    lines = sources.flight_lines(spark, sf0001)
    one = cleaning.refine_flights(lines.coalesce(1)).collect()
    many = cleaning.refine_flights(lines.repartition(7)).collect()
    assert sorted(one) == sorted(many)


def test_each_line_is_split_once(spark, sf0001):
    flights = cleaning.refine_flights(sources.flight_lines(spark, sf0001))
    plan = flights._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_columns_and_types(spark):
    flights = cleaning.refine_flights(golden(spark))
    assert flights.columns == ["line_id", *FLIGHT_FIELDS]
    types = dict(flights.dtypes)
    assert types["flight_date"] == "date" and types["dep_time"] == "int"
    assert types["dep_delay"] == "double" and types["completion"] == "string"


def test_strip_line_quotes(spark):
    df = lines_frame(spark, ['a,"b",""c', 'no quotes'])
    got = [r["value"] for r in cleaning.strip_line_quotes(df).orderBy("line_id").collect()]
    assert got == ["a,b,c", "no quotes"]


def test_strict_cleaning(spark, scratch):
    import pytest
    from tarmac.plans.pipelines import RejectedLinesError, refine_strict
    with pytest.raises(RejectedLinesError, match=r"line (6|11|12) rejected as (incomplete|bad_value|field_count)"):
        refine_strict(golden(spark))
    clean = golden(spark).where("line_id not in (6, 11, 12)")
    strict = refine_strict(clean, f"{scratch}/out")
    assert sorted(strict.collect()) == sorted(cleaning.refine_flights(clean).collect())
