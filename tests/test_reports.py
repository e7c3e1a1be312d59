"""Reports on the golden file, with answers worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from golden import golden
from tarmac.operators import cleaning
from tarmac.plans import reports


@pytest.fixture(scope="module")
def flights(spark):
    return cleaning.refine_flights(golden(spark)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_airports(flights):
    assert rows(reports.top_airports(flights)) == [
        ("LAX", 4, 1), ("SFO", 1, 2), ("ORD", 1, 3), ("ATL", 1, 4)]


def test_top_airports_both_directions(flights):
    got = rows(reports.top_airports(flights, count="both"))
    assert got[:2] == [("ORD", 6, 1), ("LAX", 5, 2)]
    assert {r[0] for r in got} == {"ORD", "LAX", "SFO", "ATL"}


def test_best_carriers(flights):
    assert rows(reports.best_carriers(flights)) == [
        ("AA", -3.75, 1), ("DL", 3.0, 2), ("UA", 9.5, 3)]


def test_worst_carriers_ascending(flights):
    assert rows(reports.worst_carriers(flights, k=2)) == [("DL", 3.0), ("UA", 9.5)]


def test_origin_carrier_delay(flights):
    assert rows(reports.origin_carrier_delay(flights)) == [
        ("ATL", "DL", 2.0), ("LAX", "AA", 31.0), ("ORD", "AA", 11.67), ("ORD", "UA", 20.5)]
    skip = dict(((o, c), v) for o, c, v in rows(
        reports.origin_carrier_delay(flights, missing="skip")))
    assert skip[("ORD", "AA")] == 17.5


def test_origin_dest_delay(flights):
    assert rows(reports.origin_dest_delay(flights)) == [
        ("LAX", "ORD", 31.0), ("ORD", "LAX", 7.75), ("ORD", "SFO", 45.0)]
    skip = dict(((o, d), v) for o, d, v in rows(reports.origin_dest_delay(flights, missing="skip")))
    assert skip[("ORD", "LAX")] == 10.33


def test_route_carrier_delay(flights):
    assert rows(reports.route_carrier_delay(flights)) == [
        ("LAX-ORD", "AA", 31.0), ("ORD-LAX", "AA", 11.67), ("ORD-LAX", "UA", -4.0),
        ("ORD-SFO", "UA", 45.0)]


def test_flight_legs(flights):
    legs = reports.flight_legs(flights)
    assert legs.count() == 6
    assert legs.where("flight_date >= '2008-01-01'").count() == 5


def test_punctual_legs(flights):
    assert sorted(rows(reports.punctual_legs(flights))) == [
        (datetime.date(2008, 1, 3), "ORD-LAX", "AA-10", 805, 1030),
        (datetime.date(2008, 1, 4), "ORD-LAX", "AA-10", 830, 950)]
    with_delays = sorted(rows(reports.punctual_legs_with_delays(flights)))
    assert [r[5:] for r in with_delays] == [(5.0, 10.0), (30.0, -30.0)]


def test_exact_half_up_rounding(spark):
    from tarmac.operators.aggregates import rounded_mean_by
    # 201/200 and -201/200 are exact ties at the third decimal.
    values = [("a", 2.0)] + [("a", 1.0)] * 199 + [("b", -2.0)] + [("b", -1.0)] * 199
    values += [("c", -0.001 * 0), ("d", -0.01), ("d", 0.0), ("d", 0.0)]
    df = spark.createDataFrame(values, "k string, v double")
    got = dict(rows(rounded_mean_by(df, "k", "v", "m")))
    assert got["a"] == 1.01 and got["b"] == -1.01
    assert got["c"] == 0.0 and str(got["d"]) == "0.0"


def test_means_use_every_decimal_and_survive_enormous_delays(spark):
    from tarmac.operators.aggregates import rounded_mean_by
    values = [("a", 1.004), ("a", 1.004), ("a", 1.007), ("big", 99999999999999999999.0), ("big", None),
              ("too big", 1e30), ("too big", 1.0), ("none", None)]
    df = spark.createDataFrame(values, "k string, v double")
    assert dict(rows(rounded_mean_by(df, "k", "v", "m"))) == {"a": 1.01, "big": 1e20, "too big": None, "none": None}
    assert dict(rows(rounded_mean_by(df, "k", "v", "m", missing="zero"))) == {"a": 1.01, "big": 5e19, "too big": None, "none": 0.0}


def test_cumulative_means_add_exact_totals(spark):
    import datetime
    from tarmac.schema import MESSAGE_SCHEMA
    from tarmac.streaming.delays import batch_sums, merge_delays

    def sums(*delays):  # flight records made up for the test
        at = datetime.datetime(2022, 12, 31)
        messages = [("ontime-east", None, f"1,AA,10,2022-01-01,ORD,LAX,0805,{d},1030,0.00,1.00", at) for d in delays]
        return batch_sums(spark.createDataFrame(messages, MESSAGE_SCHEMA), "origin_carrier", cumulative=True)

    stored = merge_delays(None, sums("1.004", "1.004"), "origin_carrier", cumulative=True)
    merged = merge_delays(stored, sums("1.007"), "origin_carrier", cumulative=True)
    assert [r.avg_dep_delay for r in merged.collect()] == [1.01]


def test_top_k_ties_and_nulls(spark):
    from tarmac.operators.ranking import bottom_k, top_k
    df = spark.createDataFrame([("A", 3), ("B", 3), ("C", 1), ("D", None)], "k string, m long")
    assert rows(top_k(df, "m", "k", 2)) == [("B", 3), ("A", 3)]
    assert rows(bottom_k(df, "m", "k", 2)) == [("C", 1), ("A", 3)]
    assert rows(top_k(df, "m", "k", 10, reverse=True)) == [("C", 1), ("A", 3), ("B", 3)]


def test_with_position_numbers_every_row(spark):
    from pyspark.sql import functions as F
    from tarmac.operators.ranking import with_position
    data = [(f"k{i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v long").repartition(5)
    numbered = with_position(df, [F.col("k"), F.col("v")])
    got = [(r["position"], r["k"], r["v"]) for r in numbered.orderBy("position").collect()]
    expected = [(i + 1, k, v) for i, (k, v) in enumerate(sorted(data))]
    assert got == expected


def test_split_label(spark):
    from tarmac.operators.transforms import split_label
    df = spark.createDataFrame([("ORD-LAX",), ("A-B-C",), ("X-",)], "route string")
    got = rows(split_label(df))
    assert got == [("ORD-LAX", "ORD", "LAX"), ("A-B-C", "A", "B-C"), ("X-", "X", "")]
