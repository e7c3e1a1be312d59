"""Predicted arrival delays: accuracy, what they depend on, and unseen values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators.cleaning import refine_flights
from tarmac.plans.prediction import predict_arrivals
from tarmac.sources.tables import flight_lines

FLIGHT = "line_id bigint, carrier string, origin string, dest string, flight_date date, dep_time int, dep_delay double, arr_delay double"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_predictions_beat_the_departure_delay_and_ignore_later_arrivals(spark, request, folder):
    flights = refine_flights(flight_lines(spark, request.getfixturevalue(folder)))
    found = {r.line_id: r for r in predict_arrivals(flights, "2022-01-01").collect()}
    later = flights.where("flight_date >= '2022-01-01' and dep_delay is not null")
    assert len(found) == later.count() and all(math.isfinite(r.predicted_arr_delay) for r in found.values())
    known = later.where("arr_delay is not null").select("line_id", "dep_delay", "arr_delay").collect()
    assert sum(abs(found[r.line_id].predicted_arr_delay - r.arr_delay) for r in known) < sum(abs(r.dep_delay - r.arr_delay) for r in known)
    changed = flights.withColumn("arr_delay", F.when(F.col("flight_date") >= "2022-01-01", F.lit(999.0)).otherwise(F.col("arr_delay")))
    assert {r.line_id: r.predicted_arr_delay for r in predict_arrivals(changed, "2022-01-01").collect()} == {i: r.predicted_arr_delay for i, r in found.items()}


def test_carriers_and_airports_have_their_own_effects(spark):
    # Made-up flights: SL loses 20 minutes on the way, FA makes up 10.
    import datetime
    past, now = datetime.date(2021, 5, 1), datetime.date(2022, 5, 1)
    rows = [(i, carrier, "AAA", "BBB", past, 900, float(i % 7), i % 7 + gain) for i in range(9000) for carrier, gain in (("SL", 20.0), ("FA", -10.0), ("MI", 0.0))]
    rows += [(-1, "SL", "AAA", "BBB", now, 900, 5.0, None), (-2, "FA", "AAA", "BBB", now, 900, 5.0, 1.0), (-3, None, "NEW", None, now, None, 5.0, None)]
    found = {r.line_id: r.predicted_arr_delay for r in predict_arrivals(spark.createDataFrame(rows, FLIGHT), "2022-01-01").collect()}
    assert 22 < found[-1] < 25 and -5 < found[-2] < -2 and abs(found[-3] - 5) < 1


def test_without_earlier_flights_the_departure_delay_stands(spark):
    import datetime
    row = (1, "AA", "AAA", "BBB", datetime.date(2022, 5, 1), 900, 5.0, 8.0)
    assert [tuple(r) for r in predict_arrivals(spark.createDataFrame([row], FLIGHT), "2022-01-01").collect()] == [(1, 8.0, 5.0)]
