"""Reports on the flight network against plain calculations, and alerts over a stop of their stream."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.operators.cleaning import refine_flights
from tarmac.plans import network
from tarmac.sources.tables import flight_lines
from tarmac.streaming import alerts


def solved(pairs: Counter) -> dict[str, tuple[int, float]]:
    """Arrivals and scores from the equations themselves."""
    names = sorted({code for pair in pairs for code in pair})
    place = {name: i for i, name in enumerate(names)}
    flows = np.zeros((len(names), len(names)))
    for (origin, dest), n in pairs.items():
        flows[place[dest], place[origin]] = n
    leaving = flows.sum(axis=0)
    shares = np.where(leaving > 0, flows / np.where(leaving > 0, leaving, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * shares, np.full(len(names), 0.15 / len(names)))
    return {name: (int(flows[i].sum()), scores[i]) for name, i in place.items()}


def assert_solves(found, pairs: Counter) -> None:
    expected = solved(pairs)
    assert {r.airport: r.arrivals for r in found} == {name: n for name, (n, _) in expected.items()}
    for r in found:
        assert r.score == pytest.approx(expected[r.airport][1], rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_airport_scores_solve_their_equations(spark, request, folder):
    flights = refine_flights(flight_lines(spark, request.getfixturevalue(folder)))
    pairs = Counter((r.origin, r.dest) for r in flights.select("origin", "dest").collect() if r.origin and r.dest and r.origin != r.dest)
    assert_solves(network.airport_importance(flights).collect(), pairs)


def test_airport_scores_with_a_dead_end(spark):
    # Made-up network: three airports that exchange flights, and a way out that ends.
    pairs = Counter({("AAA", "BBB"): 4, ("BBB", "AAA"): 3, ("BBB", "EEE"): 3, ("EEE", "AAA"): 2, ("AAA", "EEE"): 4, ("EEE", "BBB"): 2, ("BBB", "CCC"): 1})
    rows = [*pairs.elements(), ("DDD", "DDD"), (None, "AAA")]
    assert_solves(network.airport_importance(spark.createDataFrame(rows, "origin string, dest string")).collect(), pairs)
    assert network.airport_importance(spark.createDataFrame([], "origin string, dest string")).collect() == []


def test_missed_connections_of_a_hub(spark):
    # Made-up day: F1 comes in from AAA an hour late; F2 goes on, F3 goes back, F1 itself goes on too.
    day = datetime.date(2022, 5, 1)
    legs = [("1", "AAA", "HUB", 800, 0.0, 1100, 60.0), ("2", "HUB", "BBB", 1050, 0.0, 1200, 0.0), ("3", "HUB", "AAA", 1050, 0.0, 1200, 0.0),
            ("1", "HUB", "BBB", 1050, 0.0, 1200, 0.0), ("4", "HUB", "CCC", 1300, 0.0, 1400, 0.0), ("5", "HUB", "CCC", 1301, 0.0, 1400, 0.0)]
    rows = [(i, "XX", number, day, *rest) for i, (number, *rest) in enumerate(legs)]
    flights = spark.createDataFrame(rows, "line_id bigint, carrier string, flight_num string, flight_date date, origin string, dest string, "
                                          "dep_time int, dep_delay double, arr_time int, arr_delay double")
    assert [tuple(r) for r in network.missed_connections(flights).collect()] == [("HUB", "XX", 2, 1)]


def plain_alerts(rows) -> list[tuple]:
    """Every check of every airport, one after the other."""
    found = []
    for origin in {o for o, _, _ in rows}:
        own, begun, peak = [(t, d) for o, t, d in rows if o == origin], None, 0
        for check in range(0, max(t for t, _ in own) + 2700, 300):
            delays = [d for t, d in own if check - 1800 <= t < check]
            late = sum(d > 30 for d in delays)
            if late >= 3 and 5 * late >= len(delays):
                begun, peak = check if begun is None else begun, max(peak, late)
            elif begun is not None:
                found.append((origin, begun, check, peak))
                begun, peak = None, 0
    return sorted(found)


def test_alerts_survive_a_stop_and_late_messages(spark, scratch):
    # Made-up departures over four hours, up to 25 minutes late on arrival, read in four batches.
    rng, start = random.Random(3), datetime.datetime(2022, 12, 31, tzinfo=datetime.timezone.utc)
    rows = [(rng.choice(["AAA", "BBB", "CCC"]), t, rng.choice([0, 5, 30, 31, 90]) if t // 3600 % 2 else rng.choice([0] * 9 + [40]))
            for t in (rng.randrange(14400) for _ in range(400))]
    rows.sort(key=lambda row: row[1] + rng.uniform(0, 1500))
    schema = "value string, ts timestamp"

    def run() -> None:
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
        alerts.start_delay_alerts(messages, f"{scratch}/table", f"{scratch}/checkpoint", {"availableNow": True}, 2).awaitTermination()

    for part in range(4):
        lines = [(f"1,XX,7,2022-12-31,{o},ZZZ,900,{d}.00,1000,0.00,1.00", start + datetime.timedelta(seconds=t)) for o, t, d in rows[part * 100:part * 100 + 100]]
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if part % 2:
            run()
    run()
    found = [(r.origin, *(int((t.astimezone(datetime.timezone.utc) - start).total_seconds()) for t in (r.raised_at, r.cleared_at)), r.peak_late)
             for r in alerts.read_delay_alerts(spark, f"{scratch}/table").collect()]
    assert sorted(found) == plain_alerts(rows) and len(found) > 3


def shuffled_columns(found) -> list[str]:
    """What each exchange of a query that has not run yet is dealt by."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


FLIGHT = "line_id bigint, carrier string, flight_num string, flight_date date, origin string, dest string, dep_time int, dep_delay double, arr_time int, arr_delay double"


def test_overnight_trips_equal_all_trips_and_only_flights_travel(spark, monkeypatch):
    # Made-up flights between a few airports on four days, with many equal delays.
    monkeypatch.setattr(network, "_PAIRS_AT_ONCE", 20)
    draw = random.Random(5)
    day = datetime.date(2022, 5, 1)
    rows = [(i, "XX", str(draw.randrange(30)), day + datetime.timedelta(draw.randrange(4)), draw.choice("aBCDEFÉ"), draw.choice("aBCDEFÉ"), 800, 0.0, 900,
             float(draw.randrange(-3, 4))) for i in range(300)]
    best = {}
    for a in rows:
        for b in rows:
            if a[5] == b[4] and b[3] - a[3] == datetime.timedelta(1) and len({a[4], a[5], b[5]}) == 3:
                trip = (a[9] + b[9], a[5].encode(), f"XX-{a[2]}", f"XX-{b[2]}")
                best[a[3], a[4], b[5]] = min(trip, best.get((a[3], a[4], b[5]), trip))
    # Of the flights to or from one stop the least delayed one counts, so ties are between those.
    found = network.overnight_trips(spark.createDataFrame(rows, FLIGHT))
    assert len(shuffled_columns(found)) == 2
    assert {(r.flight_date, r.origin, r.dest): (r.total_arr_delay, r.stop.encode(), r.first_flight, r.second_flight) for r in found.collect()} == best


def test_flights_travel_only_to_find_the_latest_lines_and_to_meet(spark):
    # Made-up flights with a connection that is kept.
    day = datetime.date(2022, 5, 1)
    rows = [(1, "XX", "1", day, "AAA", "HUB", 800, 0.0, 1100, 60.0), (2, "XX", "2", day, "HUB", "BBB", 1200, 0.0, 1300, 0.0)]
    found = network.missed_connections(spark.createDataFrame(rows, FLIGHT))
    assert len(shuffled_columns(found)) <= 5  # both on either side, and one for the counts
    assert [tuple(r) for r in found.collect()] == [("HUB", "XX", 1, 0)]
