"""Reports on how flights depend on each other: trips, turnarounds, stores, disruptions.

``flights`` is the output of ``tarmac.operators.refine_flights`` with its
``line_id``.  Codes are compared exactly, so case and outer spaces matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import to_double
from tarmac.functions.labels import flight_label, route_label
from tarmac.functions.rounding import exact_sum
from tarmac.schema import LEG_KEY
from tarmac.session import fresh_path
from tarmac.sinks.tables import latest_by_key

_DAY = 1440
_PAIRS_AT_ONCE = 2_000_000


def current_legs(flights: DataFrame) -> DataFrame:
    """The legs that the flight files now describe, one per key, with their airports and carrier.

    Among lines of one leg the one with the largest ``line_id`` wins; lines that
    lack a part of the key are left out.
    """
    legs = flights.select("flight_date", route_label().alias("route"), flight_label().alias("flight"), "dep_time",
                          "line_id", "dep_delay", "arr_time", "arr_delay", "origin", "dest", "carrier")
    return latest_by_key(legs.dropna(subset=LEG_KEY), LEG_KEY, ["line_id"]).drop("line_id")


def overnight_trips(flights: DataFrame) -> DataFrame:
    """For each date, origin and destination, the least delayed trip with one night on the way.

    The second flight leaves the stop on the day after the first.  For a given
    stop the best trip has the best flight on either side, so both sides shrink
    to one flight per date and airport pair before they meet.  They meet by date,
    so that only flights travel, and not the many more trips that they make.  Ties
    go to the smaller stop, then to the smaller first and second flight.
    """
    known = flights.dropna(subset=["flight_date", "origin", "dest", "carrier", "flight_num", "arr_delay"])
    best = known.where("origin != dest").groupBy("flight_date", "origin", "dest").agg(
        F.min(F.struct((F.col("arr_delay") + 0.0).alias("delay"), flight_label().alias("flight"))).alias("best"))
    days = F.array(F.struct(F.col("flight_date").alias("day"), F.lit(True).alias("first")),
                   F.struct(F.date_sub("flight_date", 1).alias("day"), F.lit(False).alias("first")))
    return best.select(F.inline(days), "origin", "dest", "best.delay", "best.flight").groupBy("day").applyInArrow(
        _trips_of_day, "flight_date date, origin string, dest string, stop string, first_flight string, second_flight string, total_arr_delay double")


def _trips_of_day(flights: pa.Table) -> pa.Table:
    """The best trip between any two airports, from a day's ``first`` flights and the next day's others.

    Stops are tried in binary order, and a later one has to be better.
    """
    airports = pc.unique(pa.chunked_array([*flights["origin"].chunks, *flights["dest"].chunks], pa.string()))
    airports = airports.take(pc.sort_indices(airports))
    n = len(airports)

    def side(first: bool, stop: str, other: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ChunkedArray]:
        """Sorted by stop and other airport: these two in one number, the other, delays and flights; one row per pair."""
        rows = flights.filter(pc.equal(flights["first"], first))
        at, to = (pc.index_in(rows[c], value_set=airports).to_numpy().astype(np.int64) for c in (stop, other))
        order = np.argsort(at * n + to)
        return (at * n + to)[order], to[order], rows["delay"].to_numpy()[order], rows["flight"].take(pa.array(order))

    in_key, origin, in_delay, in_flight = side(True, "dest", "origin")
    out_key, dest, out_delay, out_flight = side(False, "origin", "dest")
    edges = np.arange(n + 1) * n
    ins, outs = np.searchsorted(in_key, edges), np.searchsorted(out_key, edges)
    stops = np.flatnonzero((np.diff(ins) > 0) & (np.diff(outs) > 0))
    parts = []
    step = max(1, _PAIRS_AT_ONCE // max(n, 1))
    for lo in range(0, n, step):
        total, via = np.zeros((min(step, n - lo), n)), np.full((min(step, n - lo), n), -1)
        for stop in stops.tolist():
            i, j = ins[stop] + np.searchsorted(origin[ins[stop]:ins[stop + 1]], [lo, lo + step])
            k, m = outs[stop], outs[stop + 1]
            place = np.ix_(origin[i:j] - lo, dest[k:m])
            delay, old = in_delay[i:j, None] + out_delay[k:m], total[place]
            better = (via[place] < 0) | (delay < old)
            total[place], via[place] = np.where(better, delay, old), np.where(better, stop, via[place])
        a, b = np.nonzero(via >= 0)
        a, b = a[a + lo != b], b[a + lo != b]
        stop = via[a, b]
        parts.append(pa.table({
            "flight_date": pa.repeat(flights["day"][0], len(a)), "origin": airports.take(pa.array(a + lo)), "dest": airports.take(pa.array(b)),
            "stop": airports.take(pa.array(stop)), "first_flight": in_flight.take(pa.array(np.searchsorted(in_key, stop * n + a + lo))),
            "second_flight": out_flight.take(pa.array(np.searchsorted(out_key, stop * n + b))), "total_arr_delay": total[a, b]}))
    return pa.concat_tables(parts)


def _minute(time: str) -> Column:
    """Minute of the day of an ``hhmm`` clock time from 0 to 2400; NULL for other numbers."""
    t = F.col(time)
    return F.when(t.between(0, 2400) & (t % 100 < 60), F.floor(t / 100) * 60 + t % 100)


def turnaround_delays(flights: DataFrame, minutes: float = 30) -> DataFrame:
    """Per airport, how often an aircraft that comes in late also leaves late.

    A turnaround is two neighbouring legs of one flight number on one date, in
    planned order, where the second leaves from where the first arrived.  Columns:
    ``airport, turnarounds, late_in, late_in_and_out, avg_added_delay``; late means
    by more than ``minutes``, and the added delay is that of the second departure
    minus that of the first arrival.
    """
    planned = F.pmod(_minute("dep_time") - F.col("dep_delay"), F.lit(float(_DAY)))
    legs = current_legs(flights).withColumn("planned", planned).where(F.col("planned").isNotNull())
    order = Window.partitionBy("flight_date", "flight").orderBy("planned", "dep_time", "route")
    pairs = legs.select(F.col("dest").alias("airport"), "arr_delay", F.lead("origin").over(order).alias("next_origin"),
                        F.lead("dep_delay").over(order).alias("next_delay"))
    pairs = pairs.where("airport = next_origin and arr_delay is not null")
    late_in, late_out = F.col("arr_delay") > minutes, F.col("next_delay") > minutes
    return pairs.groupBy("airport").agg(
        F.count("*").alias("turnarounds"), F.count_if(late_in).alias("late_in"), F.count_if(late_in & late_out).alias("late_in_and_out"),
        F.avg(F.col("next_delay") - F.col("arr_delay")).alias("avg_added_delay"))


def audit_legs(flights: DataFrame, store: DataFrame) -> DataFrame:
    """Legs on which the flight files and the serving table ``store`` disagree.

    ``status`` is ``missing`` (only the files have the leg), ``unknown`` (only the
    store has it) or ``changed`` (a delay or the arrival time differs; two NULLs
    are equal).  Both sides have one row per key, so the comparison is one full
    outer join.
    """
    values = ["dep_delay", "arr_time", "arr_delay"]
    files = current_legs(flights).select(*LEG_KEY, F.struct(*values).alias("f"))
    pairs = files.join(store.select(*LEG_KEY, F.struct(*values).alias("s")), LEG_KEY, "full_outer")
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"f.{name}").eqNullSafe(F.col(f"s.{name}"))
    status = F.when(F.col("s").isNull(), "missing").when(F.col("f").isNull(), "unknown").when(~same, "changed")
    return (pairs.select(*LEG_KEY, status.alias("status"), F.col("s.arr_delay").alias("stored_arr_delay"), F.col("f.arr_delay").alias("file_arr_delay"))
            .where(F.col("status").isNotNull()))


def cancelled_and_diverted(classified: DataFrame) -> DataFrame:
    """Cancelled and diverted flights of each origin and carrier, and their share of all.

    ``classified`` is the output of ``classify_lines`` without ``need_completion``.
    A cancelled flight has no completion and no times; a diverted one has
    completion 1 and no arrival time.
    """
    flights = classified.where("reason is null").dropna(subset=["origin", "carrier"])
    cancelled = F.col("completion").isNull() & F.col("dep_time").isNull() & F.col("arr_time").isNull()
    diverted = (to_double(F.col("completion")) == 1) & F.col("arr_time").isNull()
    counts = flights.groupBy("origin", "carrier").agg(F.count("*").alias("flights"), F.count_if(cancelled).alias("cancelled"), F.count_if(diverted).alias("diverted"))
    return counts.withColumn("lost_share", (F.col("cancelled") + F.col("diverted")) / F.col("flights"))


def disrupted_days(flights: DataFrame, days: int = 28, errors: float = 3, least: int = 20) -> DataFrame:
    """Days on which an airport's departures were far later than in the ``days`` days before.

    A day counts if its mean delay is above the earlier flights' mean by more than
    ``errors`` standard errors of a mean over as many flights, and there were at
    least ``least`` earlier flights.  Flights are summed up per day first, so the
    moving part sees one row per airport and date.
    """
    delay = F.col("dep_delay")
    daily = flights.dropna(subset=["flight_date", "origin", "dep_delay"]).groupBy("origin", "flight_date").agg(
        F.count("*").alias("flights"), exact_sum("dep_delay").alias("total"), exact_sum(delay * delay).alias("squares"))
    before = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    rows = daily.select("origin", "flight_date", "flights", (F.col("total").cast("double") / F.col("flights")).alias("avg_dep_delay"),
                        F.sum("flights").over(before).alias("n"), F.sum("total").over(before).cast("double").alias("t"),
                        F.sum("squares").over(before).cast("double").alias("q")).where(F.col("n") >= least)
    spread = F.sqrt(F.greatest((F.col("q") - F.col("t") * F.col("t") / F.col("n")) / (F.col("n") - 1), F.lit(0.0)))
    usual = F.col("t") / F.col("n")
    return (rows.withColumn("usual_dep_delay", usual).where(F.col("avg_dep_delay") > usual + errors * spread / F.sqrt("flights"))
            .select("origin", "flight_date", "flights", "avg_dep_delay", "usual_dep_delay"))


def each_flight_once(flights: DataFrame) -> DataFrame:
    """Of lines with the same date, carrier, number and airports, the one with the largest ``line_id``.

    A line that lacks one of them is never merged with another.
    """
    same = ["flight_date", "carrier", "flight_num", "origin", "dest"]
    lacking = F.lit(False)
    for name in same:
        lacking = lacking | F.col(name).isNull()
    alone = flights.withColumn("alone", F.when(lacking, F.col("line_id")))
    return latest_by_key(alone, [*same, "alone"], ["line_id"]).select(*flights.columns)


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per airport and carrier, how many planned connections there were and how many were missed.

    A connection is two flights of one carrier, where the second is planned to
    leave ``shortest`` to ``longest`` minutes after the first is planned to arrive
    and goes on to a third airport.  It is missed if the second leaves before the
    first is in.

    Flights meet by carrier, airport and stretch of time, so one meets only those
    that leave the same airport within a few hours.
    """
    departed, arrived = _minute("dep_time"), _minute("arr_time")
    legs = current_legs(flights).where(departed.isNotNull() & arrived.isNotNull()).dropna(subset=["dep_delay", "arr_delay"])
    leave, land = F.pmod(departed - F.col("dep_delay"), F.lit(float(_DAY))), F.pmod(arrived - F.col("arr_delay"), F.lit(float(_DAY)))
    midnight = F.unix_date("flight_date") * _DAY
    legs = legs.select("carrier", "flight", "origin", "dest", "dep_delay", "arr_delay", (midnight + leave).alias("leaves"),
                       (midnight + land + F.when(land < leave, _DAY).otherwise(0)).alias("lands"))

    span = max(longest - shortest, 1)
    first = legs.select("carrier", F.col("dest").alias("airport"), "flight", "origin", "lands", (F.col("lands") + F.col("arr_delay")).alias("landed"), F.explode(F.sequence(
        F.floor((F.col("lands") + shortest) / span), F.floor((F.col("lands") + longest) / span))).alias("stretch"))
    onward = legs.select("carrier", F.col("origin").alias("airport"), F.col("flight").alias("next_flight"), F.col("dest").alias("next_dest"), "leaves",
                         (F.col("leaves") + F.col("dep_delay")).alias("left"), F.floor(F.col("leaves") / span).alias("stretch"))
    planned = F.col("leaves").between(F.col("lands") + shortest, F.col("lands") + longest)
    pairs = first.join(onward, ["carrier", "airport", "stretch"]).where(planned & (F.col("flight") != F.col("next_flight")) & (F.col("origin") != F.col("next_dest")))
    return pairs.groupBy("airport", "carrier").agg(F.count("*").alias("connections"), F.count_if(F.col("left") < F.col("landed")).alias("missed"))


def airport_importance(flights: DataFrame, follow: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """Score airports by where a traveller who keeps taking flights at random ends up.

    With probability ``follow`` the traveller takes one of the flights that leave;
    otherwise, or where none leaves, the journey goes on at any airport.  Columns:
    ``airport, arrivals, score``; the scores sum to 1.

    Flights shrink to one row per pair of airports, and every round is one join
    over those rows.  Its result is written to the shared folder, so the plan stays
    short.  Rounds end when no score can still move by more than ``precision`` of
    itself.
    """
    spark = flights.sparkSession
    folder = fresh_path(spark, "airport-importance")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    pairs = stored(flights.where("origin != dest").groupBy("origin", "dest").agg(F.count("*").alias("n")), "pairs")
    leaving = pairs.groupBy("origin").agg(F.sum("n").alias("total"))
    shares = stored(pairs.join(leaving, "origin").select("origin", "dest", (F.col("n") / F.col("total")).alias("share")), "shares")
    arrivals = pairs.select(F.col("dest").alias("airport"), "n").union(pairs.select("origin", F.lit(0).cast("long")))
    airports = stored(arrivals.groupBy("airport").agg(F.sum("n").alias("arrivals")), "airports")
    number = airports.count()
    if not number:
        return airports.withColumn("score", F.lit(0.0))
    scores, spare, rounds, moved = airports.withColumn("score", F.lit(1 / number)), 0.0, 0, 1.0
    # Each round shrinks what is still to move by ``follow`` at least, and no score is below ``least``.
    least = (1 - follow) / number
    while min(moved * follow / (1 - follow), 2 * follow ** rounds) > precision * least:
        rounds += 1
        old = scores.withColumn("score", F.col("score") + spare)
        fed = shares.join(old, F.col("origin") == F.col("airport")).groupBy("dest").agg(F.sum(F.col("score") * F.col("share") * follow).alias("fed"))
        new = old.join(fed, F.col("airport") == F.col("dest"), "left").select(
            "airport", "arrivals", F.coalesce("fed", F.lit(0.0)).alias("score"), F.col("score").alias("before"))
        seen = Observation()
        stored(new.observe(seen, F.sum("score").alias("carried"), F.sum(F.abs(F.col("score") + spare - F.col("before"))).alias("moved")), f"round-{rounds}")
        scores = spark.read.schema("airport string, arrivals bigint, score double").parquet(f"{folder}/round-{rounds}")
        # What no flight carries goes to all airports alike; that part moves no more than the rest.
        spare, moved = (1 - seen.get["carried"]) / number, 2 * seen.get["moved"]
    return scores.withColumn("score", F.col("score") + spare)
