"""The flight reports, each a function of the cleaned flights table.

``flights`` is the output of ``tarmac.operators.refine_flights``.  Every
report is one narrow scan plus at most one aggregation, so the shuffle
carries one row per group per map task, and the top-ten reports end in a
``TakeOrderedAndProject`` that moves only ten rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import flight_label, route_label
from tarmac.operators.aggregates import count_by, mean_by, rounded_mean_by, sum_by
from tarmac.operators.aggregates import join_aggregates as join_on_keys
from tarmac.operators.cleaning import drop_any_null
from tarmac.operators.ranking import bottom_k, sort_by_key, top_k, with_rank
from tarmac.operators.transforms import with_labels, within_delay_band
from tarmac.schema import LEG_COLUMNS


def top_airports(flights: DataFrame, k: int = 10, count: str = "arrivals") -> DataFrame:
    """The k airports with the most flights, numbered 1..k.

    ``count="arrivals"`` counts each flight once at its destination, or at
    its origin when the destination is missing.  ``count="both"`` counts it
    at its origin and at its destination.  Ties go to the larger code.
    """
    if count == "arrivals":
        airports = flights.select(F.coalesce("dest", "origin").alias("airport"))
    elif count == "both":
        airports = flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
    else:
        raise ValueError("count must be 'arrivals' or 'both'")
    counts = count_by(airports, "airport", "flights")
    best = top_k(counts, "flights", "airport", k)
    ranked = with_rank(best, [F.col("flights").desc(), F.col("airport").desc()])
    return ranked.select("airport", "flights", "rank")


def carrier_arrival_means(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier, rounded to 0.01, halves away from zero.

    Carriers without any arrival delay are left out.
    """
    means = rounded_mean_by(flights.where(F.col("arr_delay").isNotNull()), "carrier",
                            "arr_delay", "avg_arr_delay", missing="skip")
    return means.where(F.col("avg_arr_delay").isNotNull())


def best_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the lowest rounded mean arrival delay, numbered."""
    best = bottom_k(carrier_arrival_means(flights), "avg_arr_delay", "carrier", k)
    ranked = with_rank(best, [F.col("avg_arr_delay").asc(), F.col("carrier").asc()])
    return ranked.select("carrier", "avg_arr_delay", "rank")


def worst_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the highest rounded mean arrival delay, ascending."""
    return top_k(carrier_arrival_means(flights), "avg_arr_delay", "carrier", k, reverse=True)


def origin_carrier_delay(flights: DataFrame, missing: str = "zero") -> DataFrame:
    """Rounded mean departure delay per origin and carrier, by key.

    ``missing="zero"`` counts a missing delay as 0; ``"skip"`` ignores it.
    """
    means = rounded_mean_by(flights, ["origin", "carrier"], "dep_delay", "avg_dep_delay",
                            missing=missing)
    return sort_by_key(means, ["origin", "carrier"])


def origin_dest_delay(flights: DataFrame, missing: str = "zero") -> DataFrame:
    """Rounded mean departure delay per directed origin-destination pair."""
    means = rounded_mean_by(flights, ["origin", "dest"], "dep_delay", "avg_dep_delay",
                            missing=missing)
    return sort_by_key(means, ["origin", "dest"])


def route_carrier_delay(flights: DataFrame, missing: str = "zero") -> DataFrame:
    """Rounded mean departure delay per route label and carrier."""
    routed = flights.withColumn("route", route_label())
    means = rounded_mean_by(routed, ["route", "carrier"], "dep_delay", "avg_dep_delay",
                            missing=missing)
    return sort_by_key(means, ["route", "carrier"])


def carrier_counts(flights: DataFrame) -> DataFrame:
    return count_by(flights, "carrier", "flights")


def carrier_arrival_totals(flights: DataFrame) -> DataFrame:
    return sum_by(flights, "carrier", "arr_delay", "total_arr_delay")


def carrier_counts_with_totals(flights: DataFrame) -> DataFrame:
    """Per-carrier flight counts joined with per-carrier arrival-delay totals.

    Carriers with no arrival delay at all have no total and drop out of the
    inner join.
    """
    totals = carrier_arrival_totals(flights).where(F.col("total_arr_delay").isNotNull())
    return join_on_keys(carrier_counts(flights), totals, "carrier")


def route_carrier_arrival_means(flights: DataFrame) -> DataFrame:
    """Unrounded mean arrival delay and flight count per origin, dest, carrier."""
    return mean_by(flights, ["origin", "dest", "carrier"], "arr_delay", "avg_arr_delay", "flights")


def top_flights(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k flight labels flown most often, numbered 1..k."""
    labelled = flights.select(flight_label().alias("flight"))
    counts = count_by(labelled, "flight", "legs")
    best = top_k(counts, "legs", "flight", k)
    ranked = with_rank(best, [F.col("legs").desc(), F.col("flight").desc()])
    return ranked.select("flight", "legs", "rank")


def busiest_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k origin airports with the most departures."""
    return top_k(count_by(flights, "origin", "flights"), "flights", "origin", k)


def quietest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k directed routes with the fewest flights."""
    return bottom_k(count_by(flights, ["origin", "dest"], "flights"), "flights",
                    ["origin", "dest"], k)


def _labelled_legs(flights: DataFrame) -> DataFrame:
    return with_labels(flights).where(F.col("route").isNotNull() & F.col("flight").isNotNull())


def flight_legs(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One leg per flight row with route and flight labels; no delay filter.

    Rows whose route or flight label would be NULL are left out.  Legs are
    never joined into itineraries.
    """
    return _labelled_legs(flights).select(*keep, *LEG_COLUMNS)


def punctual_legs(flights: DataFrame, minutes: float = 30) -> DataFrame:
    """Legs with both delays within ``minutes`` either way."""
    legs = _labelled_legs(within_delay_band(flights, minutes))
    return legs.select("flight_date", "route", "flight", "dep_time", "arr_time")


def punctual_legs_with_delays(flights: DataFrame, minutes: float = 30) -> DataFrame:
    """Punctual legs of complete rows only, keeping both delays."""
    legs = _labelled_legs(within_delay_band(drop_any_null(flights), minutes))
    return legs.select("flight_date", "route", "flight", "dep_time", "arr_time",
                       "dep_delay", "arr_delay")


# -- feed quality and trends ---------------------------------------------------

def duplicate_lines(classified: DataFrame) -> DataFrame:
    """Kept flight lines delivered more than once, with their copies.

    ``classified`` is the output of ``tarmac.operators.classify_lines``.
    Lines are parsed once and grouped by their exact text.  Columns: ``value,
    copies, first_line_id, last_line_id``.
    """
    groups = classified.where(F.col("reason").isNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"))
    return groups.where(F.col("copies") > 1)


def late_deliveries(flights_with_path: DataFrame, root: str = "ontime") -> DataFrame:
    """Per delivery folder, kept flights and how many are dated in an earlier month.

    The folder is ``<root>/<year>/<month>/`` of the line's file; a flight is
    late when its flight date falls in a month before the folder's month.
    Columns: ``delivery_year, delivery_month, flights, late``.
    """
    folder = F.regexp_extract(F.col("path"), f"^{root}/([0-9]{{4}})/([0-9]{{2}})/", 0)
    year = F.regexp_extract(F.col("path"), f"^{root}/([0-9]{{4}})/", 1).try_cast("int")
    month = F.regexp_extract(F.col("path"), f"^{root}/[0-9]{{4}}/([0-9]{{2}})/", 1).try_cast("int")
    rows = (flights_with_path.where(folder != F.lit(""))
            .select(year.alias("delivery_year"), month.alias("delivery_month"),
                    (F.year("flight_date") * 12 + F.month("flight_date")).alias("_flown"),
                    "flight_date"))
    is_late = (F.col("_flown") < F.col("delivery_year") * 12 + F.col("delivery_month"))
    return (rows.groupBy("delivery_year", "delivery_month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.when(is_late, 1)).alias("late")))


def carrier_delay_trend(flights: DataFrame) -> DataFrame:
    """Monthly flights and mean arrival delay per carrier.

    The mean covers non-NULL arrival delays, rounded to 0.01 with halves away
    from zero (NULL when a month has none).  Columns: ``carrier, year, month,
    flights, avg_arr_delay``.
    """
    dated = flights.where(F.col("flight_date").isNotNull()).select(
        "carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"),
        "arr_delay")
    return rounded_mean_by(dated, ["carrier", "year", "month"], "arr_delay", "avg_arr_delay",
                           missing="skip", count_name="flights")
