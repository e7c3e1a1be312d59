"""Reference SQL for the reports of ``tarmac.plans.network``, for DuckDB over the raw tables."""

from __future__ import annotations

from tarmac.functions.fields import FULL_WIDTH_DIGITS, WHITE_SPACE
from tarmac.plans.sql import ORIGIN_CARRIER_DELAY_SQL, ORIGIN_DEST_DELAY_SQL, ROUTE_CARRIER_DELAY_SQL
from tarmac.plans.sql import STREAM_ORIGIN_CARRIER_DELAY_SQL, STREAM_ORIGIN_DEST_DELAY_SQL, STREAM_ROUTE_CARRIER_DELAY_SQL
from tarmac.plans.sql import CLASSIFIED_RECORDS_CTE, TOP_AIRPORTS_SQL, classified_cte, with_flights
from tarmac.schema import DATE_FIELDS, FLIGHT_FIELDS, TIME_FIELDS

_LEGS = """
, newest AS (
  SELECT *, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight FROM flights
  WHERE origin || dest || carrier || flight_num IS NOT NULL AND flight_date IS NOT NULL AND dep_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, route, flight, dep_time ORDER BY line_id DESC) = 1)"""

OVERNIGHT_TRIPS_SQL = with_flights("""
, known AS (SELECT *, carrier || '-' || flight_num AS flight FROM flights
            WHERE flight_date IS NOT NULL AND origin || dest || carrier || flight_num IS NOT NULL AND arr_delay IS NOT NULL),
busy AS (SELECT DISTINCT flight_date, origin, dest, arr_delay, flight FROM known
         QUALIFY dense_rank() OVER (PARTITION BY flight_date, origin, dest ORDER BY arr_delay, flight) = 1)
SELECT a.flight_date, a.origin, b.dest, a.dest AS stop, a.flight AS first_flight, b.flight AS second_flight,
       a.arr_delay + b.arr_delay AS total_arr_delay
FROM busy a JOIN busy b ON b.flight_date = a.flight_date + 1 AND b.origin = a.dest
WHERE a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest
QUALIFY row_number() OVER (PARTITION BY a.flight_date, a.origin, b.dest
                           ORDER BY a.arr_delay + b.arr_delay, a.dest, a.flight, b.flight) = 1""")

TURNAROUND_DELAYS_SQL = with_flights(_LEGS + """
, planned AS (
  SELECT *, (((dep_time // 100 * 60 + dep_time % 100 - dep_delay) % 1440) + 1440) % 1440 AS planned FROM newest
  WHERE dep_delay IS NOT NULL AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60),
pairs AS (
  SELECT dest AS airport, arr_delay, lead(origin) OVER w AS next_origin, lead(dep_delay) OVER w AS next_delay FROM planned
  WINDOW w AS (PARTITION BY flight_date, flight ORDER BY planned, dep_time, route))
SELECT airport, count(*) AS turnarounds, count(*) FILTER (arr_delay > 30) AS late_in,
       count(*) FILTER (arr_delay > 30 AND next_delay > 30) AS late_in_and_out, avg(next_delay - arr_delay) AS avg_added_delay
FROM pairs WHERE airport = next_origin AND arr_delay IS NOT NULL GROUP BY airport""")

AUDIT_LEG_STORE_SQL = with_flights(_LEGS + """
SELECT flight_date, route, flight, dep_time,
       CASE WHEN s.seen IS NULL THEN 'missing' WHEN f.seen IS NULL THEN 'unknown' ELSE 'changed' END AS status,
       s.arr_delay AS stored_arr_delay, f.arr_delay AS file_arr_delay
FROM (SELECT *, 1 AS seen FROM newest) f FULL JOIN (SELECT *, 1 AS seen FROM leg_store) s USING (flight_date, route, flight, dep_time)
WHERE s.seen IS NULL OR f.seen IS NULL OR f.dep_delay IS DISTINCT FROM s.dep_delay OR f.arr_time IS DISTINCT FROM s.arr_time
   OR f.arr_delay IS DISTINCT FROM s.arr_delay""")

CANCELLED_AND_DIVERTED_SQL = "WITH " + classified_cte("SELECT line_id, value FROM flight_lines", ["line_id"]) + """
, known AS (
  SELECT *, completion IS NULL AND dep_time IS NULL AND arr_time IS NULL AS cancelled,
         coalesce(TRY_CAST(completion AS DOUBLE) = 1, false) AND arr_time IS NULL AS diverted
  FROM typed_fields
  WHERE NOT contains(coalesce(first_field, ''), 'AirlineID') AND n_fields >= 11 AND origin IS NOT NULL AND carrier IS NOT NULL
    AND (flight_date IS NULL) = (flight_date_v IS NULL) AND (dep_time IS NULL) = (dep_time_v IS NULL)
    AND (arr_time IS NULL) = (arr_time_v IS NULL) AND (dep_delay IS NULL) = (dep_delay_v IS NULL)
    AND (arr_delay IS NULL) = (arr_delay_v IS NULL))
SELECT origin, carrier, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (diverted) AS diverted,
       count(*) FILTER (cancelled OR diverted) / count(*) AS lost_share
FROM known GROUP BY ALL"""

DISRUPTED_DAYS_SQL = with_flights("""
, known AS (SELECT origin, flight_date, dep_delay FROM flights WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL),
daily AS (SELECT origin, flight_date, count(*) AS flights, avg(dep_delay) AS avg_dep_delay FROM known GROUP BY ALL)
SELECT origin, d.flight_date, any_value(flights) AS flights, any_value(avg_dep_delay) AS avg_dep_delay, avg(k.dep_delay) AS usual_dep_delay
FROM daily d JOIN known k USING (origin)
WHERE k.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
GROUP BY origin, d.flight_date
HAVING count(*) >= 20 AND any_value(avg_dep_delay) > avg(k.dep_delay) + 3 * stddev_samp(k.dep_delay) / sqrt(any_value(flights))""")


MISSED_CONNECTIONS_SQL = with_flights(_LEGS + """
, clocked AS (
  SELECT *, ((dep_time // 100 * 60 + dep_time % 100 - dep_delay) % 1440 + 1440) % 1440 AS leave,
         ((arr_time // 100 * 60 + arr_time % 100 - arr_delay) % 1440 + 1440) % 1440 AS land
  FROM newest WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
                AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60),
planned AS (
  SELECT *, (flight_date - DATE '1970-01-01') * 1440 + leave AS leaves,
         (flight_date - DATE '1970-01-01') * 1440 + land + CASE WHEN land < leave THEN 1440 ELSE 0 END AS lands FROM clocked)
SELECT a.dest AS airport, a.carrier, count(*) AS connections, count(*) FILTER (b.leaves + b.dep_delay < a.lands + a.arr_delay) AS missed
FROM planned a JOIN planned b ON a.carrier = b.carrier AND a.dest = b.origin AND b.flight_date BETWEEN a.flight_date AND a.flight_date + 2
WHERE a.flight <> b.flight AND b.dest <> a.origin AND b.leaves - a.lands BETWEEN 45 AND 180
GROUP BY ALL""")

STREAM_DELAY_ALERTS_SQL = f"""WITH {CLASSIFIED_RECORDS_CTE},
known AS (SELECT origin, ts, dep_delay FROM flights WHERE origin IS NOT NULL AND dep_delay IS NOT NULL),
times AS (SELECT unnest(generate_series(min(epoch_us(ts)) // 300000000, max(epoch_us(ts)) // 300000000 + 7)) AS t FROM known),
checks AS (
  SELECT origin, t, count(*) FILTER (dep_delay > 30) AS late
  FROM times JOIN known ON epoch_us(ts) >= (t - 6) * 300000000 AND epoch_us(ts) < t * 300000000
  GROUP BY ALL HAVING late >= 3 AND late >= count(*) / 5),
runs AS (SELECT *, t - row_number() OVER (PARTITION BY origin ORDER BY t) AS run FROM checks)
SELECT origin, make_timestamp(min(t) * 300000000) AS raised_at, make_timestamp((max(t) + 1) * 300000000) AS cleared_at, max(late) AS peak_late
FROM runs GROUP BY origin, run"""

def _repaired(name: str, i: int) -> str:
    text = f"trim(translate(replace(a[{i}], '\"', ''), '{FULL_WIDTH_DIGITS}', '0123456789'), '{WHITE_SPACE}')"
    if name in ("carrier", "origin", "dest"):
        return f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    if name in DATE_FIELDS:
        return f"replace({text}, '/', '-')"
    return f"regexp_replace({text}, '^([0-9]{{1,2}}):([0-9]{{2}})$', '\\1\\2')" if name in TIME_FIELDS else text


CONFORM_FLIGHTS_SQL = "WITH " + classified_cte(
    "SELECT line_id, CASE WHEN len(a) < 11 THEN value ELSE concat_ws(',', " + ", ".join(_repaired(name, i) for i, name in enumerate(FLIGHT_FIELDS, 1))
    + ") END AS value FROM (SELECT *, string_split(value, ',') AS a FROM flight_lines)", ["line_id"]) + f"""
SELECT line_id, {", ".join(FLIGHT_FIELDS)} FROM flights
QUALIFY flight_date IS NULL OR carrier || flight_num || origin || dest IS NULL
     OR row_number() OVER (PARTITION BY flight_date, carrier, flight_num, origin, dest ORDER BY line_id DESC) = 1"""


def _stored(tables: dict[str, tuple[str, str, str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS store_table, {first} AS key_1, {second} AS key_2, CAST({value} AS DOUBLE) AS cnt FROM ({rows})"
                              for name, (rows, first, second, value) in tables.items())


SAVE_REPORTS_TO_STORE_SQL = _stored({
    "group1_1": (TOP_AIRPORTS_SQL, "airport", "''", "flights"),
    "group2_1": (ORIGIN_CARRIER_DELAY_SQL, "origin", "carrier", "avg_dep_delay"),
    "group2_2": (ORIGIN_DEST_DELAY_SQL, "origin", "dest", "avg_dep_delay"),
    "group2_3": (ROUTE_CARRIER_DELAY_SQL, "route", "carrier", "avg_dep_delay")})

STREAM_DELAYS_TO_STORE_SQL = _stored({
    "group2_1": (STREAM_ORIGIN_CARRIER_DELAY_SQL, "origin", "carrier", "avg_dep_delay"),
    "group2_2": (STREAM_ORIGIN_DEST_DELAY_SQL, "origin", "dest", "avg_dep_delay"),
    "group2_3": (STREAM_ROUTE_CARRIER_DELAY_SQL, "route", "carrier", "avg_dep_delay")})
