"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states, in plain SQL over ``flight_lines`` (and the other raw
tables, registered as views of the same name), what one report returns.  The
tests run them in DuckDB and compare with the Spark jobs; they are an
independent statement of the rules, not the way the jobs compute.

Means are rounded in integer hundredths of a minute, exactly as the rules
ask: ``q = (2|t| + n) // (2n)`` rounds ``|t| / n`` half up, and the sign is
applied to the integer so zero stays 0.0.
"""

from __future__ import annotations

from tarmac.schema import FLIGHT_FIELDS


def _clean(raw: str) -> str:
    text = f"replace({raw}, '\"', '')"
    return (f"CASE WHEN regexp_matches({text}, '^\\s*$') OR {text} = 'null' "
            f"THEN NULL ELSE {text} END")


_TEXT_FIELDS = ",\n    ".join(f"{_clean(f'a[{i + 1}]')} AS {name}"
                               for i, name in enumerate(FLIGHT_FIELDS))

def classified_cte(source: str, carried: list[str]) -> str:
    """Cleaning CTEs over ``source`` (a query yielding ``carried`` and ``value``).

    Defines ``text_fields``, ``typed_fields``, ``classified`` (with the first
    rejection reason, NULL for a kept line) and ``flights`` (kept rows).
    """
    keep = ", ".join(carried)
    return f"""
raw_split AS (
  SELECT {keep}, value, string_split(value, ',') AS a FROM ({source})
),
text_fields AS (
  SELECT {keep}, value, len(a) AS n_fields, a[1] AS first_field,
    {_TEXT_FIELDS}
  FROM raw_split
),
typed_fields AS (
  SELECT *,
    CASE WHEN regexp_matches(flight_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(flight_date AS DATE) END AS flight_date_v,
    CASE WHEN regexp_matches(dep_time, '^[+-]?[0-9]+$') THEN TRY_CAST(dep_time AS INTEGER) END AS dep_time_v,
    CASE WHEN regexp_matches(arr_time, '^[+-]?[0-9]+$') THEN TRY_CAST(arr_time AS INTEGER) END AS arr_time_v,
    CASE WHEN regexp_matches(dep_delay, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN TRY_CAST(dep_delay AS DOUBLE) END AS dep_delay_v,
    CASE WHEN regexp_matches(arr_delay, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay_v
  FROM text_fields
),
classified AS (
  SELECT *,
    CASE WHEN contains(coalesce(first_field, ''), 'AirlineID') THEN 'header'
         WHEN n_fields < 11 THEN 'field_count'
         WHEN completion IS NULL THEN 'incomplete'
         WHEN (flight_date IS NOT NULL AND flight_date_v IS NULL)
           OR (dep_time IS NOT NULL AND dep_time_v IS NULL)
           OR (arr_time IS NOT NULL AND arr_time_v IS NULL)
           OR (dep_delay IS NOT NULL AND dep_delay_v IS NULL)
           OR (arr_delay IS NOT NULL AND arr_delay_v IS NULL) THEN 'bad_value'
    END AS reason
  FROM typed_fields
),
flights AS (
  SELECT {keep}, value, airline_id, carrier, flight_num, flight_date_v AS flight_date, origin,
         dest, dep_time_v AS dep_time, dep_delay_v AS dep_delay, arr_time_v AS arr_time,
         arr_delay_v AS arr_delay, completion
  FROM classified WHERE reason IS NULL
)"""


# Every raw line with its eleven cleaned text fields, typed values and the
# first rejection reason that applies (NULL for a kept line).
CLASSIFIED_LINES_CTE = classified_cte("SELECT line_id, path, value FROM flight_lines",
                                      ["line_id", "path"])

# The flight records carried by the flight topics' messages, one per line
# break separated piece, with the message time.
MESSAGE_RECORDS_SOURCE = """
SELECT ts, value FROM (
  SELECT ts, unnest(string_split(replace(value, chr(13) || chr(10), chr(10)), chr(10))) AS value
  FROM flight_messages WHERE topic IN ('ontime-east', 'ontime-west') AND value IS NOT NULL)
WHERE value <> ''"""

CLASSIFIED_RECORDS_CTE = classified_cte(MESSAGE_RECORDS_SOURCE, ["ts"])


def with_flights(body: str) -> str:
    """Prefix a query over ``flights`` / ``classified`` with the cleaning CTEs."""
    return f"WITH {CLASSIFIED_LINES_CTE}\n{body}"


def _rounded(total: str, count: str) -> str:
    q = f"((2 * abs({total}) + {count}) // (2 * {count}))"
    return (f"CASE WHEN {count} > 0 THEN CAST(CASE WHEN {total} < 0 THEN -{q} ELSE {q} END "
            f"AS DOUBLE) / 100 END")


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


REFINE_FLIGHTS_SQL = with_flights("""
SELECT line_id, airline_id, carrier, flight_num, flight_date, origin, dest, dep_time, dep_delay,
       arr_time, arr_delay, completion FROM flights""")

REFINE_REJECTS_SQL = with_flights("""
SELECT line_id, value, reason FROM classified WHERE reason IS NOT NULL""")

PARSE_FLIGHTS_SQL = """
WITH raw_split AS (SELECT line_id, string_split(value, ',') AS a FROM flight_lines)
SELECT line_id, """ + ", ".join(
    f"CASE WHEN a[{i + 1}] LIKE '\"%\"' AND length(a[{i + 1}]) >= 2 "
    f"THEN substr(a[{i + 1}], 2, length(a[{i + 1}]) - 2) ELSE a[{i + 1}] END AS {name}"
    for i, name in enumerate(FLIGHT_FIELDS)) + """,
  CAST(len(a) AS INTEGER) AS n_fields
FROM raw_split"""

DROP_HEADERS_SQL = """
SELECT line_id, value FROM flight_lines
WHERE NOT contains(coalesce(string_split(value, ',')[1], ''), 'AirlineID')"""

DROP_INCOMPLETE_SQL = with_flights("""
SELECT line_id FROM text_fields WHERE completion IS NOT NULL""")

BLANK_TO_NULL_SQL = with_flights("""
SELECT line_id, """ + ", ".join(FLIGHT_FIELDS) + """ FROM text_fields""")

CAST_FLIGHTS_SQL = with_flights("""
SELECT line_id, flight_date_v AS flight_date, dep_time_v AS dep_time, dep_delay_v AS dep_delay,
       arr_time_v AS arr_time, arr_delay_v AS arr_delay FROM typed_fields""")

DROP_ANY_NULL_SQL = with_flights("""
SELECT line_id FROM flights WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_FIELDS))

STRIP_QUOTES_SQL = """SELECT line_id, replace(value, '"', '') AS value FROM flight_lines"""

WITHIN_DELAY_BAND_SQL = with_flights("""
SELECT line_id, dep_delay, arr_delay FROM flights
WHERE dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30""")

WITH_ARRIVAL_AIRPORT_SQL = with_flights("""
SELECT line_id, coalesce(dest, origin) AS airport FROM flights""")

FILL_MISSING_DELAY_SQL = with_flights("""
SELECT line_id, coalesce(dep_delay, 0.0) AS dep_delay FROM flights""")

WITH_LABELS_SQL = with_flights("""
SELECT line_id, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight FROM flights""")

TOP_AIRPORTS_SQL = with_flights("""
, counts AS (
  SELECT coalesce(dest, origin) AS airport, count(*) AS flights FROM flights
  WHERE coalesce(dest, origin) IS NOT NULL GROUP BY 1)
SELECT airport, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank
FROM counts ORDER BY flights DESC, airport DESC LIMIT 10""")

TOP_AIRPORTS_BOTH_DIRECTIONS_SQL = with_flights("""
, ends AS (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights),
counts AS (SELECT airport, count(*) AS flights FROM ends WHERE airport IS NOT NULL GROUP BY 1)
SELECT airport, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank
FROM counts ORDER BY flights DESC, airport DESC LIMIT 10""")

_CARRIER_MEANS = f"""
, carrier_means AS (
  SELECT carrier, {_rounded('t', 'n')} AS avg_arr_delay FROM (
    SELECT carrier, sum({_cents('arr_delay')}) AS t, count(*) AS n
    FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier))"""

BEST_CARRIERS_SQL = with_flights(_CARRIER_MEANS + """
SELECT carrier, avg_arr_delay,
       CAST(row_number() OVER (ORDER BY avg_arr_delay, carrier) AS INTEGER) AS rank
FROM carrier_means ORDER BY avg_arr_delay, carrier LIMIT 10""")

WORST_CARRIERS_SQL = with_flights(_CARRIER_MEANS + """
SELECT carrier, avg_arr_delay FROM (
  SELECT * FROM carrier_means ORDER BY avg_arr_delay DESC, carrier DESC LIMIT 10)
ORDER BY avg_arr_delay, carrier""")

ROUND_HALF_UP_SQL = with_flights(_CARRIER_MEANS + """
SELECT carrier, avg_arr_delay FROM carrier_means""")


def _delay_report(keys: str, where: str, zero: bool, label: str | None = None) -> str:
    value = f"coalesce({_cents('dep_delay')}, 0)" if zero else _cents("dep_delay")
    n = "count(*)" if zero else f"count({_cents('dep_delay')})"
    head = label or keys
    return with_flights(f"""
SELECT {head}, {_rounded('t', 'n')} AS avg_dep_delay FROM (
  SELECT {keys}, sum({value}) AS t, {n} AS n FROM flights WHERE {where} GROUP BY {keys})
ORDER BY {head}""")


ORIGIN_CARRIER_DELAY_SQL = _delay_report(
    "origin, carrier", "origin IS NOT NULL AND carrier IS NOT NULL", zero=True)
ORIGIN_CARRIER_DELAY_SKIP_MISSING_SQL = _delay_report(
    "origin, carrier", "origin IS NOT NULL AND carrier IS NOT NULL", zero=False)
ORIGIN_DEST_DELAY_SQL = _delay_report(
    "origin, dest", "origin IS NOT NULL AND dest IS NOT NULL", zero=True)
ORIGIN_DEST_DELAY_SKIP_MISSING_SQL = _delay_report(
    "origin, dest", "origin IS NOT NULL AND dest IS NOT NULL", zero=False)
ROUTE_CARRIER_DELAY_SQL = with_flights(f"""
SELECT route, carrier, {_rounded('t', 'n')} AS avg_dep_delay FROM (
  SELECT origin || '-' || dest AS route, carrier, sum(coalesce({_cents('dep_delay')}, 0)) AS t,
         count(*) AS n
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
  GROUP BY 1, 2)
ORDER BY route, carrier""")

SPLIT_LABEL_SQL = f"""
SELECT route, carrier, split_part(route, '-', 1) AS origin,
       substr(route, length(split_part(route, '-', 1)) + 2) AS dest
FROM ({ROUTE_CARRIER_DELAY_SQL})"""

COUNT_BY_SQL = with_flights("""
SELECT carrier, count(*) AS flights FROM flights WHERE carrier IS NOT NULL GROUP BY carrier""")

SUM_BY_SQL = with_flights("""
SELECT carrier, sum(arr_delay) AS total_arr_delay FROM flights
WHERE carrier IS NOT NULL GROUP BY carrier""")

JOIN_AGGREGATES_SQL = with_flights("""
SELECT c.carrier, c.flights, s.total_arr_delay
FROM (SELECT carrier, count(*) AS flights FROM flights WHERE carrier IS NOT NULL GROUP BY 1) c
JOIN (SELECT carrier, sum(arr_delay) AS total_arr_delay FROM flights
      WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1) s USING (carrier)""")

MEAN_BY_SQL = with_flights("""
SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS avg_arr_delay
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
GROUP BY origin, dest, carrier""")

WITH_RANK_SQL = with_flights("""
, legs AS (SELECT carrier || '-' || flight_num AS flight, count(*) AS legs FROM flights
           WHERE carrier IS NOT NULL AND flight_num IS NOT NULL GROUP BY 1)
SELECT flight, legs, CAST(row_number() OVER (ORDER BY legs DESC, flight DESC) AS INTEGER) AS rank
FROM legs ORDER BY legs DESC, flight DESC LIMIT 10""")

TOP_K_SQL = with_flights("""
SELECT origin, count(*) AS flights FROM flights WHERE origin IS NOT NULL
GROUP BY origin ORDER BY flights DESC, origin DESC LIMIT 10""")

BOTTOM_K_SQL = with_flights("""
SELECT origin, dest, count(*) AS flights FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest ORDER BY flights, origin, dest LIMIT 10""")

SORT_BY_KEY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY origin, dest) AS INTEGER) AS position, origin, dest,
       avg_dep_delay
FROM ({ORIGIN_DEST_DELAY_SQL})"""

SORT_BY_MEASURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay, origin, carrier) AS INTEGER) AS position,
       origin, carrier, avg_dep_delay
FROM ({ORIGIN_CARRIER_DELAY_SQL})"""

_LEGS = """
SELECT flight_date, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight,
       dep_time, dep_delay, arr_time, arr_delay FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL"""

FLIGHT_LEGS_SQL = with_flights(_LEGS)

FLIGHT_LEGS_FOR_YEAR_SQL = with_flights(_LEGS + " AND starts_with(path, 'ontime/2021/')")

PUNCTUAL_LEGS_SQL = with_flights("""
SELECT flight_date, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight,
       dep_time, arr_time FROM flights
WHERE dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30
  AND origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL""")

PUNCTUAL_LEGS_WITH_DELAYS_SQL = with_flights("""
SELECT flight_date, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight,
       dep_time, arr_time, dep_delay, arr_delay FROM flights
WHERE dep_delay BETWEEN -30 AND 30 AND arr_delay BETWEEN -30 AND 30 AND """
                                            + " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_FIELDS))

PARTITION_FLIGHTS_BY_YEAR_SQL = with_flights("""
SELECT line_id, CAST(regexp_extract(path, '^ontime/([0-9]{4})/', 1) AS INTEGER) AS year, carrier,
       flight_num, flight_date, origin, dest, dep_time, dep_delay, arr_time, arr_delay, completion,
       airline_id FROM flights""")

WRITE_DELIMITED_SQL = with_flights("""
SELECT concat_ws(',', """ + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in FLIGHT_FIELDS) + """) AS line FROM flights""")

UPSERT_ORIGIN_CARRIER_DELAY_SQL = f"""
WITH fresh AS ({ORIGIN_CARRIER_DELAY_SQL})
SELECT origin, carrier, avg_dep_delay FROM fresh
UNION ALL
SELECT s.origin, s.carrier, s.avg_dep_delay FROM delay_store s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.origin = s.origin AND f.carrier = s.carrier)"""

_YEAR_ORIGIN_DEST = """
SELECT origin, dest, {rounded} AS avg_dep_delay FROM (
  SELECT origin, dest, sum(coalesce({cents}, 0)) AS t, count(*) AS n FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND starts_with(path, 'ontime/{year}/')
  GROUP BY 1, 2)"""

UPSERT_TABLE_SQL = with_flights(
    ", first_write AS (" + _YEAR_ORIGIN_DEST.format(rounded=_rounded("t", "n"),
                                                     cents=_cents("dep_delay"), year=2021)
    + "), second_write AS (" + _YEAR_ORIGIN_DEST.format(rounded=_rounded("t", "n"),
                                                         cents=_cents("dep_delay"), year=2022)
    + """)
SELECT * FROM second_write
UNION ALL
SELECT * FROM first_write f
WHERE NOT EXISTS (SELECT 1 FROM second_write s WHERE s.origin = f.origin AND s.dest = f.dest)""")

UPSERT_FLIGHT_LEGS_SQL = with_flights("""
, fresh AS (
  SELECT flight_date, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight,
         dep_time, dep_delay, arr_time, arr_delay, line_id FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL
    AND flight_date IS NOT NULL AND dep_time IS NOT NULL),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, route, flight, dep_time
                                 ORDER BY line_id DESC) AS rn FROM fresh) WHERE rn = 1)
SELECT flight_date, route, flight, dep_time, dep_delay, arr_time, arr_delay FROM newest
UNION ALL
SELECT s.* FROM leg_store s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.flight_date = s.flight_date AND n.route = s.route
                  AND n.flight = s.flight AND n.dep_time = s.dep_time)""")

EXPLODE_TOKENS_SQL = """
SELECT ts, word FROM (SELECT ts, unnest(string_split(value, ' ')) AS word FROM word_messages
                      WHERE value IS NOT NULL)
WHERE word <> ''"""

MESSAGE_RECORDS_SQL = """
SELECT ts, record FROM (
  SELECT ts, unnest(string_split(replace(value, chr(13) || chr(10), chr(10)), chr(10))) AS record
  FROM flight_messages WHERE topic IN ('ontime-east', 'ontime-west') AND value IS NOT NULL)
WHERE record <> ''"""

READ_TOPIC_SQL = """
SELECT value, ts FROM flight_messages WHERE topic IN ('ontime-east', 'ontime-west')"""

PUBLISH_LINES_SQL = """SELECT 'ontime-east' AS topic, value FROM flight_lines"""

SLIDING_WORD_COUNT_SQL = """
WITH words AS (
  SELECT ts, word FROM (SELECT ts, unnest(string_split(value, ' ')) AS word FROM word_messages
                        WHERE value IS NOT NULL) WHERE word <> ''),
panes AS (SELECT epoch_us(ts) // 2000000 AS pane, word, count(*) AS n FROM words GROUP BY 1, 2),
windows AS (
  SELECT pane + i AS end_pane, word, sum(n) AS n FROM panes, range(1, 301) r(i) GROUP BY 1, 2)
SELECT make_timestamp((end_pane - 300) * 2000000) AS window_start,
       make_timestamp(end_pane * 2000000) AS window_end, word, CAST(n AS BIGINT) AS n
FROM windows"""


def _stream_delay(keys: str, where: str, cumulative: bool, label: str | None = None) -> str:
    head = label or keys
    batch = "0" if cumulative else "epoch_us(ts) // 2000000"
    return f"""WITH {CLASSIFIED_RECORDS_CTE},
keyed AS (
  SELECT {keys}, {batch} AS b, coalesce({_cents('dep_delay')}, 0) AS c
  FROM flights WHERE {where}),
per_batch AS (SELECT {keys}, b, sum(c) AS t, count(*) AS n FROM keyed GROUP BY {keys}, b),
latest AS (
  SELECT * FROM per_batch
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY b DESC) = 1)
SELECT {head}, {_rounded('t', 'n')} AS avg_dep_delay FROM latest"""


_OC = ("origin, carrier", "origin IS NOT NULL AND carrier IS NOT NULL")
_OD = ("origin, dest", "origin IS NOT NULL AND dest IS NOT NULL")
_RC = ("origin || '-' || dest, carrier",
       "origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL")

STREAM_ORIGIN_CARRIER_DELAY_SQL = _stream_delay(*_OC, cumulative=False)
STREAM_ORIGIN_DEST_DELAY_SQL = _stream_delay(*_OD, cumulative=False)
STREAM_ORIGIN_CARRIER_DELAY_CUMULATIVE_SQL = _stream_delay(*_OC, cumulative=True)
STREAM_ORIGIN_DEST_DELAY_CUMULATIVE_SQL = _stream_delay(*_OD, cumulative=True)


def _stream_route(cumulative: bool) -> str:
    batch = "0" if cumulative else "epoch_us(ts) // 2000000"
    return f"""WITH {CLASSIFIED_RECORDS_CTE},
keyed AS (
  SELECT origin || '-' || dest AS route, carrier, {batch} AS b,
         coalesce({_cents('dep_delay')}, 0) AS c
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL),
per_batch AS (SELECT route, carrier, b, sum(c) AS t, count(*) AS n FROM keyed GROUP BY 1, 2, 3),
latest AS (
  SELECT * FROM per_batch
  QUALIFY row_number() OVER (PARTITION BY route, carrier ORDER BY b DESC) = 1)
SELECT route, carrier, {_rounded('t', 'n')} AS avg_dep_delay FROM latest"""


STREAM_ROUTE_CARRIER_DELAY_SQL = _stream_route(cumulative=False)
STREAM_ROUTE_CARRIER_DELAY_CUMULATIVE_SQL = _stream_route(cumulative=True)

STREAM_REFINE_FLIGHTS_SQL = f"""WITH {CLASSIFIED_RECORDS_CTE}
SELECT ts, airline_id, carrier, flight_num, flight_date, origin, dest, dep_time, dep_delay,
       arr_time, arr_delay, completion FROM flights"""

STREAM_UPSERT_SQL = f"""WITH {CLASSIFIED_RECORDS_CTE},
fresh AS (
  SELECT flight_date, origin || '-' || dest AS route, carrier || '-' || flight_num AS flight,
         dep_time, dep_delay, arr_time, arr_delay, epoch_us(ts) // 2000000 AS b, ts, value
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL
    AND flight_date IS NOT NULL AND dep_time IS NOT NULL),
newest AS (
  SELECT * FROM fresh
  QUALIFY row_number() OVER (PARTITION BY flight_date, route, flight, dep_time
                             ORDER BY b DESC, ts DESC, value DESC) = 1)
SELECT flight_date, route, flight, dep_time, dep_delay, arr_time, arr_delay FROM newest
UNION ALL
SELECT s.* FROM leg_store s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.flight_date = s.flight_date AND n.route = s.route
                  AND n.flight = s.flight AND n.dep_time = s.dep_time)"""

WRITE_TUPLE_TEXT_SQL = f"""
SELECT '(' || origin || ',' || carrier || ',' || coalesce(CAST(avg_dep_delay AS VARCHAR), 'null')
       || ')' AS line
FROM ({ORIGIN_CARRIER_DELAY_SQL})"""

DUPLICATE_LINES_SQL = with_flights("""
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM classified WHERE reason IS NULL GROUP BY value HAVING count(*) > 1""")

LATE_DELIVERIES_SQL = with_flights("""
SELECT CAST(regexp_extract(path, '^ontime/([0-9]{4})/', 1) AS INTEGER) AS delivery_year,
       CAST(regexp_extract(path, '^ontime/[0-9]{4}/([0-9]{2})/', 1) AS INTEGER) AS delivery_month,
       count(*) AS flights,
       count(*) FILTER (WHERE year(flight_date) * 12 + month(flight_date)
             < CAST(regexp_extract(path, '^ontime/([0-9]{4})/', 1) AS INTEGER) * 12
               + CAST(regexp_extract(path, '^ontime/[0-9]{4}/([0-9]{2})/', 1) AS INTEGER)) AS late
FROM flights WHERE regexp_matches(path, '^ontime/[0-9]{4}/[0-9]{2}/')
GROUP BY 1, 2""")

CARRIER_DELAY_TREND_SQL = with_flights(f"""
SELECT carrier, year, month, n AS flights,
       CASE WHEN k > 0 THEN {_rounded('t', 'k')} END AS avg_arr_delay FROM (
  SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year,
         CAST(month(flight_date) AS INTEGER) AS month, count(*) AS n,
         sum({_cents('arr_delay')}) AS t, count(arr_delay) AS k
  FROM flights WHERE carrier IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2, 3)""")

RUN_REPORTS_SQL = f"""
SELECT 'lines' AS report, count(*) AS rows FROM flight_lines
UNION ALL SELECT 'top_airports', count(*) FROM ({TOP_AIRPORTS_SQL})
UNION ALL SELECT 'worst_carriers', count(*) FROM ({WORST_CARRIERS_SQL})
UNION ALL SELECT 'origin_carrier_delay', count(*) FROM ({ORIGIN_CARRIER_DELAY_SQL})
UNION ALL SELECT 'origin_dest_delay', count(*) FROM ({ORIGIN_DEST_DELAY_SQL})
UNION ALL SELECT 'route_carrier_delay', count(*) FROM ({ROUTE_CARRIER_DELAY_SQL})"""
