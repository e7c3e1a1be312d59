"""Every query with a SQL statement of its result, checked against DuckDB.

The jobs run on the sf0.01 tables and on the odd tables (nulls, repeated
rows and repeated keys); DuckDB runs the reference SQL over the same files.
"""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from tarmac.plans import jobs, network_sql, sql

CASES = {
    "refine_flights": (jobs.refine_flights, sql.REFINE_FLIGHTS_SQL),
    "refine_rejects": (jobs.refine_rejects, sql.REFINE_REJECTS_SQL),
    "parse_flights": (jobs.parse_flights, sql.PARSE_FLIGHTS_SQL),
    "drop_headers": (jobs.drop_headers, sql.DROP_HEADERS_SQL),
    "drop_incomplete": (jobs.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    "drop_any_null": (jobs.drop_any_null, sql.DROP_ANY_NULL_SQL),
    "blank_to_null": (jobs.blank_to_null, sql.BLANK_TO_NULL_SQL),
    "cast_flights": (jobs.cast_flights, sql.CAST_FLIGHTS_SQL),
    "strip_quotes": (jobs.strip_quotes, sql.STRIP_QUOTES_SQL),
    "within_delay_band": (jobs.within_delay_band, sql.WITHIN_DELAY_BAND_SQL),
    "with_arrival_airport": (jobs.with_arrival_airport, sql.WITH_ARRIVAL_AIRPORT_SQL),
    "fill_missing_delay": (jobs.fill_missing_delay, sql.FILL_MISSING_DELAY_SQL),
    "with_labels": (jobs.with_labels, sql.WITH_LABELS_SQL),
    "split_label": (jobs.split_label, sql.SPLIT_LABEL_SQL),
    "top_airports": (jobs.top_airports, sql.TOP_AIRPORTS_SQL),
    "top_airports_both_directions": (jobs.top_airports_both_directions,
                                     sql.TOP_AIRPORTS_BOTH_DIRECTIONS_SQL),
    "best_carriers": (jobs.best_carriers, sql.BEST_CARRIERS_SQL),
    "worst_carriers": (jobs.worst_carriers, sql.WORST_CARRIERS_SQL),
    "round_half_up": (jobs.round_half_up, sql.ROUND_HALF_UP_SQL),
    "origin_carrier_delay": (jobs.origin_carrier_delay, sql.ORIGIN_CARRIER_DELAY_SQL),
    "origin_carrier_delay_skip_missing": (jobs.origin_carrier_delay_skip_missing,
                                          sql.ORIGIN_CARRIER_DELAY_SKIP_MISSING_SQL),
    "origin_dest_delay": (jobs.origin_dest_delay, sql.ORIGIN_DEST_DELAY_SQL),
    "origin_dest_delay_skip_missing": (jobs.origin_dest_delay_skip_missing,
                                       sql.ORIGIN_DEST_DELAY_SKIP_MISSING_SQL),
    "route_carrier_delay": (jobs.route_carrier_delay, sql.ROUTE_CARRIER_DELAY_SQL),
    "count_by": (jobs.count_by, sql.COUNT_BY_SQL),
    "sum_by": (jobs.sum_by, sql.SUM_BY_SQL),
    "join_aggregates": (jobs.join_aggregates, sql.JOIN_AGGREGATES_SQL),
    "mean_by": (jobs.mean_by, sql.MEAN_BY_SQL),
    "with_rank": (jobs.with_rank, sql.WITH_RANK_SQL),
    "top_k": (jobs.top_k, sql.TOP_K_SQL),
    "bottom_k": (jobs.bottom_k, sql.BOTTOM_K_SQL),
    "sort_by_key": (jobs.sort_by_key, sql.SORT_BY_KEY_SQL),
    "sort_by_measure": (jobs.sort_by_measure, sql.SORT_BY_MEASURE_SQL),
    "flight_legs": (jobs.flight_legs, sql.FLIGHT_LEGS_SQL),
    "flight_legs_for_year": (jobs.flight_legs_for_year, sql.FLIGHT_LEGS_FOR_YEAR_SQL),
    "punctual_legs": (jobs.punctual_legs, sql.PUNCTUAL_LEGS_SQL),
    "punctual_legs_with_delays": (jobs.punctual_legs_with_delays,
                                  sql.PUNCTUAL_LEGS_WITH_DELAYS_SQL),
    "partition_flights_by_year": (jobs.partition_flights_by_year,
                                  sql.PARTITION_FLIGHTS_BY_YEAR_SQL),
    "write_delimited": (jobs.write_delimited, sql.WRITE_DELIMITED_SQL),
    "upsert_table": (jobs.upsert_table, sql.UPSERT_TABLE_SQL),
    "upsert_origin_carrier_delay": (jobs.upsert_origin_carrier_delay,
                                    sql.UPSERT_ORIGIN_CARRIER_DELAY_SQL),
    "upsert_flight_legs": (jobs.upsert_flight_legs, sql.UPSERT_FLIGHT_LEGS_SQL),
    "explode_tokens": (jobs.explode_tokens, sql.EXPLODE_TOKENS_SQL),
    "message_records": (jobs.message_records, sql.MESSAGE_RECORDS_SQL),
    "read_topic": (jobs.read_topic, sql.READ_TOPIC_SQL),
    "publish_lines": (jobs.publish_lines, sql.PUBLISH_LINES_SQL),
    "sliding_word_count_batch": (jobs.sliding_word_count_batch, sql.SLIDING_WORD_COUNT_SQL),
    "sliding_word_count": (jobs.sliding_word_count, sql.SLIDING_WORD_COUNT_SQL),
    "stream_origin_carrier_delay": (jobs.stream_origin_carrier_delay,
                                    sql.STREAM_ORIGIN_CARRIER_DELAY_SQL),
    "stream_origin_dest_delay": (jobs.stream_origin_dest_delay, sql.STREAM_ORIGIN_DEST_DELAY_SQL),
    "stream_route_carrier_delay": (jobs.stream_route_carrier_delay,
                                   sql.STREAM_ROUTE_CARRIER_DELAY_SQL),
    "stream_origin_carrier_delay_cumulative": (jobs.stream_origin_carrier_delay_cumulative,
                                               sql.STREAM_ORIGIN_CARRIER_DELAY_CUMULATIVE_SQL),
    "stream_origin_dest_delay_cumulative": (jobs.stream_origin_dest_delay_cumulative,
                                            sql.STREAM_ORIGIN_DEST_DELAY_CUMULATIVE_SQL),
    "stream_route_carrier_delay_cumulative": (jobs.stream_route_carrier_delay_cumulative,
                                              sql.STREAM_ROUTE_CARRIER_DELAY_CUMULATIVE_SQL),
    "stream_refine_flights": (jobs.stream_refine_flights, sql.STREAM_REFINE_FLIGHTS_SQL),
    "stream_upsert": (jobs.stream_upsert, sql.STREAM_UPSERT_SQL),
    "run_reports": (jobs.run_reports, sql.RUN_REPORTS_SQL),
    "duplicate_lines": (jobs.duplicate_lines, sql.DUPLICATE_LINES_SQL),
    "late_deliveries": (jobs.late_deliveries, sql.LATE_DELIVERIES_SQL),
    "carrier_delay_trend": (jobs.carrier_delay_trend, sql.CARRIER_DELAY_TREND_SQL),
    "conform_flights": (jobs.conform_flights, network_sql.CONFORM_FLIGHTS_SQL),
    "overnight_trips": (jobs.overnight_trips, network_sql.OVERNIGHT_TRIPS_SQL),
    "turnaround_delays": (jobs.turnaround_delays, network_sql.TURNAROUND_DELAYS_SQL),
    "audit_leg_store": (jobs.audit_leg_store, network_sql.AUDIT_LEG_STORE_SQL),
    "cancelled_and_diverted": (jobs.cancelled_and_diverted, network_sql.CANCELLED_AND_DIVERTED_SQL),
    "disrupted_days": (jobs.disrupted_days, network_sql.DISRUPTED_DAYS_SQL),
    "missed_connections": (jobs.missed_connections, network_sql.MISSED_CONNECTIONS_SQL),
    "stream_delay_alerts": (jobs.stream_delay_alerts, network_sql.STREAM_DELAY_ALERTS_SQL),
    "save_reports_to_store": (jobs.save_reports_to_store, network_sql.SAVE_REPORTS_TO_STORE_SQL),
    "stream_delays_to_store": (jobs.stream_delays_to_store, network_sql.STREAM_DELAYS_TO_STORE_SQL),
}

# Queries also run on the odd tables, which hold nulls and repeated rows.
ODD_CASES = ["refine_flights", "refine_rejects", "top_airports", "best_carriers",
             "origin_carrier_delay", "route_carrier_delay", "flight_legs", "upsert_flight_legs",
             "upsert_origin_carrier_delay", "explode_tokens", "message_records",
             "stream_origin_carrier_delay", "stream_upsert", "sliding_word_count_batch",
             "duplicate_lines", "late_deliveries", "carrier_delay_trend", "conform_flights", "overnight_trips",
             "turnaround_delays", "audit_leg_store", "cancelled_and_diverted", "disrupted_days",
             "missed_connections", "stream_delay_alerts"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    assert_matches_sql(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd, name):
    job, statement = CASES[name]
    assert_matches_sql(job(spark, odd), odd, statement)


def test_stream_preview_shows_real_messages(spark, sf001):
    from collections import Counter

    from conftest import duck, normalise
    shown = jobs.stream_preview(spark, sf001).collect()
    con = duck(sf001)
    batches = con.execute("""
        SELECT make_timestamp((epoch_us(ts) // 2000000) * 2000000) AS b, value
        FROM flight_messages
        WHERE topic IN ('ontime-east', 'ontime-west') AND value IS NOT NULL""").fetchall()
    stored = Counter((normalise(b), v) for b, v in batches)
    per_batch = Counter(normalise(b) for b, _ in batches)
    got = Counter((normalise(r["batch_start"]), r["value"]) for r in shown)
    assert all(stored[key] >= n for key, n in got.items())
    got_per_batch = Counter(normalise(r["batch_start"]) for r in shown)
    assert got_per_batch == Counter({b: min(10, n) for b, n in per_batch.items()})
