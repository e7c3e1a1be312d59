"""One job per query: each takes a session and the folder holding the tables.

``tables_dir`` holds one parquet table per name (``flight_lines.parquet``,
``flight_messages.parquet``, ``word_messages.parquet``, ``leg_store.parquet``,
``delay_store.parquet``).  Jobs that write (text exports, serving tables,
topic folders, streams) put their output in a new folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back.  Every job reads whole tables; nothing is sampled or capped except
where a cut is the point of the report (the top-ten reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, ranking, transforms
from tarmac.plans import network, pipelines, prediction, reports
from tarmac.schema import FLIGHT_FIELDS, LEG_COLUMNS
from tarmac.session import fresh_path
from tarmac.sinks import tables as serving
from tarmac.sinks import text as text_sinks
from tarmac.sinks import topics as topic_sinks
from tarmac.sources import tables as sources
from tarmac.sources.topics import read_topic as subscribe
from tarmac.sources.topics import store_in_time_order
from tarmac.streaming import alerts, delays, legs, monitor, words
from tarmac.streaming.records import FLIGHT_TOPICS
from tarmac.streaming.runner import run_checkpointed

# A year exercised by the per-year jobs, and the one written second by the
# two-write upsert job.
LEGS_YEAR = 2021
FIRST_UPSERT_YEAR = 2021
SECOND_UPSERT_YEAR = 2022

# A backlog is read in micro-batches of at most this many files.
FILES_PER_BATCH = 1000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.spread_input(sources.flight_lines(spark, tables_dir))


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.refine_flights(_lines(spark, tables_dir))


def _topic_stream(spark: SparkSession, tables_dir: str, table: str, topics, **options) -> DataFrame:
    """A stored message table, one file or a folder of files, read as a topic stream."""
    # File streams take patterns and folders only; the braces make a pattern of one path.
    return subscribe(spark, f"{tables_dir}/{{{table}.parquet}}", topics, stream=True,
                     maxFilesPerTrigger=FILES_PER_BATCH, **options)


def _timed_stream(spark: SparkSession, tables_dir: str, table: str, topics) -> DataFrame:
    """The stored messages as a stream in time order, as a broker would deliver them."""
    folder = fresh_path(spark, f"{table}-by-time")
    store_in_time_order(sources.read_table(spark, tables_dir, table), folder)
    return subscribe(spark, folder, topics, stream=True, maxFilesPerTrigger=FILES_PER_BATCH,
                     schema=sources.TABLE_SCHEMAS[table])


BOUNDED = {"availableNow": True}


# -- cleaning -----------------------------------------------------------------

def refine_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw lines; writes kept rows as CSV text and the quarantine, logs counts."""
    outcome = pipelines.refine_to_folders(_lines(spark, tables_dir), fresh_path(spark, "refine"))
    return outcome.flights()


def refine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the first reason that applies, from the quarantine."""
    return pipelines.quarantine(_lines(spark, tables_dir), fresh_path(spark, "quarantine"))


def refine_flights_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw lines, failing the job if any non-header line is rejected."""
    return pipelines.refine_strict(_lines(spark, tables_dir), fresh_path(spark, "refine-strict"))


def parse_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_flights(_lines(spark, tables_dir))


def drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_headers(_lines(spark, tables_dir)).select("line_id", "value")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(parse_flights(spark, tables_dir)).select("line_id")


def drop_any_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_any_null(_flights(spark, tables_dir)).select("line_id")


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.strip_line_quotes(_lines(spark, tables_dir)).select("line_id", "value")


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_flights(spark, tables_dir).drop("n_fields")
    return cleaning.blank_to_null(parsed)


def cast_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = cleaning.cast_flights(blank_to_null(spark, tables_dir))
    return typed.select("line_id", "flight_date", "dep_time", "dep_delay", "arr_time", "arr_delay")


# -- row transforms -----------------------------------------------------------

def within_delay_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.within_delay_band(_flights(spark, tables_dir), 30).select(
        "line_id", "dep_delay", "arr_delay")


def with_arrival_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.with_arrival_airport(_flights(spark, tables_dir)).select("line_id", "airport")


def fill_missing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.fill_missing_delay(_flights(spark, tables_dir)).select("line_id", "dep_delay")


def with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.with_labels(_flights(spark, tables_dir)).select("line_id", "route", "flight")


def split_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.route_carrier_delay(_flights(spark, tables_dir))
    return transforms.split_label(report, "route",
                                  ("origin", "dest")).select("route", "carrier", "origin", "dest")


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = sources.read_table(spark, tables_dir, "word_messages")
    return words.message_words(messages)


def message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = subscribe(spark, sources.table_path(tables_dir, "flight_messages"), FLIGHT_TOPICS,
                         stream=False)
    return transforms.message_records(messages)


# -- aggregates and ranking ---------------------------------------------------

def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_counts(_flights(spark, tables_dir))


def sum_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_arrival_totals(_flights(spark, tables_dir))


def join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Both aggregates read the staged columns, so the lines are parsed once.
    path = fresh_path(spark, "carrier-delays")
    _flights(spark, tables_dir).select("carrier", "arr_delay").write.parquet(path)
    return reports.carrier_counts_with_totals(spark.read.parquet(path))


def mean_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_carrier_arrival_means(_flights(spark, tables_dir))


def round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_arrival_means(_flights(spark, tables_dir))


def with_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_flights(_flights(spark, tables_dir), 10)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_origins(_flights(spark, tables_dir), 10)


def bottom_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quietest_routes(_flights(spark, tables_dir), 10)


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.origin_dest_delay(_flights(spark, tables_dir))
    numbered = ranking.with_position(report, [F.col("origin"), F.col("dest")])
    return numbered.select("position", "origin", "dest", "avg_dep_delay")


def sort_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.origin_carrier_delay(_flights(spark, tables_dir))
    numbered = ranking.with_position(
        report, [F.col("avg_dep_delay").asc_nulls_last(), F.col("origin"), F.col("carrier")])
    return numbered.select("position", "origin", "carrier", "avg_dep_delay")


# -- reports ------------------------------------------------------------------

def top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest arrival airports; written as CSV and upserted by airport."""
    report = reports.top_airports(_flights(spark, tables_dir), 10, count="arrivals")
    return pipelines.deliver_report(spark, report, fresh_path(spark, "top-airports"),
                                    text="csv", table="top_airports")


def top_airports_both_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_airports(_flights(spark, tables_dir), 10, count="both")


def best_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most punctual carriers; written as CSV."""
    report = reports.best_carriers(_flights(spark, tables_dir), 10)
    return pipelines.deliver_report(spark, report, fresh_path(spark, "best-carriers"), text="csv")


def worst_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten least punctual carriers, ascending; written as tuple text."""
    report = reports.worst_carriers(_flights(spark, tables_dir), 10)
    return pipelines.deliver_report(spark, report, fresh_path(spark, "worst-carriers"),
                                    text="tuple")


def origin_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per origin and carrier; tuple text and upsert."""
    report = reports.origin_carrier_delay(_flights(spark, tables_dir), missing="zero")
    return pipelines.deliver_report(spark, report, fresh_path(spark, "origin-carrier"), order=["origin", "carrier"],
                                    text="tuple", table="origin_carrier_delay")


def origin_carrier_delay_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_carrier_delay(_flights(spark, tables_dir), missing="skip")


def origin_dest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per directed airport pair; tuple text and upsert."""
    report = reports.origin_dest_delay(_flights(spark, tables_dir), missing="zero")
    return pipelines.deliver_report(spark, report, fresh_path(spark, "origin-dest"), order=["origin", "dest"],
                                    text="tuple", table="origin_dest_delay")


def origin_dest_delay_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_dest_delay(_flights(spark, tables_dir), missing="skip")


def route_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per route and carrier; tuple text and upsert."""
    report = reports.route_carrier_delay(_flights(spark, tables_dir), missing="zero")
    return pipelines.deliver_report(spark, report, fresh_path(spark, "route-carrier"), order=["route", "carrier"],
                                    text="tuple", table="route_carrier_delay")


def flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leg per kept flight; upserted into a legs table keyed by leg."""
    legs = reports.flight_legs(_flights(spark, tables_dir), keep=("line_id",))
    return pipelines.deliver_legs(spark, legs, fresh_path(spark, "legs"))


def flight_legs_for_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of the lines delivered in one year's folder (by path, not flight date)."""
    lines = sources.lines_of_year(_lines(spark, tables_dir), LEGS_YEAR)
    legs = reports.flight_legs(cleaning.refine_flights(lines), keep=("line_id",))
    return pipelines.deliver_legs(spark, legs, fresh_path(spark, f"legs-{LEGS_YEAR}"))


def punctual_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs within thirty minutes either way; written as CSV lines."""
    report = reports.punctual_legs(_flights(spark, tables_dir), 30)
    return pipelines.deliver_report(spark, report, fresh_path(spark, "punctual-legs"),
                                    text="csv")


def punctual_legs_with_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.punctual_legs_with_delays(_flights(spark, tables_dir), 30)


def conform_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight once, with codes, dates and times in their usual spelling."""
    return network.each_flight_once(cleaning.refine_flights(cleaning.repair_lines(_lines(spark, tables_dir))))


# -- feed quality and trends ---------------------------------------------------

def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept flight lines delivered more than once."""
    return reports.duplicate_lines(cleaning.classify_lines(_lines(spark, tables_dir)))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery folder, kept flights and those dated in an earlier month."""
    flights = cleaning.refine_flights(_lines(spark, tables_dir), keep=("line_id", "path"))
    return reports.late_deliveries(flights)


def carrier_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights and rounded mean arrival delay per carrier."""
    return reports.carrier_delay_trend(_flights(spark, tables_dir))


# -- how flights depend on each other -------------------------------------------

def overnight_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least delayed trip with one night on the way, per date, origin and destination."""
    return network.overnight_trips(_flights(spark, tables_dir))


def turnaround_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, how often an aircraft that comes in late also leaves late."""
    return network.turnaround_delays(_flights(spark, tables_dir), 30)


def audit_leg_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs that the serving table lacks, has outdated, or has alone."""
    return network.audit_legs(_flights(spark, tables_dir), sources.read_table(spark, tables_dir, "leg_store"))


def cancelled_and_diverted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that the delay reports leave out, per origin and carrier."""
    return network.cancelled_and_diverted(cleaning.classify_lines(_lines(spark, tables_dir), need_completion=False))


def disrupted_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an airport's departures were far later than in the four weeks before."""
    return network.disrupted_days(_flights(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport and carrier, planned connections and those missed because the first flight was late."""
    return network.missed_connections(_flights(spark, tables_dir))


def airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each airport is, given how central the airports are that feed it."""
    return network.airport_importance(_flights(spark, tables_dir))


def predict_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays of 2022's flights as predicted at departure from earlier years."""
    flights = pipelines.stage_refined(_lines(spark, tables_dir), fresh_path(spark, "flights")).flights()
    return prediction.predict_arrivals(flights, "2022-01-01")


# -- writing and serving tables -----------------------------------------------

def write_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned flights as headerless CSV lines and read the lines back."""
    path = fresh_path(spark, "flights-csv")
    text_sinks.write_delimited(_flights(spark, tables_dir), path, FLIGHT_FIELDS)
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_tuple_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the origin-carrier report as ``(a,b,c)`` lines and read them back."""
    path = fresh_path(spark, "origin-carrier-tuples")
    text_sinks.write_tuple_text(reports.origin_carrier_delay(_flights(spark, tables_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def partition_flights_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned flights partitioned by delivery year; read the table back."""
    path = pipelines.partition_flights_by_year(_lines(spark, tables_dir),
                                               fresh_path(spark, "flights-by-year"))
    return spark.read.parquet(path).select(
        "line_id", "year", "carrier", "flight_num", "flight_date", "origin", "dest", "dep_time",
        "dep_delay", "arr_time", "arr_delay", "completion", "airline_id")


def upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one year's origin-dest report, then upsert the next year's over it."""
    lines = _lines(spark, tables_dir)
    path = fresh_path(spark, "origin-dest-table")
    for year in (FIRST_UPSERT_YEAR, SECOND_UPSERT_YEAR):
        year_flights = cleaning.refine_flights(sources.lines_of_year(lines, year))
        pipelines.upsert_report(spark, path, "origin_dest_delay",
                                reports.origin_dest_delay(year_flights))
    keys, schema = pipelines.REPORT_TABLES["origin_dest_delay"]
    return serving.VersionedTable(spark, path, schema).read()


def upsert_origin_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the origin-carrier report into the stored delay table."""
    store = sources.read_table(spark, tables_dir, "delay_store")
    path = fresh_path(spark, "delay-table")
    report = reports.origin_carrier_delay(_flights(spark, tables_dir))
    table = pipelines.upsert_report(spark, path, "origin_carrier_delay", report, base=store)
    return table.read()


def upsert_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the current legs into the stored legs table, by flight date."""
    store = sources.read_table(spark, tables_dir, "leg_store")
    legs_with_ids = reports.flight_legs(_flights(spark, tables_dir), keep=("line_id",))
    table = pipelines.upsert_legs(spark, fresh_path(spark, "leg-table"), legs_with_ids, base=store)
    return table.read().select(*LEG_COLUMNS)


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipelines.run_reports(spark, _lines(spark, tables_dir), fresh_path(spark, "reports"))


def save_reports_to_store(spark: SparkSession, tables_dir: str, store: str = serving.FILE_STORE,
                          **options: str) -> DataFrame:
    """Save four reports to an external keyed store and return what it then holds.

    ``store`` names the store's connector and ``options`` are its options; files
    in the shared folder stand in for it by default.
    """
    if store == serving.FILE_STORE:
        options.setdefault("path", fresh_path(spark, "report-store"))
    flights = pipelines.stage_refined(_lines(spark, tables_dir), fresh_path(spark, "flights")).flights()
    pipelines.save_reports_to_store(flights, store, **options)
    return pipelines.read_reports_from_store(spark, store, list(pipelines.STORE_TABLES), **options)


def publish_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every raw line to a topic folder in chunks of 100; read them back."""
    folder = fresh_path(spark, "topics")
    topic_sinks.publish_lines(_lines(spark, tables_dir), folder, "ontime-east", chunk_size=100)
    return spark.read.parquet(folder).select("topic", "value")


# -- streams ------------------------------------------------------------------

def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the flight topics as a stream; return what was received."""
    root = fresh_path(spark, "read-topic")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    writer = stream.writeStream.format("parquet").option("path", f"{root}/out")
    query = run_checkpointed(writer, f"{root}/checkpoint", trigger=BOUNDED)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out").select("value", "ts")


def _delay_stream(spark: SparkSession, tables_dir: str, report: str,
                  cumulative: bool) -> DataFrame:
    root = fresh_path(spark, f"stream-{report}")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    query = delays.start_delay_stream(stream, report, f"{root}/table", f"{root}/checkpoint",
                                      cumulative=cumulative, trigger=BOUNDED)
    query.awaitTermination()
    return delays.read_delay_table(spark, f"{root}/table", report)


def stream_origin_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "origin_carrier", cumulative=False)


def stream_origin_dest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "origin_dest", cumulative=False)


def stream_route_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "route_carrier", cumulative=False)


def stream_origin_carrier_delay_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "origin_carrier", cumulative=True)


def stream_origin_dest_delay_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "origin_dest", cumulative=True)


def stream_route_carrier_delay_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delay_stream(spark, tables_dir, "route_carrier", cumulative=True)


def stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert streamed legs into a legs table seeded from the stored legs."""
    root = fresh_path(spark, "stream-legs")
    store = sources.read_table(spark, tables_dir, "leg_store")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    query = legs.start_leg_upsert_stream(stream, f"{root}/table", f"{root}/checkpoint", store,
                                         BOUNDED)
    query.awaitTermination()
    return legs.read_leg_table(spark, f"{root}/table", store)


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-preview")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    query = monitor.start_preview(stream, f"{root}/checkpoint", f"{root}/capture", n=10,
                                  show=False, trigger=BOUNDED)
    query.awaitTermination()
    return monitor.read_preview(spark, f"{root}/capture", 10)


def stream_route_carrier_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flight records of every two-second batch, in order by route and carrier."""
    root = fresh_path(spark, "stream-routes")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    monitor.start_route_preview(stream, f"{root}/checkpoint", f"{root}/capture", show=False,
                                trigger=BOUNDED).awaitTermination()
    return monitor.read_route_preview(spark, f"{root}/capture")


def stream_delays_to_store(spark: SparkSession, tables_dir: str, store: str = serving.FILE_STORE,
                           **options: str) -> DataFrame:
    """Keep a store's three delay tables current from the topics; ``store`` as for ``save_reports_to_store``."""
    root = fresh_path(spark, "stream-store")
    if store == serving.FILE_STORE:
        options.setdefault("path", f"{root}/store")
    stores = {report: pipelines.STORE_TABLES[f"{report}_delay"].arguments(store, **options) for report in delays.REPORT_KEYS}
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    delays.start_delays_to_store(stream, f"{root}/state", f"{root}/checkpoint", stores, BOUNDED).awaitTermination()
    return pipelines.read_reports_from_store(spark, store, [f"{report}_delay" for report in stores], **options)


def stream_refine_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-refine")
    stream = _topic_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    query = monitor.start_refine_stream(stream, f"{root}/flights", f"{root}/checkpoint", BOUNDED)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/flights").select("ts", *FLIGHT_FIELDS)


def stream_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts while many departures from an airport run late, from the flight topics."""
    root = fresh_path(spark, "stream-alerts")
    stream = _timed_stream(spark, tables_dir, "flight_messages", FLIGHT_TOPICS)
    alerts.start_delay_alerts(stream, f"{root}/table", f"{root}/checkpoint", BOUNDED,
                              state_partitions=spark.sparkContext.defaultParallelism).awaitTermination()
    return alerts.read_delay_alerts(spark, f"{root}/table")


def sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-words")
    # One state partition per core: the window state of a replay is small.
    stream = _timed_stream(spark, tables_dir, "word_messages", ["words"])
    query = words.start_sliding_word_count(stream, f"{root}/table", f"{root}/checkpoint", trigger=BOUNDED,
                                           state_partitions=spark.sparkContext.defaultParallelism)
    query.awaitTermination()
    return words.read_word_counts(spark, f"{root}/table")


def sliding_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.sliding_word_count(sources.read_table(spark, tables_dir, "word_messages"))

