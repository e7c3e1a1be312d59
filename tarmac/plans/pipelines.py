"""Batch jobs with outputs: cleaning to folders, serving-table upserts and
the combined report run.

Raw lines are cleaned in one pass that writes the kept flights and the
quarantined lines side by side (a parquet table partitioned by outcome),
counting both with an ``Observation`` during that same write.  Every later
step reads the staged, typed table instead of parsing the text again, and
the staged copy in the shared folder also survives a lost executor.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.cleaning import classify_lines
from tarmac.operators.ranking import sort_by_key
from tarmac.plans import reports
from tarmac.schema import FLIGHT_FIELDS, LEG_COLUMNS, LEG_KEY, LEG_SCHEMA
from tarmac.sinks.tables import (VersionedTable, distribute_for_write, read_from_store, upsert_table,
                                 upsert_to_store)
from tarmac.sinks.text import write_delimited, write_lines, write_tuple_text

log = logging.getLogger(__name__)

KEPT = "kept"


@dataclass
class RefineOutcome:
    """Where one cleaning run put its rows, and how many it kept and rejected."""

    spark: SparkSession
    staged_path: str
    kept: int
    rejected: int
    keep: tuple[str, ...]

    def flights(self) -> DataFrame:
        """The kept rows, typed: the ``keep`` columns and the eleven fields."""
        staged = self.spark.read.parquet(self.staged_path)
        return staged.where(F.col("outcome") == KEPT).select(*self.keep, *FLIGHT_FIELDS)

    def rejects(self) -> DataFrame:
        """The quarantined lines: ``line_id, value, reason``."""
        staged = self.spark.read.parquet(self.staged_path)
        return (staged.where(F.col("outcome") != KEPT)
                .select("line_id", "value", F.col("outcome").alias("reason")))


def stage_refined(lines: DataFrame, staged_path: str,
                  keep: tuple[str, ...] = ("line_id",)) -> RefineOutcome:
    """Clean ``lines`` once into a table partitioned by outcome.

    The ``outcome`` partition is ``kept`` or the rejection reason; rejected
    rows keep their raw text for the quarantine, kept rows drop it.
    """
    spark = lines.sparkSession
    observation = Observation("refine")
    classified = classify_lines(lines).observe(
        observation,
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        F.count(F.col("reason")).alias("rejected"))
    carried = [c for c in keep if c != "line_id"]
    staged = classified.select(
        "line_id", *carried, *FLIGHT_FIELDS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.coalesce(F.col("reason"), F.lit(KEPT)).alias("outcome"))
    staged.write.partitionBy("outcome").parquet(staged_path)
    counts = observation.get
    outcome = RefineOutcome(spark, staged_path, int(counts["kept"]), int(counts["rejected"]),
                            tuple(keep))
    log.info("cleaned lines: %d kept, %d rejected", outcome.kept, outcome.rejected)
    return outcome


def refine_to_folders(lines: DataFrame, out_root: str,
                      keep: tuple[str, ...] = ("line_id",)) -> RefineOutcome:
    """Clean ``lines``; write kept flights as CSV text, rejects to quarantine.

    Folders under ``out_root``: ``staged`` (typed parquet partitioned by
    outcome; its ``outcome=<reason>`` folders are the quarantine, holding
    each rejected line's text) and ``flights_csv`` (headerless
    comma-separated lines, NULL as ``null``).  The raw lines are parsed once.
    """
    outcome = stage_refined(lines, f"{out_root}/staged", keep)
    write_delimited(outcome.flights(), f"{out_root}/flights_csv", FLIGHT_FIELDS)
    return outcome


def quarantine(lines: DataFrame, out_path: str) -> DataFrame:
    """Write the rejected lines alone, in a folder for each reason, and return them.

    Columns: ``line_id, value, reason``.
    """
    rejects = (classify_lines(lines).where(F.col("reason").isNotNull())
               .select("line_id", "value", "reason"))
    rejects.write.partitionBy("reason").parquet(out_path)
    return lines.sparkSession.read.schema(rejects.schema).parquet(out_path)


class RejectedLinesError(ValueError):
    """Raised by strict cleaning when a line other than a header is rejected."""


def refine_strict(lines: DataFrame, out_root: str | None = None,
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Clean ``lines``, failing before any write if a non-header line is rejected.

    The check stops at the first offending line it finds.  On success the
    result equals ``refine_flights``; with ``out_root`` it is also written.
    """
    classified = classify_lines(lines)
    offending = (classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
                 .select("line_id", "reason").limit(1).collect())
    if offending:
        row = offending[0]
        raise RejectedLinesError(
            f"line {row['line_id']} rejected as {row['reason']}; strict cleaning writes nothing")
    if out_root:
        return refine_to_folders(lines, out_root, keep).flights()
    return classified.where(F.col("reason").isNull()).select(*keep, *FLIGHT_FIELDS)


def delivery_year(path: str = "path", root: str = "ontime") -> F.Column:
    """The 4-digit delivery folder after ``<root>/`` in a file path, as INT."""
    return F.regexp_extract(F.col(path), f"^{root}/([0-9]{{4}})/", 1).try_cast("int")


def partition_flights_by_year(lines: DataFrame, out_path: str) -> str:
    """Write cleaned flights to ``out_path`` partitioned by delivery year.

    Reading one ``year=`` folder afterwards returns exactly that year's rows.
    """
    flights = classify_lines(lines).where(F.col("reason").isNull())
    with_year = flights.select("line_id", delivery_year().alias("year"), *FLIGHT_FIELDS)
    distribute_for_write(with_year, "year").write.partitionBy("year").parquet(out_path)
    return out_path


# Serving-table schemas of the reports, keyed by report name.
AIRPORT_TABLE = T.StructType([T.StructField("airport", T.StringType()),
                              T.StructField("flights", T.LongType()),
                              T.StructField("rank", T.IntegerType())])


def _delay_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys]
                        + [T.StructField("avg_dep_delay", T.DoubleType())])


REPORT_TABLES = {
    "top_airports": (["airport"], AIRPORT_TABLE),
    "origin_carrier_delay": (["origin", "carrier"], _delay_schema(["origin", "carrier"])),
    "origin_dest_delay": (["origin", "dest"], _delay_schema(["origin", "dest"])),
    "route_carrier_delay": (["route", "carrier"], _delay_schema(["route", "carrier"])),
}


def upsert_report(spark: SparkSession, table_path: str, report: str, rows: DataFrame,
                  base: DataFrame | None = None) -> VersionedTable:
    """Upsert a report's rows into its keyed serving table, by column name."""
    keys, schema = REPORT_TABLES[report]
    return upsert_table(spark, table_path, rows.select(*schema.names), keys, schema, base=base,
                        unique=True)


def upsert_legs(spark: SparkSession, table_path: str, legs_with_ids: DataFrame,
                base: DataFrame | None = None) -> VersionedTable:
    """Upsert legs into the legs table, partitioned by flight date.

    Among new legs with the same key the one from the largest ``line_id``
    wins; only the flight dates that receive legs are rewritten.
    """
    return upsert_table(spark, table_path, legs_with_ids.select(*LEG_COLUMNS, "line_id"),
                        LEG_KEY, LEG_SCHEMA, order=["line_id"], base=base,
                        partition_by="flight_date")


def deliver_report(spark: SparkSession, rows: DataFrame, out: str, text: str | None = None,
                   table: str | None = None, order: list[str] | None = None,
                   store: dict | None = None) -> DataFrame:
    """Write a report where its readers expect it, and return its rows.

    The report is computed once and staged as parquet in ``<out>/rows``; the
    text form (``"csv"`` lines or ``"tuple"`` ``(a,b,c)`` lines, in
    ``<out>/text``), the upsert into the keyed serving table of report
    ``table`` (at ``<out>/table``) and the returned rows all read that copy,
    so nothing stays cached and a lost executor re-reads the staged files.
    Files are not read back in order, so rows that have one (the columns
    ``order``) are sorted after reading.  ``store`` holds the arguments of
    ``upsert_to_store`` for a report that also goes to a connector's table.
    """
    rows.write.parquet(f"{out}/rows")
    stored = staged = spark.read.parquet(f"{out}/rows")
    if order:
        staged = sort_by_key(stored, order)
    if text == "csv":
        write_delimited(staged, f"{out}/text")
    elif text == "tuple":
        write_tuple_text(staged, f"{out}/text")
    if table:
        upsert_report(spark, f"{out}/table", table, stored)
    if store:
        upsert_to_store(stored, **store)
    return staged


@dataclass(frozen=True)
class StoreTable:
    """A report's table in the external store: its name, its key columns and their names there."""

    name: str
    keys: dict[str, str]
    measure: str

    def arguments(self, fmt: str, **options: str) -> dict:
        """What ``upsert_to_store`` needs to save the report."""
        return {"fmt": fmt, "keys": list(self.keys), "rename": {**self.keys, self.measure: "cnt"}, "table": self.name, **options}


# The tables that the store's readers know, by report.
STORE_TABLES = {
    "top_airports": StoreTable("group1_1", {"airport": "airport_code"}, "flights"),
    "origin_carrier_delay": StoreTable("group2_1", {"origin": "orig_airport", "carrier": "carrier"}, "avg_dep_delay"),
    "origin_dest_delay": StoreTable("group2_2", {"origin": "orig_airport", "dest": "dest_airport"}, "avg_dep_delay"),
    "route_carrier_delay": StoreTable("group2_3", {"route": "airportx_y", "carrier": "carrier"}, "avg_dep_delay"),
}


def save_reports_to_store(flights: DataFrame, fmt: str, **options: str) -> None:
    """Save the airport report and the three delay reports to an external keyed store.

    ``fmt`` and ``options`` are those of ``upsert_to_store``.  ``flights`` is read
    once for each report, so it should be a stored table.
    """
    for name, table in STORE_TABLES.items():
        rows = getattr(reports, name)(flights).select(*table.keys, table.measure)
        upsert_to_store(rows, **table.arguments(fmt, **options))


def read_reports_from_store(spark: SparkSession, fmt: str, report_names: list[str], **options: str) -> DataFrame:
    """What the store holds of these reports: ``store_table, key_1, key_2, cnt``."""
    stored = []
    for name in report_names:
        table = STORE_TABLES[name]
        names = list(table.keys.values())
        count = T.LongType() if table.measure == "flights" else T.DoubleType()
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names] + [T.StructField("cnt", count)])
        second = F.col(names[1]) if len(names) > 1 else F.lit("")
        stored.append(read_from_store(spark, fmt, schema, table=table.name, **options).select(
            F.lit(table.name).alias("store_table"), F.col(names[0]).alias("key_1"), second.alias("key_2"),
            F.col("cnt").cast("double")))
    return reduce(DataFrame.unionByName, stored)


def deliver_legs(spark: SparkSession, legs_with_ids: DataFrame, out: str,
                 base: DataFrame | None = None) -> DataFrame:
    """Stage legs once, upsert them into the legs table at ``<out>/table``,
    and return the staged legs (without ``line_id``).

    Legs are a row per flight, so they are written once as parquet under
    ``<out>/legs`` and both the upsert and the caller read that copy.
    """
    legs_with_ids.write.parquet(f"{out}/legs")
    staged = spark.read.parquet(f"{out}/legs")
    upsert_legs(spark, f"{out}/table", staged, base=base)
    return staged.select(*LEG_COLUMNS)


def _write_counted(df: DataFrame, name: str, write) -> int:
    observation = Observation(name)
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def run_reports(spark: SparkSession, lines: DataFrame | str, output: str) -> DataFrame:
    """From one input, write the lines and five reports as text, upsert four
    reports into serving tables, and return ``report, rows``.

    ``lines`` is a table of raw lines (with ``value``) or the path of a
    folder of raw CSV files.  The input is cleaned once into a staged table
    that all reports read.  Folders under ``output``: ``lines``, ``flights``,
    ``text/<report>`` and ``tables/<report>``.
    """
    if isinstance(lines, str):
        from tarmac.sources.lines import scan_lines
        lines = scan_lines(spark, lines)
    if "line_id" not in lines.columns:
        # Lines read from files carry no id; one unique within this run is enough
        # to tell the staged rows apart.
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    counts: dict[str, int] = {}
    counts["lines"] = _write_counted(lines.select("value"), "lines",
                                     lambda d: write_lines(d, f"{output}/lines"))
    flights = stage_refined(lines, f"{output}/flights").flights()
    built = {
        "top_airports": reports.top_airports(flights),
        "worst_carriers": reports.worst_carriers(flights),
        "origin_carrier_delay": reports.origin_carrier_delay(flights),
        "origin_dest_delay": reports.origin_dest_delay(flights),
        "route_carrier_delay": reports.route_carrier_delay(flights),
    }
    def deliver(name: str, rows: DataFrame) -> int:
        # Report rows are bounded by the number of keys, so caching them for
        # the text write and the upsert is cheap.
        rows = rows.cache()
        path = f"{output}/text/{name}"
        write = write_delimited if name == "top_airports" else write_tuple_text
        written = _write_counted(rows, name, lambda d: write(d, path))
        if name in REPORT_TABLES:
            upsert_report(spark, f"{output}/tables/{name}", name, rows)
        rows.unpersist()
        return written

    # The five reports are independent small jobs; submitting them together
    # lets them share the cluster instead of queueing one after another.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {name: pool.submit(deliver, name, rows) for name, rows in built.items()}
        for name, future in futures.items():
            counts[name] = future.result()
    return spark.createDataFrame(list(counts.items()), "report string, rows bigint")
