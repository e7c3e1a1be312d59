"""Column names and types of the flight data model.

A raw flight line has eleven positional, comma-separated fields.  After
cleaning, each becomes a named, typed column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven positional fields of a flight line, in file order.
FLIGHT_FIELDS = [
    "airline_id", "carrier", "flight_num", "flight_date", "origin", "dest",
    "dep_time", "dep_delay", "arr_time", "arr_delay", "completion",
]

# Spark type of each field once cleaned.
FLIGHT_TYPES = {
    "airline_id": T.StringType(),
    "carrier": T.StringType(),
    "flight_num": T.StringType(),
    "flight_date": T.DateType(),
    "origin": T.StringType(),
    "dest": T.StringType(),
    "dep_time": T.IntegerType(),
    "dep_delay": T.DoubleType(),
    "arr_time": T.IntegerType(),
    "arr_delay": T.DoubleType(),
    "completion": T.StringType(),
}

DATE_FIELDS = ["flight_date"]
TIME_FIELDS = ["dep_time", "arr_time"]
DELAY_FIELDS = ["dep_delay", "arr_delay"]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["header", "field_count", "incomplete", "bad_value"]

# Raw line tables: one row per physical line of a CSV delivery.
FLIGHT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Topic messages, as stored by a broker or a topic folder.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

WORD_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LEG_COLUMNS = ["flight_date", "route", "flight", "dep_time", "dep_delay",
               "arr_time", "arr_delay"]
LEG_KEY = ["flight_date", "route", "flight", "dep_time"]

LEG_SCHEMA = T.StructType([
    T.StructField("flight_date", T.DateType()),
    T.StructField("route", T.StringType()),
    T.StructField("flight", T.StringType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()),
])

DELAY_STORE_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("avg_dep_delay", T.DoubleType()),
])
