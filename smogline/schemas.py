"""Declared schemas of every stored table and every stage output.

Nothing in the package infers a schema: raw reports are parsed with the
JSON shapes below and the stored tables are read with the table schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MONITORS = T.StructType([
    T.StructField("monitor_id", T.LongType()),
    T.StructField("monitor_code", T.StringType()),
    T.StructField("monitor_name", T.StringType()),
    T.StructField("unit", T.StringType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("monitor_code", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("granularity_minutes", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Provenance kept beside each stored fact and station so that loads applied
# out of order (streams, late files) still let the greatest file name win.
PROVENANCE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.IntegerType()),
])

# Month partition column of the stored facts, yyyymm.
MONTH_COL = "ts_month"

TABLES = {"stations": STATIONS, "monitors": MONITORS, "measurements": MEASUREMENTS}

NATURAL_KEY = ["station_id", "monitor_code", "timestamp", "report_type"]

REPORT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

STATION_CATALOG = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("monitors", T.ArrayType(T.StringType())),
])

CODE_LABELS = T.StructType([
    T.StructField("entry_order", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("monitor_code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("unit", T.StringType()),
])

RUN_SETTINGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("stations", T.ArrayType(T.LongType())),
    T.StructField("period_from", T.StringType()),
    T.StructField("period_to", T.StringType()),
    T.StructField("granularity_minutes", T.IntegerType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("take", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("max_attempts", T.IntegerType()),
    T.StructField("sleep_seconds", T.IntegerType()),
])

INPUT_TABLES = {
    "report_files": REPORT_FILES,
    "station_catalog": STATION_CATALOG,
    "code_labels": CODE_LABELS,
    "run_settings": RUN_SETTINGS,
    **TABLES,
}

# JSON shapes used to parse report bodies.
REPORT_ROWS_JSON = "array<map<string,string>>"
REPORT_ELEMENTS_JSON = "array<string>"
REPORT_ENVELOPE_JSON = "map<string,string>"
