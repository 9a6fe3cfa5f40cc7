"""Report-file queries: each stage of turning raw reports into long readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions import file_station_id, file_station_name, file_station_name_compat
from smogline.operators import reports as R
from smogline.operators.catalog import label_monitors as _label_monitors
from smogline.operators.history import reading_revisions as _reading_revisions
from smogline.plans.common import table
from smogline.sources.catalogs import monitor_catalog
from smogline.sources.paths import new_scratch_dir


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_reports(table(spark, root, "report_files").select("file_name", "body"))


def _long(spark: SparkSession, root: str) -> DataFrame:
    return R.report_long_rows(_parsed(spark, root))


def file_station(spark: SparkSession, root: str) -> DataFrame:
    f = table(spark, root, "report_files").select("file_name")
    return (f.withColumn("station_id", file_station_id(F.col("file_name"))).filter(F.col("station_id").isNotNull())
            .withColumn("station_name", file_station_name(F.col("file_name"))))


def file_station_compat(spark: SparkSession, root: str) -> DataFrame:
    f = table(spark, root, "report_files").select("file_name")
    return (f.withColumn("station_id", file_station_id(F.col("file_name"))).filter(F.col("station_id").isNotNull())
            .withColumn("station_name", file_station_name_compat(F.col("file_name"))))


def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    return R.unwrap_envelope(_parsed(spark, root)).select("file_name", "row_pos", "datetime", "n_keys")


def drop_summary_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.drop_summary_rows(R.unwrap_envelope(_parsed(spark, root))).select("file_name", "row_pos", "datetime")


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    rows = R.normalize_timestamps(R.drop_summary_rows(R.unwrap_envelope(_parsed(spark, root))))
    return rows.select("file_name", "row_pos", "timestamp")


def _unpivoted(spark: SparkSession, root: str) -> DataFrame:
    rows = R.normalize_timestamps(R.drop_summary_rows(R.unwrap_envelope(_parsed(spark, root))))
    return R.unpivot_monitors(rows)


def unpivot_monitors(spark: SparkSession, root: str) -> DataFrame:
    return _unpivoted(spark, root).select("file_name", "row_pos", "monitor_code", "timestamp", "raw_value")


def clean_values(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_values(_unpivoted(spark, root)).select("file_name", "row_pos", "monitor_code", "value")


def report_long_rows(spark: SparkSession, root: str) -> DataFrame:
    return _long(spark, root).select("file_name", "row_pos", "station_id", "monitor_code", "timestamp", "value")


def stamp_batch(spark: SparkSession, root: str, report_type: str = "Average", granularity_minutes: int = 60,
                loaded_at: _dt.datetime | None = None) -> DataFrame:
    stamped = R.stamp_batch(_long(spark, root), report_type, granularity_minutes, loaded_at or _dt.datetime.now())
    return stamped.select("file_name", "row_pos", "station_id", "monitor_code", "timestamp", "value",
                          "report_type", "granularity_minutes", "created_at")


def discover_monitors(spark: SparkSession, root: str) -> DataFrame:
    return R.discover_monitors(_long(spark, root)).select("monitor_code", "first_file", "first_row_pos")


def label_monitors(spark: SparkSession, root: str) -> DataFrame:
    codes = R.discover_monitors(_long(spark, root)).select("monitor_code")
    return _label_monitors(codes, monitor_catalog(table(spark, root, "code_labels"))) \
        .select("monitor_code", "monitor_name", "unit")


def file_load_report(spark: SparkSession, root: str) -> DataFrame:
    return R.file_load_report(_parsed(spark, root))


def quarantine_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows, written to their own table under the scratch folder and read back."""
    out = new_scratch_dir(spark, "quarantine")
    R.quarantine_report_rows(_parsed(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def duplicate_keys_in_reports(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_keys_in_reports(_long(spark, root))


def report_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    return R.report_landing_lag(table(spark, root, "report_files"))


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the reports restated readings: each value a changed reading has had."""
    return _reading_revisions(_long(spark, root), table(spark, root, "report_files"))
