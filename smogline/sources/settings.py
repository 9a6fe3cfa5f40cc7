"""Settings of download runs, imported from JSON documents.

A document names the stations and the period to fetch and may set the
service's address, the report and the retry policy:

    {"timezone": ..., "host": ..., "base_url": ..., "stations": [4, 13],
     "time": {"from": "2023-01-01 01:00", "to": "2025-11-25 00:00", "granularity_minutes": 60},
     "report": {"type": "Average", "take": 0, "page_size": 0},
     "retry": {"max_attempts": 3, "sleep_seconds": 2}}
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schemas as S
from smogline.sources.paths import materialize, path_exists
from smogline.sources.tables import read_input, table_path

SETTINGS_DOCUMENT = """
timezone string, host string, base_url string, stations array<bigint>,
time struct<from: string, to: string, granularity_minutes: int>,
report struct<type: string, take: int, page_size: int>,
retry struct<max_attempts: int, sleep_seconds: int>
"""


def read_run_settings(documents: DataFrame, run_id: int | None = None) -> DataFrame:
    """One row per document (file_name, body): the run settings, file_name and `problem`.

    The digits a file name starts with are its run_id, otherwise `run_id` is.
    `problem` says what a run lacks to be downloaded, and is null if nothing.
    A setting left out is null, which downloads read as its default.
    """
    own = F.nullif(F.regexp_extract("file_name", "^([0-9]+)", 1), F.lit("")).try_cast("bigint")
    rows = documents.select("file_name", F.coalesce(own, F.lit(run_id).cast("bigint")).alias("run_id"),
                            F.from_json("body", SETTINGS_DOCUMENT).alias("s"))
    required = {"run_id": "run_id", "stations": "s.stations", "time.from": "s.time.from", "time.to": "s.time.to"}
    missing = F.concat_ws(", ", *[F.when(F.col(column).isNull(), F.lit(name)) for name, column in required.items()])
    return rows.select(
        "run_id", F.col("s.timezone").alias("time_zone"), "s.host", "s.base_url", "s.stations", F.col("s.time.from").alias("period_from"),
        F.col("s.time.to").alias("period_to"), "s.time.granularity_minutes", F.col("s.report.type").alias("report_type"),
        "s.report.take", "s.report.page_size", "s.retry.max_attempts", "s.retry.sleep_seconds", "file_name",
        F.when(missing != "", F.concat(F.lit("missing: "), missing)).alias("problem"))


def import_run_settings(spark: SparkSession, documents: DataFrame, tables: str, run_id: int | None = None) -> DataFrame:
    """Add the complete documents to the table `run_settings` of the folder `tables`; report on all of them.

    A run that is in the table already is replaced, the others stay. Of
    several documents for one run, the one with the greatest file name
    counts. Returns file_name, run_id and problem.
    """
    read = materialize(read_run_settings(documents, run_id), "run-settings")
    columns = S.RUN_SETTINGS.fieldNames()
    runs = (read.where("problem is null").groupBy("run_id").agg(F.max_by(F.struct(*columns), "file_name").alias("r")).select("r.*"))
    if path_exists(spark, table_path(tables, "run_settings")):
        runs = read_input(spark, tables, "run_settings").join(runs, "run_id", "left_anti").select(*columns).unionByName(runs)
    materialize(runs, "run-settings").coalesce(1).write.mode("overwrite").parquet(table_path(tables, "run_settings"))
    return read.select("file_name", "run_id", "problem")
