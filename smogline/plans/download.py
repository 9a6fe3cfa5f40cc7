"""The download job: run settings and station catalog to landed raw reports.

Stations a run asks for but the catalog does not know are rejected before
anything is fetched. Every known station is requested once per run; the
responses are written once (so no later action fetches again), and every
successful body is landed under its standard name. Failures are reported
as rows instead of stopping the other stations.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import catalog as C
from smogline.operators import requests as RQ
from smogline.sources import landing as L
from smogline.sources.catalogs import station_catalog_rows
from smogline.sources.paths import new_scratch_dir

FETCH_LOG_COLUMNS = ["run_id", "station_id", "file_name", "status", "attempts", "ok", "error"]


def download_reports(spark: SparkSession, runs: DataFrame, catalog: DataFrame, landing: str,
                     transport: RQ.Transport | None = None, concurrency: int = 8,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch and land every run's reports; returns one log row per requested or rejected station."""
    rows = station_catalog_rows(catalog)
    planned = RQ.landing_names(RQ.plan_requests(C.select_stations(runs, rows), runs))
    responses_path = new_scratch_dir(spark, "responses")
    fetched_at = _dt.datetime.now()
    (RQ.fetch_reports(planned, transport, concurrency, sleep)
     .withColumn("landed_at", F.lit(fetched_at).cast("timestamp_ntz"))
     .write.mode("errorifexists").parquet(responses_path))
    responses = spark.read.parquet(responses_path)
    L.land_reports(spark, responses.filter("ok").select("file_name", "body", "landed_at"), landing)
    rejected = C.unknown_stations(runs, rows).select(
        "run_id", "station_id", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("status"),
        F.lit(0).alias("attempts"), F.lit(False).alias("ok"), F.lit("unknown station").alias("error"))
    return responses.select(*FETCH_LOG_COLUMNS).unionByName(rejected)
