"""Download-side queries: catalogs, request planning and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import catalog as C
from smogline.operators import requests as RQ
from smogline.plans.common import table
from smogline.sources import catalogs as CT
from smogline.sources import landing as L
from smogline.sources.paths import new_scratch_dir

PLAN_COLUMNS = ["run_id", "station_id", "url", "from_ticks", "to_ticks", "monitor_ids", "station_names",
                "granularity_minutes", "report_type", "take", "page_size"]


def station_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return CT.station_catalog_rows(table(spark, root, "station_catalog"))


def monitor_catalog(spark: SparkSession, root: str) -> DataFrame:
    return CT.monitor_catalog(table(spark, root, "code_labels"))


def select_stations(spark: SparkSession, root: str) -> DataFrame:
    return C.select_stations(table(spark, root, "run_settings"), station_catalog_rows(spark, root))


def unknown_stations(spark: SparkSession, root: str) -> DataFrame:
    return C.unknown_stations(table(spark, root, "run_settings"), station_catalog_rows(spark, root))


def _planned(spark: SparkSession, root: str) -> DataFrame:
    return RQ.plan_requests(select_stations(spark, root), table(spark, root, "run_settings"))


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    return _planned(spark, root).select(*PLAN_COLUMNS)


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """The complete address of each planned download."""
    return RQ.request_urls(_planned(spark, root))


def landing_names(spark: SparkSession, root: str) -> DataFrame:
    return RQ.landing_names(_planned(spark, root)).select("run_id", "station_id", "file_name")


def land_reports(spark: SparkSession, root: str) -> DataFrame:
    """Land the folder's report files as fetched responses, then read the landing table back."""
    landing = new_scratch_dir(spark, "landing")
    L.land_reports(spark, table(spark, root, "report_files"), landing)
    return L.read_landed(spark, landing).select("file_name", "body")
