"""Command-line entry points, for `spark-submit` or `python -m`.

    python -m smogline.cli catalogs --stations stations.json --codes codes.json --tables /data/airnet
    python -m smogline.cli settings --documents /data/settings --tables /data/airnet [--run-id 1]
    python -m smogline.cli download --tables /data/airnet --landing /data/landing
    python -m smogline.cli load --reports /landing/reports --tables /data/airnet --store /data/store
    python -m smogline.cli report --store /data/store --out /data/out [--station NAME --monitor NAME]

`spark.checkpoint.dir` must name shared storage (set it with --conf on spark-submit).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from smogline.operators import series as SR
from smogline.operators.overview import filter_options, load_summary, overview_stats
from smogline.operators.view import enrich_measurements, select_first_series, series_facts
from smogline.plans import download, loading
from smogline.plans.analytics import series_outputs
from smogline.sources import tables as T
from smogline.sources.catalogs import import_catalogs
from smogline.sources.landing import read_landed, scan_report_files
from smogline.sources.settings import import_run_settings


def _load(spark: SparkSession, args) -> None:
    files = scan_report_files(spark, args.reports) if args.reports else read_landed(spark, args.landing)
    labels = T.read_input(spark, args.tables, "code_labels")
    report = loading.load_reports(spark, files, labels, args.store, args.report_type, args.granularity)
    report.groupBy("status").count().orderBy("status").show(truncate=False)
    t = T.scan_tables(spark, args.store)
    load_summary(t["stations"], t["monitors"], t["measurements"]).show(truncate=False)


def _download(spark: SparkSession, args) -> None:
    log = download.download_reports(spark, T.read_input(spark, args.tables, "run_settings"),
                                    T.read_input(spark, args.tables, "station_catalog"), args.landing,
                                    concurrency=args.concurrency)
    log.groupBy("ok").count().show()


def _catalogs(spark: SparkSession, args) -> None:
    import_catalogs(spark, args.stations, args.codes, args.tables)


def _settings(spark: SparkSession, args) -> None:
    import_run_settings(spark, scan_report_files(spark, args.documents), args.tables, args.run_id).show(truncate=False)


def _report(spark: SparkSession, args) -> None:
    t = T.scan_tables(spark, args.store)
    view = enrich_measurements(t["measurements"], t["stations"], t["monitors"])
    overview_stats(t["measurements"]).write.mode("overwrite").parquet(f"{args.out}/overview")
    filter_options(view).write.mode("overwrite").parquet(f"{args.out}/filter_options")
    if args.station or args.monitor:
        chosen = (series_facts(t["measurements"], t["stations"], t["monitors"], args.station, args.monitor)
                  if args.station and args.monitor else select_first_series(view, args.station, args.monitor))
        series_outputs(chosen).write.mode("overwrite").parquet(f"{args.out}/series_report")
    else:
        SR.stats_table(SR.describe_series(view)).write.mode("overwrite").parquet(f"{args.out}/stats_table")
        SR.value_histogram(view).write.mode("overwrite").parquet(f"{args.out}/value_histogram")
        SR.weekday_boxplot(view).write.mode("overwrite").parquet(f"{args.out}/weekday_boxplot")
        SR.time_series(view).write.mode("overwrite").parquet(f"{args.out}/time_series")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="smogline")
    sub = parser.add_subparsers(dest="job", required=True)
    d = sub.add_parser("download", help="fetch every run's reports and land them")
    d.add_argument("--tables", required=True, help="folder with run_settings and station_catalog")
    d.add_argument("--landing", required=True, help="landing table to write")
    d.add_argument("--concurrency", type=int, default=8)
    c = sub.add_parser("catalogs", help="import the two JSON catalog documents")
    c.add_argument("--stations", required=True, help="station document: names and monitor codes to request")
    c.add_argument("--codes", required=True, help="code document: labels and units")
    c.add_argument("--tables", required=True, help="folder to write station_catalog and code_labels to")
    se = sub.add_parser("settings", help="import JSON settings documents of download runs")
    se.add_argument("--documents", required=True, help="folder of *.json documents, named <run id>*.json")
    se.add_argument("--tables", required=True, help="folder to add run_settings to")
    se.add_argument("--run-id", type=int, help="run id of a document whose name has none")
    ld = sub.add_parser("load", help="load landed reports into the store")
    src = ld.add_mutually_exclusive_group(required=True)
    src.add_argument("--reports", help="folder of raw *.json report files")
    src.add_argument("--landing", help="landing table written by download")
    ld.add_argument("--tables", required=True, help="folder with code_labels")
    ld.add_argument("--store", required=True)
    ld.add_argument("--report-type", default="Average")
    ld.add_argument("--granularity", type=int, default=60)
    r = sub.add_parser("report", help="write the dashboard figures for every series (or one)")
    r.add_argument("--store", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--station")
    r.add_argument("--monitor")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"smogline-{args.job}").getOrCreate()
    {"download": _download, "load": _load, "report": _report, "catalogs": _catalogs, "settings": _settings}[args.job](spark, args)


if __name__ == "__main__":
    main()
