"""The enriched measurement view the dashboard reads.

Facts with a value, joined to the station name (by station id) and the
monitor name and unit (by monitor code). A fact whose dimension row is
missing stays, with null names. A dashboard series is one
(station_name, monitor_name): names compare exactly, null names form one
series, and report types are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SERIES_KEYS = ["station_name", "monitor_name"]


def enrich_measurements(measurements: DataFrame, stations: DataFrame, monitors: DataFrame) -> DataFrame:
    """(id, timestamp, value, station_id, station_name, monitor_code, monitor_name, unit, report_type).

    Only the needed fact columns are read and the null filter reaches the
    Parquet scan. Dimensions are reduced to one row per key, so a fact is
    never duplicated; the planner broadcasts them as long as they are small.
    """
    facts = (measurements.filter(F.col("value").isNotNull())
             .select("id", "timestamp", "value", "station_id", "monitor_code", "report_type"))
    return add_names(facts, stations, monitors).select(
        "id", "timestamp", "value", "station_id", "station_name", "monitor_code", "monitor_name", "unit", "report_type")


def add_names(facts: DataFrame, stations: DataFrame, monitors: DataFrame) -> DataFrame:
    """`facts` with station_name, monitor_name and unit; null where the dimension row is missing."""
    st = stations.groupBy("station_id").agg(F.max("station_name").alias("station_name"))
    mo = (monitors.groupBy("monitor_code")
          .agg(F.max_by(F.struct("monitor_name", "unit"), F.col("monitor_id")).alias("_m"))
          .select("monitor_code", F.col("_m.monitor_name").alias("monitor_name"), F.col("_m.unit").alias("unit")))
    return facts.join(st, "station_id", "left").join(mo, "monitor_code", "left")


def select_series(view: DataFrame, station: str | None = None, monitor: str | None = None) -> DataFrame:
    """The view's rows of one series, by exact station and monitor name.

    With no names given, the first options (smallest names) are used, as
    the dashboard does on start. No match gives no rows.
    """
    if station is not None and monitor is not None:
        return view.filter((F.col("station_name") == station) & (F.col("monitor_name") == monitor))
    first = view.agg(F.min("station_name").alias("_s"), F.min("monitor_name").alias("_m"))
    if station is not None:
        first = first.withColumn("_s", F.lit(station))
    if monitor is not None:
        first = first.withColumn("_m", F.lit(monitor))
    return (view.join(F.broadcast(first), (F.col("station_name") == F.col("_s")) & (F.col("monitor_name") == F.col("_m")))
            .drop("_s", "_m"))


def select_first_series(view: DataFrame, station: str | None = None, monitor: str | None = None) -> DataFrame:
    """The view's rows of the first series that has data (smallest names, both non-null).

    A name that is given is kept, and the other one is chosen to fit it.
    """
    named = view.filter(F.col("station_name").isNotNull() & F.col("monitor_name").isNotNull())
    if station is not None:
        named = named.filter(F.col("station_name") == station)
    if monitor is not None:
        named = named.filter(F.col("monitor_name") == monitor)
    first = (named.agg(F.min(F.struct("station_name", "monitor_name")).alias("_f"))
             .select(F.col("_f.station_name").alias("_s"), F.col("_f.monitor_name").alias("_m")))
    return (view.join(F.broadcast(first), (F.col("station_name") == F.col("_s")) & (F.col("monitor_name") == F.col("_m")))
            .drop("_s", "_m"))


def series_facts(measurements: DataFrame, stations: DataFrame, monitors: DataFrame,
                 station: str, monitor: str) -> DataFrame:
    """The view's rows of one series, read through a pushed-down scan filter.

    The names are first resolved to station ids and monitor codes in the
    (small) dimension tables; the fact scan then filters on those ids and
    codes, which Parquet row-group statistics can skip on, instead of
    joining every fact and filtering on names afterwards.
    """
    ids = [r[0] for r in stations.filter(F.col("station_name") == station).select("station_id").distinct().collect()]
    codes = [r[0] for r in monitors.filter(F.col("monitor_name") == monitor).select("monitor_code").distinct().collect()]
    facts = measurements.filter(F.col("station_id").isin(ids) & F.col("monitor_code").isin(codes))
    view = enrich_measurements(facts, stations, monitors)
    return view.filter((F.col("station_name") == station) & (F.col("monitor_name") == monitor))


def first_options(view: DataFrame) -> tuple[str | None, str | None]:
    """The default selection: the smallest station name and monitor name with data."""
    row = view.agg(F.min("station_name").alias("s"), F.min("monitor_name").alias("m")).first()
    return row["s"], row["m"]
