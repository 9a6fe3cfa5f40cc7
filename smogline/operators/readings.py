"""Readings that count as measured, their clock hours, and the first stored label of a monitor code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.joins import by_key

SERIES = ["station_id", "monitor_code"]

#: Loggers write this number for a missing value; nothing measured is as low.
MISSING = -9999.0


def hour_number(timestamp: Column) -> Column:
    """Clock hours since 1970, the same in every time zone."""
    return F.datediff(F.to_date(timestamp), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def hour_start(number: Column) -> Column:
    """The start of a numbered clock hour."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(number / 24).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=F.pmod(number, F.lit(24)).cast("int"))


def measured(measurements: DataFrame, report_type: str = "Average") -> DataFrame:
    """Readings of one report type with a station, a code and a finite value above the missing-value code."""
    value = F.col("value")
    return (measurements.where(F.col("report_type") == report_type)
            .where(F.col("station_id").isNotNull() & F.col("monitor_code").isNotNull())
            .where((value > MISSING) & (value < float("inf"))))


def hourly_means(readings: DataFrame) -> DataFrame:
    """station_id, monitor_code, at (hour number) and value: the mean of each clock hour with readings.

    Rows are dealt by series once; sums, medians and windows over the hours of a series need no other shuffle.
    """
    hours = readings.select(*SERIES, hour_number(F.col("timestamp")).alias("at"), "value")
    return by_key(hours, SERIES).groupBy(*SERIES, "at").agg(F.avg("value").alias("value"))


def first_labels(monitors: DataFrame) -> DataFrame:
    """monitor_code, monitor_name and unit: of several rows of a code, the one with the smallest monitor_id."""
    first = F.min_by(F.struct("monitor_name", "unit"), "monitor_id")
    return monitors.groupBy("monitor_code").agg(first.alias("m")).select("monitor_code", "m.monitor_name", "m.unit")
