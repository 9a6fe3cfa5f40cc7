"""How stored readings develop: period figures, regular hourly series, restated values and suspect values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.operators.readings import SERIES, hour_number, hour_start, hourly_means

#: Numbers that loggers write for a missing value.
MISSING_CODES = (-9999.0, -999.0, -99.0, 9999.0, 99999.0)
STUCK_HOURS = 24


def period_summary(measurements: DataFrame) -> DataFrame:
    """Readings, mean, extremes and coverage per series and calendar day, month and year with readings.

    The facts are summed up by hour and then by day once; months and years
    are made from the days.
    """
    keys = [*SERIES, "report_type"]
    hours = (measurements.filter(F.col("value").isNotNull())
             .groupBy(*keys, F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"))
             .agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"),
                  F.min("value").alias("min"), F.max("value").alias("max")))
    parts = [F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.min("min").alias("min"), F.max("max").alias("max")]
    days = hours.groupBy(*keys, "day").agg(*parts, F.count(F.lit(1)).alias("valued_hours"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start"), end.alias("end")) for name, start, end in (
        ("day", F.col("day"), F.date_add("day", 1)),
        ("month", F.trunc("day", "month"), F.add_months(F.trunc("day", "month"), 1)),
        ("year", F.trunc("day", "year"), F.add_months(F.trunc("day", "year"), 12)))])
    out = (days.withColumn("p", F.explode(periods)).groupBy(*keys, "p").agg(*parts, F.sum("valued_hours").alias("valued_hours"))
           .withColumn("period_hours", F.datediff("p.end", "p.start").cast("bigint") * 24))
    return out.select(*keys, "p.period", F.col("p.start").cast("timestamp_ntz").alias("period_start"), "readings",
                      (F.col("total") / F.col("readings")).alias("mean"), "min", "max", "valued_hours", "period_hours",
                      (F.lit(100.0) * F.col("valued_hours") / F.col("period_hours")).alias("coverage_pct"))


def regular_hourly_series(measurements: DataFrame, report_type: str = "Average") -> DataFrame:
    """Each series of one report type on an unbroken hourly grid, outages filled on a straight line and marked.

    The window runs over hours, not readings, so a series of decades still is
    some hundred thousand rows.
    """
    known = F.col("value").isNotNull() & F.col("station_id").isNotNull() & F.col("monitor_code").isNotNull()
    series = Window.partitionBy(*SERIES).orderBy("at")
    hours = (hourly_means(measurements.filter(known & (F.col("report_type") == report_type)))
             .withColumn("next", F.lead("at").over(series)).withColumn("after", F.lead("value").over(series))
             .withColumn("steps", F.coalesce(F.col("next") - F.col("at"), F.lit(1))))
    k = F.col("k")
    return (hours.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("steps").cast("int") - 1)))
            .select(*SERIES, hour_start(F.col("at") + k).alias("hour"),
                    F.when(k == 0, F.col("value")).otherwise(
                        F.col("value") + (F.col("after") - F.col("value")) * k / F.col("steps")).alias("value"),
                    (k > 0).alias("filled"), F.when(k > 0, F.col("steps") - 1).otherwise(F.lit(0)).cast("bigint").alias("gap_hours")))


def reading_revisions(long: DataFrame, files: DataFrame) -> DataFrame:
    """Every value of the readings that later files changed, with the file that brought it.

    `long` is `report_long_rows` output, `files` has file_name and landed_at.
    """
    reading = [*SERIES, "timestamp"]
    order = Window.partitionBy(*reading).orderBy("landed_at", "file_name")
    whole = Window.partitionBy(*reading)
    values = (long.groupBy(*reading, "file_name").agg(F.max_by(F.struct("value"), "row_pos").alias("v"))
              .select(*reading, "file_name", "v.value").join(files.select("file_name", "landed_at"), "file_name"))
    before = F.lag(F.struct("value")).over(order)
    return (values.withColumn("before", before)
            .where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
            .withColumn("revisions", F.count(F.lit(1)).over(whole)).where("revisions > 1")
            .select(*reading, F.row_number().over(order).cast("bigint").alias("revision"), "value", "file_name",
                    F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to")))


def suspect_readings(measurements: DataFrame, stuck_hours: int = STUCK_HOURS) -> DataFrame:
    """Stored readings that can't be real, with the reason.

    `missing_code`: a number that stands for a missing value. `stuck`: part
    of at least `stuck_hours` hourly readings in a row with exactly the same
    value other than 0 (a rain gauge may well report 0 for weeks). An hour
    without a reading ends a run.
    """
    facts = measurements.filter(F.col("value").isNotNull()).select("id", *SERIES, "timestamp", "report_type", "value")
    codes = facts.filter(F.col("value").isin(*MISSING_CODES)).withColumn("reason", F.lit("missing_code"))
    keys = [*SERIES, "report_type"]
    series = Window.partitionBy(*keys).orderBy("timestamp", "id")
    run = Window.partitionBy(*keys, "run")
    hour = hour_number(F.col("timestamp"))
    same = (F.lag("value").over(series) == F.col("value")) & (hour - F.lag(hour).over(series) <= 1)
    changed = (~F.coalesce(same, F.lit(False))).cast("int")
    stuck = (facts.withColumn("changed", changed).withColumn("run", F.sum("changed").over(series))
             .filter((F.col("value") != 0) & ~F.col("value").isin(*MISSING_CODES))
             .withColumn("hours", F.size(F.collect_set(hour).over(run)))
             .filter(F.col("hours") >= stuck_hours).select(*facts.columns, F.lit("stuck").alias("reason")))
    return codes.unionByName(stuck)
