"""Readings that call for attention: exceeded health limits and values unusual for their time of week."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import iso_weekday
from smogline.operators.readings import SERIES, first_labels, hour_start, hourly_means, measured

#: 24-hour limits in µg/m³.
DUST_LIMITS = {"PM2.5": 15.0, "PM10": 45.0}
WINDOW_HOURS, LEAST_HOURS = 24, 18
ROUNDING = 1e-6


def limit_exceedances(measurements: DataFrame, monitors: DataFrame, limits: Mapping[str, float] = DUST_LIMITS,
                      window: int = WINDOW_HOURS, least: int = LEAST_HOURS) -> DataFrame:
    """Episodes in which the moving mean of the last `window` hours stayed above the limit of its pollutant.

    A mean needs `least` hours with readings, and exists at hours without a
    reading too. Names in `limits` match monitor names whatever their case.
    The windows run over hours, so a series of decades is some hundred
    thousand rows.
    """
    known = F.explode(F.array(*[F.struct(F.lit(name).alias("pollutant"), F.lit(float(limit)).alias("limit_value"))
                                for name, limit in limits.items()]))
    codes = (first_labels(monitors).select("monitor_code", "monitor_name", known.alias("p"))
             .where(F.lower(F.trim("monitor_name")) == F.lower("p.pollutant")).select("monitor_code", "p.*"))
    hours = hourly_means(measured(measurements).where("value >= 0").join(codes, "monitor_code", "left_semi"))

    series = Window.partitionBy(*SERIES).orderBy("at")
    # After more hours than this without a reading, the window holds too few.
    following = F.least(F.coalesce(F.lead("at").over(series) - F.col("at") - 1, F.lit(window)), F.lit(window - least))
    every = (hours.withColumn("following", following).withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), "following")))
             .select(*SERIES, (F.col("at") + F.col("k")).alias("at"), F.when(F.col("k") == 0, F.col("value")).alias("value")))
    last = series.rangeBetween(1 - window, 0)
    above = (every.withColumn("mean", F.avg("value").over(last)).withColumn("n", F.count("value").over(last))
             .where(F.col("n") >= least).join(codes, "monitor_code").where(F.col("mean") > F.col("limit_value") + ROUNDING))
    return (above.withColumn("episode", F.col("at") - F.row_number().over(series))
            .groupBy(*SERIES, "pollutant", "limit_value", "episode")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hours"), F.max("mean").alias("peak"))
            .select(*SERIES, "pollutant", "limit_value", hour_start(F.col("first")).alias("start_hour"),
                    hour_start(F.col("last")).alias("end_hour"), "hours", "peak"))


def unusual_readings(measurements: DataFrame, threshold: float = 8.0, least: int = 8) -> DataFrame:
    """Readings far from what their series shows at that weekday and clock hour.

    `expected` is the median of the slot and `spread` the median distance
    from it, so neither is moved by the readings looked for; `score` is the
    distance in spreads. Slots with fewer than `least` readings, or in which
    more than half are equal, are not judged. A slot holds one hour a week,
    so even a long series has short slots, and one shuffle serves both medians.
    """
    slot = Window.partitionBy(*SERIES, "weekday", "hour")
    distance = F.abs(F.col("value") - F.col("expected"))
    return (measured(measurements).select("id", *SERIES, "timestamp", "value", iso_weekday(F.col("timestamp")).alias("weekday"),
                                          F.hour("timestamp").alias("hour"))
            .withColumn("n", F.count(F.lit(1)).over(slot)).withColumn("expected", F.median("value").over(slot))
            .withColumn("distance", distance).withColumn("spread", F.median("distance").over(slot))
            .where((F.col("n") >= least) & (F.col("spread") > 0)).withColumn("score", F.col("distance") / F.col("spread"))
            .where(F.col("score") > threshold + ROUNDING)
            .select("id", *SERIES, "timestamp", "value", "expected", "spread", "score"))
