"""Short forecasts of every series from its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.readings import SERIES, hour_start, hourly_means, measured

HORIZON_HOURS = 48
PAST_DAYS = 56
LEAST_HOURS = 168


def forecast_readings(measurements: DataFrame, horizon: int = HORIZON_HOURS, past_days: int = PAST_DAYS,
                      least: int = LEAST_HOURS) -> DataFrame:
    """The next `horizon` hours of each series (part 'next'), and its last ones forecast from before them ('test').

    A forecast is the median of the same clock hour over the last `past_days`
    days before its part; a clock hour without readings takes the median of
    all earlier ones. `value` is what was measured. Series whose first
    reading is less than `least` hours before the test are left out.
    """
    hours = hourly_means(measured(measurements))
    start = F.col("last") + 1
    parts = F.array(F.struct(F.lit("test").alias("part"), (start - horizon).alias("start")),
                    F.struct(F.lit("next").alias("part"), start.alias("start")))
    parts = (hours.groupBy(*SERIES).agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where(F.col("first") <= start - horizon - least).select(*SERIES, F.explode(parts).alias("p")).select(*SERIES, "p.*"))
    clock = F.pmod("at", F.lit(24)).alias("clock")
    past = hours.join(parts, SERIES).where("at < start")
    usual = (past.where(F.col("at") >= F.col("start") - 24 * past_days)
             .groupBy(*SERIES, "part", clock).agg(F.median("value").alias("usual")))
    level = past.groupBy(*SERIES, "part").agg(F.median("value").alias("level"))
    ahead = parts.select(*SERIES, "part", F.explode(F.sequence("start", F.col("start") + horizon - 1)).alias("at")).select("*", clock)
    return (ahead.join(usual, [*SERIES, "part", "clock"], "left").join(level, [*SERIES, "part"]).join(hours, [*SERIES, "at"], "left")
            .select(*SERIES, "part", hour_start(F.col("at")).alias("hour"), "value", F.coalesce("usual", "level").alias("forecast")))
