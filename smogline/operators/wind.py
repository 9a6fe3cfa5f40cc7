"""Where the wind comes from, and what it brings.

Directions are angles: the mean of 350 and 10 degrees is 0, not 180. They
are therefore averaged as arrows, or counted in sectors of which the first
is centred on north.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.readings import SERIES, first_labels, measured

DIRECTION_UNITS = ("deg", "grados")
SECTORS = 16


def direction_codes(monitors: DataFrame) -> DataFrame:
    """The monitor codes whose unit is that of a wind direction."""
    return first_labels(monitors).where(F.lower(F.trim("unit")).isin(*DIRECTION_UNITS)).select("monitor_code")


def sector_of(degrees: Column, sectors: int = SECTORS) -> Column:
    """Number of the compass sector, clockwise from 0 around north; a sector includes its lower bound."""
    width = 360.0 / sectors
    return F.floor(F.pmod(degrees + width / 2, F.lit(360.0)) / width).cast("int")


def _directions(readings: DataFrame, codes: DataFrame) -> DataFrame:
    return readings.where("value between 0 and 360").join(codes, "monitor_code", "left_semi")


def wind_directions(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    """Mean wind direction of each series and month.

    Every reading is an arrow of length one. `direction` is where the mean
    arrow points, in degrees from 0 to below 360, and `steadiness` its
    length: 1 if the wind never turned, near 0 if it came from everywhere.
    Without a steadiness above 1e-9 there is no direction (null).
    `main_sector` had the most readings (of equal ones, the first).
    """
    month = F.trunc("timestamp", "month").alias("month")
    sectors = (_directions(measured(measurements), direction_codes(monitors))
               .groupBy(*SERIES, month, sector_of(F.col("value")).alias("sector"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.sin(F.radians("value"))).alias("east"),
                    F.sum(F.cos(F.radians("value"))).alias("north")))
    means = sectors.groupBy(*SERIES, "month").agg(
        F.sum("n").alias("readings"), (F.sum("east") / F.sum("n")).alias("east"), (F.sum("north") / F.sum("n")).alias("north"),
        F.max_by("sector", F.struct("n", -F.col("sector"))).alias("main_sector"))
    steadiness = F.least(F.hypot("east", "north"), F.lit(1.0))
    # A tiny negative angle would round to 360.
    degrees = F.pmod(F.round(F.degrees(F.atan2("east", "north")), 9), F.lit(360.0))
    return means.select(*SERIES, "month", "readings", F.when(steadiness > 1e-9, degrees).alias("direction"),
                        steadiness.alias("steadiness"), "main_sector")


def pollution_rose(measurements: DataFrame, monitors: DataFrame) -> DataFrame:
    """Number, mean and maximum of each monitor's readings by the wind sector they came with.

    Each wind direction meets all readings of the same station and time. The
    directions are counted by sector first, so repeated ones do not multiply
    the rows of the join.
    """
    readings = measured(measurements).select(*SERIES, "timestamp", "value")
    codes = direction_codes(monitors)
    at = ["station_id", "timestamp"]
    wind = (_directions(readings, codes)
            .groupBy(*at, F.col("monitor_code").alias("direction_code"), sector_of(F.col("value")).alias("sector"))
            .agg(F.count(F.lit(1)).alias("n")))
    pairs = readings.join(codes, "monitor_code", "left_anti").join(wind, at)
    n = F.sum("n")
    return (pairs.groupBy("station_id", "direction_code", "monitor_code", "sector")
            .agg(n.alias("readings"), (F.sum(F.col("value") * F.col("n")) / n).alias("mean"), F.max("value").alias("max")))
