"""Data for charts of long series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.joins import join_null_safe
from smogline.operators.series import SERIES_KEYS, time_series

CHART_SPANS = 1000


def chart_points(view: DataFrame, spans: int = CHART_SPANS) -> DataFrame:
    """The points of each series that a line chart `spans` pixels wide can show.

    The time of a series is cut into equal spans, and the first, last, lowest
    and highest reading of each stay, so every peak remains visible. The
    points of a span come from one aggregation, which tasks prepare before
    anything is shuffled.
    """
    series = time_series(view)
    edges = series.groupBy(*SERIES_KEYS).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    passed, whole = (F.timestamp_diff("MICROSECOND", F.col("first"), F.col(t)) for t in ("timestamp", "last"))
    span = F.when(F.col("first") == F.col("last"), 1).otherwise(
        F.least(F.expr("passed * spans div whole") + 1, F.lit(spans))).cast("int")
    rows = (join_null_safe(series, edges, SERIES_KEYS).withColumns({"passed": passed, "whole": whole, "spans": F.lit(spans).cast("bigint")})
            .select(*SERIES_KEYS, span.alias("span"), "seq", "timestamp", "value"))
    point = F.struct("seq", "timestamp", "value")
    number = F.when(~F.isnan("value"), F.col("value"))
    lowest = F.min(F.when(number.isNotNull(), F.struct(number.alias("v"), point.alias("p"))))
    highest = F.min(F.when(number.isNotNull(), F.struct((-number).alias("v"), point.alias("p"))))
    kept = F.array_distinct(F.array_compact(F.array("first", "last", "low.p", "high.p")))
    return (rows.groupBy(*SERIES_KEYS, "span")
            .agg(F.min(point).alias("first"), F.max(point).alias("last"), lowest.alias("low"), highest.alias("high"))
            .select(*SERIES_KEYS, "span", F.explode(kept).alias("p"))
            .select(*SERIES_KEYS, "p.seq", "span", "p.timestamp", "p.value"))
