"""Dashboard and inventory queries over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import alerts as A
from smogline.operators import history as H
from smogline.operators import overview as O
from smogline.operators import series as SR
from smogline.operators import wind as W
from smogline.operators.charts import chart_points as _chart_points
from smogline.operators.forecast import forecast_readings as _forecast
from smogline.operators.view import add_names as enriched
from smogline.operators.view import first_options, select_first_series, series_facts
from smogline.plans.common import table, view
from smogline.sources.catalogs import monitor_catalog as _monitor_catalog
from smogline.sources.catalogs import station_catalog_rows as _catalog_rows


def enrich_measurements(spark: SparkSession, root: str) -> DataFrame:
    return view(spark, root).drop("report_type")


def select_series(spark: SparkSession, root: str, station: str | None = None, monitor: str | None = None) -> DataFrame:
    """One series of the view; by default the first options of the two name lists."""
    if station is None or monitor is None:
        first_station, first_monitor = first_options(view(spark, root))
        station = first_station if station is None else station
        monitor = first_monitor if monitor is None else monitor
    if station is None or monitor is None:
        return view(spark, root).limit(0).select("id", "timestamp", "value", "monitor_code", "unit")
    chosen = series_facts(table(spark, root, "measurements"), table(spark, root, "stations"),
                          table(spark, root, "monitors"), station, monitor)
    return chosen.select("id", "timestamp", "value", "monitor_code", "unit")


def time_series(spark: SparkSession, root: str) -> DataFrame:
    return SR.time_series(view(spark, root))


def series_unit(spark: SparkSession, root: str) -> DataFrame:
    return SR.series_unit(view(spark, root))


def overview_stats(spark: SparkSession, root: str) -> DataFrame:
    return O.overview_stats(table(spark, root, "measurements"))


def approx_overview_stats(spark: SparkSession, root: str) -> DataFrame:
    return O.approx_overview_stats(table(spark, root, "measurements"))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return O.filter_options(view(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return O.coverage_summary(view(spark, root))


def describe_series(spark: SparkSession, root: str) -> DataFrame:
    return SR.describe_series(view(spark, root))


def approx_describe_series(spark: SparkSession, root: str) -> DataFrame:
    return SR.approx_describe_series(view(spark, root))


def describe_by_label(spark: SparkSession, root: str) -> DataFrame:
    return SR.describe_by_label(view(spark, root))


def label_weekday(spark: SparkSession, root: str) -> DataFrame:
    return SR.label_weekday(view(spark, root)).select("id", "weekday_num", "day_of_week_es")


def label_weekday_compat(spark: SparkSession, root: str) -> DataFrame:
    return SR.label_weekday(view(spark, root), compat=True).select("id", "weekday_num", "day_of_week_es")


def stats_table(spark: SparkSession, root: str) -> DataFrame:
    return SR.stats_table(SR.describe_series(view(spark, root)))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return SR.value_histogram(view(spark, root))


def weekday_boxplot(spark: SparkSession, root: str) -> DataFrame:
    return SR.weekday_boxplot(view(spark, root))


def weekday_boxplot_compat(spark: SparkSession, root: str) -> DataFrame:
    return SR.weekday_boxplot(view(spark, root), compat=True)


def approx_weekday_boxplot(spark: SparkSession, root: str) -> DataFrame:
    return SR.approx_weekday_boxplot(view(spark, root))


def series_completeness(spark: SparkSession, root: str) -> DataFrame:
    return O.series_completeness(table(spark, root, "measurements"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return O.series_gaps(table(spark, root, "measurements"))


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.period_summary(table(spark, root, "measurements"))


def regular_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return H.regular_hourly_series(table(spark, root, "measurements"))


def suspect_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings that can't be real, with the names of their station and monitor."""
    suspects = H.suspect_readings(table(spark, root, "measurements"))
    return enriched(suspects, table(spark, root, "stations"), table(spark, root, "monitors")).select(
        *suspects.columns, "station_name", "monitor_name", "unit")


def pollution_rose(spark: SparkSession, root: str) -> DataFrame:
    return W.pollution_rose(table(spark, root, "measurements"), table(spark, root, "monitors"))


def wind_directions(spark: SparkSession, root: str) -> DataFrame:
    return W.wind_directions(table(spark, root, "measurements"), table(spark, root, "monitors"))


def limit_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return A.limit_exceedances(table(spark, root, "measurements"), table(spark, root, "monitors"))


def unusual_readings(spark: SparkSession, root: str) -> DataFrame:
    return A.unusual_readings(table(spark, root, "measurements"))


def forecast_readings(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(table(spark, root, "measurements"))


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    return _chart_points(view(spark, root))


def station_inventory(spark: SparkSession, root: str) -> DataFrame:
    return O.station_inventory(table(spark, root, "measurements"), table(spark, root, "stations"))


def pooled_report_types(spark: SparkSession, root: str) -> DataFrame:
    return O.pooled_report_types(view(spark, root))


def requested_vs_received(spark: SparkSession, root: str) -> DataFrame:
    return O.requested_vs_received(_catalog_rows(table(spark, root, "station_catalog")),
                                   table(spark, root, "measurements"))


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    return O.catalog_drift(_monitor_catalog(table(spark, root, "code_labels")), table(spark, root, "monitors"),
                           table(spark, root, "measurements"))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return O.key_violations(table(spark, root, "stations"), table(spark, root, "monitors"),
                            table(spark, root, "measurements"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return O.load_summary(table(spark, root, "stations"), table(spark, root, "monitors"),
                          table(spark, root, "measurements"))


# Columns of the long report table that stacks the dashboard's outputs.
REPORT_COLUMNS = {
    "part": "string", "station_name": "string", "monitor_name": "string", "position": "bigint",
    "label": "string", "timestamp": "timestamp_ntz", "value": "double", "lower": "double", "upper": "double",
    "n": "bigint", "q1": "double", "median": "double", "q3": "double", "lower_whisker": "double",
    "upper_whisker": "double", "outliers": "array<double>", "text": "string",
}


def _long(df: DataFrame, part: str, **cols) -> DataFrame:
    exprs = []
    for name, dtype in REPORT_COLUMNS.items():
        if name == "part":
            exprs.append(F.lit(part).alias(name))
        elif name in cols:
            exprs.append(cols[name].cast(dtype).alias(name))
        elif name in df.columns:
            exprs.append(F.col(name).cast(dtype).alias(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def series_outputs(v: DataFrame) -> DataFrame:
    """Time series, histogram, weekday boxes and statistics table of every series in `v`, stacked."""
    ts = _long(SR.time_series(v), "time_series", position=F.col("seq"))
    unit = _long(SR.series_unit(v), "unit", label=F.col("unit"))
    hist = _long(SR.value_histogram(v), "histogram", position=F.col("bin"), value=F.col("count"))
    box = _long(SR.weekday_boxplot(v), "weekday_box", position=F.col("weekday_num"), label=F.col("day_of_week_es"))
    stats = _long(SR.stats_table(SR.describe_series(v)), "stats", label=F.col("Estadistica"), text=F.col("Valor"))
    return ts.unionByName(unit).unionByName(hist).unionByName(box).unionByName(stats)


def all_series_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's full report for every series at once, as one long table keyed by `part`."""
    return series_outputs(view(spark, root))


def series_report(spark: SparkSession, root: str, station: str | None = None, monitor: str | None = None) -> DataFrame:
    """The full report of one selection; a name left out is that of the first series with data."""
    if station is None or monitor is None:
        return series_outputs(select_first_series(view(spark, root), station, monitor))
    chosen = series_facts(table(spark, root, "measurements"), table(spark, root, "stations"),
                          table(spark, root, "monitors"), station, monitor)
    return series_outputs(chosen)


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard shows on start: overview, filter options and the first selection's report."""
    v = view(spark, root)
    ov = O.overview_stats(table(spark, root, "measurements"))
    overview = _long(ov.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(c).cast("string").alias("text")) for c in ov.columns])).alias("_o")),
        "overview", label=F.col("_o.label"), text=F.col("_o.text"))
    options = _long(O.filter_options(v), "option", position=F.col("position"), label=F.col("dimension"),
                    text=F.col("option"))
    return overview.unionByName(options).unionByName(series_outputs(select_first_series(v)))
