"""Network-wide figures, inventories and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline import schemas as S
from smogline.operators.joins import by_key
from smogline.operators.view import SERIES_KEYS


def _days(first, last):
    return F.timestamp_diff("DAY", first, last).cast("bigint")


def overview_stats(measurements: DataFrame) -> DataFrame:
    """Readings with a value, stations and monitors with data, time range and whole days."""
    m = measurements.filter(F.col("value").isNotNull())
    return (m.agg(F.count(F.lit(1)).alias("total_measurements"),
                  F.count_distinct("station_id").alias("total_stations"),
                  F.count_distinct("monitor_code").alias("total_monitors"),
                  F.min("timestamp").alias("first_date"), F.max("timestamp").alias("last_date"))
            .withColumn("days_of_data", _days(F.col("first_date"), F.col("last_date"))))


def approx_overview_stats(measurements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """overview_stats with HyperLogLog distinct counts (relative error about `rsd`)."""
    m = measurements.filter(F.col("value").isNotNull())
    return (m.agg(F.count(F.lit(1)).alias("total_measurements"),
                  F.approx_count_distinct("station_id", rsd).alias("total_stations"),
                  F.approx_count_distinct("monitor_code", rsd).alias("total_monitors"),
                  F.min("timestamp").alias("first_date"), F.max("timestamp").alias("last_date"))
            .withColumn("days_of_data", _days(F.col("first_date"), F.col("last_date"))))


def overview_from_series(series: DataFrame) -> DataFrame:
    """overview_stats from per-(station_id, monitor_code) partials (n, first, last)."""
    return (series.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_measurements"),
                       F.count_distinct("station_id").alias("total_stations"),
                       F.count_distinct("monitor_code").alias("total_monitors"),
                       F.min("first").alias("first_date"), F.max("last").alias("last_date"))
            .withColumn("days_of_data", _days(F.col("first_date"), F.col("last_date"))))


def coverage_summary(view: DataFrame) -> DataFrame:
    """Rows, distinct station and monitor names, and time range of the view."""
    return view.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("station_name").alias("station_names"),
                    F.count_distinct("monitor_name").alias("monitor_names"),
                    F.min("timestamp").alias("first_date"), F.max("timestamp").alias("last_date"))


def filter_options(view: DataFrame) -> DataFrame:
    """Station and monitor names to pick from, sorted, the first marked as default."""
    names = view.select(F.explode(F.array(
        F.struct(F.lit("station").alias("dimension"), F.col("station_name").alias("option")),
        F.struct(F.lit("monitor").alias("dimension"), F.col("monitor_name").alias("option")))).alias("_o"))
    distinct = names.select("_o.*").filter(F.col("option").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("option")).cast("int")
    return distinct.withColumn("position", pos).withColumn("is_default", F.col("position") == 1)


def load_summary(stations: DataFrame, monitors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Row counts of the three tables (null readings included) and the facts' time range."""
    facts = measurements.agg(F.count(F.lit(1)).alias("total_measurements"),
                             F.min("timestamp").alias("first_date"), F.max("timestamp").alias("last_date"))
    st = stations.agg(F.count(F.lit(1)).alias("total_stations"))
    mo = monitors.agg(F.count(F.lit(1)).alias("total_monitors"))
    return facts.crossJoin(st).crossJoin(mo).select(
        "total_measurements", "total_stations", "total_monitors", "first_date", "last_date")


def _repeats(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
    # Rows beyond the first per key value; null is a value of its own (groupBy keeps it).
    per_key = by_key(df.select(*cols), cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def key_violations(stations: DataFrame, monitors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Six key rules of the schema with the number of violating rows (zero included)."""
    nulls = measurements.agg(F.count_if(F.col("timestamp").isNull()).cast("bigint").alias("violations")) \
        .select(F.lit("measurements").alias("table_name"), F.lit("timestamp_not_null").alias("rule"), "violations")
    parts = [
        _repeats(stations, "stations", "primary_key", ["station_id"]),
        _repeats(monitors, "monitors", "primary_key", ["monitor_id"]),
        _repeats(monitors, "monitors", "unique_code", ["monitor_code"]),
        _repeats(measurements, "measurements", "primary_key", ["id"]),
        _repeats(measurements, "measurements", "natural_key", S.NATURAL_KEY),
        nulls,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_inventory(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id in the facts: name, monitors, rows, nulls, report types and time range."""
    inv = measurements.groupBy("station_id").agg(
        F.count_distinct("monitor_code").alias("monitors"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_values"),
        F.count_distinct("report_type").alias("report_types"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    st = stations.groupBy("station_id").agg(F.max("station_name").alias("station_name"))
    return inv.join(st, "station_id", "left").select(
        "station_id", "station_name", "monitors", "rows", "null_values", "report_types", "first_ts", "last_ts")


def pooled_report_types(view: DataFrame, keys=None) -> DataFrame:
    """Series that pool several report types or several stations under one name."""
    keys = list(keys) if keys is not None else list(SERIES_KEYS)
    return (view.groupBy(*keys).agg(F.count_distinct("report_type").alias("report_types"),
                                    F.count_distinct("station_id").alias("station_ids"),
                                    F.count(F.lit(1)).alias("rows"))
            .filter((F.col("report_types") > 1) | (F.col("station_ids") > 1)))


def series_completeness(measurements: DataFrame, report_type: str = "Average") -> DataFrame:
    """Hours expected between a series' first and last reading, present and valued, and its gaps.

    A stored series (station id, monitor code) spans at most one reading
    per hour of its period, so ordering its distinct hours stays small
    per group however large the table grows.
    """
    hours = (measurements.filter(F.col("report_type") == report_type)
             .groupBy("station_id", "monitor_code", "timestamp")
             .agg(F.max(F.col("value").isNotNull().cast("int")).alias("_valued")))
    prev = F.lag("timestamp").over(Window.partitionBy("station_id", "monitor_code").orderBy("timestamp"))
    step = F.timestamp_diff("HOUR", prev, F.col("timestamp"))
    hours = hours.withColumn("_missing", F.greatest(F.coalesce(step, F.lit(1)) - 1, F.lit(0)))
    out = hours.groupBy("station_id", "monitor_code").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("present_hours"), F.sum("_valued").cast("bigint").alias("valued_hours"),
        F.count_if(F.col("_missing") > 0).cast("bigint").alias("gaps"),
        F.max("_missing").cast("bigint").alias("longest_gap_hours"))
    expected = (F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1).cast("bigint")
    return out.withColumn("expected_hours", expected).withColumn(
        "pct_valued", F.lit(100.0) * F.col("valued_hours") / F.col("expected_hours")).select(
        "station_id", "monitor_code", "first_ts", "last_ts", "expected_hours", "present_hours", "valued_hours",
        "gaps", "longest_gap_hours", "pct_valued")


def requested_vs_received(catalog_rows: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per station and code: requested by the catalog, rows received and rows with a value."""
    requested = (catalog_rows.select("station_id", F.explode("monitors").alias("monitor_code"))
                 .distinct().withColumn("requested", F.lit(True)))
    received = measurements.groupBy("station_id", "monitor_code").agg(
        F.count(F.lit(1)).alias("received_rows"), F.count("value").alias("non_null_rows"))
    j = requested.join(received, ["station_id", "monitor_code"], "full_outer")
    return j.select("station_id", "monitor_code", F.coalesce("requested", F.lit(False)).alias("requested"),
                    F.coalesce("received_rows", F.lit(0)).cast("bigint").alias("received_rows"),
                    F.coalesce("non_null_rows", F.lit(0)).cast("bigint").alias("non_null_rows"))


def catalog_drift(catalog: DataFrame, monitors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Codes that are unlabelled, unused, or stored under a stale name or unit.

    `catalog` is `monitor_catalog` output. A code gets the first problem
    that applies, in that order. It is stale if any of its stored rows
    differs from the catalog; a missing unit is the same as ''.
    """
    used = (measurements.filter(F.col("monitor_code").isNotNull()).select("monitor_code").distinct()
            .withColumn("_used", F.lit(True)))
    cat = catalog.select("monitor_code", "label", F.coalesce("unit", F.lit("")).alias("_cunit"), F.lit(True).alias("_cat"))
    # A load stores '' for a missing unit, so both mean the same.
    differs = ~F.col("monitor_name").eqNullSafe(F.col("label")) | (F.coalesce(monitors["unit"], F.lit("")) != F.col("_cunit"))
    stored = (monitors.join(cat, "monitor_code", "left").groupBy("monitor_code")
              .agg(F.max(F.coalesce(differs, F.lit(False))).alias("_stale")).withColumn("_stored", F.lit(True)))
    j = used.join(stored, "monitor_code", "full_outer").join(cat, "monitor_code", "full_outer")
    in_data = F.col("_used").isNotNull() | F.col("_stored").isNotNull()
    problem = (F.when(in_data & (F.col("_cat").isNull() | F.col("label").isNull()), "unlabelled")
               .when(F.col("_cat").isNotNull() & F.col("_used").isNull(), "unused")
               .when(F.col("_cat").isNotNull() & F.col("_stale"), "stale_name"))
    return j.select("monitor_code", problem.alias("problem")).filter(F.col("problem").isNotNull())


def series_gaps(measurements: DataFrame, report_type: str = "Average") -> DataFrame:
    """Every outage of every stored series: the missing hours between two readings.

    One row per (station_id, monitor_code) and gap, with the first and last
    missing hour and their count. Like series_completeness, ordering stays
    within one series (at most one reading per hour of its period).
    """
    hours = (measurements.filter(F.col("report_type") == report_type)
             .select("station_id", "monitor_code", "timestamp").distinct())
    prev = F.lag("timestamp").over(Window.partitionBy("station_id", "monitor_code").orderBy("timestamp"))
    step = hours.withColumn("_prev", prev).withColumn("_h", F.timestamp_diff("HOUR", F.col("_prev"), F.col("timestamp")))
    return (step.filter(F.col("_h") > 1)
            .select("station_id", "monitor_code",
                    F.timestamp_add("HOUR", F.lit(1), F.col("_prev")).alias("gap_start"),
                    F.timestamp_add("HOUR", F.lit(-1), F.col("timestamp")).alias("gap_end"),
                    (F.col("_h") - 1).cast("bigint").alias("missing_hours")))
