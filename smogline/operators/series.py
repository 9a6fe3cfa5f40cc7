"""Per-series statistics and chart data for every series at once.

The dashboard answers one selection at a time; here every function groups
by `keys` (default: station_name, monitor_name), and filtering the result
to one series gives that selection's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import fixed_decimals, iso_weekday, weekday_name_es, weekday_name_es_compat
from smogline.operators.joins import join_null_safe
from smogline.operators.ranks import count_values, cut_points, pivot_tags, values_at_ranks
from smogline.operators.view import SERIES_KEYS
from smogline.sources.paths import materialize

HISTOGRAM_BINS = 30
# Accuracy of the approximate quantile sketches: rank error at most n/accuracy.
APPROX_ACCURACY = 10000


def _keys(keys):
    return list(keys) if keys is not None else list(SERIES_KEYS)


def _once(summary: DataFrame) -> DataFrame:
    """Write a per-group summary (one row per series) once to the scratch folder.

    The summary feeds several branches of the plan (cut points, wanted
    ranks, final columns); reading one stored copy avoids a full pass over
    the facts per branch, and the copy survives a lost executor.
    """
    return materialize(summary, "series-summary")


def _wanted(stats: DataFrame, keys: list[str], ranks: dict[str, F.Column]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(t).alias("tag"), r.cast("bigint").alias("rank")) for t, r in ranks.items()])
    return stats.select(*keys, F.explode(pairs).alias("_w")).select(*keys, "_w.tag", "_w.rank")


def describe_series(view: DataFrame, keys=None) -> DataFrame:
    """count, mean, std (sample; null for one value), min, q25, median, q75, max.

    q25 and q75 are the sorted values at 0-based index floor((n-1)p + 0.5);
    the median is interpolated between the two middle values.
    """
    keys = _keys(keys)
    stats = view.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), cut_points(view, keys, "value").alias("_cuts"))
    stats = _once(stats)
    n1 = F.col("count") - 1
    ranks = {"q25": F.floor(n1 * 0.25 + 0.5), "q75": F.floor(n1 * 0.75 + 0.5),
             "m_lo": F.floor(n1 / 2), "m_hi": F.ceil(n1 / 2)}
    picked = pivot_tags(values_at_ranks(view, keys, "value", _wanted(stats, keys, ranks), cuts=stats),
                        keys, list(ranks))
    out = join_null_safe(stats.drop("_cuts"), picked, keys)
    median = F.col("m_lo") + (F.col("m_hi") - F.col("m_lo")) * F.lit(0.5)
    return out.select(*keys, "count", "mean", "std", "min", "q25", median.alias("median"), "q75", "max")


def describe_by_label(view: DataFrame) -> DataFrame:
    """describe_series per monitor name across all stations, with the number of stations."""
    described = describe_series(view, ["monitor_name"])
    stations = view.groupBy("monitor_name").agg(F.count_distinct("station_id").alias("stations"))
    return join_null_safe(described, stations, ["monitor_name"]).select(
        "monitor_name", "stations", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def approx_describe_series(view: DataFrame, keys=None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """describe_series with sketch quartiles and median (rank error at most n/accuracy)."""
    keys = _keys(keys)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (view.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"))
        .select(*keys, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q75"), "max"))


STATS_LABELS = ["Conteo", "Promedio", "Desv. Estandar", "Minimo", "25%", "Mediana", "75%", "Maximo"]


def stats_table(described: DataFrame, keys=None) -> DataFrame:
    """Eight labelled text rows per series: the count without decimals, the rest with two."""
    keys = _keys(keys)
    cols = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]
    rows = F.array(*[F.struct(F.lit(label).alias("Estadistica"),
                              fixed_decimals(F.col(c), 0 if c == "count" else 2).alias("Valor"))
                     for label, c in zip(STATS_LABELS, cols)])
    return (described.select(*keys, F.posexplode(rows).alias("_p", "_r"))
            .select(*keys, (F.col("_p") + 1).cast("int").alias("position"), "_r.Estadistica", "_r.Valor"))


def value_histogram(view: DataFrame, keys=None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in `bins` equal-width bins over each series' [min, max].

    bin = floor((value - min) / w) + 1 with w = (max - min) / bins, the
    maximum in the last bin; a constant series has everything in bin 1.
    Empty bins are omitted, so counts sum to the series count.
    """
    keys = _keys(keys)
    mm = view.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    j = join_null_safe(view.select(*keys, "value"), mm, keys)
    w = (F.col("_max") - F.col("_min")) / F.lit(bins)
    b = F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_min")) / w) + 1, F.lit(bins)))
    counted = j.groupBy(*keys, b.cast("int").alias("bin"), "_min", "_max").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(*keys, "bin", (F.col("_min") + (F.col("bin") - 1) * w).alias("lower"),
                          (F.col("_min") + F.col("bin") * w).alias("upper"), "count")


def label_weekday(view: DataFrame, compat: bool = False) -> DataFrame:
    """Add weekday_num (ISO, 1 Monday) and day_of_week_es.

    `compat=True` gives the legacy labels, shifted one day late (Monday
    reads Martes, Sunday '').
    """
    num = iso_weekday(F.col("timestamp"))
    name = weekday_name_es_compat(num) if compat else weekday_name_es(num)
    return view.withColumn("weekday_num", num).withColumn("day_of_week_es", name)


def _box_quartiles(stats: DataFrame, keys: list[str], picked: DataFrame) -> DataFrame:
    pos = {p: F.least(F.greatest(F.col("n") * F.lit(f) - 0.5, F.lit(0.0)), F.col("n") - 1)
           for p, f in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    tags = [f"{p}_{e}" for p in pos for e in ("lo", "hi")]
    wide = join_null_safe(stats, pivot_tags(picked, keys, tags), keys)
    for p, x in pos.items():
        frac = x - F.floor(x)
        wide = wide.withColumn(p, F.col(f"{p}_lo") + (F.col(f"{p}_hi") - F.col(f"{p}_lo")) * frac)
    return wide.drop(*tags)


def _fenced(boxes: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return boxes.withColumn("_lo_f", F.col("q1") - 1.5 * iqr).withColumn("_hi_f", F.col("q3") + 1.5 * iqr)


_BOX_COLS = ["n", "q1", "median", "q3"]


def _fences(values: DataFrame, boxes: DataFrame, keys: list[str], with_outliers: bool) -> DataFrame:
    # The box columns ride along the whisker aggregation, so the boxes are computed once.
    j = join_null_safe(values.select(*keys, "value"), _fenced(boxes).select(*keys, *_BOX_COLS, "_lo_f", "_hi_f"), keys)
    inside = (F.col("value") >= F.col("_lo_f")) & (F.col("value") <= F.col("_hi_f"))
    aggs = [F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker")]
    if with_outliers:
        aggs.append(F.sort_array(F.collect_list(F.when(~inside, F.col("value")))).alias("outliers"))
    else:
        aggs.append(F.count(F.when(~inside, F.lit(1))).alias("outlier_count"))
    return j.groupBy(*keys, *_BOX_COLS).agg(*aggs)


def _fences_counted(counted: DataFrame, boxes: DataFrame, keys: list[str]) -> DataFrame:
    """Whiskers and the ascending outlier list from distinct values and their counts.

    Works on the collapsed table the ranks were found in, so the detail rows
    are not read a third time; each outlier value is repeated by its count.
    That table grows with the facts, so it is merged with the boxes: stored
    compactly, it would seem small enough to be sent to every executor.
    """
    j = join_null_safe(counted.select(*keys, "_v", "_c").hint("merge"),
                       _fenced(boxes).select(*keys, *_BOX_COLS, "_lo_f", "_hi_f"), keys)
    inside = (F.col("_v") >= F.col("_lo_f")) & (F.col("_v") <= F.col("_hi_f"))
    outside = F.sort_array(F.collect_list(F.when(~inside, F.struct(F.col("_v").alias("v"),
                                                                    F.col("_c").cast("int").alias("c")))))
    return j.groupBy(*keys, *_BOX_COLS).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.flatten(F.transform(outside, lambda o: F.array_repeat(o["v"], o["c"]))).alias("outliers"))


def weekday_boxplot(view: DataFrame, keys=None, compat: bool = False) -> DataFrame:
    """Box statistics per series and ISO weekday with data, Monday first.

    Quartiles interpolate at 0-based position n*p - 0.5 (clamped to the
    data); whiskers are the extreme values within 1.5 IQR of the box and
    the values beyond are the outliers, ascending. `compat=True` labels the
    days with the legacy one-day-late labels.
    """
    keys = _keys(keys)
    wk = label_weekday(view, compat)
    gk = keys + ["weekday_num"]
    stats = _once(wk.groupBy(*gk).agg(F.count("value").alias("n"), cut_points(wk, gk, "value").alias("_cuts")))
    ranks = {}
    for p, f in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        x = F.least(F.greatest(F.col("n") * F.lit(f) - 0.5, F.lit(0.0)), F.col("n") - 1)
        ranks[f"{p}_lo"], ranks[f"{p}_hi"] = F.floor(x), F.ceil(x)
    # One collapsed (group, bucket, value, count) table, written once, feeds both the ranks and
    # the fences: the detail rows are read once more after the summary instead of twice.
    counted = materialize(count_values(wk, gk, "value", cuts=stats), "series-values")
    picked = values_at_ranks(wk, gk, "value", _wanted(stats, gk, ranks), counted=counted)
    boxes = _box_quartiles(stats.drop("_cuts"), gk, picked)
    out = _fences_counted(counted, boxes, gk)
    name = weekday_name_es_compat(F.col("weekday_num")) if compat else weekday_name_es(F.col("weekday_num"))
    return out.select(*keys, "weekday_num", name.alias("day_of_week_es"), "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def approx_weekday_boxplot(view: DataFrame, keys=None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """weekday_boxplot with sketch quartiles and an outlier count instead of the list."""
    keys = _keys(keys)
    wk = label_weekday(view)
    gk = keys + ["weekday_num"]
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    boxes = (wk.groupBy(*gk).agg(F.count("value").alias("n"), q.alias("_q"))
             .select(*gk, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    out = _fences(wk, boxes, gk, with_outliers=False)
    return out.select(*keys, "weekday_num", weekday_name_es(F.col("weekday_num")).alias("day_of_week_es"), "n",
                      "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def time_series(view: DataFrame, keys=None) -> DataFrame:
    """Every reading of every series in time order, numbered by `seq` from 1.

    Order: timestamp, then monitor_code (null first), value and id. No gap
    filling or downsampling. Readings are numbered within each day, after
    the counts of the days before, so no task sorts a whole series.
    """
    keys = _keys(keys)
    rows = view.select(*keys, "timestamp", "value", "monitor_code", "id", F.to_date("timestamp").alias("_day"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = Window.partitionBy(*keys, "_day").orderBy("timestamp", F.col("monitor_code").asc_nulls_first(), "value", "id")
    numbered = join_null_safe(rows.withColumn("_at", F.row_number().over(within)), days, [*keys, "_day"])
    return numbered.select(*keys, (F.col("_before") + F.col("_at")).cast("bigint").alias("seq"), "timestamp", "value")


def series_unit(view: DataFrame, keys=None) -> DataFrame:
    """Axis unit per series: the unit of the earliest reading (ties: smallest code); '' if null."""
    keys = _keys(keys)
    first = F.min_by(F.struct("unit"), F.struct("timestamp", "monitor_code"))
    return view.groupBy(*keys).agg(first.alias("_u")).select(*keys, F.coalesce(F.col("_u.unit"), F.lit("")).alias("unit"))
