"""Properties: partition count, time zone, generated inputs and post-load invariants."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogline.functions import parse_day_first
from smogline.operators import series as SR
from smogline.plans.common import view
from smogline.sources import tables as T
from tests.compare import assert_same_rows
from tests.report_model import parse_time

KEYS = ["station_name", "monitor_name"]


def test_results_do_not_depend_on_partition_count(spark, data_root):
    root = str(data_root / "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = SR.describe_series(view(spark, root)).toPandas()
        ta = SR.time_series(view(spark, root)).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = SR.describe_series(view(spark, root)).toPandas()
        tb = SR.time_series(view(spark, root)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(a, b, KEYS)
    assert_same_rows(ta, tb, KEYS + ["seq"])


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    root = str(data_root / "sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        a = SR.weekday_boxplot(view(spark, root)).toPandas()
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        b = SR.weekday_boxplot(view(spark, root)).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(a, b, KEYS + ["weekday_num"])


def test_histogram_counts_sum_to_series_counts(spark, data_root):
    v = view(spark, str(data_root / "odd"))
    hist = SR.value_histogram(v).groupBy(*KEYS).agg(F.sum("count").alias("n")).toPandas()
    counts = v.groupBy(*KEYS).agg(F.count("value").alias("n")).toPandas()
    assert_same_rows(hist, counts, KEYS)
    assert SR.value_histogram(v).filter((F.col("bin") < 1) | (F.col("bin") > 30)).count() == 0


reading_text = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{0,4}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,3})?\s?\Z"),
    st.sampled_from(["", "-", "----", "N/A", "NaN", "nan", "inf", "1,5", "1_000", "true", "1e999", " 12 "]),
    st.text(max_size=6),
)


day_text = st.builds(lambda d, m, y, h, mi: f"{d:02d}-{m:02d}-{y:04d} {h:02d}:{mi:02d}",
                     st.integers(0, 32), st.integers(0, 13), st.integers(0, 9999), st.integers(0, 26),
                     st.integers(0, 61))


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(day_text, min_size=300, max_size=300))
def test_day_first_parser_matches_model(spark, texts):
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "x": texts}))
    got = {r.i: r.y for r in df.select("i", parse_day_first(F.col("x")).alias("y")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == parse_time(t), (t, got[i], parse_time(t))
