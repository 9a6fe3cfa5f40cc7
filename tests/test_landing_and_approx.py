"""Landing by name, and the accuracy promises of the approximate statistics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from smogline.plans import analytics
from smogline.sources import landing as L
from smogline.sources.paths import new_scratch_dir
from smogline.sources.tables import read_input


def test_land_reports_replaces_by_name_only(spark, data_root):
    files = read_input(spark, str(data_root / "sf0.01"), "report_files")
    landing = new_scratch_dir(spark, "landing")
    L.land_reports(spark, files, landing)
    first = files.orderBy("file_name").first()
    # Made-up re-download of one file: a new body under the same name, landed later.
    again = spark.createDataFrame([(first.file_name, "[]", first.landed_at + dt.timedelta(days=3)),
                                   (first.file_name, "older", first.landed_at + dt.timedelta(days=1)),
                                   ("99_new.json", "[1]", first.landed_at)],
                                  "file_name string, body string, landed_at timestamp_ntz")
    L.land_reports(spark, again, landing)
    got = L.read_landed(spark, landing).toPandas().set_index("file_name")["body"].to_dict()
    want = files.toPandas().set_index("file_name")["body"].to_dict()
    want[first.file_name] = "[]"
    want["99_new.json"] = "[1]"
    assert got == want


def _view(data_root, folder):
    root = data_root / folder
    m = pd.read_parquet(root / "measurements.parquet")
    s = pd.read_parquet(root / "stations.parquet")
    mo = pd.read_parquet(root / "monitors.parquet")
    v = m[m["value"].notna()].merge(s[["station_id", "station_name"]], on="station_id", how="left")
    return v.merge(mo[["monitor_code", "monitor_name"]], on="monitor_code", how="left")


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    s = np.sort(values)
    n = len(s)
    lo, hi = np.searchsorted(s, q, "left") + 1, np.searchsorted(s, q, "right")
    return hi >= lo and (abs(lo - p * n) <= 0.01 * n + 1 or abs(hi - p * n) <= 0.01 * n + 1
                         or lo <= p * n <= hi)


def test_approx_describe_ranks_within_tolerance(spark, data_root):
    v = _view(data_root, "sf0.01")
    got = analytics.approx_describe_series(spark, str(data_root / "sf0.01")).toPandas()
    groups = {k: g["value"].to_numpy() for k, g in v.groupby(["station_name", "monitor_name"], dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        key = (r.station_name if isinstance(r.station_name, str) else np.nan,
               r.monitor_name if isinstance(r.monitor_name, str) else np.nan)
        vals = next(g for k, g in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        assert r.count == len(vals) and r.min == vals.min() and r.max == vals.max()
        assert abs(r.mean - vals.mean()) <= 1e-9 * max(1.0, abs(vals.mean()))
        for q, p in ((r.q25, 0.25), (r.median, 0.5), (r.q75, 0.75)):
            assert _rank_ok(vals, q, p), (key, q, p)


def test_approx_overview_within_five_percent(spark, data_root):
    got = analytics.approx_overview_stats(spark, str(data_root / "sf0.01")).first()
    exact = analytics.overview_stats(spark, str(data_root / "sf0.01")).first()
    assert got.total_measurements == exact.total_measurements and got.days_of_data == exact.days_of_data
    assert abs(got.total_stations - exact.total_stations) <= 0.05 * exact.total_stations
    assert abs(got.total_monitors - exact.total_monitors) <= 0.05 * exact.total_monitors


def test_approx_boxplot_counts(spark, data_root):
    exact = analytics.weekday_boxplot(spark, str(data_root / "sf0.01")).toPandas()
    approx = analytics.approx_weekday_boxplot(spark, str(data_root / "sf0.01")).toPandas()
    keys = ["station_name", "monitor_name", "weekday_num"]
    j = exact.merge(approx, on=keys, suffixes=("", "_a"))
    assert len(j) == len(exact) == len(approx)
    assert (j["n"] == j["n_a"]).all()
    inside = j.apply(lambda r: r["lower_whisker_a"] >= r["q1_a"] - 1.5 * (r["q3_a"] - r["q1_a"]) - 1e-9, axis=1)
    assert inside.all()
