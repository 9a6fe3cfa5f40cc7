"""Operators on small hand-built tables (the worked cases of the data rules)."""

from __future__ import annotations

import datetime as dt

import pytest
from smogline.operators import reports as R
from smogline.operators import series as SR
from smogline.operators.overview import overview_stats

D = dt.datetime
R1 = '{"datetime": "01-01-2024 01:00", "S_4_1": "1"}'


def files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string")


def test_one_dirty_report(spark):
    body = """[{"datetime": "31-12-2023 23:00", "S_4_1": "41.5", "S_4_2": 0, "note": "x"},
 {"datetime": "31-12-2023 24:00", "S_4_1": "----", "S_4_2": "0.8", "S_4_99": "7"},
 {"datetime": "01-01-2024 01:00", "S_4_1": "1,5", "S_4_2": null},
 {"datetime": "31-02-2024 01:00", "S_4_77": "9"},
 {"datetime": "2024-01-01 02:00", "S_4_1": "9"},
 {"datetime": "Maximum", "S_4_1": "41.5"},
 {"S_4_1": "9"}]"""
    parsed = R.parse_reports(files(spark, [("4_North_Park_2023-12-31_23-00_to_2024-01-01_02-00.json", body)]))
    long = R.report_long_rows(parsed)
    got = sorted((r.timestamp, r.monitor_code, r.value) for r in long.collect())
    assert got == [(D(2023, 12, 31, 23), "S_4_1", 41.5), (D(2023, 12, 31, 23), "S_4_2", 0.0),
                   (D(2024, 1, 1, 0), "S_4_1", None), (D(2024, 1, 1, 0), "S_4_2", 0.8),
                   (D(2024, 1, 1, 0), "S_4_99", 7.0), (D(2024, 1, 1, 1), "S_4_1", None),
                   (D(2024, 1, 1, 1), "S_4_2", None)]
    rep = R.file_load_report(parsed).first()
    assert (rep.status, rep.total_rows, rep.valid_rows, rep.measurements, rep.monitors) == ("loaded", 7, 4, 7, 3)


@pytest.mark.parametrize("body,status", [
    (f"[{R1}]", "loaded"), (f'{{"data": [{R1}]}}', "loaded"), (f'{{"Data": [{R1}]}}', "loaded"),
    (f'{{"records": [{R1}]}}', "loaded"), (f'{{"Records": [{R1}]}}', "loaded"),
    (f'{{"data": 1, "Records": [{R1}]}}', "loaded"),
    (f'{{"data": [], "Data": [{R1}]}}', "no_measurements"), ("[]", "no_measurements"),
    ('[{"datetime": "Summary", "S_4_1": "1"}]', "no_measurements"),
    (f'{{"rows": [{R1}]}}', "not_array"), ("5", "not_array"), ('"text"', "not_array"),
    ("[{", "bad_json"), ("", "bad_json"), ("{", "bad_json"),
    (f"[{R1}, 5]", "bad_row"), (f"[{R1}, null]", "bad_row"), (f'[{R1}, "x"]', "bad_row"), (f"[{R1}, [1]]", "bad_row"),
])
def test_envelopes_and_statuses(spark, body, status):
    parsed = R.parse_reports(files(spark, [("4_A.json", body)]))
    assert R.file_load_report(parsed).first().status == status
    n_long = R.report_long_rows(parsed).count()
    assert (n_long > 0) == (status == "loaded")


def test_bad_name_and_other_endings(spark):
    parsed = R.parse_reports(files(spark, [("report.json", f"[{R1}]"), ("4_A.csv", f"[{R1}]")]))
    assert [r.status for r in R.file_load_report(parsed).collect()] == ["bad_name"]


def test_repeated_key_keeps_last_value(spark):
    body = '[{"datetime": "01-01-2024 01:00", "S_4_1": "1", "S_4_1": "2", "s_4_2": "3", "S_4_3": true}]'
    long = R.report_long_rows(R.parse_reports(files(spark, [("4_A.json", body)])))
    assert sorted((r.monitor_code, r.value) for r in long.collect()) == [("S_4_1", 2.0), ("S_4_3", None)]


def test_quarantine_reasons(spark):
    good = '{"datetime": "01-01-2024 01:00", "S_4_1": "1"}'
    body = f'[{good}, {{"datetime": "Avg"}}, {{"datetime": "29-02-2023 01:00", "S_4_1": 1}}, {{"datetime": "01-01-2024 02:00", "x": 1}}]'
    parsed = R.parse_reports(files(spark, [("4_A.json", body), ("4_B.json", f"[{good}, 5]"), ("x.json", "[]")]))
    got = sorted((r.file_name, r.row_pos if r.row_pos is not None else -1, r.reason)
                 for r in R.quarantine_report_rows(parsed).collect())
    assert got == [("4_A.json", 1, "summary_or_shape"), ("4_A.json", 2, "bad_time"), ("4_A.json", 3, "no_monitors"),
                   ("4_B.json", 0, "file_rejected"), ("4_B.json", 1, "not_object"), ("x.json", -1, "bad_name")]


def series(spark, values, ts=None):
    ts = ts or [D(2024, 1, 1, h % 24) for h in range(len(values))]
    return spark.createDataFrame([("S", "M", t, float(v)) for t, v in zip(ts, values)],
                                 "station_name string, monitor_name string, timestamp timestamp_ntz, value double")


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4], (4, 2.5, 1.2909944487358056, 1.0, 2.0, 2.5, 3.0, 4.0)),
    ([1, 2, 3], (3, 2.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0)),
    ([7], (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)),
])
def test_describe_small(spark, values, expected):
    r = SR.describe_series(series(spark, values)).first()
    got = (r["count"], r["mean"], r["std"], r["min"], r["q25"], r["median"], r["q75"], r["max"])
    assert got[0] == expected[0]
    for a, b in zip(got[1:], expected[1:]):
        assert (a is None and b is None) or abs(a - b) < 1e-12


def test_describe_hot_series_spanning_buckets(spark):
    import random
    rnd = random.Random(7)
    values = [round(rnd.gauss(50, 20), 1) for _ in range(5000)] + [0.0] * 300
    ts = [D(2024, 1, 1) + dt.timedelta(hours=i) for i in range(len(values))]
    r = SR.describe_series(series(spark, values, ts)).first()
    s = sorted(values)
    n = len(s)
    assert r["q25"] == s[int((n - 1) * 0.25 + 0.5)]
    assert r["q75"] == s[int((n - 1) * 0.75 + 0.5)]
    assert abs(r["median"] - (s[(n - 1) // 2] + s[n // 2]) / 2) < 1e-12


def test_stats_table_formats(spark):
    rows = SR.stats_table(SR.describe_series(series(spark, [7]))).orderBy("position").collect()
    assert [(r.position, r.Estadistica, r.Valor) for r in rows] == [
        (1, "Conteo", "1"), (2, "Promedio", "7.00"), (3, "Desv. Estandar", None), (4, "Minimo", "7.00"),
        (5, "25%", "7.00"), (6, "Mediana", "7.00"), (7, "75%", "7.00"), (8, "Maximo", "7.00")]


def test_histogram_edges(spark):
    rows = SR.value_histogram(series(spark, [0, 10])).orderBy("bin").collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 1), (30, 1)]
    rows = SR.value_histogram(series(spark, [5, 5])).collect()
    assert [(r.bin, r["count"], r.lower, r.upper) for r in rows] == [(1, 2, 5.0, 5.0)]


def test_boxplot_one_weekday(spark):
    monday = [D(2024, 1, 1, h) for h in range(6)]
    r = SR.weekday_boxplot(series(spark, [1, 2, 3, 4, 5, 100], monday)).first()
    assert (r.weekday_num, r.day_of_week_es, r.n, r.q1, r.median, r.q3) == (1, "Lunes", 6, 2.0, 3.5, 5.0)
    assert (r.lower_whisker, r.upper_whisker, list(r.outliers)) == (1.0, 5.0, [100.0])
    c = SR.weekday_boxplot(series(spark, [1, 2, 3, 4, 5, 100], monday), compat=True).first()
    assert (c.weekday_num, c.day_of_week_es) == (1, "Martes")


def test_boxplot_repeated_outliers_match_brute_force(spark):
    values = [-50, -50, 1, 2, 3, 4, 5, 5, 6, 100, 100, 100, 7.5]
    monday = [D(2024, 1, 1) + dt.timedelta(minutes=i) for i in range(len(values))]
    r = SR.weekday_boxplot(series(spark, values, monday)).first()
    s = sorted(float(v) for v in values)
    n = len(s)

    def at(p):
        x = min(max(n * p - 0.5, 0.0), n - 1)
        lo, hi = s[int(x // 1)], s[-int(-x // 1)]
        return lo + (hi - lo) * (x - x // 1)

    q1, med, q3 = at(0.25), at(0.5), at(0.75)
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in s if lo_f <= v <= hi_f]
    assert (r.n, r.q1, r.median, r.q3) == (n, q1, med, q3)
    assert (r.lower_whisker, r.upper_whisker) == (min(inside), max(inside))
    assert list(r.outliers) == [v for v in s if v < lo_f or v > hi_f] == [-50.0, -50.0, 100.0, 100.0, 100.0]


def test_overview_days(spark):
    df = spark.createDataFrame([(1, "S_1_1", D(2024, 1, 1, 23), 1.0), (1, "S_1_1", D(2024, 1, 3, 1), None),
                                (2, "S_2_1", D(2024, 1, 3, 1), 2.0)],
                               "station_id bigint, monitor_code string, timestamp timestamp_ntz, value double")
    r = overview_stats(df).first()
    assert (r.total_measurements, r.total_stations, r.total_monitors, r.days_of_data) == (2, 2, 2, 1)
    empty = overview_stats(df.limit(0)).first()
    assert (empty.total_measurements, empty.total_stations, empty.first_date) == (0, 0, None)


FACT = "station_id bigint, monitor_code string, timestamp timestamp_ntz, report_type string"


def stored_row(spark, value=10.0):
    return spark.createDataFrame(
        [(1, 4, "S_4_1", D(2024, 1, 1), "Average", value, 60, D(2024, 1, 1), None, None, 202401)],
        f"id bigint, {FACT}, value double, granularity_minutes int, created_at timestamp_ntz, "
        "source_file string, source_row int, ts_month int")


def batch(spark, rows):
    return spark.createDataFrame(rows, f"{FACT}, value double, granularity_minutes int, created_at timestamp_ntz, "
                                       "source_file string, source_row int")
