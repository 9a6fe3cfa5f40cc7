"""Wind, health limits, unusual readings, forecasts and chart points on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from smogline.operators import alerts, charts, forecast, history, wind
from smogline.operators.overview import catalog_drift

T0 = dt.datetime(2024, 3, 4)  # a Monday
FACTS = "id bigint, station_id bigint, monitor_code string, timestamp timestamp_ntz, value double, report_type string"
MONITORS = "monitor_id bigint, monitor_code string, monitor_name string, unit string"


def facts(spark, series: dict[str, dict[int, float | None]], report_type: str = "Average"):
    """Hourly readings at station 1: monitor code -> hour since T0 -> value."""
    rows = [(1, code, T0 + dt.timedelta(hours=hour), value, report_type) for code, own in series.items() for hour, value in own.items()]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], FACTS)


def test_wind_around_north(spark):
    monitors = spark.createDataFrame([(1, "d", "Wind Dir", " DEG "), (2, "d", "Wind Dir", "°"), (3, "p", "PM10", "µg/m³")], MONITORS)
    around = {0: 350.0, 1: 10.0, 2: 360.0, 3: 348.75, 4: 348.74, 5: -1.0, 6: 400.0, 7: None, 8: math.nan}
    rows = facts(spark, {"d": around, "p": {h: float(h) for h in range(9)}})
    rose = {r.sector: (r.readings, r.mean, r.max) for r in wind.pollution_rose(rows, monitors).collect()}
    assert rose == {0: (4, 1.5, 3.0), 15: (1, 4.0, 4.0)}
    mean = wind.wind_directions(facts(spark, {"d": {0: 350.0, 1: 10.0}}), monitors).first()
    assert (mean.readings, mean.direction, mean.main_sector) == (2, 0.0, 0)
    assert mean.steadiness == pytest.approx(math.cos(math.radians(10)))
    assert wind.wind_directions(facts(spark, {"d": {0: 90.0, 1: 270.0}}), monitors).first().direction is None
    assert wind.pollution_rose(rows.limit(0), monitors).count() == 0


def test_exceedance_needs_enough_hours_and_goes_on_without_readings(spark):
    monitors = spark.createDataFrame([(1, "p", " pm10 ", "µg/m³"), (2, "o", "O3", "ppb")], MONITORS)
    high = {h: 46.0 for h in range(20)}
    rows = facts(spark, {"p": high | {60: 500.0}, "o": high})
    got = [(r.pollutant, (r.start_hour - T0).total_seconds() / 3600, (r.end_hour - T0).total_seconds() / 3600, r.hours, r.peak)
           for r in alerts.limit_exceedances(rows, monitors).collect()]
    # Hours 17 to 25: at 17 the window first holds 18 readings, at 25 for the last time.
    assert got == [("PM10", 17.0, 25.0, 9, 46.0)]
    exact = facts(spark, {"p": {h: 45.0 for h in range(30)}})
    assert alerts.limit_exceedances(exact, monitors).count() == 0
    assert alerts.limit_exceedances(exact, monitors, {"PM10": 40}).first().hours == 19


def test_unusual_readings_are_judged_within_their_time_of_week(spark):
    weekly = {168 * week: float(week % 3) for week in range(9)}
    rows = facts(spark, {"a": weekly | {168 * 9: 50.0}, "short": {168 * w: float(w) for w in range(6)} | {168 * 6: 900.0},
                         "constant": {168 * w: 1.0 for w in range(9)} | {168 * 9: 7.0}})
    got = [(r.value, r.expected, r.spread, r.score) for r in alerts.unusual_readings(rows).collect()]
    assert got == [(50.0, 1.0, 1.0, 49.0)]


def test_forecast_uses_only_the_past_and_beats_a_constant(spark):
    draw = random.Random(3)
    day = {h: 20 + 10 * math.sin(h / 24 * 2 * math.pi) + draw.random() for h in range(24 * 60)}
    changed = {h: v if h < 24 * 58 else -5.0 for h, v in day.items()}
    rows = forecast.forecast_readings(facts(spark, {"a": day, "b": changed, "short": {h: 1.0 for h in range(215)}}))
    found = {(r.monitor_code, r.part, int((r.hour - T0).total_seconds() // 3600)): (r.value, r.forecast) for r in rows.collect()}
    assert len(found) == 2 * 96 and min(h for _, part, h in found if part == "next") == 24 * 60
    test = {h: x for (code, part, h), x in found.items() if (code, part) == ("a", "test")}
    assert sum(abs(v - f) for v, f in test.values()) / 48 < 0.6
    assert test == {h: (day[h], found["b", "test", h][1]) for h in test}
    assert forecast.forecast_readings(facts(spark, {"edge": {h: 1.0 for h in range(216)}})).count() == 96


def test_chart_points_keep_peaks_and_ends(spark):
    values = {h: float(h % 7) for h in range(100)} | {41: 99.0, 42: -99.0, 43: math.nan}
    view = facts(spark, {"m": values}).selectExpr("*", "'s' as station_name", "cast(null as string) as monitor_name")
    got = {r.seq - 1: r.span for r in charts.chart_points(view, spans=3).collect()}
    assert {0, 41, 42, 99} <= set(got) and 43 not in got and len(got) <= 12
    assert got[0] == 1 and got[99] == 3 and got[33] == 2  # hour 33 lies on the border of the second span
    assert charts.chart_points(view.where("value = 99"), spans=3).collect()[0].span == 1


def test_stuck_runs_end_at_outages(spark):
    rows = facts(spark, {"m": {h: 5.0 for h in range(15)} | {h: 5.0 for h in range(500, 515)}, "n": {h: 5.0 for h in range(24)}})
    assert {r.monitor_code for r in history.suspect_readings(rows).collect()} == {"n"}


def test_a_missing_unit_is_no_drift(spark):
    catalog = spark.createDataFrame([("a", "A", None), ("b", "B", "u"), ("c", "C", "")], "monitor_code string, label string, unit string")
    monitors = spark.createDataFrame([(1, "a", "A", ""), (2, "b", "old", "u"), (3, "b", "B", "u"), (4, "c", "C", None)], MONITORS)
    used = facts(spark, {code: {0: 1.0} for code in "abc"})
    assert [tuple(r) for r in catalog_drift(catalog, monitors, used).collect()] == [("b", "stale_name")]
