"""What a task or the session's own process must hold, seen in the physical plans."""

from __future__ import annotations

import itertools

import pytest

from smogline.operators import history as H
from smogline.operators import overview as O
from smogline.operators import series as SR
from smogline.operators.joins import by_key
from smogline.operators.readings import hourly_means


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def before_first_shuffle(df) -> str:
    return plan(df).split("Exchange")[-1]


@pytest.fixture(scope="module")
def readings(spark):
    """Three made-up readings, two of them in one hour."""
    return spark.sql("""
        SELECT id, 1L AS station_id, 'S_1_1' AS monitor_code, CAST(at AS timestamp_ntz) AS timestamp, value,
               'Average' AS report_type, 'North' AS station_name, 'PM10' AS monitor_name
        FROM VALUES (1L, '2024-01-01 01:00', 1D), (2L, '2024-01-01 01:30', 3D), (3L, '2024-01-02 01:00', 5D)
             AS r(id, at, value)""")


def test_keys_are_not_collected_before_they_are_dealt(readings):
    found = O._repeats(readings, "measurements", "natural_key", ["station_id", "monitor_code", "report_type"])
    assert "Aggregate" not in before_first_shuffle(found)
    assert found.first().violations == 2


def test_hours_are_not_collected_before_they_are_dealt(readings):
    hours = hourly_means(readings)
    assert "Aggregate" not in before_first_shuffle(hours)
    assert sorted(r.value for r in hours.collect()) == [2.0, 5.0]


def test_values_of_all_series_are_not_broadcast(readings):
    boxes = SR.weekday_boxplot(readings)
    lines = plan(boxes).splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = itertools.takewhile(lambda x: len(x) - len(x.lstrip(" :+-")) > depth, lines[i + 1:])
            assert not any("_v#" in x for x in below)
    assert sorted((r.n, r.median) for r in boxes.collect()) == [(1, 5.0), (2, 2.0)]


def test_hourly_series_are_dealt_once(readings):
    series = H.regular_hourly_series(readings)
    assert plan(series).count("Exchange") == 1
    assert series.count() == 25


def test_partitions_grow_in_number_and_not_in_size(spark):
    assert "hashpartitioning(id#" in plan(by_key(spark.range(3), ["id"]))
    assert ", 8)" in plan(by_key(spark.range(3), ["id"]))
    assert ", 40)" in plan(by_key(spark.range(20_000_000), ["id"]))
