"""Restated and suspect readings on small made-up tables."""

from __future__ import annotations

import datetime as dt

from smogline.operators import history as H

T0 = dt.datetime(2024, 3, 1)


def test_reading_revisions(spark):
    day = dt.timedelta(days=1)
    files = spark.createDataFrame([("b.json", T0), ("a.json", T0), ("c.json", T0 + day), ("d.json", T0 + 2 * day)],
                                  "file_name string, landed_at timestamp_ntz")
    rows = []
    for code, values in {"changed": [1.0, 2.0, 2.0, 1.0], "same": [3.0] * 4, "lost": [None, 5.0, None, None]}.items():
        for name, value in zip(("a.json", "b.json", "c.json", "d.json"), values, strict=True):
            rows += [(name, 0, 0, 1, code, T0, -1.0), (name, 1, 0, 1, code, T0, value)]  # the later row of a file counts
    long = spark.createDataFrame(rows, "file_name string, row_pos int, key_pos int, station_id bigint, monitor_code string, "
                                       "timestamp timestamp_ntz, value double")
    got = sorted(((r.monitor_code, r.revision, r.value, r.file_name, r.valid_from, r.valid_to)
                  for r in H.reading_revisions(long, files).collect()), key=str)
    assert got == sorted([("changed", 1, 1.0, "a.json", T0, T0), ("changed", 2, 2.0, "b.json", T0, T0 + 2 * day),
                          ("changed", 3, 1.0, "d.json", T0 + 2 * day, None), ("lost", 1, None, "a.json", T0, T0),
                          ("lost", 2, 5.0, "b.json", T0, T0 + day), ("lost", 3, None, "c.json", T0 + day, None)], key=str)


def test_hourly_series_of_one_report_type(spark):
    rows = [(1, "m", T0 + dt.timedelta(hours=h), value, kind)
            for kind, values in {"Average": {0: 1.0, 2: 3.0}, "Maximum": {0: 5.0, 1: 9.0}}.items() for h, value in values.items()]
    facts = spark.createDataFrame(rows, "station_id bigint, monitor_code string, timestamp timestamp_ntz, value double, report_type string")
    read = lambda **kind: sorted(((r.hour - T0).seconds // 3600, r.value, r.filled) for r in H.regular_hourly_series(facts, **kind).collect())
    assert read() == [(0, 1.0, False), (1, 2.0, True), (2, 3.0, False)]
    assert read(report_type="Maximum") == [(0, 5.0, False), (1, 9.0, False)]


def test_suspect_readings(spark):
    values = {"stuck": [7.0] * 24, "short": [7.0] * 23 + [8.0], "dry": [0.0] * 30, "code": [5.0, -9999.0, 6.0, None]}
    rows = [(i * 100 + h, 1, code, T0 + dt.timedelta(hours=h), value, "Average")
            for i, (code, series) in enumerate(values.items()) for h, value in enumerate(series)]
    facts = spark.createDataFrame(rows, "id bigint, station_id bigint, monitor_code string, timestamp timestamp_ntz, "
                                        "value double, report_type string")
    got = {(r.id, r.reason) for r in H.suspect_readings(facts).collect()}
    assert got == {(h, "stuck") for h in range(24)} | {(301, "missing_code")}
