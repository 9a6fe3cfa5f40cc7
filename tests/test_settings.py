"""Importing settings documents of download runs (made up for the test)."""

from __future__ import annotations

import json

from smogline.sources.paths import new_scratch_dir
from smogline.sources.settings import import_run_settings
from smogline.sources.tables import read_input


def test_documents_become_runs(spark):
    time = {"from": "2024-01-01 01:00", "to": "2024-02-01 00:00"}
    bodies = {
        "7_a.json": {"timezone": " Bogotá ", "stations": [4, None, 4, 13], "time": time | {"granularity_minutes": 15}, "unknown": [1],
                     "report": {"type": "Maximum"}, "retry": {"max_attempts": 0}},
        "8.json": {"stations": [], "time": time, "host": "h", "base_url": "b"},
        "9.json": {"time": {"from": "2024-01-01 01:00"}}, "settings.json": {"stations": [1], "time": time},
    }
    rows = [(name, json.dumps(body)) for name, body in bodies.items()] + [("10.json", "{broken"), ("11.json", "")]
    documents = spark.createDataFrame(rows, "file_name string, body string")
    tables = new_scratch_dir(spark, "settings-test")
    for _ in range(2):
        report = {r.file_name: (r.run_id, r.problem) for r in import_run_settings(spark, documents, tables).collect()}
        got = {r.run_id: tuple(r)[1:] for r in read_input(spark, tables, "run_settings").collect()}
        assert got == {
            7: (" Bogotá ", None, None, [4, None, 4, 13], time["from"], time["to"], 15, "Maximum", None, None, 0, None),
            8: (None, "h", "b", [], time["from"], time["to"], None, None, None, None, None, None)}
    everything = "missing: stations, time.from, time.to"
    assert report == {"7_a.json": (7, None), "8.json": (8, None), "9.json": (9, "missing: stations, time.to"),
                      "settings.json": (None, "missing: run_id"), "10.json": (10, everything), "11.json": (11, everything)}
    import_run_settings(spark, documents.where("file_name = 'settings.json'"), tables, run_id=8)
    assert {r.run_id: r.stations for r in read_input(spark, tables, "run_settings").collect()} == {7: [4, None, 4, 13], 8: [1]}
