"""Loads that fail half-way or run twice, landing, catalogs and addresses."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
import urllib.parse

import pandas as pd
import pytest
from smogline.operators import requests as RQ
from smogline.plans import acquire
from smogline.sources import catalogs as C
from smogline.sources import landing as L
from smogline.sources import tables as T
from smogline.sources.paths import new_scratch_dir

FIRST, SECOND = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _tables(spark, store: str) -> list[pd.DataFrame]:
    return [T.read_declared(spark, store, name).toPandas().sort_values(key).reset_index(drop=True)
            for name, key in (("stations", "station_id"), ("monitors", "monitor_id"), ("measurements", "id"))]


def test_landing_leaves_earlier_files_alone(spark):
    landing = new_scratch_dir(spark, "landing")
    schema = "file_name string, body string, landed_at timestamp_ntz"
    L.land_reports(spark, spark.createDataFrame([(f"{i}.json", f"[{i}]", FIRST) for i in range(30)], schema), landing)
    before = {f: os.stat(os.path.join(_local(landing), f)).st_mtime_ns for f in os.listdir(_local(landing)) if f.endswith(".parquet")}
    for _ in range(2):  # a batch that is landed again changes nothing
        L.land_reports(spark, spark.createDataFrame([("3.json", "new", SECOND), ("4.json", "old", dt.datetime(2029, 1, 1))], schema), landing)
    after = {f: os.stat(os.path.join(_local(landing), f)).st_mtime_ns for f in os.listdir(_local(landing))}
    assert before.items() <= after.items()
    got = {r.file_name: r.body for r in L.read_landed(spark, landing).collect()}
    assert got == {f"{i}.json": f"[{i}]" for i in range(30)} | {"3.json": "new"}
    assert L.read_landed(spark, landing).count() == 30


def test_catalog_documents(spark, tmp_path):
    """Made-up catalogs: a code under two stations, names left out, repeated monitors."""
    stations = {"12": {"name": "Peña ", "monitors": ["S_12_2", "S_12_1", "S_12_2"]}, "7": {"monitors": []}}
    codes = {"stations": {"12": {"codes": {"S_12_1": {"label": "PM10", "unit": "µg/m³"}, "X": {"label": "old", "unit": "a"}}},
                          "7": {"codes": {"X": {"unit": ""}}}, "9": {"codes": {}}}}
    (tmp_path / "s.json").write_text(json.dumps(stations, indent=1, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "c.json").write_text(json.dumps(codes), encoding="utf-8")
    tables = new_scratch_dir(spark, "catalogs")
    for _ in range(2):
        C.import_catalogs(spark, str(tmp_path / "s.json"), str(tmp_path / "c.json"), tables)
        rows = C.station_catalog_rows(T.read_input(spark, tables, "station_catalog")).collect()
        assert {tuple(map(str, r)) for r in rows} == {("12", "Peña ", "['S_12_2', 'S_12_1', 'S_12_2']"), ("7", "", "[]")}
        labels = {tuple(r) for r in C.monitor_catalog(T.read_input(spark, tables, "code_labels")).collect()}
        assert labels == {("S_12_1", "PM10", "µg/m³"), ("X", None, "")}
    C.import_catalogs(spark, str(tmp_path / "s.json"), str(tmp_path / "missing.json"), tables)
    assert T.read_input(spark, tables, "code_labels").count() == 0
    (tmp_path / "s.json").write_text('{"1": {"name": "no list"}}')
    with pytest.raises(Exception, match="without monitors"):
        C.import_catalogs(spark, str(tmp_path / "s.json"), str(tmp_path / "c.json"), tables)
    assert T.read_input(spark, tables, "station_catalog").count() == 2


def test_request_urls(spark, data_root):
    """Decoding an address gives back the parameters of the request."""
    root = str(data_root / "sf0.01")
    planned = {(r.run_id, r.station_id): r.asDict() for r in acquire.plan_requests(spark, root).collect()}
    urls = acquire.request_urls(spark, root).collect()
    assert {(r.run_id, r.station_id) for r in urls} == set(planned)
    for r in urls:
        target, _, query = r.url.partition("?")
        assert target.startswith(("http://", "https://")) and "//" not in target.partition("://")[2]
        params = RQ.request_params(planned[r.run_id, r.station_id])
        assert dict(urllib.parse.parse_qsl(query, keep_blank_values=True)) == params
        assert query == urllib.parse.urlencode(params)


@pytest.mark.parametrize(("host", "path", "target"), [
    ("reports.example", "/a", "http://reports.example/a"), ("https://x.example/", "/a//b", "https://x.example/a//b"),
    ("x", "https://other.example/full", "https://other.example/full"), ("x.example", "a", "http://x.example/a")])
def test_addresses(spark, host, path, target):
    row = spark.createDataFrame([(host, path)], "h string, p string")
    assert row.select(RQ.target_address(RQ.service_address(row.h, row.p))).first()[0] == target
