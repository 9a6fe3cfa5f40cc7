"""Report-file queries against a plain-Python reading of every file."""

from __future__ import annotations

import pandas as pd
import pytest

from smogline.operators import reports as R
from smogline.plans import ingest
from tests.compare import assert_same_rows
from tests.report_model import analyse, station_name


def _files(root):
    df = pd.read_parquet(root / "report_files.parquet")
    return [analyse(f, b) for f, b in zip(df.file_name, df.body) if f.endswith(".json")]


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.001"])
def case(request, data_root):
    root = data_root / request.param
    if not root.exists():
        pytest.skip(f"{root} missing")
    return root, _files(root)


def test_file_load_report(spark, case):
    root, files = case
    expected = pd.DataFrame([{k: f[k] for k in ["file_name", "status", "total_rows", "valid_rows", "measurements",
                                                "monitors"]} for f in files])
    actual = ingest.file_load_report(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["file_name"])


def test_report_long_rows(spark, case):
    root, files = case
    rows = [r for f in files for r in f["long"]]
    # A repeated key in one object keeps its last value, at its first position.
    dedup = {}
    for r in rows:
        dedup[(r["file_name"], r["row_pos"], r["monitor_code"])] = r
    expected = pd.DataFrame([{k: r[k] for k in ["file_name", "row_pos", "station_id", "monitor_code", "timestamp",
                                                 "value"]} for r in dedup.values()])
    actual = ingest.report_long_rows(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["file_name", "row_pos", "monitor_code"])


def test_unwrap_envelope(spark, case):
    root, files = case
    from tests.report_model import as_text
    expected = pd.DataFrame([{"file_name": f["file_name"], "row_pos": i, "datetime": as_text(r.get("datetime")),
                              "n_keys": len(r)} for f in files if f["rows"] is not None
                             for i, r in enumerate(f["rows"])],
                            columns=["file_name", "row_pos", "datetime", "n_keys"])
    actual = ingest.unwrap_envelope(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["file_name", "row_pos"])


def test_unpivot_monitors_raw_text(spark, case):
    root, files = case
    dedup = {}
    for f in files:
        for r in f["all_long"]:
            dedup[(r["file_name"], r["row_pos"], r["monitor_code"])] = r
    expected = pd.DataFrame([{k: r[k] for k in ["file_name", "row_pos", "monitor_code", "timestamp", "raw_value"]}
                             for r in dedup.values()],
                            columns=["file_name", "row_pos", "monitor_code", "timestamp", "raw_value"])
    actual = ingest.unpivot_monitors(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["file_name", "row_pos", "monitor_code"])


def test_file_station_names(spark, case):
    root, _ = case
    df = pd.read_parquet(root / "report_files.parquet")
    import re
    expected = pd.DataFrame([{"file_name": f, "station_id": int(re.match(r"^([0-9]+)_", f).group(1)),
                              "station_name": station_name(f)} for f in df.file_name if re.match(r"^[0-9]+_", f)])
    actual = ingest.file_station(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["file_name"])


def test_duplicate_keys(spark, case):
    root, files = case
    groups = {}
    for f in files:
        last = {}
        for r in f["long"]:
            last[(r["file_name"], r["row_pos"], r["monitor_code"])] = r
        for r in last.values():
            groups.setdefault((r["station_id"], r["monitor_code"], r["timestamp"]), []).append(r)
    rows = []
    for k, g in groups.items():
        if len(g) < 2:
            continue
        g.sort(key=lambda r: (r["file_name"].encode(), r["row_pos"], r["key_pos"]))
        rows.append({"station_id": k[0], "monitor_code": k[1], "timestamp": k[2], "copies": len(g),
                     "files": len({r["file_name"] for r in g}),
                     "distinct_values": len({r["value"] for r in g}), "winner_value": g[-1]["value"]})
    expected = pd.DataFrame(rows, columns=["station_id", "monitor_code", "timestamp", "copies", "files",
                                           "distinct_values", "winner_value"])
    actual = ingest.duplicate_keys_in_reports(spark, str(root)).toPandas()
    assert_same_rows(actual, expected.astype(object), ["station_id", "monitor_code", "timestamp"])


ROW = '{"datetime":"01-02-2023 01:00","S_1_1":"5"}'


@pytest.mark.parametrize("body", [
    f"[{ROW}]", f"[{ROW}] x", f"[{ROW}]]", f'{{"data":[{ROW}]}} {{"a":1}}', "[{'datetime':'01-02-2023 01:00','S_1_1':'5'}]",
    '{"data": "[{}]"}', f'{{"data": "[x]", "Data": [{ROW}]}}', '[{"datetime":"x","datetime":"01-02-2023 02:00","S_1_1":1,"S_1_1":2}]',
    f'{{"data":[{ROW}],"data":[{ROW},{ROW}]}}', f'[{ROW},"{{}}"]', '[{"datetime":"01-02-2023 02:00","S_1_1":NaN}]', "NaN", "5", '"[]"',
    "", " ", "null", "[1,]", f'{{"data":[{ROW}]', f'  {{"records" : [ {ROW} ]}}  \n'])
def test_bodies_are_read_like_json(spark, body):
    """Made-up bodies: what Python's json module accepts is accepted, and nothing else."""
    files = spark.createDataFrame([("1_a.json", body)], "file_name string, body string")
    parsed = R.parse_reports(files)
    expected = analyse("1_a.json", body)
    got = R.file_load_report(parsed).first().asDict()
    assert got == {k: expected[k] for k in got}
    long = {(r.row_pos, r.monitor_code, r.timestamp, r.value) for r in R.report_long_rows(parsed).collect()}
    assert long == {(r["row_pos"], r["monitor_code"], r["timestamp"], r["value"]) for r in expected["long"]}
    reasons = [r.reason for r in R.quarantine_report_rows(parsed).orderBy("row_pos").collect()]
    if expected["elements"] is not None:
        assert reasons == ["file_rejected" if isinstance(e, dict) else "not_object" for e in expected["elements"]]
