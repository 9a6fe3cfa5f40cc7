"""A plain-Python statement of the report rules, file by file, for tests.

It reads each body with Python's json module and applies the rules one
row at a time: no Spark, no shared code with the package.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

DAY_FIRST = re.compile(r"[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}")
READING = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
STATION = re.compile(r"^([0-9]+)_")
STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}"
FULL_NAME = re.compile(rf"[0-9]+_(.*)_{STAMP}_to_{STAMP}", re.S)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_time(text):
    if not isinstance(text, str) or not DAY_FIRST.fullmatch(text):
        return None
    d, mo, y, h, mi = int(text[0:2]), int(text[3:5]), int(text[6:10]), int(text[11:13]), int(text[14:16])
    try:
        if h == 24:
            return dt.datetime(y, mo, d, 0, mi) + dt.timedelta(days=1)
        return dt.datetime(y, mo, d, h, mi)
    except (ValueError, OverflowError):
        return None


def reading(text):
    if text is None or not READING.fullmatch(text):
        return None
    x = float(text.strip())
    return x if math.isfinite(x) else None


def station_name(file_name):
    stem = file_name[:-5] if file_name.endswith(".json") else file_name
    m = FULL_NAME.fullmatch(stem)
    if m:
        return m.group(1).replace("_", " ")
    parts = stem.split("_")
    return parts[1] if len(parts) > 1 else ""


def analyse(file_name, body):
    """Status, counts, row objects and long rows of one `.json` file."""
    m = STATION.match(file_name)
    sid = int(m.group(1)) if m else None
    out = {"file_name": file_name, "station_id": sid, "rows": None, "elements": None, "long": [],
           "total_rows": None, "valid_rows": 0, "measurements": 0, "monitors": 0}
    try:
        doc = json.loads(body)
        ok_json = True
    except ValueError:
        doc, ok_json = None, False
    arr = None
    if ok_json:
        if isinstance(doc, list):
            arr = doc
        elif isinstance(doc, dict):
            for k in ("data", "Data", "records", "Records"):
                if isinstance(doc.get(k), list):
                    arr = doc[k]
                    break
    if arr is not None:
        if all(isinstance(e, dict) for e in arr):
            out["rows"] = arr
        else:
            out["elements"] = arr
    if sid is None:
        status = "bad_name"
    elif not ok_json:
        status = "bad_json"
    elif arr is None:
        status = "not_array"
    elif out["elements"] is not None:
        status = "bad_row"
    else:
        status = None
    long = []
    if out["rows"] is not None:
        for pos, row in enumerate(out["rows"]):
            ts = parse_time(as_text(row.get("datetime")))
            if ts is None:
                continue
            for kpos, (k, v) in enumerate((k, v) for k, v in row.items() if k.startswith("S_")):
                long.append({"file_name": file_name, "row_pos": pos, "key_pos": kpos, "station_id": sid,
                             "monitor_code": k, "timestamp": ts, "raw_value": as_text(v),
                             "value": reading(as_text(v))})
    if status is None:
        status = "loaded" if long else "no_measurements"
    out["status"] = status
    if status in ("bad_row", "no_measurements", "loaded"):
        out["total_rows"] = len(arr)
    if status in ("no_measurements", "loaded"):
        out["valid_rows"] = sum(1 for r in out["rows"] if DAY_FIRST.fullmatch(as_text(r.get("datetime")) or ""))
        out["measurements"] = len(long)
        out["monitors"] = len({r["monitor_code"] for r in long})
    out["long"] = long if status == "loaded" else []
    out["all_long"] = long
    return out
