"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row: dict, keys: list[str]):
    return tuple((0, "") if row[k] is None else (1, row[k]) for k in keys)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel=1e-9) -> None:
    """Same columns, same number of rows, and equal rows when matched by `keys`."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_rows = [{k: _norm(v) for k, v in r.items()} for r in actual.to_dict("records")]
    e_rows = [{k: _norm(v) for k, v in r.items()} for r in expected.to_dict("records")]
    if keys:
        a_rows.sort(key=lambda r: _key(r, keys))
        e_rows.sort(key=lambda r: _key(r, keys))
        a_keys = [_key(r, keys) for r in a_rows]
        assert len(set(a_keys)) == len(a_keys), "duplicate keys in the result"
    bad = [(x, y) for x, y in zip(a_rows, e_rows) if not all(_same(x[c], y[c], rel) for c in actual.columns)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
