"""Vector codes and whitening against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from smogline.llm import bidiagonal, vectorcodes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, n string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors with repeats, ties, short ones, nulls and numbers that are not finite."""
    draw = random.Random(8)
    rows = [(i, [draw.randint(-9, 9) / 8 for _ in range(16)], draw.choice([None, 1, 1, 1, 2])) for i in range(5, 150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(40)]  # copies
    rows += [rows[7], rows[7], (None, rows[9][1], 2), (9, rows[11][1], 3), (1, [0.5] * 13, None), (2, [0.0] * 16, 4)]
    rows += [(0, None, 1), (3, [math.nan] * 16, 1), (4, [None] + [0.1] * 15, 1), (300, [math.inf] + [0.1] * 15, 1)]
    return [(*r, "x", "y") for r in rows]


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6):
    """The same codes with every part compared to every entry, in Python integers."""
    kept = [(i, e, label) for i, e, label, *_ in rows if e is not None and all(x is not None and math.isfinite(x) for x in e)]
    pieces = []
    for i, e, label in kept:
        whole = [math.floor(4096 * x) for x in e] + [0] * (16 - len(e))
        pieces.append((i, label, [tuple(whole[p * 2:p * 2 + 2]) for p in range(parts)]))
    first: dict[int, tuple] = {}
    for (i, e, _), (_, _, p) in zip(kept, pieces, strict=True):
        if i is not None and (i not in first or e < first[i][0]):
            first[i] = (e, p)
    start = [first[i][1] for i in sorted(first)[:entries]]
    books = [[s[p] for s in start] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda x, book: min((distance(x, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, _, x in pieces:
                members[nearest(x[p], books[p])[1]].append(x[p])
            for k, own in members.items():
                books[p][k] = tuple(sum(c) // len(own) for c in zip(*own, strict=True))
    coded = [(i, label, [nearest(x[p], books[p]) for p in range(parts)]) for i, label, x in pieces]
    by_label: dict[int | None, int] = defaultdict(int)
    for _, label, found in coded:
        by_label[label] += sum(d for d, _ in found)
    text = ",".join(str(c) for book in books for e in book for c in e)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    return sorted(((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), by_label[label])
                   for i, label, found in coded), key=key), hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_those_of_a_full_comparison(spark, vectors):
    expected, books_hash = plain_codes(vectors)
    codes, books = vectorcodes.compress_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(5))
    got = [tuple(r) for r in codes.select("vec_id", "code", "error", "label_error").collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1])) == expected
    assert vectorcodes.fingerprint(books) == books_hash


def test_tables_without_usable_vectors_have_no_codes(spark, vectors):
    for rows in ([], vectors[-4:]):
        codes, books = vectorcodes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert codes.count() == 0 and books.size == 0


def test_entry_tree_rules_out_only_farther_entries():
    draw = np.random.default_rng(2)
    for size, dimensions, spread in ((1, 2, 5), (2, 3, 5), (16, 2, 4), (16, 8, 4096), (60, 3, 30), (200, 2, 12)):
        entries = draw.integers(-spread, spread + 1, (size, dimensions))
        points = draw.integers(-spread - 2, spread + 3, (500, dimensions))
        distance = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, found = vectorcodes.EntryTree(entries).nearest(points)
        assert (entry == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_whitened_components(spark, vectors):
    rows = spark.createDataFrame(vectors, SCHEMA).repartition(7)
    kept = [(i, e) for i, e, *_ in vectors if e is not None and all(x is not None and math.isfinite(x) for x in e)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in e] + [0] * (16 - len(e)) for _, e in kept])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - sums / n) @ directions / np.sqrt(values)

    got = whitening.whitened_components(rows, components=5).toPandas()
    assert len(got) == 5 * len(kept) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-6
    expected = defaultdict(list)
    for (i, _), row, w in zip(kept, x.tolist(), white, strict=True):
        expected[i].append((sum((n * a - int(s)) ** 2 for a, s in zip(row, sums, strict=True)), w))
    for component, part in got.groupby("component"):
        k = component - 1
        assert part["explained"].iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-7)
        pairs = [(d, abs(w[k])) for found in expected.values() for d, w in found]
        assert sorted(part["deviation"]) == sorted(d for d, _ in pairs)
        assert np.allclose(sorted(part["whitened"].abs()), sorted(w for _, w in pairs), atol=1e-5)


def test_whitening_of_equal_vectors_and_of_none(spark, vectors):
    assert whitening.whitened_components(spark.createDataFrame([vectors[0]] * 3, SCHEMA)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([vectors[0], vectors[1], vectors[1]], SCHEMA)
    assert sorted(abs(r.whitened) for r in whitening.whitened_components(two).collect()) == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("name", ["random", "graded", "equal values", "few rows", "one hot", "zero"])
def test_singular_values_and_vectors(name):
    draw = np.random.default_rng(3)
    turned = lambda values: np.linalg.qr(draw.normal(size=(len(values),) * 2))[0] * values @ np.linalg.qr(draw.normal(size=(len(values),) * 2))[0]
    matrix = {"random": draw.normal(size=(40, 40)), "graded": draw.normal(size=(30, 30)) * np.logspace(0, -7, 30),
              "equal values": turned(np.repeat([3.0, 2.0, 1.0], (6, 10, 20))), "few rows": np.diag([3.0, 1, 0, 0, 0]),
              "one hot": np.eye(20) - 1 / 20, "zero": np.zeros((4, 4))}[name]
    values, vectors = bidiagonal.leading_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (expected > 1e-20).sum()
    assert np.allclose(values, expected[:len(values)], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * max(1, expected[0]))
