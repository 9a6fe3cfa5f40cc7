"""Repeated passages, benchmark passages and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from smogline.llm import decontamination, nearduplicates, repeats
from smogline.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with shared passages, copies, edits, accents, nulls and repeated rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghéß") for _ in range(draw.randint(2, 7)))
    vocabulary = [word() for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passages = [prose(n) for n in (9, 14, 40, 45, 60)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        rows.append((i, "\n".join([prose(draw.randint(0, 50)), draw.choice(passages), prose(draw.randint(0, 50)),
                                   draw.choice(passages)[draw.randint(0, 30):]])))
    base = prose(150).split(" ")
    for i in range(100, 130):  # near copies of one text
        edited = list(base)
        for _ in range(draw.randint(0, 3)):
            edited[draw.randrange(len(edited))] = "Edited"
        rows.append((i, " ".join(edited)))
    rows += [(200, None), (201, ""), (202, "!!!"), (203, "!!!"), (204, "one"), (205, "One."), (206, "é" * 700),
             (207, "ab" * 3000), (None, prose(70)), (3, rows[3][1]), (3, rows[3][1]), (4, "another text for this id")]
    return rows


def test_repeated_bytes_go(spark, texts):
    window = 200
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    expected = Counter()
    for (doc_id, _), d in zip(texts, data, strict=True):
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        expected[doc_id, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").selectExpr("*", "1 as kept", "2 as start").repartition(5)
    got = repeats.remove_repeats(docs).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)").collect()
    assert Counter(map(tuple, got)) == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_texts_are_cut_once_whatever_is_filtered(spark):
    """Two made-up texts that are the same passage, and one of their own."""
    docs = spark.createDataFrame([(1, "ab " * 100), (2, "ab " * 100), (3, "alone")], "doc_id bigint, text string")
    left = repeats.remove_repeats(docs).where("n_removed < n_bytes")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, bytes(r.kept)) for r in left.collect()] == [(3, b"alone")]


def test_text_is_kept_without_halves_of_characters(spark):
    """Made-up texts of two-byte letters that share a passage beginning in the middle of a letter."""
    shared = "\u0439" + "ab " * 80  # its second byte is also that of the letter before the passage in the other text
    docs = spark.createDataFrame([(1, "one " + shared), (2, "two \u0479" + shared[1:]), (3, None)], "doc_id bigint, text string")
    kept = {r.doc_id: r.kept for r in repeats.remove_repeats(docs, as_text=True).collect()}
    assert kept == {1: "one ", 2: "two ", 3: ""}


def test_long_batches_take_little_memory():
    """Made-up text of 3 MB: anchors are found piece by piece, and hashes of all its bytes are held hardly twice."""
    letters = np.random.default_rng(1).integers(97, 123, 3 << 20, np.uint8).tobytes().decode()
    passage = letters[:60]
    texts = [letters[i:i + 2000] + passage for i in range(0, len(letters), 2000)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["doc_id", "text_key", "text"])

    def peak_mb(work) -> float:
        work()  # tables of powers are made once and stay
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak / 2**20

    none = np.zeros(0, np.uint64)
    assert peak_mb(lambda: [len(x) for x in repeats._emit_stretches(iter([batch]), 200, 48, none)]) < 40
    found = []
    assert peak_mb(lambda: found.extend(repeats._frequent_grams(iter([batch.select(["text"])]), 48))) < 70
    common = repeats.textbytes.SpanHasher(np.frombuffer(passage.encode(), np.uint8)).sliding(48)
    assert set(common.view(np.int64).tolist()) <= set(found[0]["gram"].to_pylist())


def test_levels_find_windows_of_different_batches():
    import numpy as np

    index = repeats.SuffixArrays()
    for i, part in enumerate(([1, 2], [3, 4], [5, 1], [6, 7], [4, 9])):
        index.add(np.array(part, np.uint64), np.array([2 * i, 2 * i + 1]))
        sizes = [level[0] for level in index.levels]
        assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == len(sizes)
    assert index.all_repeated().tolist() == [0, 3, 5, 8]


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_benchmark_words_are_found(spark, texts, block_bytes):
    items = [(str(i), " ".join(words_of(t)[5:5 + n])) for i, ((_, t), n) in enumerate(zip(texts[:12], (13, 30, 5, 1) * 3, strict=True))]
    items += [("7", items[0][1]), ("empty", ""), (None, "x"), ("none", None)]
    expected = Counter()
    for doc_id, text in texts:
        words = words_of(text)
        hit, found = set(), set()
        for item_id, item in items:
            w = words_of(item)
            n = min(13, len(w))
            if item_id is None or not n:
                continue
            runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        expected[doc_id, len(words), len(hit), ",".join(sorted(found)), 0 < len(hit) >= len(words) / 20] += 1
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").selectExpr("*", "0 as spans", "0 as n_hit")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes)
    got = found.selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',')", "contaminated").collect()
    assert Counter(map(tuple, got)) == expected


def test_nothing_matches_an_empty_benchmark(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert found.where("contaminated or n_hit > 0").count() == 0


def _overlap(a: str | None, b: str | None) -> float:
    bags = []
    for text in (a, b):
        w = words_of(text)
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    return (bags[0] & bags[1]).total() / max(1, (bags[0] | bags[1]).total())


def test_near_duplicates_share_a_class(spark, texts):
    texts = [(i, t) for i, (_, t) in enumerate(texts)]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(texts):
        for j, (_, b) in enumerate(texts[:i]):
            if a and b and (a == b or _overlap(a, b) >= 0.8):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    classes = defaultdict(int)
    for i in range(len(texts)):
        classes[root(i)] += 1
    docs = spark.createDataFrame([*texts, (None, None), (None, "one")], "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.class_id, r.class_size) for r in nearduplicates.near_duplicate_classes(docs).collect()}
    classes[root(next(i for i, t in texts if t == "one"))] += 1
    assert {i: got[i] for i in range(len(texts))} == {i: (root(i), classes[root(i)]) for i in range(len(texts))}
    assert nearduplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_among_texts_with_the_same_boilerplate(spark):
    """Made-up texts that overlap by 0.78 through their boilerplate; each has one copy that overlaps by 0.86."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(8))
    base = [word() for _ in range(200)]
    rows = []
    for i in range(80):
        text = base[:100] + [word() for _ in range(20)] + base[120:]
        copy = [word() if at in (20, 50, 160) else w for at, w in enumerate(text)]
        rows += [(i, " ".join(text)), (1000 + i, " ".join(copy))]
    assert _overlap(rows[0][1], rows[1][1]) >= 0.8 > _overlap(rows[0][1], rows[2][1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in nearduplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


def test_signatures_estimate_weighted_overlap():
    import numpy as np

    row = np.repeat([0, 1], 300)
    shingle = np.tile(np.arange(300, dtype=np.uint64) * 7919 + 5, 2)
    draw = np.random.default_rng(1)
    count = np.concatenate([draw.integers(1, 30, 300), draw.integers(1, 30, 300)])
    signature = nearduplicates.signatures(row, shingle, count, 2, 4096)
    exact = np.minimum(count[:300], count[300:]).sum() / np.maximum(count[:300], count[300:]).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04


def test_components(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (8, 7), (10, 10), (5, 1)] + [(100 + i, 101 + i) for i in range(40)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(1, 6), 1), 7: 7, 8: 7, 9: 7, **dict.fromkeys(range(100, 141), 100)}
