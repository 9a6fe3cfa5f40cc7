"""Trained scores, languages and neighbours against brute force and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from smogline.llm import extraction, language, neighbours, suffixtree, toxicity


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 1500)] + draw.normal(scale=0.4, size=(1500, 16))
    vectors[100:130] = vectors[100]  # copies, some of them queries
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16),
           (2004, [float("inf")] + [1.0] * 15), (2005, [1.0, 2.0]), (2006, []), (None, rows[0][1]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as score", "2 as ids")
    got: dict[int, list[tuple[int, int, float]]] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 10):
        scores = unit @ unit[i]
        best = sorted((j for j in range(1500) if j != i), key=lambda j: (-round(scores[j], 12), j))[:5]
        found = sorted(got[i])
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5] and all(abs(scores[j] - s) < 1e-12 for _, j, s in found)
        if i in range(100, 130):
            assert [j for _, j, _ in found] == [j for j in range(100, 106) if j != i][:5]
        hits += len({j for _, j, _ in found} & set(best))
    assert hits / (5 * 150) >= 0.9 and len(got) == 150
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_repeated_rows_hide_no_copies(spark):
    """Ids 0 to 5 share a vector, and every row occurs twice."""
    rows = [(i, [1.0, 0.0]) for i in range(6)] + [(i, [1.0, float(i)]) for i in range(6, 40)]
    table = spark.createDataFrame(rows + rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0").limit(1)).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[np.argsort(neighbours.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_suffix_tree_scores(spark):
    draw = np.random.default_rng(4)
    vocabulary = ["".join(draw.choice(list("aeioust"), 5)) for _ in range(60)]
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(0, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "Ünseen WORDS\x0bhere"), (None, "x"), rows[5]]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if i is not None and not held(i) for w in split(t))
    counts.update(w for i, t in rows if i is None for w in split(t))
    total, distinct = counts.total(), len(counts)
    expected = Counter()
    for i, t in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in split(t))
        expected[i, held(i), len(split(t)), sum(w in counts for w in split(t)), total, round(base, 6)] += 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "5 as score", "7 as n").repartition(3)
    for rare in (2e-7, 0.02):  # with few and with many words joined to their counts
        found = suffixtree.score_texts(docs, rare=rare).collect()
        assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                       for r in found) == expected
        assert all(r.score < 0 for r in found)
    long = [r for r in suffixtree.score_texts(docs).collect() if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in long) / sum(r.n_tokens for r in long) > -2.6  # 1.8 for the words themselves
    alone = suffixtree.score_texts(docs.limit(0).union(docs.where("doc_id = 403"))).first()
    assert alone.n_known in (0, 4) and math.isfinite(alone.score)
    assert suffixtree.score_texts(docs.limit(0)).count() == 0


def test_rare_contexts_count_in_any_corpus(spark):
    """Scores don't depend on which byte runs are common enough to be sent to the tasks."""
    draw = np.random.default_rng(9)
    vocabulary = ["".join(draw.choice(list("aeioustrn"), 6)) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(draw.choice(vocabulary, 40))) for i in range(200)], "doc_id bigint, text string")
    all_sent, few_sent = ({r.doc_id: r.score for r in suffixtree.score_texts(docs, rare=rare).collect()} for rare in (2e-7, 0.02))
    assert all(abs(all_sent[i] - few_sent[i]) < 1e-6 for i in range(200))


def test_next_bytes_have_a_total_chance_of_one():
    """All bytes after a context, known or not, seen after it or not."""
    import pyarrow as pa

    from smogline.llm import textbytes

    texts = pa.array(["the then there other", "this that the thin", "ten tins then"] * 20)
    depth = 3
    runs = np.concatenate([suffixtree.symbol_runs(c, textbytes.words(c, textbytes.NON_SPACE), depth)[0]
                           for c in textbytes.chunks(texts)])
    levels = []
    for d in range(depth + 1):
        keys, n = np.unique(runs & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True)
        _, where = np.unique(keys >> np.uint64(8), return_inverse=True)
        levels.append((keys[n > 5], n[n > 5], np.bincount(where, n)[where][n > 5]))
    tree = suffixtree.SuffixTree(levels, depth)
    for context in (b"\n\n\n", b" th", b"the", b"xyz", b"zen"):
        run = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** tree.score(run)).sum() - 1) < 1e-4


def test_toxic_words_are_learned(spark):
    """The words are made up: three of them mark a text as toxic wherever they stand."""
    draw = np.random.default_rng(6)
    vocabulary = ["".join(draw.choice(list("bcdefgilmnoprstu"), 6)) for _ in range(300)]
    texts, labels = [], []
    for i in range(900):
        words = list(draw.choice(vocabulary, draw.integers(5, 200)))
        if i % 3 == 0:
            words[draw.integers(0, len(words))] = str(draw.choice(["zargh", "vukk", "yobbik"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame([*texts, (2000, None), (2001, ""), (None, "x"), texts[0]], "doc_id bigint, text string")
    table = spark.createDataFrame([*labels, (2000, 1), (1, None), (None, 1), labels[0]], "doc_id bigint, toxic int")
    network = toxicity.train_network(docs, table)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.selectExpr("*", "'x' as score"), network).collect()}
    held = [i for i, _ in texts if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([found[i].predicted == (i % 3 == 0) for i in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert 2000 in found and found[2000].score == found[2001].score
    plain = toxicity.train_network(docs, table.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, plain).where("predicted = 1").count() == 0
    toxicity.score_toxicity(docs, toxicity.train_network(docs, table.limit(0))).count()


def small_inputs(draw, words: int = 50) -> toxicity.Inputs:
    """Made-up words with one to four runs of characters each."""
    n = draw.integers(1, 5, words)
    first_run = np.append(0, np.cumsum(n))
    return toxicity.Inputs(np.array([0, 300]), draw.integers(0, words, 300), draw.integers(0, 40, words).astype(np.uint64),
                           draw.integers(0, 60, first_run[-1]), first_run)


def plain_window_value(w: dict, inputs: toxicity.Inputs, window: list[int]) -> float:
    """The network word by word and number by number."""
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    vectors = []
    for i in window:
        word = inputs.word[i]
        runs = inputs.runs[inputs.first_run[word]:inputs.first_run[word + 1]]
        vectors.append(w["word"][inputs.rows[word]] + sum(w["runs"][r] for r in runs) / math.sqrt(len(runs)))
    states = [[], []]
    for out, way, order in ((states[0], "f", vectors), (states[1], "b", vectors[::-1])):
        state = np.zeros(len(w[f"state_{way}"]))
        for x in order:
            keep, reset, new = np.split(x @ w[f"in_{way}"] + w[f"gate_{way}"], 3)
            u_keep, u_reset, u_new = np.split(state @ w[f"state_{way}"], 3)
            keep, new = sigmoid(keep + u_keep), np.tanh(new + sigmoid(reset + u_reset) * u_new)
            state = keep * state + (1 - keep) * new
            out.append(state)
    both = [np.concatenate(x) for x in zip(states[0], states[1][::-1], strict=True)]
    weights = np.exp([x @ w["attend"] for x in both])
    return float(sum(a * x for a, x in zip(weights / weights.sum(), both, strict=True)) @ w["out"] + w["bias"][0])


def test_windows_against_a_plain_network():
    network, draw = toxicity.Network(), np.random.default_rng(8)
    inputs = small_inputs(draw)
    lengths = [24, 24, 3, 1, 10]
    at = np.array([[i * 30 + t if t < n else -1 for t in range(toxicity.WINDOW)] for i, n in enumerate(lengths)])
    for value, row, n in zip(network.window_values(inputs, at), at, lengths, strict=True):
        assert value == pytest.approx(plain_window_value(network.w, inputs, list(row[:n])), abs=1e-4)


def test_runs_are_cut_at_whole_characters():
    import pyarrow as pa

    from smogline.llm import textbytes

    texts = pa.array(["Straße 你好世界 ab", None, "xx 你好世 straße"])
    inputs = toxicity.Inputs.read(next(textbytes.chunks(texts)))
    runs = [set(inputs.runs_of(inputs.word[[i]])[0]) for i in range(inputs.first[-1])]
    assert list(inputs.first) == [0, 3, 3, 6]
    assert [len(x) for x in runs] == [4, 2, 1, 1, 1, 4]  # six, four, two, two, three and six characters
    assert runs[4] < runs[1] and runs[0] == runs[5]
    parts = [toxicity.Inputs.read(c) for c in textbytes.chunks(texts, limit=1)]
    joined = toxicity.Inputs.join(parts)
    assert len(parts) > 1 and list(joined.first) == [0, 3, 3, 6]
    assert [set(joined.runs_of(joined.word[[i]])[0]) for i in range(6)] == runs


def test_gradients_match_differences():
    network = toxicity.Network()
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    draw = np.random.default_rng(8)
    inputs = small_inputs(draw)
    there = np.arange(toxicity.WINDOW) < np.array([[24], [24], [3], [1], [10], [24]])
    at = np.where(there, draw.integers(0, 300, there.shape), -1)
    toxic = np.array([1, 0, 1, 0, 1, 0.0])

    def loss() -> float:
        p = [1 / (1 + math.exp(-plain_window_value(network.w, inputs, [i for i in row if i >= 0]))) for row in at]
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - np.array(p)))

    grads = network._gradients(inputs, at, toxic)
    for name in ("out", "attend", "bias", "in_f", "gate_b", "state_f", "state_b", "word", "runs"):
        value = network.w[name].reshape(-1)
        for i in range(0, min(len(value), 300), 5 if len(value) < 300 else 37):
            value[i] += 1e-3
            up = loss()
            value[i] -= 2e-3
            down = loss()
            value[i] += 1e-3
            assert (up - down) / 2e-3 == pytest.approx(grads[name].reshape(-1)[i], abs=2e-4)


PAGE = """<!DOCTYPE html><html lang="{lang}"><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><a href="/">Home</a><a href="/b">About</a></nav>{body}<footer>&copy; 2020 imprint</footer></body>"""


def test_main_text(spark):
    article = ("<h1>Head &amp; line</h1><p>One  <b>bo</b>ld\nsentence&nbsp;here.<br>Next<p>Unclosed &eacute; &lt;tag&gt; a < b"
               "<div class='cookie-notice'>We use <p>cookies</p></div><ul><li>first point of it</li><li>second</li></ul>"
               "<form>Search <input name=q></form><!-- hidden <p>no</p> --><div id=comments><p>Nice post!</p></div>")
    text = "Head & line\nOne bold sentence here. Next\nUnclosed é <tag> a < b\nfirst point of it\nsecond"
    plain = "<div class=content><p>" + "Many words stand in this long paragraph. " * 5 + "</p><p>And some more.</p></div>"
    side = "<div class='sidebar'><a href=x>One link</a> <a href=y>Another link</a></div>"
    pages = [(1, PAGE.format(lang="en", body=f"<article>{article}</article>")), (2, PAGE.format(lang="en", body=side + plain)),
             (3, None), (4, ""), (5, "just text"), (6, "<p"), (7, "<nav><a>menu</a></nav>"),
             (8, PAGE.format(lang="en", body="<main>" + "<p>" + "word " * 50_000 + "</main>"))]
    found = extraction.extract_text(spark.createDataFrame(pages * 2, "page_id bigint, html string").selectExpr("*", "1 as text"))
    got = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    assert got[1] == (text, len(text))
    assert got[2][0] == ("Many words stand in this long paragraph. " * 5).strip() + "\nAnd some more."
    assert [got[i] for i in (3, 4, 6, 7)] == [("", 0)] * 4 and got[5] == ("just text", 9)
    assert got[8][0] == ("word " * 50_000).strip() and found.count() == 2 * len(pages)


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "search-results"])
def test_names_about_the_surroundings_hide_nothing(name):
    body = "<p>Many words stand in this long paragraph.</p><p>Some more of them follow here.</p>"
    page = PAGE.format(lang="en", body=f"<div class='{name}'>{body}</div><div class='site-sidebar'>Beside it</div>")
    assert extraction.main_text(page, {}) == "Many words stand in this long paragraph.\nSome more of them follow here."


def test_text_is_taken_by_whole_elements():
    """Short blocks at the edge and blocks that start with a link belong to the article."""
    article = "<div><p>Short.</p><p><a>Jane Doe</a> wrote a text with quite some words in it.</p><p>End</p></div>"
    page = PAGE.format(lang="en", body=f"{article}<div><a>Other page</a></div>")
    assert extraction.main_text(page, {}) == "Short.\nJane Doe wrote a text with quite some words in it.\nEnd"


def test_quoted_attributes_end_no_tag():
    page = """<p><img alt="a > b" src=x>One two three <b title='c>d'>four</b> five</p><p don't>It's six seven eight</p>"""
    assert extraction.main_text(page, {}) == "One two three four five\nIt's six seven eight"


def test_best_span_against_all_spans():
    draw = np.random.default_rng(1)
    for _ in range(300):
        scores = [float(x) for x in draw.integers(-5, 5, draw.integers(0, 12))]
        start, end = extraction.best_span(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max(sums, default=0)


def test_languages(spark):
    """Text decides; where there is none, the declaration, the host and the domain do."""
    samples = {"en": "the house is on the hill and they were there with the others",
               "de": "das haus steht auf dem hügel und sie waren dort mit den anderen"}
    texts = spark.createDataFrame([(t, k) for k, t in samples.items()] * 30 + [(None, "en"), ("x", None)], "text string, lang string")
    pages = []
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        pages.append((i, f"https://www.{lang}{i % 4}.{lang}/x", f"<html lang={lang}>", samples[lang]))
    pages += [(200, "https://www.de0.de/a", "<html>", ""), (201, "https://new.de0.de/", None, None), (202, None, "<html lang='de-AT'>", ""),
              (203, "nonsense", "<html lang=xx>", samples["de"]), (204, None, None, None), (204, None, None, None)]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    found = language.identify_languages(pages, *language.learn_languages(texts))
    got = {r.page_id: r.lang for r in found.collect()}
    assert all(got[i] == ("de" if i % 3 == 0 else "en") for i in range(120))
    assert [got[i] for i in range(200, 205)] == ["de", "de", "de", "de", "en"] and found.count() == 126
    assert language.identify_languages(pages, *language.learn_languages(texts.limit(0))).where("lang is null").count() == 126
    assert language.identify_languages(pages.limit(0), *language.learn_languages(texts)).count() == 0
