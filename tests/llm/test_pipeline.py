"""The stages of the corpus pipeline on a small made-up table with awkward columns and rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from smogline.sources.paths import new_scratch_dir

COLUMNS = ["score", "text", "kept", "doc_id", "items", "text_key", "source", "n_chars", "document", "taken"]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared, item = prose(60), prose(20)
    texts = {i: prose(80) for i in range(40)}
    texts |= {50: texts[3], 51: texts[3] + " more", 60: prose(50) + " " + shared, 61: shared + " " + prose(50), 62: shared}
    texts |= {70: item, 80: None, 81: "", 82: None}
    texts |= {i: f"{prose(30)} vile scum {prose(30)}" for i in range(100, 400)}
    texts |= {i: prose(62) for i in range(400, 700)}
    rows = [(f"s{i}", text, "k", i, ["i"], 7, "ab"[i % 2], len(text or ""), "d", 9) for i, text in texts.items()]
    rows += [rows[5], rows[5], ("s", prose(80), "k", None, ["i"], 7, None, 5, "d", 9)]
    docs = spark.createDataFrame(rows, "score string, text string, kept string, doc_id bigint, items array<string>, text_key int, "
                                       "source string, n_chars int, document string, taken int").repartition(3)
    folder = new_scratch_dir(spark, "corpus")
    spark.createDataFrame([(i, int(100 <= i < 400), 1) for i in texts], "doc_id bigint, toxic int, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder, texts


def run(spark, stage, docs, folder) -> dict:
    found = stage(spark, docs, folder)
    assert found.columns == COLUMNS and stage(spark, docs.limit(0), folder).count() == 0
    rows = found.collect()
    assert all((r.kept, r["items"], r.text_key, r.document, r.taken) == ("k", ["i"], 7, "d", 9) for r in rows)
    return {i: [r for r in rows if r.doc_id == i] for i in {r.doc_id for r in rows}}


def test_toxic_documents_go(spark, corpus):
    docs, folder, texts = corpus
    found = run(spark, corpus_pipeline.drop_toxic, docs, folder)
    toxic = set(range(100, 400))
    assert len(set(found) & toxic) <= 3 and len((set(texts) | {None}) - toxic - set(found)) <= 3
    assert {80, 81, 82} <= set(found) and len(found[5]) == 3


def test_one_of_each_near_duplicate_stays(spark, corpus):
    docs, folder, texts = corpus
    found = run(spark, corpus_pipeline.drop_near_duplicates, docs, folder)
    assert set(found) == set(texts) - {50, 51} | {None} and len(found[5]) == 1


def test_shared_passages_are_cut(spark, corpus):
    docs, folder, texts = corpus
    found = run(spark, corpus_pipeline.cut_repeats, docs, folder)
    assert 62 not in found and 5 not in found and {80, 81, 82, None} <= set(found)
    assert found[60][0].text.strip() == texts[60][:50 * 7].strip() and found[60][0].n_chars == len(found[60][0].text)
    assert found[7][0].text == texts[7] and found[7][0].score == "s7"


def test_passages_are_cut_in_one_python_process_a_task(spark, corpus):
    docs, folder, _ = corpus
    cut = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_benchmark_documents_go(spark, corpus):
    docs, folder, texts = corpus
    found = run(spark, corpus_pipeline.drop_contaminated, docs, folder)
    assert set(found) == set(texts) - {70} | {None}


def test_mix_has_whole_documents(spark, corpus):
    docs, folder, texts = corpus
    rows = corpus_pipeline.mix(spark, docs, folder).collect()
    assert rows and all(r.text == texts.get(r.doc_id, r.text) and 0 < r.taken <= 2 * r.size for r in rows)
    assert {r.score for r in rows} <= {f"s{i}" for i in texts} | {"s"} and not {80, 81, 82} & {r.doc_id for r in rows}
    assert corpus_pipeline.mix(spark, docs.limit(0), folder).count() == 0
