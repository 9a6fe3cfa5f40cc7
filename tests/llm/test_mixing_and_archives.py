"""Source mixes and web archives."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from smogline.llm import mixing, queries, warc
from smogline.sources.paths import new_scratch_dir


def _targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share 150% of all words by weight, cutting at twice a source's size until nothing is left to share."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [n for n in names if n not in full]
        share = {n: left * weight[n] / sum(weight[m] for m in rest) for n in rest}
        over = [n for n in rest if share[n] > 2 * sizes[n]]
        if not over:
            return full | share
        for n in over:
            full[n] = 2.0 * sizes[n]
            left -= full[n]


@pytest.mark.parametrize("slices", [1, 64])
def test_sources_meet_their_targets(spark, slices):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a"] * 12 + ["b", "c", "Z", "é", "\U0001F600", None])) for i in range(600)]
    rows += [(700, None, "a"), (701, "", "empty"), (None, "one two", "a"), (None, "one two", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as target", "2 as _part")
    quality = F.when(F.col("doc_id") % 2 == 0, 3.0)
    found = mixing.mix_sources(docs, quality=quality, slices=slices).orderBy("doc_id", "taken").collect()
    sizes: dict[str | None, int] = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = _targets(sizes)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        part = [r for r in found if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in part} == {(size, round(targets[source], 6))}
        assert abs(sum(r.taken for r in part) - targets[source]) <= 2
        # Whole epochs come first: the times a document is taken differ by one at most.
        assert all(int(targets[source] / size) * r.size <= r.taken <= 2 * r.size for r in part if size)
    again = mixing.mix_sources(docs.repartition(7), quality=quality, slices=slices).orderBy("doc_id", "taken").collect()
    assert [(r.doc_id, r.taken) for r in again] == [(r.doc_id, r.taken) for r in found]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_likelier(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a b' as text", "'s' as source")
    mix = mixing.mix_sources(docs, share=0.3, quality=F.when(F.col("doc_id") < 2000, 5.0).otherwise(1.0))
    good, bad = (mix.where(f"taken > 0 and doc_id {x} 2000").count() for x in ("<", ">="))
    assert good > 3 * bad > 0


def test_the_mix_prefers_documents_labelled_good(spark, tmp_path):
    """A source of 3000 documents, a third each good, poor and unlabelled, is taken in part."""
    docs = spark.range(3300).selectExpr("id as doc_id", "'a b' as text", "if(id < 3000, 'b', 'a') as source", "'en' as lang")
    labels = spark.range(2000).selectExpr("id as doc_id", "int(id < 1000) as quality", "0 as toxic")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.union(labels).write.parquet(f"{tmp_path}/labels.parquet")
    for mix in (queries.source_mix(spark, str(tmp_path)), corpus_pipeline.mix(spark, docs, str(tmp_path))):
        times = {r.kind: r.times for r in mix.where("source = 'b'").groupBy(F.floor(F.col("doc_id") / 1000).alias("kind"))
                 .agg((F.sum("taken") / 2).alias("times")).collect()}
        assert times[0] > times[2] + 50 > times[1] + 100


def test_archives_round_trip(spark):
    """Payloads that hold the start of a record, copies of all sizes, nulls and repeated rows."""
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: {}\r\n\r\n"
    long, short = "ß" * 600, "é" * 400
    rows = [(1, "http://a/", long), (2, "http://b/", long), (5, None, long), (3, "u\r\nWARC-Type: x", short), (4, "u", short),
            (6, "u", None), (7, "u", ""), (None, "u", "no id"), (8, "u", "x\r\n\r\n" + fake.format(3) + "abc\r\n\r\ny"),
            (9, "u", fake.format(10_000_000)), (10, "u", "\r\n\r\n" + fake.format(0) * 3), (11, "u", "WARC/1.1\r\n" * 50),
            (12, "u", "z" * 20_000), (12, "u", "z" * 20_000), (13, "u", fake.format(0) + "\r\n\r\n" + fake.format(40) + "tail")]
    rows += [(i, "u", f"page {i} " + fake.format(i % 90) * (i % 4)) for i in range(100, 160)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as digest").repartition(3)
    folder = new_scratch_dir(spark, "test-warc")
    warc.write_archives(pages, folder, records_per_file=20)
    got = sorted(((r.page_id is None, r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                   None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()), key=str)
    expected = []
    for page_id, _, text in rows:
        data = (text or "").encode()
        refers = 5 if page_id in (1, 2) else None
        expected.append((page_id is None, page_id or 0, len(data), hashlib.sha1(data).hexdigest(),
                         "revisit" if refers else "response", refers, None if refers else data))
    assert got == sorted(expected, key=str)
    empty = new_scratch_dir(spark, "test-warc")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
