"""Repeated lines against a plain version and against SQL."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from smogline.llm import queries, repeatedlines
from smogline.llm.skew import join_groups

SQL = Path(repeatedlines.__file__).with_name("repeated_lines.sql")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with shared lines in several spellings, nulls, repeated rows and a long text."""
    draw = random.Random(4)
    shared = ["All rights reserved.", " ALL RIGHTS RESERVED.\t", "short one", "Überall gleiche Zeile", "überall gleiche Zeile",
              "", "   ", "exactly 10", "\x0bexactly 10\r", "a line\x00with a zero"]
    rows: list[tuple[int | None, str | None]] = [
        (i, "\n".join(draw.choice([*shared, f"line {i} {draw.random()}"]) for _ in range(draw.randint(1, 9)))) for i in range(60)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (None, "All rights reserved.\nonly here, twice\nonly here, twice"), (None, "Nowhere else at all"),
             (5, rows[5][1]), (5, rows[5][1]), (6, "another text of document 6\nAll rights reserved."),
             (95, "\n".join(f"number {i % 7000} of a long text" for i in range(20_000))), (96, "number 3 of a long text\n")]
    return rows


def plain(rows: list[tuple], min_documents: int = 2) -> Counter:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    order = lambda i: (i is None, i or 0)
    seen = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc_id)
    gone = lambda doc_id, line: (len(k := key(line)) >= 10 and len(seen[k]) >= min_documents and doc_id != min(seen[k], key=order))
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(doc_id, line)]
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


@pytest.mark.parametrize("min_documents", [2, 5])
def test_repeated_lines_go(spark, texts, min_documents):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").selectExpr("*", "'x' as line", "1 as kept", "2 as place").repartition(5)
    got = repeatedlines.drop_repeated_lines(docs, min_documents)
    assert Counter(map(tuple, got.select("doc_id", "n_lines", "n_dropped", "kept").collect())) == plain(texts, min_documents)
    assert {"line", "place", "text"} < set(got.columns)
    assert repeatedlines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_equals_sql(spark, data_root):
    folder = data_root / "sf0.001"
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = sorted(duckdb.sql(SQL.read_text()).fetchall())
    assert sorted(map(tuple, queries.distinct_lines(spark, str(folder)).collect())) == expected


def test_large_and_small_groups_are_joined_alike(spark):
    rows = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then null when id % 3 = 1 then -1 else id end as key")
    groups = rows.groupBy("key").count()
    joined = join_groups(rows, groups, ["key"], "count")
    assert joined.count() == 3000 and joined.where("coalesce(key, -1) = -1 and count != 1000").isEmpty()
