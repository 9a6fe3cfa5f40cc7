"""Finding benchmark passages in training documents by winnowing.

A passage counts when 13 consecutive words of a benchmark item (or all
words of a shorter item) occur in a document. Of the word 5-grams in such
a window the one with the smallest hash is its fingerprint, so equal
windows always have equal fingerprints. Documents are first held against
the fingerprints of all items; where one matches, the whole window is
compared, and matches that touch or overlap grow into one hit.

The benchmark is split into blocks of bounded size, and each block is sent
to the tasks that read the documents. Documents are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm import textbytes
from smogline.sources.paths import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 5
BLOCK_BYTES = 16 << 20  # benchmark text per block
_FILTER_BITS = 20

_MATCH = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Smallest 5-gram hash in each 13-word window."""
    return textbytes.sliding_min(textbytes.run_hashes(hashes, GRAM_WORDS), WINDOW_WORDS - GRAM_WORDS + 1)


@dataclass
class _Windows:
    """Benchmark windows of one length: their hashes in order, the item of each, and a quick filter."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    filter: np.ndarray

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of `hashes` (one per document window) that may match."""
        keys = _fingerprints(hashes) if self.length == WINDOW_WORDS else textbytes.run_hashes(hashes, self.length)
        return np.flatnonzero(self.filter[keys & np.uint64(len(self.filter) - 1)])


class BenchmarkIndex:
    """The windows of some benchmark items, ready to be looked up."""

    def __init__(self, item_ids: list[str], texts: list[str]):
        self.ids = np.array(item_ids, dtype=object)
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        row = 0
        for chunk in textbytes.chunks(pa.array(texts, pa.string())):
            words = textbytes.words(chunk, textbytes.ALPHANUMERIC)
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                if b > a:
                    hashes, length = words.hashes[a:b], min(WINDOW_WORDS, int(b - a))
                    runs = textbytes.run_hashes(hashes, length)
                    keys = _fingerprints(hashes) if length == WINDOW_WORDS else runs
                    found.setdefault(length, []).append((runs, keys, np.full(len(runs), row)))
                row += 1
        self.windows = []
        for length, parts in sorted(found.items()):
            runs, keys, items = (np.concatenate(x) for x in zip(*parts, strict=True))
            bits = max(_FILTER_BITS, int(len(keys)).bit_length() + 4)
            known = np.zeros(1 << bits, bool)
            known[keys & np.uint64(len(known) - 1)] = True
            order = np.argsort(runs, kind="stable")
            self.windows.append(_Windows(length, runs[order], items[order], known))

    def match(self, texts: pa.Array) -> pa.Array:
        """Per text: number of words, word ranges hit (start, end, start, ...) and ids of the items found."""
        n_words, spans, items = [], [], []
        for chunk in textbytes.chunks(texts):
            words = textbytes.words(chunk, textbytes.ALPHANUMERIC)
            n_words.append(np.diff(words.first))
            hits: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
            for w in self.windows:
                at = w.possible(words.hashes)
                at = at[at + w.length <= words.first[np.searchsorted(words.first, at, side="right")]]
                # The rest of each window: its words hashed in full.
                full = np.zeros(len(at), np.uint64)
                for i in range(w.length):
                    full = full * np.uint64(textbytes.RADIX) + words.hashes[at + i]
                full = textbytes.mix(full)
                low, high = np.searchsorted(w.hashes, full), np.searchsorted(w.hashes, full, side="right")
                at, low, high = (x[high > low] for x in (at, low, high))
                rows = np.searchsorted(words.first, at, side="right") - 1
                cuts = np.flatnonzero(np.diff(rows)) + 1
                for part in np.split(np.arange(len(at)), cuts) if len(at) else ():
                    ranges = {(int(a), int(b)) for a, b in zip(low[part], high[part], strict=True)}
                    named = np.concatenate([w.items[a:b] for a, b in ranges])
                    hits.setdefault(int(rows[part[0]]), []).append(
                        (at[part] - words.first[rows[part[0]]], w.length, np.unique(named)))
            for row in range(len(chunk)):
                parts = hits.get(row)
                spans.append(_merge([(s, s + n) for starts, n, _ in parts for s in starts]) if parts else [])
                items.append(sorted({str(self.ids[i]) for _, _, named in parts for i in named}) if parts else [])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(spans, pa.list_(pa.int64())),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])


def _merge(ranges: list[tuple[int, int]]) -> list[int]:
    """Union of ranges as one flat list of starts and ends."""
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], int(end))
        else:
            flat += [int(start), int(end)]
    return flat


@F.arrow_udf(T.ArrayType(T.LongType()))
def _union_spans(spans: pa.Array) -> pa.Array:
    return pa.array([_merge(list(zip(x[::2], x[1::2], strict=True))) for x in spans.to_pylist()], pa.list_(pa.int64()))


def _matcher(index: BenchmarkIndex):
    @F.arrow_udf(_MATCH)
    def match(texts: pa.Array) -> pa.Array:
        return index.match(texts)

    return match


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add n_words, n_hit, n_items, items (ids found) and contaminated to `docs` (doc_id, text, ...).

    A word is hit if it lies in any occurrence of a benchmark window. A
    document is contaminated if at least one word in twenty is hit. Null
    and empty texts have no words. Benchmark items without an id or without
    words match nothing; an empty benchmark leaves all documents clean.
    Repeated rows are judged alike; columns named like a new one are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1

    def index(block: int) -> BenchmarkIndex:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows])

    if blocks == 1:
        matched = docs.withColumn("_match", _matcher(index(0))("text"))
    else:
        matched = _match_blocks(docs, map(index, range(blocks)))
    spans = F.col("_match.spans")
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, x: x - total)
    return (matched.withColumn("n_words", F.col("_match.n_words"))
            .withColumn("n_hit", n_hit)  # ends minus starts: the signs alternate over an even number of values
            .withColumn("items", F.col("_match.items"))
            .withColumn("n_items", F.size("items").cast("bigint"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .drop("_match"))


def _match_blocks(docs: DataFrame, indexes) -> DataFrame:
    """One pass over the documents per block; only documents with hits are kept between the passes."""
    docs = docs.withColumn("_text_key", F.xxhash64("text"))
    found = None
    for index in indexes:
        hits = (docs.select("doc_id", "_text_key", _matcher(index)("text").alias("m"))
                .where(F.size("m.items") > 0).dropDuplicates(["doc_id", "_text_key"]))
        hits = materialize(hits, "benchmark-hits")
        found = hits if found is None else found.union(hits)
    found = (found.groupBy(F.col("doc_id").alias("_doc"), F.col("_text_key").alias("_key"))
             .agg(_union_spans(F.flatten(F.collect_list("m.spans"))).alias("_spans"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("m.items")))).alias("_items")))
    found = materialize(found, "benchmark-found")
    counted = _matcher(BenchmarkIndex([], []))("text")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("_text_key").eqNullSafe(F.col("_key"))
    return (docs.withColumn("_count", counted).join(found, same, "left")
            .withColumn("_match", F.struct(F.col("_count.n_words").alias("n_words"),
                                           F.coalesce("_spans", "_count.spans").alias("spans"),
                                           F.coalesce("_items", "_count.items").alias("items")))
            .drop("_count", "_text_key", "_doc", "_key", "_spans", "_items"))
