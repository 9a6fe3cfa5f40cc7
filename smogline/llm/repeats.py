"""Removing passages that occur more than once, with a logarithmic family of suffix arrays.

A byte goes if it lies in a string of 200 bytes that also starts anywhere
else. To bring equal strings together without shuffling every position of
the corpus, each 200-byte window is filed under its anchor: of the 48-byte
strings in it, the one with the smallest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a text yields one
row per stretch of windows with the same anchor. Strings that a sample
shows to be common come last in this choice. A line that stands in a third
of all texts thus is an anchor only for windows that hold nothing else, and
those are counted before they are shuffled.

Most anchors occur once and are done with. Stretches that are repeated as a
whole are repeated passages. Only where texts agree in part, the bytes
around the anchor are gathered and compared window by window: each batch
gets a suffix array, and arrays of equal size are merged, which finds the
windows they have in common. As only equality over 200 bytes matters, the
suffixes are ordered by a hash of their first 200 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm import textbytes
from smogline.sources.paths import materialize

WINDOW_BYTES = 200
ANCHOR_BYTES = 48
SAMPLE_TEXTS, COMMON_SHARE = 2000, 0.01
_STEP = 4 << 20
_COMMON = np.uint64(1 << 63)

_STRETCH = "doc_id bigint, text_key bigint, start bigint, n int, anchor bigint, whole bigint, common boolean"


def stretches(data: np.ndarray, offsets: np.ndarray, window: int, gram: int,
              common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of windows with the same anchor: start, number of windows, anchor, hash of all bytes, common.

    `offsets` are the ends of the texts in `data`; no window spans two texts.
    `common` are the hashes of common strings, in order.
    """
    likely = np.zeros(1 << 20, bool)
    likely[common & np.uint64(len(likely) - 1)] = True
    for base in range(0, max(len(data) - window + 1, 0), _STEP):
        part = data[base:base + _STEP + window - 1]
        hasher = textbytes.SpanHasher(part)
        grams = hasher.sliding(gram)
        # The smallest hash, the leftmost of equal ones; positions fill the low half.
        ranked = grams >> np.uint64(1) & np.uint64(0x7FFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        known = np.flatnonzero(likely[grams & np.uint64(len(likely) - 1)])
        known = known[np.isin(grams[known], common)]
        ranked[known] |= _COMMON
        lowest = textbytes.sliding_min(ranked, window - gram + 1)
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if not len(anchor):
            continue
        whole = np.ones(len(anchor), bool)
        for end in offsets[np.searchsorted(offsets, base, side="right"):np.searchsorted(offsets, base + len(part))] - base:
            whole[max(end - window + 1, 0):end] = False
        start = np.flatnonzero(whole & np.append(True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]))
        last = np.flatnonzero(whole & np.append((anchor[1:] != anchor[:-1]) | ~whole[1:], True))
        yield start + base, last - start + 1, grams[anchor[start]], hasher(start, last + window), lowest[start] >= _COMMON


def _frequent_grams(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings of `gram` bytes that occur often in all texts of the batches together."""
    grams = [np.zeros(0, np.uint64)]
    for batch in batches:
        for chunk in textbytes.chunks(batch.column(0), textbytes.SMALL_CHUNK_BYTES):
            grams.append(textbytes.SpanHasher(chunk.data).sliding(gram))
    grams = np.concatenate(grams)
    grams.sort()  # in place: every byte of text has a hash, so copies of them are large
    more = max(3, int(np.ceil(COMMON_SHARE * SAMPLE_TEXTS))) - 1
    found = np.unique(grams[more:][grams[more:] == grams[:max(len(grams) - more, 0)]])
    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])


def _common_strings(docs: DataFrame, gram: int) -> np.ndarray:
    """Hashes of the strings of `gram` bytes that are common in about SAMPLE_TEXTS texts."""
    one_in = max(1, docs.count() // SAMPLE_TEXTS)
    sample = docs.where(F.pmod(F.xxhash64("text_key"), F.lit(one_in)) == 0) if one_in > 1 else docs
    return np.sort(sample.select("text").repartition(1).mapInArrow(lambda x: _frequent_grams(x, gram), "gram bigint").toArrow()["gram"]
                   .to_numpy().view(np.uint64))


def _emit_stretches(batches: Iterator[pa.RecordBatch], window: int, gram: int,
                    known: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textbytes.chunks(batch.column(2), textbytes.SMALL_CHUNK_BYTES):
            for start, n, anchor, whole, common in stretches(chunk.data, chunk.offsets, window, gram, known):
                row = np.searchsorted(chunk.offsets, start, side="right") - 1
                where = pa.array(row + chunk.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(where), batch.column(1).take(where), pa.array(start - chunk.offsets[row]),
                     pa.array(n.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(common)], ["doc_id", "text_key", "start", "n", "anchor", "whole", "common"])


class SuffixArrays:
    """Sorted arrays of window hashes in levels of geometrically growing size."""

    def __init__(self):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # batches held, hashes, position of each
        self.repeated: list[np.ndarray] = []

    def _distinct(self, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by hash; note the places of equal hashes and keep one of each."""
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        equal = hashes[1:] == hashes[:-1]
        self.repeated.append(places[np.append(equal, False) | np.append(False, equal)])
        first = np.append(True, ~equal)[:len(hashes)]
        return hashes[first], places[first]

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        self.levels.append((1, *self._distinct(hashes, places)))
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            self._merge()

    def _merge(self) -> None:
        (n, *a), (m, *b) = self.levels.pop(), self.levels.pop()
        self.levels.append((n + m, *self._distinct(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))))

    def all_repeated(self) -> np.ndarray:
        """Places of all windows that occur more than once, in order."""
        while len(self.levels) > 1:
            self._merge()
        return np.unique(np.concatenate(self.repeated)) if self.repeated else np.zeros(0, np.int64)


def _shared_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges (doc_id, text_key, start, end) repeated among the stretches of a task."""
    index, names, starts, places, total = SuffixArrays(), [], [], [], 0
    for batch in batches:
        names.append(batch.select([0, 1]))
        starts.append(batch.column(2).to_numpy())
        for chunk in textbytes.chunks(batch.column(3)):
            hashes = textbytes.SpanHasher(chunk.data).sliding(window)
            n = np.diff(chunk.offsets) - window + 1
            inside = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            index.add(hashes[inside + np.repeat(chunk.offsets[:-1], n)], np.arange(total, total + len(inside)))
            places.append(n)
            total += len(inside)
    found = index.all_repeated()
    if not len(found):
        return
    edges = np.concatenate([[0], np.cumsum(np.concatenate(places))])
    row = np.searchsorted(edges, found, side="right") - 1
    new = np.append(True, (np.diff(found) > 1) | (np.diff(row) > 0))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(found)) - 1
    at = np.concatenate(starts)[row[first]] - edges[row[first]]
    named = pa.Table.from_batches(names).take(pa.array(row[first]))
    yield from pa.table([named.column(0), named.column(1), pa.array(at + found[first]),
                         pa.array(at + found[last] + window)], ["doc_id", "text_key", "start", "end"]).to_batches()


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = ANCHOR_BYTES) -> DataFrame:
    """Byte ranges of repeated strings: doc_id, text_key, start, end. Ranges of a text may overlap.

    `docs` has doc_id, text_key (a hash of the text) and text.
    """
    common = _common_strings(docs, gram)
    found = materialize(docs.select("doc_id", "text_key", "text").mapInArrow(
        lambda x: _emit_stretches(x, window, gram, common), _STRETCH), "repeat-stretches")
    alike = Window.partitionBy("anchor", "whole")
    rare = (found.where("not common")
            .withColumn("copy", F.row_number().over(alike.orderBy("doc_id", "text_key", "start")))
            .withColumn("copies", F.count(F.lit(1)).over(alike))
            .withColumn("all", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
            .where("all > 1").drop("whole", "common"))
    rare = materialize(rare, "repeat-anchors")
    place = F.struct("doc_id", "text_key", "start", "n")
    frequent = materialize(found.where("common").groupBy("anchor", "whole")
                           .agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")), "repeat-common")
    repeated = found.where("common").join(frequent.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    columns = ["doc_id", "text_key", "start", (F.col("start") + F.col("n") + window - 1).alias("end")]
    whole = rare.where("copies > 1").select(*columns).union(repeated.select(*columns))

    # One copy of each stretch that shares its anchor with others has its bytes compared.
    kinds = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    partial = (rare.where("copy = 1 and copies < all").select("doc_id", "text_key", "start", "n", "anchor")
               .union(frequent.withColumn("kinds", kinds).where("kinds > 1").select("first.*", "anchor"))
               .groupBy("doc_id", "text_key")
               .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("parts")))
    data = F.col("text").cast("binary")
    cut = F.transform("parts", lambda x: F.struct(
        x["anchor"].alias("anchor"), x["start"].alias("start"),
        F.substring(data, (x["start"] + 1).cast("int"), x["n"] + (window - 1)).alias("bytes")))
    shared = (_with_text(docs, partial, "inner").select("doc_id", "text_key", F.explode(cut).alias("x"))
              .select("doc_id", "text_key", "x.start", "x.bytes", "x.anchor")
              .repartition("anchor").drop("anchor")
              .mapInArrow(lambda x: _shared_windows(x, window), "doc_id bigint, text_key bigint, start bigint, end bigint"))
    return whole.union(shared)


def _with_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    return docs.join(found, (F.coalesce("doc_id", F.lit(-1)) == F.coalesce("_doc", F.lit(-1)))
                     & (F.col("text_key") == F.col("_key")), how).drop("_doc", "_key")


def _cut(texts: pa.Array, spans: pa.Array, as_text: bool) -> pa.Array:
    removed, n_spans, kept = [], [], []
    for data, ranges in zip(texts.cast(pa.large_binary()), spans.to_pylist(), strict=True):
        if not ranges:
            removed.append(0)
            n_spans.append(0)
            kept.append(None)
            continue
        data = data.as_buffer()
        pieces, at, n = [], 0, 0
        for start, end in sorted((x["start"], x["end"]) for x in ranges):
            if start > at or not n:
                pieces.append(data[at:start])
                n += 1
            at = max(at, end)
        pieces.append(data[at:])
        left = b"".join(pieces)
        removed.append(len(data) - len(left))
        n_spans.append(n)
        kept.append(left.decode("utf-8", "ignore") if as_text else left)
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
                                       pa.array(kept, pa.string() if as_text else pa.binary())],
                                      ["n_removed", "n_spans", "kept"])


@F.arrow_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return _cut(texts, spans, as_text=False)


@F.arrow_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "string"))
def _cut_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return _cut(texts, spans, as_text=True)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = ANCHOR_BYTES, as_text: bool = False) -> DataFrame:
    """Add n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes) to `docs`.

    `docs` has doc_id and text. Strings are judged on the texts as given;
    copies within one text count too, and all copies go. Null and empty
    texts, and texts shorter than `window` bytes, keep everything. Repeated
    rows are copies of each other. A cut may fall inside a character; with
    `as_text`, `kept` is text without the stray bytes of such characters.
    Columns named like a new one are replaced.
    """
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    spans = (repeated_spans(docs, window, gram).groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    cut, kind = (_cut_text, "string") if as_text else (_cut_bytes, "binary")
    # Only texts that lose something go through Python.
    text = F.when(F.col("_spans").isNotNull(), F.col("text"))
    return (_with_text(docs, spans, "left")
            # Otherwise a filter on the results cuts every text again, in a Python process of its own.
            .withColumn("_cut", cut.asNondeterministic()(text, "_spans"))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
            .withColumn("n_removed", F.col("_cut.n_removed")).withColumn("n_spans", F.col("_cut.n_spans"))
            .withColumn("kept", F.coalesce("_cut.kept", F.col("text").cast(kind), F.lit("").cast(kind)))
            .drop("_cut", "_spans", "text_key"))
