"""Language-model scores from a probabilistic suffix tree over bytes.

A text is read as its words, each followed by a space, and one end mark.
The probability of the next byte depends on the longest known context (the
bytes before it). A context is kept only if it is frequent and its next
bytes differ clearly from those of the next shorter context. Each
distribution is smoothed with that of the shorter context, so every text
has a positive probability, unseen words included.

Counting runs over the whole corpus in Spark, and so does the tree: each
task builds the part for some contexts and scores all byte runs that end
in them. A context counts from `LEAST` occurrences on, however large the
corpus is. Only the scores of byte runs and the counts of words that make up
at least the share `RARE` of the corpus are sent to the tasks, which bounds
their size (at most 1 / RARE entries each). Rarer runs and words are joined
to their scores and counts instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm import textbytes
from smogline.sources.paths import materialize

DEPTH = 5
LEAST = 2
RARE = 2e-7
TASK_RUNS = 500_000
SMOOTHING = 4.0
DIVERGENCE = 8.0  # log-likelihood that a context must gain over the shorter one
_END, _SPACE = 10, 32
_RUNS, _WORDS, _HELD_OUT_RUNS = 0, 1, 2


class HashTable:
    """Unsigned 64-bit keys to row numbers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        self.keys = keys
        left, at = np.arange(len(keys), dtype=np.int32), textbytes.mix(keys) & self.mask
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is missing."""
        out = np.full(len(keys), -1, np.int32)
        if not len(self.keys):
            return out
        left, at = None, textbytes.mix(keys) & self.mask
        while True:
            row = self.slots[at]
            wanted = keys if left is None else keys[left]
            same = (self.keys[row] == wanted) & (row >= 0)
            if left is None:
                out[same] = row[same]
                left = np.flatnonzero(~same & (row >= 0))
                at = at[left]
            else:
                out[left[same]] = row[same]
                on = ~same & (row >= 0)
                left, at = left[on], at[on]
            if not len(left):
                return out
            at = (at + np.uint64(1)) & self.mask


def symbol_runs(chunk: textbytes.Chunk, words: textbytes.Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the texts with the `depth` bytes before it, packed into one number; and each text's end.

    The newest byte is the lowest. Before the first word stand end marks.
    """
    inside = textbytes.NON_SPACE[chunk.data]
    at = np.flatnonzero(inside)
    n_words = np.diff(words.first)
    letters = np.diff(np.searchsorted(at, chunk.offsets))
    lengths = letters + n_words + 1
    ends = np.cumsum(lengths + depth)  # each text begins with `depth` end marks
    out = np.full(int(ends[-1]), _SPACE, np.uint8)
    before = ends - lengths
    out[np.repeat(before, depth) - np.tile(np.arange(1, depth + 1), len(chunk))] = _END
    out[ends - 1] = _END
    row = np.repeat(np.arange(len(chunk)), letters)
    word = np.repeat(np.arange(len(words.starts)), words.ends - words.starts)
    shift = before - (np.cumsum(letters) - letters) - words.first[:-1]
    out[np.arange(len(at)) + word + shift[row]] = textbytes.LOWER[chunk.data[at]]
    runs = np.zeros(len(out), np.uint64)
    for back in range(depth, -1, -1):
        runs[back:] |= out[:len(out) - back].astype(np.uint64) << np.uint64(8 * back)
    real = np.ones(len(out), bool)
    real[np.repeat(before, depth) - np.tile(np.arange(1, depth + 1), len(chunk))] = False
    return runs[real], np.cumsum(lengths)


def _sum_equal(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs and of words over all texts of a task (text, held_out); of texts held out, runs only."""
    kept: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {_RUNS: ([], []), _WORDS: ([], []), _HELD_OUT_RUNS: ([], [])}

    def rows(kind: int) -> pa.RecordBatch:
        keys, counts = _sum_equal(*kept[kind])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts)], ["kind", "key", "n"])

    texts = ((batch.column(0).filter(pc.equal(batch.column(1), held_out)), held_out)
             for batch in batches for held_out in (False, True))
    for column, held_out in texts:
        for chunk in textbytes.chunks(column):
            words = textbytes.words(chunk, textbytes.NON_SPACE)
            runs = symbol_runs(chunk, words, depth)[0]
            for kind, values in ((_HELD_OUT_RUNS, runs),) if held_out else ((_RUNS, runs), (_WORDS, words.hashes)):
                keys, counts = kept[kind]
                for target, found in zip((keys, counts), np.unique(values, return_counts=True), strict=True):
                    target.append(found)
                if sum(map(len, keys)) > 4_000_000:
                    merged = _sum_equal(keys, counts)
                    kept[kind] = ([merged[0]], [merged[1]])
                    if len(merged[0]) > 2_000_000:
                        yield rows(kind)
                        kept[kind] = ([], [])
    for kind, (keys, _) in kept.items():
        if keys:
            yield rows(kind)


class SuffixTree:
    """Kept contexts with the smoothed probabilities of the bytes that follow them."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int):
        """`levels[d]`: runs of d + 1 bytes in order, how often each occurs, and how often its first d bytes do."""
        self.depth = depth
        keep_next = np.zeros(0, np.uint64)  # contexts that a longer kept context falls back to
        chance, contexts = [], []
        for d, (runs, n, total) in enumerate(levels):
            parent = (chance[-1][np.searchsorted(levels[d - 1][0], runs & self._mask(d))] if d
                      else np.full(len(runs), 1 / 256))
            known, first = np.unique(runs >> np.uint64(8), return_index=True)
            context = np.repeat(np.arange(len(known)), np.diff(np.append(first, len(runs))))
            rest = (total[first] - np.bincount(context, n, len(known)) + SMOOTHING) / (total[first] + SMOOTHING)
            chance.append(n / (total + SMOOTHING) + rest[context] * parent)
            gain = np.bincount(context, n * np.log(n / total / parent), len(known))
            contexts.append((known, context, rest, gain))
        keys, values = [], []
        for d in range(len(levels) - 1, -1, -1):
            known, context, rest, gain = contexts[d]
            keep = (gain >= DIVERGENCE) | np.isin(known, keep_next) | (d < 2)  # one byte is always a context
            keep_next = np.unique(known[keep] & self._mask(d - 1)) if d else keep_next
            keys += [self._key(levels[d][0][keep[context]], d, False), self._key(known[keep], d, True)]
            values += [np.log10(chance[d][keep[context]]), np.log10(rest[keep])]
        self.values = np.concatenate([*values, [0.0]]).astype(np.float32)
        self.table = HashTable(np.concatenate([*keys, np.zeros(0, np.uint64)]))
        self.empty = not levels or not len(levels[0][0])

    @staticmethod
    def _mask(d: int) -> np.uint64:
        """Keeps the newest `d` bytes."""
        return np.uint64((1 << 8 * d) - 1)

    @staticmethod
    def _key(runs: np.ndarray, d: int, context: bool) -> np.ndarray:
        return runs | np.uint64((2 * d + context + 1) << 56)

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte after the bytes before it."""
        out = np.zeros(len(runs))
        if self.empty:
            return out - math.log10(256)
        left = np.arange(len(runs))
        for d in range(self.depth, -1, -1):
            part = runs[left] & self._mask(d + 1)
            row = self.table.find(self._key(part, d, False))
            hit = row >= 0
            out[left[hit]] += self.values[row[hit]]
            left, part = left[~hit], part[~hit]
            # Where a context is known but not this byte after it, the shorter context decides at a discount.
            context = self.table.find(self._key(part >> np.uint64(8), d, True))
            out[left] += np.where(context >= 0, self.values[context], 0.0)
        out[left] -= math.log10(256)
        return out


def _levels(runs: np.ndarray, n: np.ndarray, lengths: range, least: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of a tree: the newest d + 1 bytes of `runs` for each d of `lengths`, if they occur `least` times."""
    levels = []
    for d in lengths:
        found, where = np.unique(runs & np.uint64((1 << 8 * (d + 1)) - 1), return_inverse=True)
        count = np.bincount(where, n, len(found)).astype(np.int64)
        known, context = np.unique(found >> np.uint64(8), return_inverse=True)
        total = np.bincount(context, count, len(known)).astype(np.int64)[context]
        keep = count >= least
        levels.append((found[keep], count[keep], total[keep]))
    return levels


def score_runs(counts: DataFrame, depth: int, least: int = LEAST) -> DataFrame:
    """log10 probability of the last byte of each run after the others: key, seen (occurrences in all texts), score.

    All runs whose contexts end in the same two bytes are in one task, and
    with them every longer context that bears on them. Shorter contexts are
    few, and every task has them.
    """
    runs = counts.where(F.col("kind") != _WORDS)
    newest = (runs.where(F.col("kind") == _RUNS).groupBy(F.col("key").bitwiseAND(0xFFFF).alias("run"))
              .agg(F.sum("n").alias("n")).toArrow())
    short = _levels(newest["run"].to_numpy().astype(np.uint64), newest["n"].to_numpy(), range(min(depth + 1, 2)), least)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[x.to_numpy() for x in batch.columns] for batch in batches if len(batch)]
        if parts:
            kind, key, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            keys, where = np.unique(key.view(np.uint64), return_inverse=True)
            learned = np.bincount(where, n * (kind == _RUNS), len(keys))
            seen = np.bincount(where, n, len(keys)).astype(np.int64)
            tree = SuffixTree(short + _levels(keys, learned, range(2, depth + 1), least), depth)
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(seen[part]),
                                                  pa.array(tree.score(keys[part]))], ["key", "seen", "score"])

    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return (runs.select("kind", "key", "n").repartition(max(48, -(-runs.count() // TASK_RUNS)), context)
            .mapInArrow(score, "key bigint, seen bigint, score double"))


def score_texts(docs: DataFrame, depth: int = DEPTH, rare: float = RARE, held_out_one_in: int = 10) -> DataFrame:
    """Score each whole text with a model of the other texts.

    `docs` has doc_id and text. One text in `held_out_one_in` (by the CRC-32
    of its doc_id) is kept out of the counts. Adds held_out, n_tokens (words
    and one end), n_known (those seen in training), train_tokens, base_score
    (log10 probability with independent words) and score (log10 probability
    by the suffix tree). A null or empty text has the end token only;
    without any training text all bytes are equally likely. Repeated rows
    count and are scored each; columns named like a new one are replaced.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % held_out_one_in == 0, F.lit(False))
    training = docs.where(~held_out)
    counts = (docs.select("text", held_out.alias("held_out")).mapInArrow(lambda x: _count(x, depth), "kind int, key bigint, n bigint")
              .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    counts = materialize(counts, "lm-counts")
    words = counts.where(F.col("kind") == _WORDS).select(F.col("key").alias("word"), "n")
    n_texts = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_tokens, distinct = n_words + n_texts, distinct + (n_texts > 0)
    n_bytes = counts.where(F.col("kind") != _WORDS).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    run_scores = materialize(score_runs(counts, depth), "lm-runs")
    frequent = run_scores.where(F.col("seen") >= max(2, rare * n_bytes)).select("key", "score").toArrow()
    run_table = HashTable(frequent["key"].to_numpy().view(np.uint64))
    run_score = np.append(frequent["score"].to_numpy(), 0.0)
    common = words.where(F.col("n") >= max(2, rare * n_tokens)).toArrow()
    table = HashTable(common["word"].to_numpy().view(np.uint64))
    chance = np.append(common["n"].to_numpy(), 0) + 0.1
    share = math.log10(n_tokens + 0.1 * (distinct + 1))

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<bigint>, rare_runs: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in textbytes.chunks(texts):
            found = textbytes.words(chunk, textbytes.NON_SPACE)
            runs, ends = symbol_runs(chunk, found, depth)
            row = table.find(found.hashes)
            known = row >= 0
            total = lambda values, edges: np.diff(np.concatenate([[0], np.cumsum(values)])[edges])
            edges = np.append(0, ends)
            run_row = run_table.find(runs)
            rest = lambda values, missing, edges: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(missing)])[edges], pa.int32()), pa.array(values[missing].view(np.int64)))
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(found.first) + 1), pa.array(total(known.astype(np.int64), found.first)),
                pa.array(total(np.where(known, np.log10(chance[row]) - share, 0.0), found.first)),
                pa.array(total(run_score[run_row], edges)),
                rest(found.hashes, ~known, found.first), rest(runs, run_row < 0, edges)],
                ["n_tokens", "n_known", "base", "score", "rare", "rare_runs"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
             ("rare", pa.list_(pa.int64())), ("rare_runs", pa.list_(pa.int64()))]))

    kept = [c for c in docs.columns if c not in ("text", "held_out", "n_tokens", "n_known", "train_tokens",
                                                 "base_score", "score", "_row", "_found")]
    scored = materialize(docs.select(*kept, held_out.alias("held_out"), score("text").alias("_found"))
                         .withColumn("_row", F.monotonically_increasing_id()), "lm-scores")
    log_count = F.log10(F.coalesce(F.col("n"), F.lit(0)) + 0.1) - share
    rest = (scored.select("_row", F.explode("_found.rare").alias("word")).join(words, "word", "left")
            .groupBy("_row").agg(F.count("n").alias("_known"), F.sum(log_count).alias("_base")))
    rest_runs = (scored.select("_row", F.explode("_found.rare_runs").alias("key")).join(run_scores, "key")
                 .groupBy("_row").agg(F.sum("score").alias("_score")))
    end = math.log10(n_texts + 0.1) - share
    return (scored.join(rest, "_row", "left").join(rest_runs, "_row", "left")
            .select(*kept, "held_out", "_found.n_tokens",
                    (F.col("_found.n_known") + F.coalesce("_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
                    F.lit(int(n_tokens)).cast("bigint").alias("train_tokens"),
                    (F.col("_found.base") + F.coalesce("_base", F.lit(0.0)) + end).alias("base_score"),
                    (F.col("_found.score") + F.coalesce("_score", F.lit(0.0))).alias("score")))
