"""Toxicity scores from a small bidirectional recurrent network.

The network reads a window of words in both directions with gated recurrent
units, weighs the words by attention and gives one value. A word enters as
a trained vector of its own plus those of all runs of three characters in
it, so unseen and altered spellings still tell something. Overlapping
windows cover the whole text, and the most toxic one decides.

The network is trained in numpy on a bounded, balanced sample of labelled
texts. Of each text the window that currently looks most toxic is learned,
as a label says nothing about where in a text the reason lies.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm import textbytes

WINDOW, STRIDE = 24, 12
TRAINING_TEXTS = 2500  # of each label
_WORDS, _RUNS, _INPUT, _UNITS = 1 << 15, 1 << 14, 8, 8
_CHARACTERS = 3  # in a run
_BLOCK = 2048  # windows run at once


@dataclass
class Inputs:
    """What the network reads of some texts: their words, each distinct one described once."""

    first: np.ndarray  # first word of each text, and the number of words at the end
    word: np.ndarray  # number of each word among the distinct ones
    hashes: np.ndarray  # of each distinct word
    runs: np.ndarray  # rows in the character table, one distinct word after the other
    first_run: np.ndarray  # first of `runs` of each distinct word, and their number at the end

    @classmethod
    def read(cls, chunk: textbytes.Chunk) -> Inputs:
        words = textbytes.words(chunk, textbytes.ALPHANUMERIC)
        hashes, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        characters = np.append(np.flatnonzero(chunk.data & 0xC0 != 0x80), len(chunk.data))
        start, end = (np.searchsorted(characters, x[at]) for x in (words.starts, words.ends))
        n = np.maximum(1, end - start - _CHARACTERS + 1)
        first_run = np.append(0, np.cumsum(n))
        run = np.arange(first_run[-1]) + np.repeat(start - first_run[:-1], n)
        stop = np.minimum(run + _CHARACTERS, np.repeat(end, n))
        runs = words.hasher(characters[run], characters[stop]) % np.uint64(_RUNS)
        return cls(words.first, word.astype(np.int32), hashes, runs.astype(np.int32), first_run)

    @classmethod
    def join(cls, parts: list[Inputs]) -> Inputs:
        """All texts of `parts`, in order."""
        chain = lambda edges: np.concatenate([[0], *(x[1:] + before for x, before in zip(
            edges, np.cumsum([0, *(x[-1] for x in edges)]), strict=False))]).astype(np.int64)
        known = np.cumsum([0, *(len(x.hashes) for x in parts)], dtype=np.int32)
        word = np.concatenate([np.zeros(0, np.int32), *(x.word + before for x, before in zip(parts, known, strict=False))])
        every = cls(chain([x.first for x in parts]), word, np.concatenate([np.zeros(0, np.uint64), *(x.hashes for x in parts)]),
                    np.concatenate([np.zeros(0, np.int32), *(x.runs for x in parts)]), chain([x.first_run for x in parts]))
        hashes, at, merged = np.unique(every.hashes, return_index=True, return_inverse=True)
        runs, n = every.runs_of(at)
        return cls(every.first, merged.astype(np.int32)[word], hashes, runs, np.append(0, np.cumsum(n)))

    @property
    def rows(self) -> np.ndarray:
        """Row of each distinct word in the word table."""
        return (self.hashes % np.uint64(_WORDS)).astype(np.int32)

    def runs_of(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Character rows of some distinct words, and how many each has."""
        n = np.diff(self.first_run)[distinct]
        return self.runs[np.arange(n.sum()) + np.repeat(self.first_run[distinct] - np.cumsum(n) + n, n)], n


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (-1 past the end of a text) and the text of each window."""
    n = np.diff(first)
    per_text = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (first[text] + number * STRIDE).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    at[at >= first[text + 1][:, None]] = -1
    return at, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Weights of the network with training and scoring."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        self.w = {"word": small(_WORDS, _INPUT) * 0.1, "runs": small(_RUNS, _INPUT) * 0.1,
                  "attend": small(2 * _UNITS), "out": small(2 * _UNITS),
                  "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": small(_INPUT, 3 * _UNITS), f"gate_{way}": np.zeros(3 * _UNITS, np.float32),
                       f"state_{way}": small(_UNITS, 3 * _UNITS)}
        self.scale = (1.0, 0.0)

    def _embed(self, rows: np.ndarray, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Vectors of distinct words: their own plus the sum of their `n` runs, damped for long words."""
        if not len(rows):
            return np.zeros((0, _INPUT), np.float32)
        sums = np.add.reduceat(self.w["runs"][runs], np.cumsum(n) - n, axis=0)
        return self.w["word"][rows] + sums / np.sqrt(n, dtype=np.float32)[:, None]

    def _run(self, gates: np.ndarray, there: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States of one direction at every word; past the end of a text the state stays."""
        state, u = np.zeros((len(gates), _UNITS), np.float32), self.w[f"state_{way}"]
        states = np.zeros((*there.shape, _UNITS), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            x, part = gates[:, t], state @ u
            zr = _sigmoid(x[:, :2 * _UNITS] + part[:, :2 * _UNITS])
            keep = np.where(there[:, t, None], zr[:, :_UNITS], 1)
            reset, past = zr[:, _UNITS:], part[:, 2 * _UNITS:]
            new = np.tanh(x[:, 2 * _UNITS:] + reset * past)
            if trace is not None:
                trace.append((t, state, keep, reset, past, new))
            state = new + keep * (state - new)
            states[:, t] = state
        return states

    def _pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the words: weights, pooled state, value of the window."""
        weight = np.where(there, states @ self.w["attend"], -np.inf)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,btu->bu", weight, states)
        return weight, pooled, pooled @ self.w["out"] + self.w["bias"]

    def window_values(self, inputs: Inputs, at: np.ndarray) -> np.ndarray:
        """Value of each window; `at` holds the numbers of its words."""
        tables = [np.concatenate([self.w["in_f"], self.w["in_b"]], axis=1), np.concatenate([self.w["gate_f"], self.w["gate_b"]])]
        gates = self._embed(inputs.rows, inputs.runs, np.diff(inputs.first_run)) @ tables[0] + tables[1]
        out = np.zeros(len(at), np.float32)
        for i in range(0, len(at), _BLOCK):
            part = at[i:i + _BLOCK]
            there = part >= 0
            x = gates[inputs.word[np.where(there, part, 0)]]
            states = np.concatenate([self._run(x[..., :3 * _UNITS], there, "f", None),
                                     self._run(x[..., 3 * _UNITS:], there, "b", None)], axis=2)
            out[i:i + _BLOCK] = self._pool(states, there)[2]
        return out

    def text_values(self, texts: pa.Array) -> np.ndarray:
        """Value of the most toxic window of each text; 0 for texts without words."""
        parts = [np.zeros(0)]
        for chunk in textbytes.chunks(texts, textbytes.SMALL_CHUNK_BYTES):
            inputs = Inputs.read(chunk)
            at, text = _windows(inputs.first)
            best = np.full(len(chunk), -np.inf)
            np.maximum.at(best, text, self.window_values(inputs, at))
            parts.append(np.where(np.isinf(best), 0.0, best))
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> np.ndarray:
        slope, shift = self.scale
        return _sigmoid(slope * self.text_values(texts) + shift)

    def _gradients(self, inputs: Inputs, at: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch of windows (word numbers, -1 past the end)."""
        w, grads, there = self.w, {}, at >= 0
        distinct, word = np.unique(inputs.word[np.where(there, at, at[:, :1])], return_inverse=True)
        rows, (runs, n) = inputs.rows[distinct], inputs.runs_of(distinct)
        words = self._embed(rows, runs, n)[word.reshape(at.shape)]
        traces, states = {"f": [], "b": []}, []
        for way, trace in traces.items():
            states.append(self._run(words @ w[f"in_{way}"] + w[f"gate_{way}"], there, way, trace))
        states = np.concatenate(states, axis=2)
        weight, pooled, value = self._pool(states, there)
        error = ((_sigmoid(value) - toxic) / len(toxic)).astype(np.float32)
        grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * w["out"]
        d_weight = np.einsum("btu,bu->bt", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        grads["attend"] = np.einsum("bt,btu->u", d_score, states)
        d_states = weight[..., None] * d_pooled[:, None] + d_score[..., None] * w["attend"]
        d_words = np.zeros_like(words)
        for i, (way, trace) in enumerate(traces.items()):
            u, d_u = w[f"state_{way}"], np.zeros_like(w[f"state_{way}"])
            d_gates = np.zeros((*there.shape, 3 * _UNITS), np.float32)
            d_state = np.zeros((len(toxic), _UNITS), np.float32)
            for t, state, keep, reset, past, new in reversed(trace):
                d_state = d_state + d_states[:, t, i * _UNITS:(i + 1) * _UNITS]
                d_new = d_state * (1 - keep) * (1 - new ** 2)
                d_keep = d_state * (state - new) * keep * (1 - keep)
                d_reset = d_new * past * reset * (1 - reset)
                d_part = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                d_u += state.T @ d_part
                d_gates[:, t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_state = d_state * keep + d_part @ u.T
            grads[f"state_{way}"], grads[f"gate_{way}"] = d_u, d_gates.sum(axis=(0, 1))
            grads[f"in_{way}"] = np.einsum("bti,btg->ig", words, d_gates)
            d_words += d_gates @ w[f"in_{way}"].T
        d_distinct = np.zeros((len(distinct), _INPUT), words.dtype)
        np.add.at(d_distinct, word.reshape(at.shape)[there], d_words[there])
        grads["word"], grads["runs"] = np.zeros_like(w["word"]), np.zeros_like(w["runs"])
        np.add.at(grads["word"], rows, d_distinct)
        np.add.at(grads["runs"], runs, np.repeat(d_distinct / np.sqrt(n)[:, None], n, axis=0))
        return grads

    def train(self, texts: pa.Array, toxic: np.ndarray, share: float, epochs: int = 10, batch: int = 256, steps: int = 200,
              rate: float = 0.01, seed: int = 5) -> Network:
        """Learn from texts with labels 0 and 1; `share` is the share of toxic texts outside the sample.

        Every fourth text is kept for turning values into probabilities, as
        the network is surer of texts that it has learned.
        """
        if len(np.unique(toxic)) < 2:
            self.scale = (0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
            return self
        kept = np.arange(len(toxic)) % 4 == 0
        if toxic[kept].sum() >= 50 and (1 - toxic[kept]).sum() >= 50:
            judged, known = texts.filter(pa.array(kept)), toxic[kept]
            texts, toxic = texts.filter(pa.array(~kept)), toxic[~kept]
        else:
            judged, known = texts, toxic
        inputs = Inputs.join([Inputs.read(chunk) for chunk in textbytes.chunks(texts)])
        self._start(inputs, toxic)
        at, text = _windows(inputs.first)
        draw, memory = np.random.default_rng(seed), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        step = 0
        epochs = max(epochs, -(-steps * batch // max(1, len(toxic))))  # a small sample is read more often
        for epoch in range(epochs):
            if epoch % -(-epochs // 2) == 0:
                order = np.lexsort((-self.window_values(inputs, at), text))
                chosen = order[np.append(True, np.diff(text[order]) > 0)]
            draw.shuffle(chosen)
            for i in range(0, len(chosen), batch):
                part = at[chosen[i:i + batch]]
                grads = self._gradients(inputs, part, toxic[text[chosen[i:i + batch]]])
                step += 1
                for name, grad in grads.items():  # Adam
                    mean, square = memory[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad ** 2 - square)
                    self.w[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self._calibrate(self.text_values(judged), known, share)
        return self

    def _start(self, inputs: Inputs, toxic: np.ndarray) -> None:
        """Begin with vectors whose first numbers tell how much more often an input occurs in toxic texts."""
        rows = inputs.rows
        seen = {name: np.zeros((2, len(self.w[name]))) for name in ("word", "runs")}
        for text, (start, end) in enumerate(zip(inputs.first, inputs.first[1:])):
            distinct = np.unique(inputs.word[start:end])
            seen["word"][int(toxic[text]), np.unique(rows[distinct])] += 1
            seen["runs"][int(toxic[text]), np.unique(inputs.runs_of(distinct)[0])] += 1
        for i, (name, (good, bad)) in enumerate(seen.items()):
            odds = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / ((1 - toxic).sum() + 2))
            self.w[name][:, i] += odds * (bad + good) / (bad + good + 20)

    def _calibrate(self, values: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Logistic fit of the texts' values, weighted to the real share of toxic texts."""
        weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
        centre, spread = values.mean(), values.std() + 1e-6
        x = np.stack([(values - centre) / spread, np.ones(len(values))], axis=1)

        def loss(fit: np.ndarray) -> float:
            odds = x @ fit
            return float(weight @ (np.logaddexp(0, odds) - toxic * odds) + 0.005 * fit[0] ** 2)

        fit = np.array([1.0, np.log((share + 1e-3) / (1 - share + 1e-3))])
        for _ in range(50):  # Newton steps, shortened until they help
            p = _sigmoid(x @ fit)
            slope = x.T @ (weight * (p - toxic)) + [0.01 * fit[0], 0]
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 1e-6])
            step, before = np.linalg.solve(curve, slope), loss(fit)
            while loss(fit - step) > before and np.abs(step).max() > 1e-6:
                step = step / 2
            fit = fit - step
            if np.abs(step).max() < 1e-6:
                break
        self.scale = (float(fit[0] / spread), float(fit[1] - fit[0] * centre / spread))


def train_network(docs: DataFrame, labels: DataFrame, held_out_one_in: int = 5,
                  training_texts: int = TRAINING_TEXTS) -> Network:
    """Train on up to about `training_texts` texts of each label (toxic 0 or 1), chosen by a hash of doc_id.

    Texts whose doc_id has a CRC-32 divisible by `held_out_one_in` are left
    out. Null labels, ids and texts are passed over; with one label only,
    every text gets the same score.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .where(F.crc32(F.col("doc_id").cast("string")) % held_out_one_in != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = dict(usable.groupBy("toxic").count().collect())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, training_texts / max(1, counts.get(1, 0))).otherwise(
        training_texts / max(1, counts.get(0, 0)))
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(usable.where(part < share)), "doc_id")
              .select("doc_id", "text", F.col("toxic").cast("float").alias("toxic")))
    toxic_share = counts.get(1, 0) / max(1, sum(counts.values()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.float32())]))
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        network = Network().train(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), toxic_share)
        yield pa.record_batch([pa.array([pickle.dumps(network)], pa.binary())], ["network"])

    # One task learns from the sample, so the driver holds nothing but the weights.
    trained = (sample.select(F.col("doc_id").cast("bigint"), "text", "toxic").repartition(1)
               .mapInArrow(train, "network binary").first())
    if trained is None:  # no text to learn from
        return Network().train(pa.array([], pa.string()), np.zeros(0, np.float32), toxic_share)
    return pickle.loads(trained["network"])


def score_toxicity(docs: DataFrame, network: Network, threshold: float = 0.5) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from `threshold` on) to `docs`, which needs text.

    The whole text counts. Null texts and texts without words score as a
    text that says nothing either way. Columns named like a new one are
    replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts), pa.float64())

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
