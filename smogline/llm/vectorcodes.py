"""Short codes for vectors: product quantisation in whole numbers.

Vectors are scaled to integers and cut into equal parts, and each part is
replaced by the number of the nearest entry in the codebook of its position.
Codebooks are learned from all vectors, a fixed number of times over.

The entries of a codebook are held in a geometric near-neighbour access
tree. Its split points know the least and the greatest distance from
themselves to each subtree, so the distance between a part and one split
point rules out whole subtrees. A subtree is ruled out only if all of it is
strictly farther than the best entry so far, with room for rounding; what is
left is compared in exact integers. The code is therefore the one that a
comparison with every entry gives.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm import vectors as vec
from smogline.llm.skew import join_groups
from smogline.sources.paths import materialize

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BRANCHES = 4
LARGEST = 1 << 28  # scaled components are held within this, so that squared distances fit into 64 bits
_SLACK = 1e-9  # far above the rounding error of a square root, relative to the distances compared


@dataclass
class _Node:
    """Split points (entry numbers), least and greatest distance of split point i to subtree j, and subtrees."""

    splits: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    children: list[_Node | None]


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class EntryTree:
    """Exact nearest-entry search for many points at once."""

    def __init__(self, entries: np.ndarray, branches: int = BRANCHES):
        self.entries = entries.astype(np.int64)
        self.root = self._build(np.arange(len(entries)), branches) if len(entries) else None

    def _build(self, members: np.ndarray, branches: int) -> _Node:
        """Split points lie far from each other; every other entry joins the nearest one."""
        points = self.entries[members]
        splits = [0]
        away = _squared(points, points[0])
        while len(splits) < min(branches, len(members)):
            away[splits] = -1
            splits.append(int(away.argmax()))
            away = np.minimum(away, _squared(points, points[splits[-1]]))
        distance = np.stack([_squared(points, points[s]) for s in splits])
        owner = distance.argmin(axis=0)
        owner[splits] = np.arange(len(splits))
        reach = [np.sqrt(distance[:, owner == j]) for j in range(len(splits))]
        rest = [np.setdiff1d(np.flatnonzero(owner == j), splits) for j in range(len(splits))]
        return _Node(members[splits], np.stack([r.min(axis=1) for r in reach], axis=1),
                     np.stack([r.max(axis=1) for r in reach], axis=1),
                     [self._build(members[r], branches) if len(r) else None for r in rest])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest of equally near ones) and its squared distance."""
        points = points.astype(np.int64)
        best = np.full(len(points), np.iinfo(np.int64).max)
        entry = np.full(len(points), len(self.entries))
        self._search(self.root, points, np.arange(len(points)), best, entry)
        return entry, best

    def _search(self, node: _Node, points: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            at = np.flatnonzero(open_[:, i])
            row = rows[at]
            squared = _squared(points[row], self.entries[split])
            better = (squared < best[row]) | ((squared == best[row]) & (split < entry[row]))
            best[row[better]], entry[row[better]] = squared[better], split
            own, radius = np.sqrt(squared)[:, None], np.sqrt(best[row])[:, None]
            nearest_possible = np.maximum(own - node.greatest[i], node.least[i] - own)
            out = nearest_possible > radius + _SLACK * (1 + own + node.greatest[i])
            out[:, i] = False  # its own subtree may still be ruled out by the other split points
            open_[at] &= ~out
        for j, child in enumerate(node.children):
            if child is not None and open_[:, j].any():
                self._search(child, points, rows[open_[:, j]], best, entry)


def scaled_parts(column: pa.Array, columns: int, parts: int = PARTS, scale: int = SCALE) -> np.ndarray:
    """Integer components of a batch of vectors by row, part and position within the part."""
    numbers = np.floor(vec.matrix(column, columns).astype(np.float64) * scale)
    whole = np.clip(numbers, -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -columns % parts))).reshape(len(whole), parts, -(-columns // parts))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    scale: int = SCALE) -> np.ndarray:
    """Integer codebooks by part, entry and position within the part, from all `vectors` (vec_id, embedding).

    They start as the vectors with the smallest vec_ids (of several with one
    id, the smallest). Each round assigns every part to its nearest entry
    and moves each entry to the mean of its parts, rounded down; an entry
    without parts stays. `vectors` holds finite vectors only; shorter ones
    count as if they ended in zeros, and so does a last part that is too short.
    """
    columns = vec.width(vectors, "embedding")
    ids = [r[0] for r in vectors.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = (vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .orderBy("vec_id").select("embedding").toArrow()["embedding"])
    books = scaled_parts(first, columns, parts, scale).transpose(1, 0, 2)
    for _ in range(rounds if len(ids) else 0):
        trees = [EntryTree(book) for book in books]

        def sums(batch: pa.RecordBatch, trees: list[EntryTree] = trees) -> np.ndarray:
            """Number of parts and component sums of every entry."""
            pieces = scaled_parts(batch["embedding"], columns, parts, scale)
            out = np.zeros((parts, len(ids), 1 + pieces.shape[2]), np.int64)
            for p, tree in enumerate(trees):
                own = tree.nearest(pieces[:, p])[0] == np.arange(len(ids))[:, None]
                out[p, :, 0] = own.sum(axis=1)
                out[p, :, 1:] = own.astype(np.float64) @ pieces[:, p].astype(np.float64)  # exact below 2**53
            return out.ravel()

        found = vec.total(vectors.select("embedding"), sums, "bigint").reshape(parts, len(ids), -1)
        used = found[..., :1] > 0
        books = np.where(used, found[..., 1:] // np.maximum(found[..., :1], 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """Add code (two hex digits a part) and error (squared distance to the coded vector) to `vectors`."""
    parts, _, length = books.shape
    trees = [EntryTree(book) for book in books]

    @F.arrow_udf(T.StructType().add("code", "string").add("error", "long"))
    def coded(column: pa.Array) -> pa.Array:
        pieces = scaled_parts(column, parts * length, parts, scale)
        found = [tree.nearest(pieces[:, p]) for p, tree in enumerate(trees)]
        digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(error for _, error in found), pa.int64())],
                                          ["code", "error"])

    return vectors.withColumn("_coded", coded("embedding")).withColumns(
        {"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all `vectors` (vec_id, embedding, label) and the codebooks they refer to.

    The codes have vec_id, label, code, error and label_error, the error of
    all vectors with the same label (null is a label). Vectors that are null
    or hold a null or non-finite component are left out. Repeated rows are
    coded alike and each counts; an empty table has no codes and codebooks
    without entries. Components beyond 65,536 count as 65,536.
    """
    kept = vectors.select("vec_id", "embedding", "label").where(vec.is_finite("embedding"))
    books = learn_codebooks(kept, parts, entries, rounds, scale)
    if books.shape[1] == 0:
        nothing = kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).where(F.lit(False))
        return nothing.withColumn("label_error", F.col("error")), books
    codes = materialize(encode(kept, books, scale).drop("embedding"), "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return join_groups(codes, materialize(labels, "label-errors"), ["label"], "n").drop("n"), books


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all codebook components as decimal text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
