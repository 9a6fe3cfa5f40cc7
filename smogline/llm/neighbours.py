"""Approximate nearest neighbours by shifted space-filling curves.

Each curve projects the unit vectors to a few dimensions in its own random
directions, shifts them and orders them along a Hilbert curve, so vectors
that are near each other tend to be near in at least one order. Every
order is cut into blocks of bounded size. A query is held against the
blocks around its own position in each order; the candidates of all curves
are merged and ranked by their exact cosine.

How far a query has to look depends on the data: in clustered data a small
`reach` finds nearly everything, while vectors without structure need a
wide one. `reach` is a share of all rows, so recall does not fall as a table
grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVES = 5
DIMENSIONS = 3
BITS = 10
REACH = 0.16
BLOCK_ROWS = 20_000
FEWEST_BLOCKS = 20


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with coordinates below 2**bits.

    Works on all points at once, by the transposed Gray-code form of the curve.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(axis & bit, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curves: int, dimensions: int, bits: int, seed: int) -> np.ndarray:
    """One Hilbert key per vector and curve."""
    draw = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.zeros((len(vectors), curves), np.int64)
    for c in range(curves):
        directions = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(dimensions, vectors.shape[1]))))[0]
        shift = draw.uniform(0, 1, directions.shape[1])
        cells = (unit @ directions + 1 + shift) / 3 * (1 << bits)
        keys[:, c] = hilbert_keys(np.clip(cells, 0, (1 << bits) - 1).astype(np.int64), bits)
    return keys


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query in one block."""
    is_query = group["ids"].isna()
    queries, candidates = group[is_query], group[~is_query]
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        points = _stack(candidates["embedding"])
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        ids = candidates["ids"].to_numpy()
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            vectors = _stack(part["embedding"])
            scores = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ points.T
            # One row more than asked for: the query itself may be among them.
            least = np.partition(scores, -min(k + 1, len(points)), axis=1)[:, -min(k + 1, len(points))]
            for own, row, floor in zip(part["query_id"], scores, least, strict=True):
                found = sorted((-row[i], x) for i in np.flatnonzero(row >= floor) for x in ids[i] if x != own)[:k]
                out["query_id"] += [own] * len(found)
                out["vec_id"] += [x for _, x in found]
                out["score"] += [-s for s, _ in found]
    return pd.DataFrame(out)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction: finite, without nulls, not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, curves: int = CURVES,
                       reach: float = REACH, dimensions: int = DIMENSIONS, bits: int = BITS,
                       block_rows: int = BLOCK_ROWS, seed: int = 11) -> DataFrame:
    """The `k` nearest `vectors` found for each of `queries` (both vec_id, embedding) by cosine.

    Returns query_id, rank (from 1), vec_id, score; equal scores rank the
    smaller vec_id first, and a query is never its own neighbour. Vectors
    that are null, zero or hold a null or non-finite component take no part,
    nor do those of another length than most. Copies of a vector are
    compared once. Empty tables give an empty result.
    """
    vectors, queries = usable(vectors), usable(queries)
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0] or 0
    vectors, queries = (x.where(F.size("embedding") == length) for x in (vectors, queries))

    # No query needs more than k + 1 of the ids that hold the same vector; repeated rows don't count.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = (vectors.select("embedding", "vec_id").distinct().withColumn("_copy", copy).where(F.col("_copy") <= k + 1)
              .groupBy("embedding").agg(F.collect_set("vec_id").alias("ids")))

    @F.pandas_udf("array<bigint>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(_stack(column), curves, dimensions, bits, seed)))

    rows = vectors.count()
    blocks = max(FEWEST_BLOCKS, -(-rows // block_rows))
    cuts = [F.percentile_approx(F.col("keys")[c], [i / blocks for i in range(1, blocks)], max(10_000, 10 * blocks))
            for c in range(curves)]
    bounds = [np.array(x or [], np.int64) for x in vectors.select(keys("embedding").alias("keys")).agg(*cuts).first()]
    span = max(1, round(reach * blocks))

    @F.pandas_udf("array<int>")
    def blocks_of(column: pd.Series) -> pd.Series:
        found = curve_keys(_stack(column), curves, dimensions, bits, seed)
        return pd.Series(list(np.stack([np.searchsorted(b, found[:, c], side="right")
                                        for c, b in enumerate(bounds)], axis=1).astype(np.int32)))

    # Many queries are split into parts, so that a group stays bounded on both sides.
    parts = max(1, -(-queries.count() // block_rows))
    placed = points.select("*", F.posexplode(blocks_of("embedding")).alias("curve", "block")).select(
        F.lit(None).cast("bigint").alias("query_id"), "embedding", "ids", "curve", "block",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = queries.select("*", F.posexplode(blocks_of("embedding")).alias("curve", "home")).select(
        F.col("vec_id").alias("query_id"), "embedding", F.lit(None).cast("array<bigint>").alias("ids"), "curve",
        F.explode(F.sequence(F.greatest(F.col("home") - span, F.lit(0)),
                             F.least(F.col("home") + span, F.lit(blocks - 1)))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    found = (placed.union(asked).groupBy("curve", "block", "part")
             .applyInPandas(lambda group: _best(group, k), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
