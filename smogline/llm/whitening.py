"""Whitening of vectors: uncorrelated components of variance one.

The vectors are centred and reduced to a small triangular matrix by QR
decompositions, block by block in the tasks and then over the results of
the tasks. Its covariance is that of all vectors, but nothing is ever
squared in getting there, so small components keep their digits. The
singular values and vectors of that matrix give the components
(`bidiagonal`).

Only triangular matrices, one a task, are shuffled; they are joined in
groups of `MERGED` until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm import vectors as vec
from smogline.llm.bidiagonal import leading_directions
from smogline.sources.paths import materialize

COMPONENTS = 16
MERGED = 32


@dataclass
class Whitening:
    """Figures of the vectors learned from, and the map to whitened components.

    rows: number of vectors; sums: their sums by dimension; variances: of the
    components, falling; directions: one column a component; variance: of
    all dimensions together; error: largest deviation of the whitened
    covariance from the identity, measured on the vectors.
    """

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    variance: float
    error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.sums, self.rows) @ self.directions / np.sqrt(self.variances)


def _centred(vectors: np.ndarray, sums: np.ndarray, rows: int) -> np.ndarray:
    """Vectors less their mean; the whole part of the mean goes first, so that large offsets cost no digits."""
    whole = sums // rows
    return (vectors - whole).astype(np.float64) - (sums - whole * rows) / rows


def _joined(blocks: list[np.ndarray]) -> np.ndarray:
    """The triangular factor of blocks put below each other, always square."""
    stack = np.vstack(blocks)
    missing = max(0, stack.shape[1] - len(stack))
    return np.linalg.qr(np.pad(stack, ((0, missing), (0, 0))), mode="r")


def triangular_factor(vectors: DataFrame, column: str, sums: np.ndarray, rows: int) -> np.ndarray:
    """R of the QR decomposition of all centred vectors below each other."""
    columns = len(sums)
    schema = "task bigint, r array<double>"

    def reduce_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if batch.num_rows:
                block = _centred(vec.matrix(batch[column], columns), sums, rows)
                r = _joined([block] if r is None else [r, block])
        if r is not None:
            task = TaskContext.get().partitionId()
            yield pa.record_batch([pa.array([task], pa.int64()), pa.array([r.ravel()], pa.list_(pa.float64()))], ["task", "r"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("task")
        r = _joined([x.reshape(columns, columns) for x in ordered["r"]])
        return pd.DataFrame({"task": [ordered["task"].iloc[0] // MERGED], "r": [r.ravel()]})

    factors = materialize(vectors.select(column).mapInArrow(reduce_task, schema), "triangles")
    left = factors.agg(F.max("task")).first()[0] + 1
    while left > 1:
        factors = factors.groupBy(F.floor(F.col("task") / MERGED).alias("of")).applyInPandas(merge, schema)
        left = -(-left // MERGED)
    return np.array(factors.first()["r"]).reshape(columns, columns)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors in `column` (arrays of bigint or double, all finite).

    Shorter vectors count as if they ended in zeros. Components without
    variance are left out, so equal vectors have none; without any vector the
    result is None.
    """
    kind = "bigint" if vectors.schema[column].dataType.elementType == T.LongType() else "double"
    distinct = materialize(vectors.select(column).distinct(), "distinct-vectors")
    columns = vec.width(distinct, column)
    if columns == 0:
        return None
    rows = distinct.count()
    sums = vec.total(distinct, lambda batch: vec.matrix(batch[column], columns).sum(axis=0), kind)
    r = triangular_factor(distinct, column, sums, rows)
    values, directions = leading_directions(r, components)
    fitted = Whitening(rows, sums, values / rows, directions, float((r ** 2).sum() / rows), 0.0)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = fitted.apply(vec.matrix(batch[column], columns))
        white = np.column_stack([white, np.ones(len(white))])
        return (white.T @ white).ravel()

    if len(values):
        found = vec.total(distinct, products, "double").reshape(len(values) + 1, -1) / rows
        covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
        fitted.error = float(np.abs(covariance - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add whitened (array of double, one number a component) to `vectors`."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def white(batch: pa.Array) -> pa.Array:
        numbers = fitted.apply(vec.matrix(batch, len(fitted.sums)))
        edges = np.arange(0, numbers.size + 1, numbers.shape[1]) if numbers.shape[1] else np.zeros(len(numbers) + 1, np.int64)
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(numbers.ravel()))

    return vectors.withColumn("whitened", white(column))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """The leading whitened components of each of `vectors` (vec_id, embedding), after rounding to a grid.

    Every number c is first taken as the integer x = floor(scale * c) + offset,
    so equal vectors are equal exactly. Returns a row for each vector and
    component (from 1, by falling variance): vec_id, component, n (distinct
    vectors learned from), deviation (squared distance of n * x to the sum of
    these, exact; null beyond 64 bits), whitened, explained (share of all
    variance), identity_error (see `Whitening.error`).

    Vectors that are null or hold a null or non-finite number are left out.
    Repeated rows each get their rows but are learned from once. Components
    without variance have no rows; nor has an empty table. Numbers beyond
    2**40 count as 2**40.
    """
    limit = float(1 << 40)
    grid = F.transform("embedding", lambda c: F.floor(scale * F.greatest(F.lit(-limit), F.least(F.lit(limit), c.cast("double")))) + offset)
    rows = vectors.where(vec.is_finite("embedding")).select("vec_id", grid.alias("x"))
    fitted = fit_whitening(rows, "x", components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
        rows = rows.where(F.lit(False))
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    part = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.rows).cast("bigint"), F.coalesce(x, F.lit(0))), s))
    deviation = F.aggregate(part, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.variances]).cast("array<double>")
    return (whiten(rows, "x", fitted).withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.error).alias("identity_error")))
