"""Work on vectors in Arrow batches: matrices of a batch and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def width(vectors: DataFrame, column: str) -> int:
    """Length of the longest vector; 0 if there is none."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, columns: int) -> np.ndarray:
    """The vectors of a batch as rows; shorter ones get zeros at the end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if len(values) == len(column) * columns:
        return values.reshape(len(column), columns)
    out = np.zeros((len(column), columns), values.dtype)
    out[np.arange(columns) < sizes[:, None]] = values
    return out


def total(rows: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `numbers` (an array of fixed length, `kind` bigint or double) over all batches of `rows`.

    Each task adds up its own batches, so only one short array a task is
    shuffled, and the driver gets one.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                found = numbers(batch) if found is None else found + numbers(batch)
        if found is not None:
            yield pa.record_batch([pa.array([found.tolist()], pa.list_(pa.int64() if kind == "bigint" else pa.float64()))], ["x"])

    sums = (rows.mapInArrow(add, f"x array<{kind}>").select(F.posexplode("x").alias("at", "x"))
            .groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect())
    return np.array([r["x"] for r in sums], np.int64 if kind == "bigint" else np.float64)
