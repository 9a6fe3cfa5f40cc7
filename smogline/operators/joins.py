"""Joins on keys that may be null, and rows dealt by key."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 500_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where null matches null (series with null names).

    The right side's key columns are dropped, like a USING join.
    """
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = out.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) if k in keys else F.col(k)
                           for k in left.columns],
                         *[c for c in renamed.columns if not c.startswith("_r_")])
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """`df` dealt by key over the shuffle partitions, for grouping by keys that hardly repeat.

    A task groups and sorts what it gets, so there are more partitions than
    the session's setting where they would hold over ROWS_PER_PARTITION rows.

    Grouping such rows before the shuffle would hold every key of a file
    split in one task. The number is stated so that no partitions are joined
    into a few large ones afterwards.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, ceil(df.count() / ROWS_PER_PARTITION)), *keys)
