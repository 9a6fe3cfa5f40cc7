"""Joining rows with figures about the groups they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.joins import join_null_safe


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most: int = 1000) -> DataFrame:
    """Inner join of `rows` with `groups`, which has one row per key and its number of rows in `size`.

    Null keys match each other. A group may hold any share of the rows. There
    are fewer than `most` groups with more than one in `most` of all rows;
    these are sent to the rows, so that no task gets a large group whole.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * most > total
    sent = F.broadcast(groups.where(large))
    others = join_null_safe(rows, sent.select(*keys), keys, "left_anti")
    return join_null_safe(rows, sent, keys).unionByName(join_null_safe(others, groups.where(~large), keys))
