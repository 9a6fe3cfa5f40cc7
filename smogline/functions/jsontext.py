"""JSON list text in the service's request format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string_list(arr: Column) -> Column:
    """`["a", "b"]`: each element JSON-encoded, joined by `, `, non-ASCII kept."""
    items = F.transform(arr, lambda x: F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]$", 1))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
