"""Fixed-decimal text for the statistics table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(x: Column, decimals: int) -> Column:
    """`x` with exactly `decimals` decimals, no grouping separator.

    Rounds the exact binary value half to even (0.125 gives 0.12); null stays null.
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))
