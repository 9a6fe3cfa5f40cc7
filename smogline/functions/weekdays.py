"""ISO weekday numbers and their Spanish names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names without accents, Monday first (ISO 1 to 7).
WEEKDAY_NAMES_ES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday, from the wall-clock time."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def _names() -> Column:
    return F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ES])


def weekday_name_es(num: Column) -> Column:
    """Name of ISO weekday `num`."""
    return F.element_at(_names(), num)


def weekday_name_es_compat(num: Column) -> Column:
    """Legacy day label: the name at 0-based index `num`.

    Monday reads Martes, Saturday Domingo, and Sunday has no name ('').
    """
    return F.when(num < 7, F.element_at(_names(), num + F.lit(1))).otherwise(F.lit(""))
