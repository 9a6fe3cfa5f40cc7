"""Station identity encoded in report file names.

Files are named `<station_id>_<name with _ for spaces>_<from>_to_<to>.json`,
with both period ends written `YYYY-MM-DD_HH-MM`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_ID_PATTERN = r"^([0-9]+)_"
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}"
_FULL_NAME_PATTERN = rf"(?s)^[0-9]+_(.*)_{_STAMP}_to_{_STAMP}$"


def file_station_id(file_name: Column) -> Column:
    """Leading digits followed by `_`, as bigint; null when absent."""
    digits = F.regexp_extract(file_name, STATION_ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def file_station_name(file_name: Column) -> Column:
    """Station name between the id and the period suffix, `_` read as spaces.

    Without a period suffix, the text between the first and second `_`.
    """
    stem = F.regexp_replace(file_name, r"\.json$", "")
    full = stem.rlike(_FULL_NAME_PATTERN)
    middle = F.translate(F.regexp_extract(stem, _FULL_NAME_PATTERN, 1), "_", " ")
    second = F.coalesce(F.try_element_at(F.split(stem, "_"), F.lit(2)), F.lit(""))
    return F.when(full, middle).otherwise(second)


def file_station_name_compat(file_name: Column) -> Column:
    """Legacy station name: the second `_`-separated piece of the stem.

    Multi-word names are cut to their first word.
    """
    stem = F.regexp_replace(file_name, r"\.[^.]+$", "")
    return F.coalesce(F.try_element_at(F.split(stem, "_"), F.lit(2)), F.lit(""))


def file_period(file_name: Column) -> Column:
    """(period_from, period_to) written in a standard report file name, else nulls."""
    stamp = r"([0-9]{4})-([0-9]{2})-([0-9]{2})_([0-9]{2})-([0-9]{2})"
    pattern = rf"_{stamp}_to_{stamp}\.json$"

    def part(i: int) -> Column:
        return F.regexp_extract(file_name, pattern, i).try_cast("int")

    def ts(first: int) -> Column:
        return F.when(file_name.rlike(pattern), F.try_make_timestamp_ntz(
            part(first), part(first + 1), part(first + 2), part(first + 3), part(first + 4), F.lit(0)))

    return F.struct(ts(1).alias("period_from"), ts(6).alias("period_to"))
