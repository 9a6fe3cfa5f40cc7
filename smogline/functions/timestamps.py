"""Wall-clock timestamp expressions.

All times are naive local times (`timestamp_ntz`). Parsing builds values
from their parts, so no session time zone or daylight-saving gap can shift
them, and .NET ticks are computed as exact microsecond differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report rows carry their time as day-first text with two-digit parts.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$"

# .NET ticks are 100 ns units counted from 0001-01-01 00:00 (proleptic
# Gregorian); that instant lies 62135596800 seconds before 1970-01-01 00:00.
TICKS_PER_MICROSECOND = 10
UNIX_EPOCH_IN_MICROSECONDS_FROM_YEAR_ONE = 62_135_596_800_000_000


def _unix_epoch() -> Column:
    # Built from parts: a Python literal would pass through the JVM's hybrid calendar.
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), zero, zero, zero)


def is_day_first(text: Column) -> Column:
    """True when `text` has exactly the `DD-MM-YYYY HH:MM` shape (null is false)."""
    return F.coalesce(text.rlike(DAY_FIRST_PATTERN), F.lit(False))


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _checked(ts: Column) -> Column:
    # Years 1 to 9999 only: the range of a calendar date in the source system.
    return F.when(F.year(ts).between(1, 9999), ts)


def parse_day_first(text: Column) -> Column:
    """Parse `DD-MM-YYYY HH:MM`; hour 24 is hour 0 of the next day (any minute).

    Impossible dates or times, hours above 24, year 0 and results past
    year 9999 give null.
    """
    day, month, year = _part(text, 1, 2), _part(text, 4, 2), _part(text, 7, 4)
    hour, minute = _part(text, 12, 2), _part(text, 15, 2)
    base = F.try_make_timestamp_ntz(
        year, month, day, F.when(hour == 24, F.lit(0)).otherwise(hour), minute, F.lit(0)
    )
    rolled = F.when(hour == 24, F.timestamp_add("DAY", F.lit(1), base)).otherwise(base)
    return F.when(is_day_first(text) & (year >= 1), _checked(rolled))


def parse_iso_minute(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM` as a wall-clock time; anything else gives null."""
    ok = F.coalesce(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"), F.lit(False))
    ts = F.try_make_timestamp_ntz(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2), _part(text, 12, 2), _part(text, 15, 2), F.lit(0)
    )
    return F.when(ok, _checked(ts))


def to_ticks(ts: Column) -> Column:
    """Wall-clock time to .NET ticks (100 ns units since 0001-01-01)."""
    micros = F.timestamp_diff("MICROSECOND", _unix_epoch(), ts) + F.lit(UNIX_EPOCH_IN_MICROSECONDS_FROM_YEAR_ONE)
    return micros * F.lit(TICKS_PER_MICROSECOND)


def from_ticks(ticks: Column) -> Column:
    """.NET ticks back to a wall-clock time, truncated to the microsecond."""
    micros = F.floor(ticks / F.lit(TICKS_PER_MICROSECOND)) - F.lit(UNIX_EPOCH_IN_MICROSECONDS_FROM_YEAR_ONE)
    return F.timestamp_add("MICROSECOND", micros, _unix_epoch())


def minute_text(ts: Column) -> Column:
    """`YYYY-MM-DD HH:MM` text of a wall-clock time, without any zone shift."""
    return F.substring(ts.cast("string"), 1, 16)
