"""Column expressions shared by the operators.

Every function here takes and returns `Column`s, so the work stays inside
whole-stage code generation; they also work on lambda variables of
higher-order functions (`transform`, `filter`, `aggregate`).
"""

from smogline.functions.filenames import file_period, file_station_id, file_station_name, file_station_name_compat
from smogline.functions.formatting import fixed_decimals
from smogline.functions.jsontext import json_string_list
from smogline.functions.timestamps import (
    DAY_FIRST_PATTERN,
    from_ticks,
    is_day_first,
    minute_text,
    parse_day_first,
    parse_iso_minute,
    to_ticks,
)
from smogline.functions.weekdays import WEEKDAY_NAMES_ES, iso_weekday, weekday_name_es, weekday_name_es_compat

__all__ = [
    "DAY_FIRST_PATTERN",
    "WEEKDAY_NAMES_ES",
    "file_period",
    "file_station_id",
    "file_station_name",
    "file_station_name_compat",
    "fixed_decimals",
    "from_ticks",
    "is_day_first",
    "iso_weekday",
    "json_string_list",
    "minute_text",
    "parse_day_first",
    "parse_iso_minute",
    "to_ticks",
    "weekday_name_es",
    "weekday_name_es_compat",
]
