"""Column expressions on small hand-built inputs, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.functions import (
    file_station_id,
    file_station_name,
    file_station_name_compat,
    fixed_decimals,
    from_ticks,
    iso_weekday,
    json_string_list,
    parse_day_first,
    parse_iso_minute,
    to_ticks,
    weekday_name_es,
    weekday_name_es_compat,
)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [
    ("02-01-2024 13:00", dt.datetime(2024, 1, 2, 13, 0)),
    ("31-12-2023 24:00", dt.datetime(2024, 1, 1, 0, 0)),
    ("28-02-2024 24:30", dt.datetime(2024, 2, 29, 0, 30)),
    ("10-03-2024 02:30", dt.datetime(2024, 3, 10, 2, 30)),
    ("29-02-2023 01:00", None), ("01-01-2023 25:00", None), ("01-01-2023 01:60", None),
    ("01-01-0000 01:00", None), ("31-12-9999 24:00", None),
    ("1-1-2023 01:00", None), ("01-01-2023 01:00:00", None), ("Summary", None), (None, None),
    ("01-01-2023  01:00", None),
])
def test_parse_day_first(spark, text, expected):
    assert one(spark, parse_day_first, text) == expected


def test_parse_day_first_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, parse_day_first, "10-03-2024 02:30") == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text,ticks", [
    ("1970-01-01 00:00", 621355968000000000),
    ("2023-01-01 01:00", 638081316000000000),
    ("2025-11-25 00:00", 638996256000000000),
])
def test_ticks_round_trip(spark, text, ticks):
    assert one(spark, lambda c: to_ticks(parse_iso_minute(c)), text) == ticks
    back = one(spark, from_ticks, ticks, "x bigint")
    assert back == dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


@pytest.mark.parametrize("name,sid,full,compat", [
    ("4_North_Park_2023-12-31_23-00_to_2024-01-01_02-00.json", 4, "North Park", "North"),
    ("13_Movil_7ma_2023-01-01_01-00_to_2025-11-25_00-00.json", 13, "Movil 7ma", "Movil"),
    ("7__2023-01-01_01-00_to_2023-01-02_01-00.json", 7, "", ""),
    ("10_Jardín_Retiro.json", 10, "Jardín", "Jardín"),
    ("10_.json", 10, "", ""),
    ("10_A_B_2023-01-01_01-00_to_2023-01-02_01-00.json.tmp", 10, "A", "A"),
    ("report.json", None, None, None),
    ("00report_3.json", None, None, None),
])
def test_file_station(spark, name, sid, full, compat):
    assert one(spark, file_station_id, name) == sid
    if sid is not None:
        assert one(spark, file_station_name, name) == full
        assert one(spark, file_station_name_compat, name) == compat


@pytest.mark.parametrize("x,d,text", [(0.125, 2, "0.12"), (2.675, 2, "2.67"), (1234.5, 2, "1234.50"),
                                      (1234567.0, 0, "1234567"), (None, 2, None), (-0.5, 2, "-0.50")])
def test_fixed_decimals(spark, x, d, text):
    assert one(spark, lambda c: fixed_decimals(c, d), x, "x double") == text


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 6),), (dt.datetime(2024, 1, 7),)],
                               "ts timestamp_ntz")
    rows = df.select(iso_weekday(F.col("ts")).alias("n")).select(
        "n", weekday_name_es(F.col("n")).alias("es"), weekday_name_es_compat(F.col("n")).alias("compat")).collect()
    assert [tuple(r) for r in rows] == [(1, "Lunes", "Martes"), (6, "Sabado", "Domingo"), (7, "Domingo", "")]


def test_json_string_list_keeps_non_ascii(spark):
    df = spark.createDataFrame([(["S_4_1", "Móvil \"7\""],)], "a array<string>")
    assert df.select(json_string_list(F.col("a"))).first()[0] == '["S_4_1", "Móvil \\"7\\""]'
