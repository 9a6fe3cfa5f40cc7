"""Raw report files to long readings.

A report body is one JSON document: an array of row objects, or such an
array under `data`, `Data`, `records` or `Records` (the first of those keys
holding an array wins). Each row object has a day-first `datetime` and one
key per monitor code (`S_<station>_<channel>`).

Parsing happens once per file in `parse_reports`, which keeps one row per
file with the parsed array. File-level outcomes and counts are computed
from that array with higher-order functions, so reporting on files needs no
shuffle; `report_long_rows` explodes the array to one row per reading in a
single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline import schemas as S
from smogline.functions import file_period, file_station_id, is_day_first, parse_day_first, parse_reading

# Envelope keys that may hold the row array, in the order they are tried.
ENVELOPE_KEYS = ["data", "Data", "records", "Records"]

# Load outcomes of a file, in the order they are checked.
STATUSES = ["bad_name", "bad_json", "not_array", "bad_row", "no_measurements", "loaded"]

MONITOR_PREFIX = "S_"


_STRICT = {"allowSingleQuotes": "false"}


def _get(m: Column, key: str) -> Column:
    """The value under `key`; of a key given more than once, the last."""
    keys = F.map_keys(m)
    once = F.size(keys) - F.size(F.array_remove(keys, key)) <= 1
    last = F.try_element_at(F.map_values(F.map_filter(m, lambda k, _: k == key)), F.lit(-1))
    return F.when(once, F.try_element_at(m, F.lit(key))).otherwise(last)


def _monitor_entries(row: Column) -> Column:
    """`S_` entries of a row object, a key given twice keeping its last value."""
    monitors = F.map_filter(row, lambda k, v: k.startswith(MONITOR_PREFIX))
    entries = F.map_entries(monitors)
    unique = F.size(F.array_distinct(F.map_keys(monitors))) == F.size(entries)
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )
    return F.when(unique, entries).otherwise(last_only)


def _monitor_keys(row: Column) -> Column:
    return F.array_distinct(F.filter(F.map_keys(row), lambda k: k.startswith(MONITOR_PREFIX)))


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster when the scan gives fewer tasks than cores.

    A landing table holds few, large rows (one per file, up to about 1 MB
    of JSON), so a small table scans as a single task while parsing is the
    expensive part. Large landing tables already scan in many splits and
    are left as they are.
    """
    if files.isStreaming:
        return files
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse every `.json` file once.

    Adds: station_id (null when the name has no leading `<digits>_`),
    rows (array<map<string,string>>: the row objects, values as JSON text),
    elements (array<string>, only for files whose array holds a non-object),
    status (see STATUSES) and the per-file counts total_rows, valid_rows,
    measurements and monitors.
    """
    body = F.col("body")
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    env = F.when(first == "{", F.from_json(body, S.REPORT_ENVELOPE_JSON, _STRICT))
    # A parser stops after the first document, so one is put behind the body: only a complete body gives two.
    one_document = F.size(F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), S.REPORT_ELEMENTS_JSON, _STRICT)) == 2

    def _array_under(key: str) -> Column:
        v = _get(F.col("_env"), key)
        # In a map an array and a text that looks like one are the same.
        is_array = F.from_json(body, f"struct<`{key}`: {S.REPORT_ELEMENTS_JSON}>", _STRICT)[key].isNotNull()
        return F.when(F.ltrim(v).startswith("[") & is_array, v)

    arr_text = F.when(~one_document, F.lit(None)).when(first == "[", body).when(
        first == "{", F.coalesce(*[_array_under(k) for k in ENVELOPE_KEYS])
    )

    files = spread(files.filter(F.col("file_name").endswith(".json")))
    parsed = (files
              .withColumns({"station_id": file_station_id(F.col("file_name")),
                            "_valid": F.coalesce(one_document, F.lit(False)), "_env": env})
              .withColumn("_arr", arr_text)
              .withColumn("rows", F.from_json(F.col("_arr"), S.REPORT_ROWS_JSON, _STRICT)))
    rows = F.col("rows")
    needs_elements = F.col("_arr").isNotNull() & (rows.isNull() | F.exists(rows, lambda r: r.isNull()))
    parsed = parsed.withColumn(
        "elements", F.when(needs_elements, F.from_json(F.col("_arr"), S.REPORT_ELEMENTS_JSON, _STRICT))
    )
    bad_row = F.col("elements").isNotNull()

    # Times and monitor keys are found once per row, in columns of their own.
    parsed = parsed.withColumn("_times", F.transform(rows, lambda r: _get(r, "datetime")))
    good = F.filter(rows, lambda _, i: parse_day_first(F.get("_times", i)).isNotNull())
    parsed = parsed.withColumn("_codes", F.transform(good, _monitor_keys))
    n_long = F.aggregate("_codes", F.lit(0), lambda acc, codes: acc + F.size(codes))
    n_codes = F.size(F.array_distinct(F.flatten("_codes")))
    n_valid = F.size(F.filter("_times", is_day_first))

    has_long = F.exists("_codes", lambda codes: F.size(codes) > 0)
    status = (F.when(F.col("station_id").isNull(), "bad_name")
              .when(~F.col("_valid"), "bad_json")
              .when(F.col("_arr").isNull(), "not_array")
              .when(bad_row, "bad_row")
              .when(~has_long, "no_measurements")
              .otherwise("loaded"))
    parsed = parsed.withColumn("status", status)
    reached = F.col("status").isin("bad_row", "no_measurements", "loaded")
    usable = F.col("status").isin("no_measurements", "loaded")
    return (parsed
            .withColumns({"total_rows": F.when(reached, F.coalesce(F.size("elements"), F.size(rows))).cast("int"),
                          "valid_rows": F.when(usable, n_valid).otherwise(0).cast("int"),
                          "measurements": F.when(usable, n_long).otherwise(0).cast("int"),
                          "monitors": F.when(usable, n_codes).otherwise(0).cast("int")})
            .drop("_valid", "_env", "_times", "_codes"))


def files_with_status(parsed: DataFrame, statuses: list[str], *cols: str) -> DataFrame:
    """`cols` of the files whose status is one of `statuses`.

    Files are selected by a generator (a one-element array for wanted files,
    null otherwise) rather than a filter: a filter on the status would be
    pushed below the parse and re-run the JSON parse once per reference to
    the parsed rows, while this keeps one parse per file.
    """
    keep = F.when(F.col("status").isin(*statuses), F.array(F.struct(*cols)))
    return parsed.select(F.explode(keep).alias("_f")).select("_f.*")


def file_load_report(parsed: DataFrame) -> DataFrame:
    """One status and the row, measurement and monitor counts per `.json` file."""
    return parsed.select("file_name", "status", "total_rows", "valid_rows", "measurements", "monitors")


def unwrap_envelope(parsed: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """One row per row object of every parsable file (names not checked).

    A file whose array holds a non-object element gives no rows at all.
    With `statuses`, only files with one of those statuses contribute.
    Adds row_pos (0-based), datetime (as text) and n_keys (distinct keys).
    """
    ok = F.col("rows").isNotNull() & F.col("elements").isNull()
    if statuses is not None:
        ok = ok & F.col("status").isin(*statuses)
    return (parsed.select("file_name", "station_id", F.posexplode(F.when(ok, F.col("rows"))).alias("row_pos", "row"))
            .withColumn("row_pos", F.col("row_pos").cast("int"))
            .withColumn("datetime", _get(F.col("row"), "datetime"))
            .withColumn("n_keys", F.size(F.array_distinct(F.map_keys("row"))).cast("int")))


def drop_summary_rows(rows: DataFrame) -> DataFrame:
    """Keep rows whose `datetime` has exactly the `DD-MM-YYYY HH:MM` shape.

    Summary rows (Summary, Minimum, MaxDate, Avg, ...) never have that shape.
    Calendar validity is checked later, in `normalize_timestamps`.
    """
    return rows.filter(is_day_first(F.col("datetime")))


def normalize_timestamps(rows: DataFrame) -> DataFrame:
    """Add the wall-clock `timestamp`; rows with impossible dates or times go."""
    return rows.withColumn("timestamp", parse_day_first(F.col("datetime"))).filter(F.col("timestamp").isNotNull())


def unpivot_monitors(rows: DataFrame) -> DataFrame:
    """One row per `S_` key (case-sensitive) of each row, with its raw text.

    A key with JSON null gives a null raw_value; a repeated key keeps its
    last value; key_pos is the key's position among the row's monitor keys.
    """
    return (rows.select("file_name", "station_id", "row_pos", "timestamp",
                        F.posexplode(_monitor_entries(F.col("row"))).alias("key_pos", "_e"))
            .select("file_name", "station_id", "row_pos", F.col("key_pos").cast("int").alias("key_pos"),
                    F.col("_e.key").alias("monitor_code"), "timestamp", F.col("_e.value").alias("raw_value")))


def clean_values(long: DataFrame) -> DataFrame:
    """Add `value`: the reading as a finite double, null for sentinels and junk.

    Every row stays; zero and negatives (the -9999 sentinel included) are kept.
    """
    return long.withColumn("value", parse_reading(F.col("raw_value")))


def report_long_rows(parsed: DataFrame) -> DataFrame:
    """Long readings of every loadable file, in one narrow stage.

    Columns: file_name, row_pos, key_pos, station_id, monitor_code,
    timestamp, value. Only files with status `loaded` contribute.
    """
    rows = unwrap_envelope(parsed, ["loaded"])
    long = unpivot_monitors(normalize_timestamps(drop_summary_rows(rows)))
    return clean_values(long).select("file_name", "row_pos", "key_pos", "station_id", "monitor_code",
                                     "timestamp", "value")


def stamp_batch(long: DataFrame, report_type: str = "Average", granularity_minutes: int = 60,
                loaded_at=None) -> DataFrame:
    """Label readings with the run's report type, granularity and load time.

    The labels come from the run, never from the file; `loaded_at` is one
    instant for the whole run (the current time when omitted).
    """
    created = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    return long.withColumns({
        "report_type": F.lit(report_type),
        "granularity_minutes": F.lit(granularity_minutes).cast("int"),
        "created_at": created,
    })


def discover_monitors(long: DataFrame) -> DataFrame:
    """(monitor_code, first_file, first_row_pos, first_key_pos): where each code first appears.

    Order is file name (byte order), then row position, then key position.
    Codes whose values are all null are included.
    """
    place = F.shiftleft(F.col("row_pos").cast("bigint"), 32) + F.col("key_pos")
    by_file = long.groupBy("monitor_code", "file_name").agg(F.min(place).alias("_place"))
    return (by_file.groupBy("monitor_code").agg(F.min(F.struct("file_name", "_place")).alias("_f"))
            .select("monitor_code", F.col("_f.file_name").alias("first_file"),
                    F.shiftright("_f._place", 32).cast("int").alias("first_row_pos"),
                    F.col("_f._place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("first_key_pos")))


def quarantine_report_rows(parsed: DataFrame) -> DataFrame:
    """Every report row the loader cannot use, with the reason.

    Files rejected as a whole (bad_name, bad_json, not_array) give one row
    with a null row_pos. In a bad_row file every element is listed:
    non-objects as not_object, objects as file_rejected. In other files a
    row is listed when it is summary_or_shape, bad_time or no_monitors.
    """
    whole = (files_with_status(parsed, ["bad_name", "bad_json", "not_array"], "file_name", "status")
             .select("file_name", F.lit(None).cast("int").alias("row_pos"), F.col("status").alias("reason"),
                     F.lit(None).cast("string").alias("datetime")))
    # Among the elements as text, an object and a text that looks like one are the same.
    bad = F.col("status") == "bad_row"
    rejected = (parsed.select("file_name", F.when(bad, F.from_json("_arr", "array<variant>", _STRICT)).alias("_typed"),
                              F.posexplode(F.when(bad, F.col("elements"))).alias("row_pos", "_el"))
                .withColumn("_is_object", F.coalesce(
                    F.schema_of_variant(F.get("_typed", F.col("row_pos"))).startswith("OBJECT"),
                    F.ltrim("_el").startswith("{")))
                .withColumn("_obj", F.when(F.col("_is_object"), F.from_json(F.col("_el"), S.REPORT_ENVELOPE_JSON, _STRICT)))
                .select("file_name", F.col("row_pos").cast("int"),
                        F.when(F.col("_obj").isNull(), "not_object").otherwise("file_rejected").alias("reason"),
                        _get(F.col("_obj"), "datetime").alias("datetime")))
    rows = unwrap_envelope(parsed, ["loaded", "no_measurements"])
    ts = parse_day_first(F.col("datetime"))
    reason = (F.when(~is_day_first(F.col("datetime")), "summary_or_shape")
              .when(ts.isNull(), "bad_time")
              .when(F.size(_monitor_keys(F.col("row"))) == 0, "no_monitors"))
    in_file = (rows.select("file_name", "row_pos", reason.alias("reason"), "datetime")
               .filter(F.col("reason").isNotNull()))
    return whole.unionByName(rejected).unionByName(in_file)


def duplicate_keys_in_reports(long: DataFrame) -> DataFrame:
    """(station, code, hour) given by more than one long row, and whether copies disagree.

    distinct_values counts null as one value; winner_value is the value of
    the last copy in file name, row and key order (the one a load keeps).
    """
    order = F.struct("file_name", "row_pos", "key_pos")
    return (long.groupBy("station_id", "monitor_code", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file_name").alias("files"),
                 (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
                 F.max_by(F.struct("value"), order).alias("_w"))
            .filter(F.col("copies") > 1)
            .select("station_id", "monitor_code", "timestamp", "copies", "files",
                    F.col("distinct_values").cast("bigint"), F.col("_w.value").alias("winner_value")))


def report_landing_lag(files: DataFrame) -> DataFrame:
    """How long after the end of its period each standard-named report file landed.

    One row per file whose name carries a station id and a period:
    station_id, period_from, period_to, landed_at and lag_hours (hours from
    period_to to landed_at, truncated toward zero; negative if it landed
    before its period ended).
    """
    period = file_period(F.col("file_name"))
    return (files.select("file_name", file_station_id(F.col("file_name")).alias("station_id"),
                         period["period_from"].alias("period_from"), period["period_to"].alias("period_to"),
                         "landed_at")
            .filter(F.col("station_id").isNotNull() & F.col("period_to").isNotNull())
            .withColumn("lag_hours", F.timestamp_diff("HOUR", F.col("period_to"), F.col("landed_at"))))
