"""Station and monitor catalogs.

The station catalog lists, per station id, its display name and the monitor
codes to request. The code catalog gives each monitor code a label and
unit; it is a nested station -> code document flattened to rows with an
`entry_order`, and a code listed twice keeps its latest entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline import schemas as S
from smogline.sources.paths import path_exists
from smogline.sources.tables import table_path

STATION_DOCUMENT = "map<string, struct<name: string, monitors: array<string>>>"
CODE_DOCUMENT = "struct<stations: map<string, struct<codes: map<string, struct<label: string, unit: string>>>>>"


def station_catalog_rows(catalog: DataFrame) -> DataFrame:
    """(station_id, station_name, monitors): a null name reads as ''.

    A station without a monitor list is an error, not an empty request.
    """
    monitors = F.when(
        F.col("monitors").isNull(),
        F.raise_error(F.concat(F.lit("station catalog entry without monitors: "), F.col("station_id").cast("string"))),
    ).otherwise(F.col("monitors"))
    return catalog.select(
        "station_id",
        F.coalesce(F.col("station_name"), F.lit("")).alias("station_name"),
        monitors.alias("monitors"),
    )


def monitor_catalog(code_labels: DataFrame) -> DataFrame:
    """(monitor_code, label, unit): one row per exact code, latest entry wins.

    Label and unit come from the entry with the greatest `entry_order`,
    even when they are null; text is kept exactly.
    """
    latest = F.max_by(F.struct("label", "unit"), F.col("entry_order"))
    return (code_labels.groupBy("monitor_code").agg(latest.alias("_e"))
            .select("monitor_code", F.col("_e.label").alias("label"), F.col("_e.unit").alias("unit")))


def read_station_document(spark: SparkSession, path: str) -> DataFrame:
    """The station catalog table from its JSON document: station id -> {name, monitors}."""
    stations = F.from_json("value", STATION_DOCUMENT, {"mode": "FAILFAST"})
    return (spark.read.text(path, wholetext=True).select(F.explode(stations).alias("id", "x"))
            .select(F.col("id").cast("bigint").alias("station_id"), F.col("x.name").alias("station_name"), "x.monitors"))


def read_code_document(spark: SparkSession, path: str) -> DataFrame:
    """The code label table from its JSON document: stations -> id -> codes -> code -> {label, unit}.

    A missing document gives no labels.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.CODE_LABELS)
    document = F.from_json("value", CODE_DOCUMENT, {"mode": "FAILFAST"})
    return (spark.read.text(path, wholetext=True)
            .select(F.posexplode(document["stations"]).alias("at", "id", "x"))
            .select("at", "id", F.posexplode("x.codes").alias("place", "monitor_code", "e"))
            # Both positions are below 2**31, so together they keep the order of the document.
            .select((F.shiftleft(F.col("at").cast("bigint"), 31) + F.col("place")).alias("entry_order"),
                    F.col("id").cast("bigint").alias("station_id"), F.lit(None).cast("string").alias("station_name"),
                    "monitor_code", "e.label", "e.unit"))


def import_catalogs(spark: SparkSession, station_document: str, code_document: str, tables: str) -> None:
    """Store both catalog documents as the tables `station_catalog` and `code_labels` of the folder `tables`.

    A station without a list of monitors is an error, and nothing is replaced then.
    """
    station_catalog_rows(read_station_document(spark, station_document)).write.format("noop").mode("overwrite").save()
    read_station_document(spark, station_document).write.mode("overwrite").parquet(table_path(tables, "station_catalog"))
    read_code_document(spark, code_document).write.mode("overwrite").parquet(table_path(tables, "code_labels"))
