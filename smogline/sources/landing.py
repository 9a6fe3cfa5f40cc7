"""Landing of raw report bodies.

Two layouts are supported:

* a folder of raw `.json` files, as a downloader writes them
  (`scan_report_files`);
* a Parquet landing table `(file_name, body, landed_at)` to which each batch
  is appended (`land_reports`); reading it gives the latest body per name.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators.joins import join_null_safe
from smogline.sources.paths import path_exists


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, body): every non-empty `*.json` file directly in `folder`.

    Bodies are read whole (line breaks kept); the plain file name is
    decoded from the file path. A missing folder is an error; an empty one
    gives no rows.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"landing folder not found: {folder}")
    raw = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), F.col("value").alias("body")).filter(F.col("file_name").endswith(".json"))


def land_reports(spark: SparkSession, responses: DataFrame, landing: str) -> None:
    """Store response bodies unchanged under their file names.

    `responses` has (file_name, body, landed_at); for a name given more than
    once the body with the latest `landed_at` wins, here and over batches.
    The batch is added to the landing table, and files landed earlier are not
    touched. Bodies are never parsed.
    """
    (responses.groupBy("file_name")
     .agg(F.max_by(F.struct("body", "landed_at"), F.struct("landed_at", "body")).alias("_w"))
     .select("file_name", "_w.body", "_w.landed_at", F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}").alias("batch"))
     .write.mode("append").parquet(landing))


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """(file_name, body, landed_at) of a landing table: the latest body of each name.

    The latest copies are found from the names and times alone, so the
    bodies are only moved if the list of names is too long to broadcast.
    """
    stored = spark.read.schema("file_name string, body string, landed_at timestamp_ntz, batch string").parquet(landing)
    latest = stored.groupBy("file_name").agg(F.max(F.struct("landed_at", "batch")).alias("_w")).select("file_name", "_w.*")
    keys = ["file_name", "landed_at", "batch"]
    return join_null_safe(stored, latest, keys, "left_semi").select("file_name", "body", "landed_at")
