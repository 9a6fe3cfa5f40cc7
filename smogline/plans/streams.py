"""Streaming queries over a folder's stored facts.

The facts table is read as a stream (one micro-batch per file), the
running per-series figures are checkpointed under the session's scratch
folder, and the result is computed from the final snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline import schemas as S
from smogline.plans.common import table
from smogline.sources.paths import new_scratch_dir
from smogline.sources.tables import table_path
from smogline.streaming import jobs
from smogline.streaming.sources import table_stream


def _partials(spark: SparkSession, root: str) -> str:
    work = new_scratch_dir(spark, "series-stream")
    facts = table_stream(spark, table_path(root, "measurements"), S.MEASUREMENTS)
    jobs.stream_series_partials(spark, facts, f"{work}/series", f"{work}/checkpoint")
    return f"{work}/series"


def streaming_overview(spark: SparkSession, root: str) -> DataFrame:
    return jobs.overview_from_partials(spark, _partials(spark, root))


def streaming_series_describe(spark: SparkSession, root: str) -> DataFrame:
    return jobs.series_describe_from_partials(spark, _partials(spark, root), table(spark, root, "stations"),
                                              table(spark, root, "monitors"))
