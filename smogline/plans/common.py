"""Reading the input folder shared by the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators.view import enrich_measurements
from smogline.sources.tables import read_input


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_input(spark, root, name)


def view(spark: SparkSession, root: str) -> DataFrame:
    """The enriched view over the folder's measurements, stations and monitors."""
    return enrich_measurements(table(spark, root, "measurements"), table(spark, root, "stations"),
                               table(spark, root, "monitors"))
