"""The stored star schema: stations, monitors and month-partitioned facts.

A store is a folder holding `stations.parquet`, `monitors.parquet` and
`measurements.parquet` (plain Parquet, files or folders). Written stores
partition the facts by `ts_month` (yyyymm) so a load rewrites only the
months its batch touches, and keep the provenance columns
`source_file`/`source_row` that let out-of-order loads pick the winner by
file name. Every read uses the declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from smogline import schemas as S
from smogline.sources.paths import path_exists

_CLUSTERED = [S.MONTH_COL, "station_id", "monitor_code", "timestamp"]
STORED_NAMES = ("stations", "monitors", "measurements")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_schema(name: str) -> T.StructType:
    """Schema of a table as written by this package (declared columns plus provenance)."""
    base = S.TABLES[name]
    if name == "measurements":
        return T.StructType(base.fields + S.PROVENANCE.fields)
    if name == "stations":
        return T.StructType(base.fields + [S.PROVENANCE["source_file"]])
    return base


def month_of(ts) -> F.Column:
    """yyyymm of a wall-clock time, the fact table's partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a folder with its declared schema."""
    return spark.read.schema(S.INPUT_TABLES[name]).parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema plus provenance.

    Facts always come with `ts_month`: from the partition folders when the
    store is partitioned, computed from the timestamp otherwise.
    """
    path = table_path(root, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stored table '{name}' is missing at {path}")
    df = spark.read.schema(stored_schema(name)).parquet(path)
    if name == "measurements" and S.MONTH_COL not in df.columns:
        df = df.withColumn(S.MONTH_COL, month_of(F.col("timestamp")))
    return df


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table restricted to its declared columns (section 1.2 schema)."""
    return read_stored(spark, root, name).select(*S.TABLES[name].fieldNames())


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    schema = stored_schema(name)
    if name == "measurements":
        schema = T.StructType(schema.fields + [T.StructField(S.MONTH_COL, T.IntegerType())])
    return spark.createDataFrame([], schema)


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each missing stored table empty, with its declared schema.

    Existing tables are left untouched (`ignore` mode never writes over
    data), so running it twice changes nothing. Returns the created names.
    """
    created = []
    for name in STORED_NAMES:
        path = table_path(root, name)
        if path_exists(spark, path):
            continue
        writer = empty_table(spark, name).write.mode("ignore")
        if name == "measurements":
            writer = writer.partitionBy(S.MONTH_COL)
        writer.parquet(path)
        created.append(name)
    return created


def scan_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open the three stored tables with declared schemas.

    Raises FileNotFoundError naming the first missing table.
    """
    return {name: read_declared(spark, root, name) for name in STORED_NAMES}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed in a single job."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_store_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a whole (small) dimension table. `df` must not read `root`."""
    df.select(*stored_schema(name).fieldNames()).write.mode("overwrite").parquet(table_path(root, name))


def clustered_facts(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Facts range-partitioned and sorted by (month, station, code, time) for writing.

    Each task then writes one contiguous slice of one or two months, so a
    month becomes a few large files whose row groups cover narrow station
    and code ranges (tight statistics for filters on them), and a large
    month is still spread over many tasks.
    """
    n = partitions or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sorted_facts(facts.repartitionByRange(n, *_CLUSTERED))


def sorted_facts(facts: DataFrame) -> DataFrame:
    """Facts whose partitions stay as they are, each sorted as `clustered_facts` does."""
    return facts.sortWithinPartitions(*_CLUSTERED)


def overwrite_months(spark: SparkSession, merged: DataFrame, root: str) -> None:
    """Replace exactly the month partitions present in `merged`.

    `merged` must not read the target (stage it first); dynamic partition
    overwrite leaves every other month of the fact table untouched.
    """
    cols = stored_schema("measurements").fieldNames() + [S.MONTH_COL]
    (merged.select(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(S.MONTH_COL)
     .parquet(table_path(root, "measurements")))


def import_tables(spark: SparkSession, source_root: str, store_root: str) -> None:
    """Adopt existing stations, monitors and measurements into a new store.

    The facts are rewritten partitioned by month, clustered by station,
    code and time inside each month (`clustered_facts`); provenance starts
    empty (null), which any later load overrides.
    """
    for name in ("stations", "monitors"):
        try:
            src = read_stored(spark, source_root, name)
        except (FileNotFoundError, AnalysisException):
            continue
        write_store_table(src, store_root, name)
    try:
        facts = read_stored(spark, source_root, "measurements")
    except (FileNotFoundError, AnalysisException):
        create_tables(spark, store_root)
        return
    (clustered_facts(facts)
     .write.mode("errorifexists").partitionBy(S.MONTH_COL)
     .parquet(table_path(store_root, "measurements")))
    create_tables(spark, store_root)
