"""Scratch locations and path helpers.

Working folders are created under the folder the session names in
`spark.checkpoint.dir`, which on a cluster is shared storage every executor
can reach. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder of the session (`spark.checkpoint.dir`)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which exists either fully or not at all."""
    fs, jpath = _fs_path(spark, path)
    fs.create(jpath, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none if it does not exist."""
    fs, jpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging output)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def materialize(df, prefix: str):
    """Write `df` once to a fresh Parquet folder under the scratch root and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and
    computes `df` exactly once (an eager RDD checkpoint computes it twice).
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
