"""The command-line jobs end to end on a small store."""

from __future__ import annotations

import os

import pandas as pd

from smogline import cli
from smogline.sources import tables as T
from smogline.sources.paths import new_scratch_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_load_then_report(spark, data_root):
    root = data_root / "sf0.001"
    work = new_scratch_dir(spark, "cli")
    folder = _local(f"{work}/reports")
    os.makedirs(folder)
    files = pd.read_parquet(root / "report_files.parquet")
    for r in files.itertuples():
        with open(os.path.join(folder, r.file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
    store = f"{work}/store"
    cli.main(["load", "--reports", folder, "--tables", str(root), "--store", store])
    facts = T.read_declared(spark, store, "measurements")
    assert facts.count() > 0
    cli.main(["report", "--store", store, "--out", f"{work}/out"])
    assert spark.read.parquet(f"{work}/out/stats_table").count() % 8 == 0
    assert spark.read.parquet(f"{work}/out/overview").first().total_measurements > 0
