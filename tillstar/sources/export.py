"""Parquet export of the gold star, and reading an exported star back.

An export folder keeps every export beside the others, and a small table of
manifests says which one is current.  A new export replaces the one before it
for all readers at once, when its manifest is written; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans.star import STAR_TABLES, LoadedStar
from tillstar.session import new_run_id

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def export_gold(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each gold table to a folder ``<table>.parquet`` under ``out_dir`` and return a manifest.

    Tables are written in name order with their exact column types
    (decimal, timestamp_ntz, date and boolean survive Parquet unchanged).
    Only the given tables are written, so silver and raw tables never leak
    into an export.  Raises, writing nothing, when there is no gold table.
    From then on :func:`read_star` reads this export; if it fails half-way, the
    one before stays current.
    """
    gold = {name: df for name, df in tables.items() if name in STAR_TABLES}
    if not gold:
        raise ValueError("no gold table to export")
    out_dir, run_id, rows = out_dir.rstrip("/"), new_run_id(), []
    for name in sorted(gold):
        path = f"{out_dir}/{run_id}/{name}.parquet"
        gold[name].write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(rows, MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/manifests/export={run_id}")
    return manifest


def read_star(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> LoadedStar:
    """Read the current export under ``out_dir`` for reporting: all of its tables, or those named."""
    manifests = spark.read.parquet(f"{out_dir.rstrip('/')}/manifests")
    current = manifests.join(manifests.agg(F.max("export").alias("export")), "export").collect()
    return LoadedStar({row.table_name: spark.read.parquet(row.path) for row in current
                       if names is None or row.table_name in names})
