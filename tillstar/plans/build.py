"""The end-to-end build: feeds in, checked star out, only clean tables published.

1. **Stage.**  Silver tables are built from the raw feeds and written once
   to a staging folder of this run; gold tables are built from the staged
   silver (not recomputed from raw) and staged too.  Writing cuts lineage,
   so a lost executor recomputes from staged Parquet, not from the feeds.
2. **Check.**  The declared suite runs on the staged tables, so the rows
   checked are exactly the rows that would be published.  The gate report
   is written as a table.
3. **Publish.**  A gold table is published when no error-severity check
   that reads it, or any table it is built from, failed.  Publishing
   writes a new pointer (one small table naming the current folder of each
   gold table); blocked tables keep the folder of their earlier version.
   Nothing is deleted, so a failed run leaves the published star untouched,
   and readers always see whole versions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans import checks, gold, silver
from tillstar.plans.star import SILVER_TABLES, STAR_TABLES, LoadedStar, Star
from tillstar.session import new_run_id
from tillstar.sources.feeds import Feeds

# What each table is built from, directly.
BUILT_FROM = {
    "stg_catalog": ["catalog_feed"],
    "stg_customers": ["loyalty_feed"],
    "stg_pos_orders": ["pos_feed"],
    "stg_pos_order_items": ["pos_feed"],
    "dim_item": ["stg_catalog"],
    "dim_customer": ["stg_customers", "stg_pos_orders"],
    "dim_store": ["stg_pos_orders"],
    "dim_date": ["stg_pos_orders"],
    "fct_order_items": ["stg_pos_order_items", "stg_pos_orders", "dim_item"],
    "fct_orders": ["fct_order_items"],
}

# Order lines that one task joins and nets at a time, so that its memory does not grow with the feed.
LINES_PER_TASK = 300_000

POINTER = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


def upstream(table: str) -> set[str]:
    """The table and everything it is built from, directly or indirectly."""
    seen = {table}
    todo = [table]
    while todo:
        for parent in BUILT_FROM.get(todo.pop(), []):
            if parent not in seen:
                seen.add(parent)
                todo.append(parent)
    return seen


def blocked_tables(failed_error_reads: list[tuple[str, ...]], tables: list[str]) -> set[str]:
    """Tables whose lineage meets a table read by a failing error check."""
    failed = {t for reads in failed_error_reads for t in reads}
    return {t for t in tables if upstream(t) & failed}


def stage(df: DataFrame, path: str, *parted_by: str) -> DataFrame:
    """Write a table to a new folder, parted by the given columns, and read it back."""
    df.write.mode("errorifexists").partitionBy(*parted_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_all(frames: dict[str, DataFrame], staging_dir: str, *parted_by: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently (one Spark job each) and read them back."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(stage, df, f"{staging_dir}/{name}", *parted_by) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def stage_star(feeds: Feeds, staging_dir: str, dim_store: Callable[[DataFrame], DataFrame] = gold.dim_store) -> LoadedStar:
    """Write silver, then gold built from the staged silver; return the staged tables.

    ``dim_store`` builds the store dimension from the staged till headers.

    Tables that do not depend on each other are written concurrently: the
    four silver tables, then the four dimensions, then the two facts.
    """
    star = Star(feeds)
    staged = stage_all({name: star.table(name) for name in SILVER_TABLES}, staging_dir)
    members = silver.members_from_history(staged["stg_customers"])
    dim_item = gold.dim_item(staged["stg_catalog"])
    staged.update(stage_all({
        "dim_item": dim_item,
        "dim_customer": gold.dim_customer(members, staged["stg_pos_orders"]),
        "dim_store": dim_store(staged["stg_pos_orders"]),
        "dim_date": gold.dim_date(staged["stg_pos_orders"]),
    }, staging_dir))
    lines, headers = staged["stg_pos_order_items"], staged["stg_pos_orders"]
    parts = max(star.spark.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))
    staged["fct_order_items"] = stage(
        gold.fct_order_items(lines.repartition(parts, "tx_id"), headers.repartition(parts, "tx_id"), staged["dim_item"]),
        f"{staging_dir}/fct_order_items")
    staged["fct_orders"] = stage(gold.fct_orders(staged["fct_order_items"]), f"{staging_dir}/fct_orders")
    return LoadedStar(staged, feeds)


def run_gate(staged: LoadedStar, pos_feed: DataFrame, report_dir: str) -> tuple[DataFrame, list]:
    """Run the declared suite on staged tables, write the report, return it and the checks."""
    suite = checks.declared_suite(staged, pos_feed)
    report = stage(checks.gate_report(pos_feed.sparkSession, suite), report_dir)
    return report, suite


def current_pointer(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The newest committed pointer, or None before the first publish.

    Pointer versions are folders ``pointer=<run id>``; run ids sort by time,
    and a version only appears once its write has committed.
    """
    try:
        versions = spark.read.parquet(f"{warehouse}/current")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    latest = versions.agg(F.max("pointer").alias("pointer"))
    return versions.join(latest, "pointer").drop("pointer")


def read_published(spark: SparkSession, warehouse: str) -> LoadedStar:
    """The published gold tables, each at its current version."""
    pointer = current_pointer(spark, warehouse)
    if pointer is None:
        return LoadedStar({})
    return LoadedStar({r.table_name: spark.read.parquet(r.path) for r in pointer.collect()})


@dataclass(frozen=True)
class BuildOutcome:
    run_id: str
    result: DataFrame
    report: DataFrame
    published: dict[str, str]
    built: LoadedStar


def build_star(spark: SparkSession, feeds: Feeds, warehouse: str, run_id: str | None = None,
               dim_store: Callable[[DataFrame], DataFrame] = gold.dim_store) -> BuildOutcome:
    """Stage, check and publish the star under ``warehouse``.

    Failing checks are reported, never raised.  Returns one row per gold
    table: table_name, row_count (as built), published.
    """
    run_id = run_id or new_run_id()
    staging = f"{warehouse}/staging/{run_id}"
    staged = stage_star(feeds, staging, dim_store)
    report, suite = run_gate(staged, feeds.pos, f"{warehouse}/quality/{run_id}")
    failures = {r.check_name: r.failures for r in report.select("check_name", "failures").collect()}
    failed_reads = [c.reads for c in suite if c.severity == "error" and failures.get(c.name, 0) > 0]
    blocked = blocked_tables(failed_reads, STAR_TABLES)

    previous = current_pointer(spark, warehouse)
    current = {r.table_name: (r.path, r.run_id) for r in previous.collect()} if previous is not None else {}
    counts = {}
    for name in STAR_TABLES:
        counts[name] = staged.table(name).count()
        if name not in blocked:
            current[name] = (f"{staging}/{name}", run_id)
    pointer_rows = [(name, path, rid) for name, (path, rid) in sorted(current.items())]
    spark.createDataFrame(pointer_rows, POINTER).coalesce(1).write.mode("errorifexists").parquet(
        f"{warehouse}/current/pointer={run_id}")
    result = spark.createDataFrame([(n, counts[n], n not in blocked) for n in STAR_TABLES], RESULT)
    return BuildOutcome(run_id, result, report, {n: p for n, (p, _) in current.items()}, staged)
