"""Ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`rank_rows` numbers rows in a total order with a range-
partitioned sort instead: each partition numbers its own rows, and a
per-partition offset (one row per partition, so its size is bounded by the
partition count) is added.  For top-k, use :func:`top_k`, which keeps only
k rows per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              totals: Mapping[str, str] | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    Ties must be broken inside ``order`` for the numbering to be stable.
    ``totals`` maps new columns to the columns whose sum over all rows they
    hold.  ``kind`` is the type of the positions.  The sorted rows are checkpointed in the shared folder before they
    are counted, so rows and offsets come from the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sums = dict(totals or {})
    part = Window.partitionBy("_part").orderBy(*order)
    local = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.row_number().over(part)).checkpoint())
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                       *[F.sum(column).alias(new) for new, column in sums.items()])
    # One row per partition, so these windows and the broadcast are bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           *[F.sum(new).over(every).alias(new) for new in sums])
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind)).drop("_part", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k
    rows), so only k rows per task reach the final merge; the window then
    numbers at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
