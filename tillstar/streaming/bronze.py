"""Append-only bronze ingest of till drops.

The Parquet file sink is exactly-once: it records the files of each
committed micro-batch in its own log, and readers of the bronze folder see
only committed files.  With the query checkpoint, a stop and restart
resumes after the last committed batch, so no row is lost or written
twice.  Rows are appended unchanged, repeats and late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.schemas import POS_FEED


def start_bronze_ingest(drops: DataFrame, bronze_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append every drop row, unchanged, to the bronze table at ``bronze_dir``."""
    writer = (drops.select(*POS_FEED.fieldNames()).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_dir)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The committed bronze rows, with the declared till schema."""
    return spark.read.schema(POS_FEED).parquet(bronze_dir)
