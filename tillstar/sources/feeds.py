"""Readers for the landed feeds, always with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import FEEDS


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed feed table with its declared schema (never inferred)."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds that the star is built from."""

    catalog: DataFrame
    loyalty: DataFrame
    pos: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Feeds":
        return cls(
            catalog=read_feed(spark, tables_dir, "catalog_feed"),
            loyalty=read_feed(spark, tables_dir, "loyalty_feed"),
            pos=read_feed(spark, tables_dir, "pos_feed"),
        )
