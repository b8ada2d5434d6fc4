"""Normalized CSV output and all-text CSV input.

The writer never trims and quotes a value (doubling inner quotes) only
when it holds a comma, quote or line break; NULL and empty both become an
empty field.  The reader uses a declared all-text schema, never inference,
and reads quoted multi-line values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (text columns) as normalized CSV files under a new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files with a header as the declared all-text ``columns``."""
    return spark.read.schema(text_schema(columns)).options(**READ_OPTIONS).csv(path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and read it back with its text schema."""
    columns = df.columns
    write_csv(df.select(*columns), path)
    return read_csv(df.sparkSession, path, columns)
