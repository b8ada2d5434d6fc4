"""Reusable modelling operators built from DataFrame primitives.

The "latest record per key" operators use an aggregate rather than a
window: ``min(struct(sort keys..., row))`` is combined map-side, so a key
that holds a large share of all rows is reduced in every task before the
shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _descending(c: Column, data_type: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        epoch = F.lit("1970-01-01 00:00:00").cast(data_type)
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(data_type, T.DateType):
        return -F.datediff(c, F.lit("1970-01-01").cast("date"))
    if isinstance(data_type, T.NumericType):
        return -c
    raise TypeError(f"descending order on {data_type.simpleString()} is not supported")


def first_struct(df: DataFrame, order: Sequence[tuple[str, str]], columns: Sequence[str]) -> Column:
    """Aggregate expression picking the first row under ``order`` as a struct.

    ``order`` is a list of (column, "asc" | "desc") with NULLs last; the row
    struct (``columns``) is the last field, so full ties are broken by the
    row's own values and the pick is deterministic.  The result's ``row``
    field holds the picked columns.  Works in batch and streaming
    aggregations alike.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append((_descending(c, types[name]) if direction == "desc" else c).alias(f"v{i}"))
    fields.append(F.struct(*columns).alias("row"))
    return F.min(F.struct(*fields))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[tuple[str, str]],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the first row under ``order`` (NULLs last).

    Returns ``columns`` (default: all).
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    best = df.where(not_null).groupBy(*keys).agg(first_struct(df, order, columns).alias("best"))
    return best.select("best.row.*")


def flag_first_per_key(df: DataFrame, key: str, order: Sequence[tuple[str, str]],
                       flag: str) -> DataFrame:
    """Keep every row and flag exactly one per non-null key as the first.

    The winners come from :func:`first_per_key`; every other row is the
    multiset difference ``df - winners`` (an aggregate, so repeated copies of
    one record are combined map-side).  NULL keys are never flagged.
    """
    winners = first_per_key(df, key, order)
    others = df.exceptAll(winners)
    return (others.withColumn(flag, F.lit(False))
            .unionByName(winners.withColumn(flag, F.lit(True))))


def add_row_if_key_absent(df: DataFrame, key: str, row: dict[str, Column]) -> DataFrame:
    """Append ``row`` only when no row of ``df`` has its key value.

    The presence test is a global count, combined per partition, so no join
    or cross product is needed.
    """
    value = row[key]
    present = df.agg(F.count_if(F.col(key) == value).alias("present"))
    default = present.where(F.col("present") == 0).select(
        *[row[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(default)


def date_spine(dates: DataFrame, column: str, name: str = "date_day") -> DataFrame:
    """One row per day from the first to the last non-null ``column`` value,
    both included, days without data too.  Empty input gives no rows."""
    bounds = dates.agg(F.min(column).alias("first_day"), F.max(column).alias("last_day"))
    return bounds.select(F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias(name))


def lookup_smallest(df: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str],
                    dim_key: str | None = None) -> DataFrame:
    """Left-join the smallest value of each attribute per key of ``dim``.

    Dimensions built from dirty feeds can repeat a key; taking the smallest
    attribute keeps the lookup many-to-one, so facts are never duplicated.
    Keys absent from ``dim`` get NULL attributes.
    """
    dim_key = dim_key or key
    slim = dim.groupBy(F.col(dim_key).alias(key)).agg(*[F.min(a).alias(a) for a in attributes])
    return df.join(slim, key, "left")
