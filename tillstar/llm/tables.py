"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, fixes every value for later uses, and outlives a lost
    executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[tuple]], schema: str,
             batch_rows: int = 2000) -> DataFrame:
    """Apply a generator over the rows of each partition, in Arrow batches.

    ``rows`` takes an iterator of input rows (as dicts) that spans the whole
    partition, and yields output tuples in the order of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[dict]:
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    part = batch.slice(at, 64)
                    yield from map(dict, (zip(part.schema.names, values) for values in
                                          zip(*(column.to_pylist() for column in part.columns))))

        held = []
        for row in rows(each()):
            held.append(row)
            if len(held) == batch_rows:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def without(docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``.

    The ids are written first, so that Spark knows their size: it broadcasts a
    short list and shuffles for a long one.  Rows without an id stay.
    """
    return docs.join(staged(dropped.select("doc_id").distinct(), purpose), "doc_id", "left_anti").select(*docs.columns)
