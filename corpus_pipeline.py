"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and works on all that the one before
it kept.  All but the last return the columns of ``documents``.  ``run`` writes
the result of each stage to the shared folder and reads it back, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import jobs
from tillstar.llm.decontamination import benchmark_hits
from tillstar.llm.exact_duplicates import ascii_lower, exact_duplicates
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.packing import pack
from tillstar.llm.tables import read_table, staged, without
from tillstar.llm.toxicity import toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents whose toxicity score is below one half."""
    score = toxicity_scorer(docs, jobs.training_labels(spark, tables))
    return docs.where(score("text") < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id.

    Of rows that share an id, or have none, one of each text stays.
    """
    groups = staged(exact_duplicates(docs), "pipeline-groups")
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept"))
    dropped, shared = ids.where("n = 1 and not kept"), ids.where("n > 1 or doc_id is null")
    single = without(docs, dropped.unionByName(shared), "pipeline-equal")
    if shared.isEmpty():
        return single
    kept = groups.join(shared.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id"))).where(
        groups.kept).select("_id", "text_sha256").distinct()
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    again = (docs.withColumn("_digest", digest)
             .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("text_sha256")))
             .dropDuplicates(["_id", "_digest"]).select(*docs.columns))
    return single.where("doc_id is not null").unionByName(again)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    groups = near_duplicates(docs, percent=jobs.NEAR_PERCENT)
    return without(docs, groups.where("not kept"), "pipeline-near")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    hits = benchmark_hits(docs, read_table(spark, tables, "benchmark"))
    return without(docs, hits.where("n_hit > 0"), "pipeline-contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048.

    The workers still hold memory of the stages before, so they remember fewer chunks here.
    """
    return pack(docs, jobs.tokenizer_path(), held_chunks=250_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"pipeline/{name.replace(' ', '-')}")
    return docs
