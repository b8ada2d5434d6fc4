"""The corpus operators applied to whole tables with production settings.

Each job takes ``(spark, tables)``, where ``tables`` is the folder that holds
the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import benchmark_hits
from tillstar.llm.exact_duplicates import exact_duplicates
from tillstar.llm.html_text import extract_main_text
from tillstar.llm.importance import resample
from tillstar.llm.importance_draw import draw_by_importance
from tillstar.llm.licenses import license_notices
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.packing import pack
from tillstar.llm.secrets import secret_spans
from tillstar.llm.similar_sets import similar_set_groups
from tillstar.llm.tables import read_table
from tillstar.llm.token_alignment import align_tokens
from tillstar.llm.toxicity import toxicity_scorer

NEAR_SHINGLE_WORDS = 2
NEAR_PERCENT = 80


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=NEAR_SHINGLE_WORDS,
                           percent=NEAR_PERCENT)


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their ids, from which no label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels that may be learned from."""
    return read_table(spark, tables, "labels").where(~_held_out(F.col("doc_id")))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out."""
    docs = read_table(spark, tables, "documents")
    score = toxicity_scorer(docs, training_labels(spark, tables))
    return (docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    hits = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return pack(read_table(spark, tables, "documents"), tokenizer_path())


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to."""
    return exact_duplicates(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return (extract_main_text(read_table(spark, tables, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the secrets found in it, in plain sight and under encodings."""

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_spans(read_table(spark, tables, "documents")).select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its weight against the good ones, and whether it is in the half to train on."""
    good = read_table(spark, tables, "labels").where("quality = 1")
    return resample(read_table(spark, tables, "documents"), good)


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the licence notices found in it."""
    return license_notices(read_table(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens under two tokenizers, and how they line up."""
    return align_tokens(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its likeness to the benchmark, and the tenth that is drawn by it."""
    return draw_by_importance(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"),
                              percent=10, max_words=1, min_words=20, seed=2024)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id among those that share most of its four-word shingles."""
    return similar_set_groups(read_table(spark, tables, "documents"), shingle_words=4, percent=85)
