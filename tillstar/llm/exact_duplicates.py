"""Exact duplicates by deterministic block naming, with DataFrame functions only.

Each text is cut into blocks of a fixed number of bytes.  Equal blocks get the
same integer name, from their place in sorted order.  Then adjacent names are
paired and each pair is named in the same way, until a document has a single
name.  Two texts of one length have the same name exactly when they are equal;
no hash takes part in that decision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS, SALTS, RANK_BITS = 1 << 16, 16, 40


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def name_in_order(df: DataFrame, keys: list[str], row: list[str]) -> DataFrame:
    """Replace ``keys`` by ``name``, an integer that is equal exactly when the keys are equal.

    Rows are dealt to many small parts by a hash of their keys, and a name is
    the part and the key's rank within it.  Ranking takes two steps, so that a
    very common key does not meet in one task: first within a share of the
    rows of each part, then among one row per key and share.  Names depend on
    the rows alone, not on how they are partitioned.
    """
    dealt = df.withColumns({"_part": F.pmod(F.xxhash64(*keys), F.lit(PARTS)),
                            "_share": F.pmod(F.xxhash64(*row), F.lit(SALTS))})
    near = Window.partitionBy("_part", "_share").orderBy(*keys)
    ranked = dealt.withColumns({"_rank": F.rank().over(near), "_place": F.row_number().over(near)})
    # The second condition always holds.  It reads the columns that the other use of
    # ``ranked`` needs, so that Spark shuffles the keys once for both.
    same = F.pmod(F.xxhash64(*row), F.lit(SALTS)) == F.col("_share")
    first = ranked.where((F.col("_rank") == F.col("_place")) & same)
    rank = F.dense_rank().over(Window.partitionBy("_part").orderBy(*keys))
    names = first.select("_part", "_share", "_rank",
                         (F.shiftleft(F.col("_part").cast("long"), RANK_BITS) + rank).alias("name"))
    kept = [c for c in df.columns if c not in keys]
    return ranked.select(*kept, "_part", "_share", "_rank").join(names, ["_part", "_share", "_rank"]).select(*kept, "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group, whose row stays), ``group_size``, ``kept`` and ``text_sha256`` (of
    the lower-cased text in UTF-8).

    A null text counts as empty.  Where a row is repeated with its id, one of
    the repeats stays.  A row without an id stays only if no row of its group
    has one.
    """
    text = ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    data = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.cast("binary").alias("data"))
            .withColumn("size", F.octet_length("data").cast("long")))
    blocks = F.greatest(F.ceil(F.col("size") / F.lit(block_bytes)), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), blocks - 1),
                      lambda k: F.col("data").substr(k * F.lit(block_bytes) + 1, F.lit(block_bytes)))
    pieces = (data.select("doc_id", F.unhex(F.sha2("data", 256)).alias("digest"), "size", blocks.alias("blocks"),
                          cut.alias("cut"))
              .select("doc_id", "digest", "size", "blocks", F.lit(1).cast("long").alias("copies"),
                      F.posexplode("cut").alias("pos", "block")))
    row = ["doc_id", "digest", "size", "blocks", "copies", "pos"]
    named = staged(name_in_order(pieces, ["block"], row), "block-names")
    whole = [named.where("blocks = 1")]
    while not (rest := named.where("blocks > 1")).isEmpty():
        left, even = F.floor(F.col("pos") / 2).cast("int"), F.col("pos") % 2 == 0
        pairs = rest.groupBy("doc_id", "digest", "size", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                             left.alias("pos")).agg(
            F.sum(F.when(even, F.col("copies"))).alias("copies"), F.max(F.when(even, F.col("name"))).alias("one"),
            F.max(F.when(~even, F.col("name"))).alias("two"))
        named = staged(name_in_order(pairs, ["one", "two"], row), "block-names")
        whole.append(named.where("blocks = 1"))

    # Texts of one size are cut alike, so a size and a name are one identity.
    texts = staged(reduce(DataFrame.unionByName, whole).groupBy("doc_id", "digest", "size", "name")
                   .agg(F.sum("copies").alias("copies")), "block-texts")
    groups = staged(texts.groupBy("size", "name").agg(F.max("doc_id").alias("keep_id"),
                                                      F.sum("copies").alias("group_size")), "block-groups")
    return (texts.join(groups, ["size", "name"])
            .select("doc_id", "keep_id", "group_size", F.lower(F.hex("digest")).alias("text_sha256"),
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"), "text_sha256"))
