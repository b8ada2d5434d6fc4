"""Modelling, ranking and quality operators against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F
from tillstar.operators.modeling import add_row_if_key_absent, date_spine, first_per_key, flag_first_per_key
from tillstar.operators.ranking import rank_rows, top_k

ORDER = [("ts", "desc"), ("name", "asc"), ("tier", "asc")]


def history_rows():
    ts = [dt.datetime(2026, 1, d) for d in (1, 2, 2, 3)] + [None]
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.choice(ts), rnd.choice(["x", "y", None]), rnd.choice(["G", "S"]))
            for _ in range(300)]
    # a hot key holding a third of the rows, with exact repeats
    rows += [("hot", dt.datetime(2026, 1, 5), "z", "G")] * 150
    return rows


def brute_first(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        key = ((r[1] is None, -(r[1].timestamp() if r[1] else 0)), (r[2] is None, r[2] or ""), (r[3] is None, r[3] or ""))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


def test_first_per_key_matches_brute_force(spark):
    rows = history_rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, name string, tier string")
    got = sorted(tuple(r) for r in first_per_key(df, "k", ORDER).collect())
    assert got == brute_first(rows)


def test_flag_first_per_key_flags_exactly_one(spark):
    rows = history_rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, name string, tier string")
    flagged = flag_first_per_key(df, "k", ORDER, "latest").collect()
    assert len(flagged) == len(rows)
    assert Counter(tuple(r)[:4] for r in flagged) == Counter(rows)
    per_key = Counter(r.k for r in flagged if r.latest)
    assert set(per_key) == {"a", "b", "c", "hot"} and set(per_key.values()) == {1}
    assert not any(r.latest for r in flagged if r.k is None)
    assert sorted(tuple(r)[:4] for r in flagged if r.latest) == brute_first(rows)


def test_add_row_if_key_absent(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2)], "code string, n int")
    row = {"code": F.lit("Z"), "n": F.lit(0)}
    assert sorted(tuple(r) for r in add_row_if_key_absent(df, "code", row).collect()) == [("A", 1), ("B", 2), ("Z", 0)]
    with_z = spark.createDataFrame([("Z", 9)], "code string, n int")
    assert [tuple(r) for r in add_row_if_key_absent(with_z, "code", row).collect()] == [("Z", 9)]


def test_date_spine_fills_gaps_and_handles_empty(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 1),), (dt.date(2026, 8, 4),), (None,)], "d date")
    assert [r.date_day for r in date_spine(df, "d").collect()] == [dt.date(2026, 8, d) for d in range(1, 5)]
    assert date_spine(df.where("d is null"), "d").count() == 0


def test_rank_rows_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:04d}", rnd.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    ranked = rank_rows(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.k) for r in ranked) == [(i + 1, k) for i, (k, _) in enumerate(want)]


def test_top_k(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 5)], "k string, v int")
    got = [(r["rank"], r.k) for r in top_k(df, [F.col("v").desc(), F.col("k")], 3).collect()]
    assert sorted(got) == [(1, "d"), (2, "a"), (3, "b")]


def test_item_pairs_of_small_and_large_baskets(spark):
    from tillstar.plans.reports import item_pair_baskets

    rnd = random.Random(11)
    # made-up baskets: many small ones and one very large one
    rows = [(f"T{t}", f"I{rnd.randint(0, 30)}", rnd.choice([1, 2, -1])) for t in range(60) for _ in range(4)]
    rows += [("BIG", f"I{i}", 1) for i in range(120)] + [("BIG", "I5", 2), ("BIG", "I7", -1)]
    df = spark.createDataFrame(rows, "tx_id string, item_code string, quantity int")
    baskets = {}
    for tx, item, q in rows:
        if q > 0:
            baskets.setdefault(tx, set()).add(item)
    want = Counter()
    for items in baskets.values():
        ordered = sorted(items)
        for i, x in enumerate(ordered):
            for y in ordered[i + 1:]:
                want[(x, y)] += 1
    got = {(r.item_a, r.item_b): r.baskets for r in item_pair_baskets(df).collect()}
    assert got == dict(want)


def test_rank_rows_over_many_partitions(spark):
    """300,000 keys with ties, more shuffle partitions than tasks, and columns that only ride along."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        n = 300_000
        keys = spark.range(n).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"))
        grouped = keys.groupBy("id").agg(F.max("v").alias("v"), F.lit("kept").alias("extra"))
        ranked = rank_rows(grouped, [F.col("v").desc(), F.col("id").asc()], totals={"all": "v"}).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = keys.toPandas().sort_values(["v", "id"], ascending=[False, True])
    got = ranked.sort_values("rank")
    assert got["rank"].tolist() == list(range(1, n + 1))
    assert got["id"].tolist() == want["id"].tolist()
    assert set(got["extra"]) == {"kept"} and set(got["all"]) == {want["v"].sum()}
