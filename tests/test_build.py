"""The gated build, the gold export and the checks' planted faults."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from sample_feeds import CATALOG, LOYALTY, POS, sample_feeds
from tillstar.plans import build, checks
from tillstar.plans.star import STAR_TABLES, Star
from tillstar.schemas import GOLD_CONTRACT
from tillstar.sources import export


def test_clean_sample_publishes_everything(spark, scratch):
    outcome = build.build_star(spark, sample_feeds(spark), f"{scratch}/wh")
    result = {r.table_name: (r.row_count, r.published) for r in outcome.result.collect()}
    assert result["fct_orders"] == (8, True)
    assert all(published for _, published in result.values())
    report = outcome.report.collect()
    assert len(report) == 65
    warn = {r.check_name for r in report if r.status == "warn"}
    assert "check_unsplit_descriptions" not in warn
    published = build.read_published(spark, f"{scratch}/wh")
    assert published.table("fct_orders").count() == 8


def test_blocked_tables_keep_earlier_version(spark, scratch):
    wh = f"{scratch}/wh"
    build.build_star(spark, sample_feeds(spark), wh)
    # a duplicated transaction id fails the unique-key check on the till headers
    dirty = POS + [("TX-1008", "2026-08-05 09:00:00", "", "1x DRNK-001", POS[0][4])]
    outcome = build.build_star(spark, sample_feeds(spark, pos=dirty), wh)
    result = {r.table_name: r.published for r in outcome.result.collect()}
    assert result["fct_orders"] is False and result["dim_store"] is False
    failing = {r.check_name for r in outcome.report.collect() if r.status == "error"}
    assert "check_unique_keys:stg_pos_orders:tx_id" in failing
    published = build.read_published(spark, wh)
    assert published.table("fct_orders").count() == 8
    assert published.table("dim_date").count() == 4


def test_blocking_follows_lineage():
    tables = ["dim_customer", "dim_date", "dim_item", "dim_store", "fct_order_items", "fct_orders"]
    assert build.blocked_tables([("stg_customers",)], tables) == {"dim_customer"}
    assert build.blocked_tables([("stg_catalog",)], tables) == {"dim_item", "fct_order_items", "fct_orders"}
    assert build.blocked_tables([("fct_orders", "dim_date")], tables) == {"fct_orders", "dim_date"}
    assert build.blocked_tables([], tables) == set()


def test_planted_faults_are_caught(spark):
    # made-up faults: a repeated code, an unparseable token, a same-code sale and return
    catalog = CATALOG + [("drnk-001", "Beverage - Espresso", "$9.99")]
    pos = POS + [("TX-2001", "2026-08-04 09:00:00", "", "1x DRNK-001|-1x DRNK-001|2xBAD|1x NOPE-1",
                  POS[0][4])]
    star = Star(sample_feeds(spark, catalog=catalog, pos=pos))
    assert checks.check_unique_keys(star).where("table_name = 'stg_catalog'").count() == 1
    nulls = {(r.table_name, r.column_name): r.null_rows for r in checks.check_not_null(star).collect()}
    assert nulls[("stg_pos_order_items", "item_code")] == 1
    assert checks.check_hidden_returns(star.feeds.pos).count() == 1
    assert checks.check_uncatalogued_items(star.stg_pos_order_items, star.stg_catalog).count() == 2
    assert checks.check_fraction_sums(star.fct_order_items).count() == 0


def test_reconciliations_catch_altered_gold(spark):
    star = Star(sample_feeds(spark))
    assert checks.reconcile_revenue(star.stg_pos_order_items, star.stg_catalog, star.fct_orders).count() == 0
    altered = star.fct_orders.withColumn("order_revenue", star.fct_orders.order_revenue + D("0.01"))
    assert checks.reconcile_revenue(star.stg_pos_order_items, star.stg_catalog, altered).count() == 1
    fewer_lines = star.fct_order_items.where("tx_id <> 'TX-1001'")
    assert checks.reconcile_quantity(star.feeds.pos, fewer_lines).count() == 1
    assert checks.reconcile_order_count(star.feeds.pos, star.fct_orders).count() == 0


def test_fraction_tolerance_grows_with_lines(spark):
    rows = [(f"T{n}", f"I{i}", D(1) / n) for n in (3, 31) for i in range(n)]
    df = spark.createDataFrame([(t, i, f.quantize(D("0.0001"))) for t, i, f in rows],
                               "tx_id string, item_code string, order_fraction decimal(10,4)")
    assert checks.check_fraction_sums(df).count() == 0
    assert [r.tx_id for r in checks.check_fraction_sums(df, tolerance=0.001).collect()] == ["T31"]


def test_export_keeps_types_and_only_gold(spark, scratch):
    star = Star(sample_feeds(spark))
    tables = {**star.tables(STAR_TABLES), "stg_catalog": star.stg_catalog}
    manifest = {r.table_name: r for r in export.export_gold(spark, tables, f"{scratch}/out").collect()}
    assert sorted(manifest) == sorted(STAR_TABLES)
    back = export.read_star(spark, f"{scratch}/out")
    for name in STAR_TABLES:
        assert back.table(name).schema == GOLD_CONTRACT[name] or \
            [f.dataType for f in back.table(name).schema] == [f.dataType for f in GOLD_CONTRACT[name]]
        assert back.table(name).count() == manifest[name].row_count
    assert dict(back.table("fct_order_items").dtypes)["order_fraction"] == "decimal(10,4)"
    with pytest.raises(ValueError):
        export.export_gold(spark, {"stg_catalog": star.stg_catalog}, f"{scratch}/none")


def test_table_contract(spark):
    star = Star(sample_feeds(spark))
    gold = star.tables(STAR_TABLES)
    assert checks.check_table_contract(spark, gold).count() == 0
    broken = dict(gold)
    broken["dim_store"] = gold["dim_store"].select("city", "store_id")
    broken.pop("dim_date")
    problems = {(r.table_name, r.column_name, r.problem) for r in checks.check_table_contract(spark, broken).collect()}
    assert ("dim_date", None, "missing table") in problems
    assert ("dim_store", "region", "missing column") in problems
    assert ("dim_store", "store_id", "wrong position") in problems
    assert T.StringType() == gold["dim_store"].schema["city"].dataType


def test_values_outside_their_lists_are_reported(spark):
    # made-up record with a tier that does not exist
    star = Star(sample_feeds(spark, loyalty=[*LOYALTY, ("z@example.com", "Zoe Z", "Platinum", "2026-01-01")]))
    assert {(r.table_name, r.value) for r in checks.check_accepted_values(star).collect()} == {
        ("stg_customers", "Platinum"), ("dim_customer", "Platinum")}
    assert checks.check_latest_members(star.stg_customers, star.dim_customer).count() == 0
    stale = star.dim_customer.where("customer_id <> 'z@example.com'")
    assert checks.check_latest_members(star.stg_customers, stale).count() == 1


def test_more_order_lines_are_joined_by_more_tasks(spark, scratch, monkeypatch):
    few = build.stage_star(sample_feeds(spark), f"{scratch}/few").fct_order_items
    monkeypatch.setattr(build, "LINES_PER_TASK", 1)
    many = build.stage_star(sample_feeds(spark), f"{scratch}/many").fct_order_items
    assert len(many.inputFiles()) > spark.sparkContext.defaultParallelism >= len(few.inputFiles())
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
