"""Plan shape: no Python in the hot path, one shuffle of line data for the facts."""

from __future__ import annotations

import inspect

import pytest

from tillstar import jobs

PLAN_ONLY = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")
             and n not in {"feed_file_repair", "feed_csv_roundtrip", "gold_parquet_export", "quality_gate",
                           "star_build"}]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_evaluation(spark, small_tables, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_line_data_shuffled_by_transaction_once(spark, small_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(20 * 1024))
    try:
        df = jobs.fct_orders(spark, small_tables)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # line data and header rows are each repartitioned by transaction id once;
    # the join, the line count and the roll-up add no further exchange on it
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    by_transaction = [line for line in exchanges if "REPARTITION_BY_COL" in line]
    netting = [line for line in exchanges if "tx_id" in line and "item_code" in line]
    # netting combines map-side, then netted lines and header rows are each
    # partitioned by transaction once; nothing else reshuffles by tx_id
    assert len(by_transaction) == 2 and len(netting) == 1
    assert len([line for line in exchanges if "tx_id" in line]) == 3


def test_scans_prune_columns(spark, small_tables):
    plan = physical_plan(jobs.fct_orders(spark, small_tables))
    assert "ReadSchema: struct<tx_id:string,items_sold:string>" in plan
    assert "ReadSchema: struct<tx_id:string,sale_timestamp:string,customer_contact:string,store_metadata:string>" in plan
