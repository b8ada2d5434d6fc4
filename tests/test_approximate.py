"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tillstar import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return str(data_root / request.param)


def test_distinct_customers_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for r in jobs.stg_pos_orders(spark, tables).where("contact_type = 'email'").collect():
        exact[r.store_id].add(r.customer_contact)
    got = {r.store_id: r.distinct_customers for r in jobs.approx_distinct_customers_by_store(spark, tables).collect()}
    assert set(got) == set(exact)
    for store, emails in exact.items():
        assert abs(got[store] - len(emails)) <= 0.05 * len(emails), store


def test_order_value_quantiles_within_one_percent_of_rank(spark, tables):
    values = defaultdict(list)
    for r in jobs.fct_orders(spark, tables).where("is_return_order = false and order_revenue is not null").collect():
        values[r.store_id].append(r.order_revenue)
    got = {r.store_id: r for r in jobs.order_value_quantiles_by_store(spark, tables).collect()}
    assert set(got) == set(values)
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[store]
        assert row.orders == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks, (store, q, value)
            assert min(abs(rank - exact_rank) for rank in ranks) <= 0.01 * n + 1e-9, (store, q)


def test_stores_of_any_size_stay_within_bound(spark):
    from tillstar.plans.audits import approx_distinct_customers_by_store

    # made-up till rows: one large store, one small store, and repeats
    rows = [("S-BIG", f"c{i}@shop.example", "email") for i in range(5000)] * 2
    rows += [("S-SMALL", f"d{i}@shop.example", "email") for i in range(7)] + [(None, "e@shop.example", "email")]
    df = spark.createDataFrame(rows, "store_id string, customer_contact string, contact_type string")
    got = {r.store_id: r.distinct_customers for r in approx_distinct_customers_by_store(df).collect()}
    assert got["S-SMALL"] == 7.0 and got[None] == 1.0
    assert abs(got["S-BIG"] - 5000) <= 0.05 * 5000
