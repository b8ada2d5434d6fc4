"""Golden tests on the eight-order sample: every table and report has a known answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sample_feeds import sample_feeds
from tillstar.plans import reports
from tillstar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark):
    return Star(sample_feeds(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_silver_row_counts(star):
    assert star.stg_catalog.count() == 7
    assert star.stg_customers.count() == 6
    assert star.stg_pos_orders.count() == 8
    assert star.stg_pos_order_items.count() == 11


def test_catalog_cleaning(star):
    got = {r.item_code: (r.item_category, r.item_category_sub, r.unit_price) for r in star.stg_catalog.collect()}
    assert got["DRNK-002"] == ("Beverage", "Latte", D("4.75"))
    assert got["FOOD-001"] == ("Food", "Croissant", D("3.00"))
    assert got["MERCH-001"] == ("Merch", "Ceramic Mug", D("12.00"))
    assert got["UNKNOWN_ITEM"] == ("Unknown", "Mystery Box", D("0.00"))


def test_latest_loyalty_records(star):
    latest = rows(star.stg_customers.where("is_latest"), "cust_email", "full_name", "tier")
    assert latest == [
        ("alice.smith@example.com", "Alice S.", "Gold"),
        ("b.jones@example.com", "Bob Jones", "Silver"),
        ("c.davis@example.com", "Charlie Davis", "None"),
        ("d.wilson@example.com", "Wilson Diana", "Gold"),
    ]
    assert star.stg_customers.where("cust_email is null").first().is_latest is False


def test_pos_orders(star):
    got = {r.tx_id: r for r in star.stg_pos_orders.collect()}
    assert got["TX-1003"].contact_type == "guest"
    assert got["TX-1008"].contact_type == "invalid"
    assert got["TX-1008"].customer_contact == "invalid_email"
    assert got["TX-1001"].sale_timestamp == dt.datetime(2026, 8, 1, 7, 15)
    assert got["TX-1006"].city == "Seattle"
    assert sum(r.contact_type == "email" for r in got.values()) == 6


def test_dim_customer(star):
    got = rows(star.dim_customer, "customer_id", "full_name", "tier", "updated_at", "customer_type")
    assert got == [
        ("__guest__", "Guest", "None", None, "guest"),
        ("__unknown__", "Unknown", "None", None, "unknown"),
        ("alice.smith@example.com", "Alice S.", "Gold", dt.datetime(2026, 8, 1), "member"),
        ("b.jones@example.com", "Bob Jones", "Silver", dt.datetime(2026, 2, 15), "member"),
        ("c.davis@example.com", "Charlie Davis", "None", dt.datetime(2026, 3, 10), "member"),
        ("d.wilson@example.com", "Wilson Diana", "Gold", dt.datetime(2026, 5, 20), "member"),
        ("e.brown@example.com", "Unknown", "None", dt.datetime(2026, 8, 2, 10, 5), "inferred"),
    ]


def test_dim_store_and_date(star):
    assert rows(star.dim_store, "store_id", "city") == [("S-1", "Seattle"), ("S-2", "Portland"), ("S-3", "Vancouver")]
    got = rows(star.dim_date, "date_day", "day_of_week", "week_start_date", "day_name", "is_weekend")
    assert got == [
        (dt.date(2026, 8, 1), 6, dt.date(2026, 7, 27), "Saturday", True),
        (dt.date(2026, 8, 2), 7, dt.date(2026, 7, 27), "Sunday", True),
        (dt.date(2026, 8, 3), 1, dt.date(2026, 8, 3), "Monday", False),
        (dt.date(2026, 8, 4), 2, dt.date(2026, 8, 3), "Tuesday", False),
    ]


def test_fct_orders(star):
    got = rows(star.fct_orders, "tx_id", "customer_id", "line_count", "unit_count", "order_revenue", "is_return_order")
    assert got == [
        ("TX-1001", "alice.smith@example.com", 2, 3, D("9.50"), False),
        ("TX-1002", "b.jones@example.com", 1, 1, D("4.75"), False),
        ("TX-1003", "__guest__", 1, 1, D("4.50"), False),
        ("TX-1004", "d.wilson@example.com", 2, 2, D("16.75"), False),
        ("TX-1005", "e.brown@example.com", 1, -1, D("-3.50"), True),
        ("TX-1006", "alice.smith@example.com", 1, 1, D("3.50"), False),
        ("TX-1007", "c.davis@example.com", 1, 2, D("9.00"), False),
        ("TX-1008", "__unknown__", 2, 2, D("7.75"), False),
    ]


def test_fct_order_items(star):
    got = rows(star.fct_order_items, "tx_id", "item_code", "quantity", "line_revenue", "order_fraction")
    assert ("TX-1001", "FOOD-001", 2, D("6.00"), D("0.5000")) in got
    assert ("TX-1005", "FOOD-002", -1, D("-3.50"), D("1.0000")) in got
    assert ("TX-1008", "DRNK-002", 1, D("4.75"), D("0.5000")) in got
    assert len(got) == 11


def test_kpi_overview(star):
    r = reports.kpi_overview(star.fct_orders, star.fct_order_items).first()
    assert (r.net_revenue, r.orders, r.average_order_value, r.units_sold, r.units_returned) == (
        D("52.25"), 7, D("7.96"), 12, 1)


def test_store_performance(star):
    got = rows(reports.store_performance(star.fct_orders), "rank", "store_id", "net_revenue", "orders",
               "average_order_value")
    assert got == [(1, "S-1", D("42.00"), 5, D("8.40")), (2, "S-3", D("9.00"), 1, D("9.00")),
                   (3, "S-2", D("1.25"), 1, D("4.75"))]


def test_daily_summary(star):
    got = rows(reports.daily_summary(star.fct_orders, star.fct_order_items).where("not is_total"),
               "date_day", "net_revenue", "orders", "average_order_value", "units_sold", "units_returned")
    assert got == [
        (dt.date(2026, 8, 1), D("18.75"), 3, D("6.25"), 5, 0),
        (dt.date(2026, 8, 2), D("13.25"), 1, D("16.75"), 2, 1),
        (dt.date(2026, 8, 3), D("12.50"), 2, D("6.25"), 3, 0),
        (dt.date(2026, 8, 4), D("7.75"), 1, D("7.75"), 2, 0),
    ]
    total = reports.daily_summary(star.fct_orders, star.fct_order_items).where("is_total").first()
    assert (total.net_revenue, total.orders, total.average_order_value) == (D("52.25"), 7, D("7.96"))


def test_tier_and_type_reports(star):
    tiers = rows(reports.tier_performance(star.fct_orders, star.dim_customer), "tier", "net_revenue", "orders",
                 "average_order_value")
    assert tiers == [("Gold", D("29.75"), 3, D("9.92")), ("None", D("17.75"), 3, D("7.08")),
                     ("Silver", D("4.75"), 1, D("4.75"))]
    types = rows(reports.orders_by_customer_type(star.fct_orders, star.dim_customer), "customer_type", "orders",
                 "net_revenue")
    assert types == [("guest", 1, D("4.50")), ("inferred", 0, D("-3.50")), ("member", 5, D("43.50")),
                     ("unknown", 1, D("7.75"))]
    breakdown = reports.tier_breakdown(star.fct_orders, star.dim_customer)
    assert breakdown.where("level = 'total'").first().net_revenue == D("52.25")
    assert breakdown.where("level = 'tier'").count() == 3


def test_item_reports(star):
    perf = rows(reports.item_performance(star.fct_order_items, star.fct_orders), "item_code", "units_sold",
                "units_returned", "line_revenue", "revenue_share_pct", "fractional_orders")
    assert perf == [
        ("DRNK-001", 2, 0, D("7.00"), D("13.40"), D("1.5000")),
        ("DRNK-002", 3, 0, D("14.25"), D("27.27"), D("2.0000")),
        ("DRNK-003", 3, 0, D("13.50"), D("25.84"), D("2.0000")),
        ("FOOD-001", 3, 0, D("9.00"), D("17.22"), D("1.0000")),
        ("FOOD-002", 0, 1, D("-3.50"), D("-6.70"), D("0.0000")),
        ("MERCH-001", 1, 0, D("12.00"), D("22.97"), D("0.5000")),
    ]
    cats = rows(reports.revenue_by_category(star.fct_order_items, star.dim_item), "item_category", "line_revenue",
                "revenue_share_pct")
    assert cats == [("Beverage", D("34.75"), D("66.51")), ("Food", D("5.50"), D("10.53")),
                    ("Merch", D("12.00"), D("22.97"))]
    top = rows(reports.top_items(star.fct_order_items), "rank", "item_code")
    assert [c for _, c in top] == ["DRNK-002", "DRNK-003", "FOOD-001", "DRNK-001", "MERCH-001"]
    assert reports.returns_by_store(star.fct_order_items).where("store_id = 'S-2'").first().return_value == D("3.50")


def test_store_category_and_daily_store(star):
    matrix = rows(reports.store_category_matrix(star.fct_order_items, star.dim_item), "store_id", "item_category",
                  "line_revenue")
    assert matrix == [("S-1", "Beverage", D("21.00")), ("S-1", "Food", D("9.00")), ("S-1", "Merch", D("12.00")),
                      ("S-2", "Beverage", D("4.75")), ("S-2", "Food", D("-3.50")), ("S-3", "Beverage", D("9.00"))]
    daily = rows(reports.daily_store_revenue(star.fct_orders), "date_day", "store_id", "net_revenue")
    assert (dt.date(2026, 8, 2), "S-2", D("-3.50")) in daily


def test_top_customers(star):
    got = rows(reports.top_customers(star.fct_orders, star.dim_customer), "rank", "customer_id", "net_revenue")
    assert got == [(1, "d.wilson@example.com", D("16.75")), (2, "alice.smith@example.com", D("13.00")),
                   (3, "c.davis@example.com", D("9.00")), (4, "b.jones@example.com", D("4.75")),
                   (5, "e.brown@example.com", D("-3.50"))]


def test_sliced_kpis(star):
    slicers = reports.Slicers(date_from=dt.date(2026, 8, 2), date_to=dt.date(2026, 8, 2))
    r = reports.sliced_kpi_overview(star.fct_orders, star.fct_order_items, star.dim_customer, star.dim_item,
                                    slicers).first()
    assert (r.net_revenue, r.orders, r.average_order_value) == (D("13.25"), 1, D("16.75"))
    by_category = reports.Slicers(categories=("Food",))
    r = reports.sliced_kpi_overview(star.fct_orders, star.fct_order_items, star.dim_customer, star.dim_item,
                                    by_category).first()
    assert (r.net_revenue, r.units_sold, r.units_returned) == (D("52.25"), 3, 1)


def test_layers_as_sql_views(spark, star):
    names = star.register_views()
    assert "gold_fct_orders" in names and "silver_stg_catalog" in names and "bronze_pos_feed" in names
    total = spark.sql("SELECT sum(order_revenue) AS r FROM gold_fct_orders").first().r
    assert total == D("52.25")
