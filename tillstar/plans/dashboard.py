"""The whole dashboard over one star: built, exported, or sliced.

Every report takes its tables from a star, so the same reports run on the star
as it is built, on an exported one, and on one whose facts hold only the rows
that the dashboard's slicers keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.plans import reports
from tillstar.plans.star import LoadedStar, Star


def dashboard_reports(star: Star | LoadedStar) -> dict[str, DataFrame]:
    """Each of the dashboard's reports by name, but for the headline cards."""
    orders, lines, customers, items = star.fct_orders, star.fct_order_items, star.dim_customer, star.dim_item
    return {
        "store_performance": reports.store_performance(orders),
        "daily_revenue_orders": reports.daily_revenue_orders(orders),
        "daily_store_revenue": reports.daily_store_revenue(orders),
        "daily_summary": reports.daily_summary(orders, lines),
        "store_category_matrix": reports.store_category_matrix(lines, items),
        "tier_performance": reports.tier_performance(orders, customers),
        "orders_by_customer_type": reports.orders_by_customer_type(orders, customers),
        "tier_breakdown": reports.tier_breakdown(orders, customers),
        "top_customers": reports.top_customers(orders, customers),
        **category_reports(star),
    }


def category_reports(star: Star | LoadedStar) -> dict[str, DataFrame]:
    """The reports on items and their categories."""
    orders, lines, items = star.fct_orders, star.fct_order_items, star.dim_item
    return {
        "revenue_by_category": reports.revenue_by_category(lines, items),
        "orders_by_category": reports.orders_by_category(lines, orders, items),
        "item_performance": reports.item_performance(lines, orders),
        "top_items": reports.top_items(lines),
    }


def slice_star(star: Star | LoadedStar, slicers: reports.Slicers, by_category: bool = False) -> LoadedStar:
    """The star with only the fact rows that the slicers keep; dimensions stay whole.

    The category slicer concerns order lines alone, and only ``by_category``.
    """
    lines = reports.slice_fact(star.fct_order_items, slicers, star.dim_customer, star.dim_item if by_category else None)
    return LoadedStar({"dim_customer": star.dim_customer, "dim_item": star.dim_item, "dim_store": star.dim_store,
                       "dim_date": star.dim_date, "fct_order_items": lines,
                       "fct_orders": reports.slice_fact(star.fct_orders, slicers, star.dim_customer)})


def sliced_reports(star: Star | LoadedStar, slicers: reports.Slicers) -> dict[str, DataFrame]:
    """The dashboard's reports over the rows that the slicers keep, so shares, ranks and totals are of those rows."""
    return dashboard_reports(slice_star(star, slicers)) | category_reports(slice_star(star, slicers, by_category=True))
