"""The metrics layer: aggregate Column expressions over the two facts.

Each metric is an aggregate expression, so it works at any grain: pass it
to ``groupBy(...).agg`` or ``rollup(...).agg``.  Money comes back as
decimal(18,2) rounded half up, counts as bigint, and empty sums as 0.

Order-grain metrics (net revenue, orders, average order value) read
``fct_orders``; line-grain metrics (units, line revenue, fractional orders)
read ``fct_order_items``.  Mixing grains in one aggregate double counts, so
reports aggregate each fact separately and join the results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SHARE = T.DecimalType(9, 2)
FRACTIONS = T.DecimalType(18, 4)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def zero_if_null_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def net_revenue() -> Column:
    """Signed revenue of all orders; can be negative."""
    return money(F.coalesce(F.sum("order_revenue"), F.lit(0)))


def counted_orders() -> Column:
    """Orders that are not return-only (mixed orders count)."""
    return F.count_if(F.col("is_return_order") == F.lit(False))


def counted_revenue() -> Column:
    """Revenue of the orders that count, the numerator of average order value."""
    return F.sum(F.when(F.col("is_return_order") == F.lit(False), F.col("order_revenue")))


def average_order_value() -> Column:
    """Revenue of counted orders divided by their number; NULL when there are
    none, or when all their revenues are NULL.

    The division is decimal, so the half-up rounding to cents is exact.
    """
    orders = counted_orders()
    revenue = counted_revenue().cast(T.DecimalType(20, 2))
    return F.when(orders > 0, money(revenue / orders.cast(T.DecimalType(20, 0))))


def order_metrics() -> list[Column]:
    """net_revenue, orders, average_order_value."""
    return [net_revenue().alias("net_revenue"),
            counted_orders().alias("orders"),
            average_order_value().alias("average_order_value")]


def units_sold() -> Column:
    """Quantity on non-return lines; returns are not subtracted."""
    return F.coalesce(F.sum(F.when(F.col("is_return") == F.lit(False), F.col("quantity"))), F.lit(0)).cast("bigint")


def units_returned() -> Column:
    """Quantity on return lines, reported as a positive number."""
    return (-F.coalesce(F.sum(F.when(F.col("is_return"), F.col("quantity"))), F.lit(0))).cast("bigint")


def return_value() -> Column:
    """Value of return lines, reported positive like units returned."""
    return money(-F.coalesce(F.sum(F.when(F.col("is_return"), F.col("line_revenue"))), F.lit(0)))


def line_revenue() -> Column:
    """Signed revenue at line grain."""
    return money(F.coalesce(F.sum("line_revenue"), F.lit(0)))


def fractional_orders(counts: Column) -> Column:
    """Sum of order fractions of lines whose order counts (``counts`` is a
    boolean column telling that)."""
    return F.coalesce(F.sum(F.when(counts, F.col("order_fraction"))), F.lit(0)).cast(FRACTIONS)


def share_pct(part: Column, total: Column) -> Column:
    """100 x part / total as decimal(9,2) half up; NULL when the total is 0."""
    exact = part.cast(T.DecimalType(20, 2)) * F.lit(100) / total.cast(T.DecimalType(20, 2))
    return F.when(total != 0, exact.try_cast(SHARE))
