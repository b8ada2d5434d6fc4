"""Dashboard reports over the star.

Each report is a function of the star tables it reads.  Two rules keep
them correct and cheap at scale:

* Each fact is aggregated at its own grain.  Order metrics come from
  ``fct_orders``, line metrics from ``fct_order_items``; when a report
  needs both, the two facts are stacked with ``unionByName`` and
  aggregated once, so no join multiplies rows.
* Facts are reduced before they meet a dimension.  Order metrics are first
  summed per customer, store or item (a map-side combined aggregate, which
  also absorbs hot keys such as the guest customer), and only that small
  result is joined to the dimension and re-aggregated.  The decomposable
  parts (revenue, counted orders, counted revenue) are summed again and the
  average is recomputed at every level, never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import metrics as M
from tillstar.functions.calendar import day_of_week
from tillstar.operators.modeling import lookup_smallest
from tillstar.operators.ranking import rank_rows, top_k
from tillstar.schemas import GUEST_ID, UNKNOWN_CUSTOMER_ID

# ---------------------------------------------------------------- order parts


def order_parts() -> list[Column]:
    """Decomposable parts of the order metrics, summable at any level."""
    return [
        F.sum("order_revenue").alias("p_revenue"),
        M.counted_orders().alias("p_orders"),
        M.counted_revenue().alias("p_counted_revenue"),
    ]


def finish_order_metrics() -> list[Column]:
    """net_revenue, orders and average_order_value from summed parts."""
    orders = F.coalesce(F.sum("p_orders"), F.lit(0)).cast("bigint")
    counted = F.sum("p_counted_revenue").cast(T.DecimalType(20, 2))
    return [
        M.money(F.coalesce(F.sum("p_revenue"), F.lit(0))).alias("net_revenue"),
        orders.alias("orders"),
        F.when(orders > 0, M.money(counted / orders.cast(T.DecimalType(20, 0)))).alias("average_order_value"),
    ]


def orders_by(fct_orders: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """net_revenue, orders and average_order_value per ``keys`` (NULL keys group)."""
    return fct_orders.groupBy(*keys).agg(*M.order_metrics())


def parts_by(fct_orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fct_orders.groupBy(*keys).agg(*order_parts())


# ----------------------------------------------------------------- slicers


@dataclass(frozen=True)
class Slicers:
    """Dashboard slicers; ``None`` means no filter on that axis.

    Date range, stores and customer types apply to both facts; categories
    apply to line metrics only.  Rows with NULL in a sliced column drop out.
    """

    date_from: date | None = None
    date_to: date | None = None
    stores: tuple[str, ...] | None = None
    customer_types: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None


def slice_fact(fact: DataFrame, slicers: Slicers, dim_customer: DataFrame,
               dim_item: DataFrame | None = None) -> DataFrame:
    """Apply the slicers that concern ``fact``.

    Customer-type and category slicers are semi joins against the filtered
    dimension, so a fact row is kept at most once however many dimension
    rows match.
    """
    out = fact
    if slicers.date_from is not None:
        out = out.where(F.col("date_day") >= F.lit(slicers.date_from))
    if slicers.date_to is not None:
        out = out.where(F.col("date_day") <= F.lit(slicers.date_to))
    if slicers.stores is not None:
        out = out.where(F.col("store_id").isin(list(slicers.stores)))
    if slicers.customer_types is not None:
        ids = dim_customer.where(F.col("customer_type").isin(list(slicers.customer_types))).select("customer_id")
        out = out.join(ids, "customer_id", "left_semi")
    if slicers.categories is not None and dim_item is not None:
        codes = dim_item.where(F.col("item_category").isin(list(slicers.categories))).select("item_code")
        out = out.join(codes, "item_code", "left_semi")
    return out


# --------------------------------------------------------- stacked facts


def stack_facts(fct_orders: DataFrame, fct_order_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows and line rows in one frame, each carrying only its own measures."""
    o = fct_orders.select(*keys, "order_revenue", "is_return_order",
                          F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("boolean").alias("is_return"))
    i = fct_order_items.select(*keys, F.lit(None).cast(T.DecimalType(10, 2)).alias("order_revenue"),
                               F.lit(None).cast("boolean").alias("is_return_order"), "quantity", "is_return")
    return o.unionByName(i)


def kpi_columns() -> list[Column]:
    return [*M.order_metrics(), M.units_sold().alias("units_sold"), M.units_returned().alias("units_returned")]


def kpi_overview(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """One row: net revenue, orders, average order value, units sold and returned."""
    return stack_facts(fct_orders, fct_order_items, []).agg(*kpi_columns())


def sliced_kpi_overview(fct_orders: DataFrame, fct_order_items: DataFrame, dim_customer: DataFrame,
                        dim_item: DataFrame, slicers: Slicers) -> DataFrame:
    """The headline cards under the dashboard slicers."""
    orders = slice_fact(fct_orders, slicers, dim_customer)
    lines = slice_fact(fct_order_items, slicers, dim_customer, dim_item)
    return kpi_overview(orders, lines)


def daily_summary(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Per day orders, revenue, average order value and units, plus a total row."""
    stacked = stack_facts(fct_orders, fct_order_items, ["date_day"])
    rolled = stacked.rollup("date_day").agg(*kpi_columns(), F.grouping("date_day").alias("g"))
    return rolled.select("date_day", (F.col("g") == 1).alias("is_total"), "orders", "net_revenue",
                         "average_order_value", "units_sold", "units_returned")


# ------------------------------------------------------------ order grain


def store_performance(fct_orders: DataFrame) -> DataFrame:
    """Per store revenue, orders and average order value, ranked by revenue."""
    per_store = orders_by(fct_orders, ["store_id"])
    ranked = rank_rows(per_store, [F.col("net_revenue").desc(), F.col("store_id").asc_nulls_last()])
    return ranked.select("store_id", "net_revenue", "orders", "average_order_value", "rank")


def daily_revenue_orders(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.groupBy("date_day").agg(M.net_revenue().alias("net_revenue"),
                                              M.counted_orders().alias("orders"))


def daily_store_revenue(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.groupBy("date_day", "store_id").agg(M.net_revenue().alias("net_revenue"))


def weekly_store_revenue(fct_orders: DataFrame) -> DataFrame:
    """Per Monday-starting week and store."""
    dated = fct_orders.where(F.col("date_day").isNotNull())
    return orders_by(dated, [F.trunc("date_day", "week").alias("week_start"), "store_id"])


def store_week_over_week(fct_orders: DataFrame) -> DataFrame:
    """Per store and Monday-starting week: revenue and orders, with the
    store's previous week that had orders and the change in revenue.

    The window runs over one store's weekly rows (about 52 a year), after
    the orders are reduced to that grain, so even the busiest store is a
    small group.
    """
    weekly = weekly_store_revenue(fct_orders).where(F.col("store_id").isNotNull())
    previous = Window.partitionBy("store_id").orderBy("week_start")
    with_previous = weekly.select(
        "store_id", "week_start", "net_revenue", "orders",
        F.lag("week_start").over(previous).alias("previous_week_start"),
        F.lag("net_revenue").over(previous).alias("previous_net_revenue"))
    return with_previous.withColumn(
        "revenue_change", (F.col("net_revenue") - F.col("previous_net_revenue")).cast(M.MONEY))


def weekday_revenue_profile(fct_orders: DataFrame) -> DataFrame:
    """Per ISO weekday, with English day names and the weekend flag."""
    dated = fct_orders.where(F.col("date_day").isNotNull())
    per_day = orders_by(dated, [day_of_week(F.col("date_day")).alias("day_of_week"),
                                F.date_format("date_day", "EEEE").alias("day_name")])
    return per_day.select("day_of_week", "day_name", F.col("day_of_week").isin(6, 7).alias("is_weekend"),
                          "net_revenue", "orders", "average_order_value")


def hourly_sales_profile(fct_orders: DataFrame) -> DataFrame:
    """Orders and revenue per store and wall-clock hour of sale."""
    timed = fct_orders.where(F.col("sale_timestamp").isNotNull())
    return timed.groupBy("store_id", F.hour("sale_timestamp").cast("int").alias("hour")).agg(
        M.counted_orders().alias("orders"), M.net_revenue().alias("net_revenue"))


def basket_size_distribution(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.groupBy("line_count").agg(
        M.counted_orders().alias("orders"), F.count(F.lit(1)).alias("order_rows"),
        M.net_revenue().alias("net_revenue"))


def region_store_rollup(fct_orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Region > store rollup with region subtotals and a grand total."""
    per_store = lookup_smallest(parts_by(fct_orders, ["store_id"]), dim_store, "store_id", ["region"])
    rolled = per_store.rollup("region", "store_id").agg(
        *finish_order_metrics(), F.grouping_id("region", "store_id").alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("detail")).when(F.col("gid") == 1, F.lit("region"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "region", "store_id", "net_revenue", "orders", "average_order_value")


def _with_customer(fct_orders: DataFrame, dim_customer: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Order parts per customer, with the customer's attributes attached."""
    return lookup_smallest(parts_by(fct_orders, ["customer_id"]), dim_customer, "customer_id", attributes)


def tier_performance(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_tier = _with_customer(fct_orders, dim_customer, ["tier"]).groupBy("tier").agg(*finish_order_metrics())
    return per_tier.select("tier", "net_revenue", "orders", "average_order_value")


def orders_by_customer_type(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_type = _with_customer(fct_orders, dim_customer, ["customer_type"]).groupBy("customer_type").agg(
        *finish_order_metrics())
    return per_type.select("customer_type", "orders", "net_revenue")


def tier_breakdown(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Tier > customer type rollup with tier subtotals and a grand total."""
    per_customer = _with_customer(fct_orders, dim_customer, ["tier", "customer_type"])
    rolled = per_customer.rollup("tier", "customer_type").agg(
        *finish_order_metrics(), F.grouping_id("tier", "customer_type").alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("detail")).when(F.col("gid") == 1, F.lit("tier"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "tier", "customer_type", "orders", "net_revenue",
                         "average_order_value")


def customer_spend_summary(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: type, tier, orders, revenue, first and last day, stores visited."""
    per_customer = fct_orders.groupBy("customer_id").agg(
        M.counted_orders().alias("orders"), M.net_revenue().alias("net_revenue"),
        F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day"),
        F.count_distinct("store_id").alias("stores"))
    enriched = lookup_smallest(per_customer, dim_customer, "customer_id", ["customer_type", "tier"])
    return enriched.select("customer_id", "customer_type", "tier", "orders", "net_revenue", "first_day",
                           "last_day", "stores")


def _customer_spend(fct_orders: DataFrame) -> DataFrame:
    identified = fct_orders.where(~F.col("customer_id").isin(GUEST_ID, UNKNOWN_CUSTOMER_ID))
    return identified.groupBy("customer_id").agg(M.net_revenue().alias("net_revenue"),
                                                 M.counted_orders().alias("orders"))


def top_customers(fct_orders: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-spending identified customers (members and inferred)."""
    best = top_k(_customer_spend(fct_orders), [F.col("net_revenue").desc(), F.col("customer_id").asc()], k)
    enriched = lookup_smallest(best, dim_customer, "customer_id", ["customer_type"])
    return enriched.select("rank", "customer_id", "customer_type", "net_revenue")


def signup_targets(fct_orders: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-spending inferred customers: till emails not in the loyalty programme."""
    inferred = dim_customer.where(F.col("customer_type") == "inferred").select("customer_id")
    spend = _customer_spend(fct_orders).join(inferred, "customer_id", "left_semi")
    best = top_k(spend, [F.col("net_revenue").desc(), F.col("customer_id").asc()], k)
    return best.select("rank", "customer_id", "net_revenue", "orders")


def order_value_quantiles_by_store(fct_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase-order value per store.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    flagship store with a large share of orders is summarised map-side;
    the rank error is at most n / accuracy.
    """
    counted = fct_orders.where((F.col("is_return_order") == F.lit(False)) & F.col("order_revenue").isNotNull())
    q = F.percentile_approx("order_revenue", [0.5, 0.9, 0.99], accuracy)
    per_store = counted.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per_store.select("store_id", "orders", *[M.money(F.col("q")[i]).alias(n)
                                                     for i, n in enumerate(["p50", "p90", "p99"])])


# ------------------------------------------------------------- line grain


def line_parts() -> list[Column]:
    return [
        F.sum(F.when(F.col("is_return") == F.lit(False), F.col("quantity"))).alias("p_sold"),
        F.sum(F.when(F.col("is_return"), F.col("quantity"))).alias("p_returned"),
        F.sum("line_revenue").alias("p_revenue"),
    ]


def finish_line_metrics() -> list[Column]:
    return [
        F.coalesce(F.sum("p_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        (-F.coalesce(F.sum("p_returned"), F.lit(0))).cast("bigint").alias("units_returned"),
        M.money(F.coalesce(F.sum("p_revenue"), F.lit(0))).alias("line_revenue"),
    ]


def _category_of(items: DataFrame, dim_item: DataFrame) -> DataFrame:
    return lookup_smallest(items, dim_item, "item_code", ["item_category"])


def revenue_by_category(fct_order_items: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Line revenue per category and its share of the total."""
    per_item = fct_order_items.groupBy("item_code").agg(*line_parts())
    per_category = _category_of(per_item, dim_item).groupBy("item_category").agg(*finish_line_metrics())
    total = F.sum("line_revenue").over(_everything())
    return per_category.select("item_category", "line_revenue",
                               M.share_pct(F.col("line_revenue"), total).alias("revenue_share_pct"))


def _everything() -> Window:
    """A window over a whole result that is already aggregated to dimension
    size (categories or items), used for share-of-total."""
    return Window.partitionBy()


def counting_lines(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Lines flagged ``counts`` when some order row of their transaction is not return-only."""
    counting = (fct_orders.where(F.col("is_return_order") == F.lit(False))
                .select("tx_id").distinct().withColumn("counts", F.lit(True)))
    return (fct_order_items.join(counting, "tx_id", "left")
            .withColumn("counts", F.coalesce("counts", F.lit(False))))


def orders_by_category(fct_order_items: DataFrame, fct_orders: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Fractional orders per category, so categories add up to total orders."""
    lines = counting_lines(fct_order_items, fct_orders)
    per_item = lines.groupBy("item_code").agg(F.sum(F.when(F.col("counts"), F.col("order_fraction"))).alias("f"))
    per_category = _category_of(per_item, dim_item).groupBy("item_category").agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast(M.FRACTIONS).alias("fractional_orders"))
    return per_category


def item_performance(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per item units, revenue, revenue share and fractional orders, ranked by revenue."""
    lines = counting_lines(fct_order_items, fct_orders)
    per_item = lines.groupBy("item_code").agg(
        M.units_sold().alias("units_sold"), M.units_returned().alias("units_returned"),
        M.line_revenue().alias("line_revenue"), M.fractional_orders(F.col("counts")).alias("fractional_orders"))
    ranked = rank_rows(per_item, [F.col("line_revenue").desc(), F.col("item_code").asc_nulls_last()],
                       totals={"all_revenue": "line_revenue"})
    ranked = ranked.withColumn("revenue_share_pct", M.share_pct(F.col("line_revenue"), F.col("all_revenue")))
    return ranked.select("item_code", "units_sold", "units_returned", "line_revenue", "revenue_share_pct",
                         "fractional_orders", "rank")


def store_category_matrix(fct_order_items: DataFrame, dim_item: DataFrame) -> DataFrame:
    per_store_item = fct_order_items.groupBy("store_id", "item_code").agg(F.sum("line_revenue").alias("p_revenue"))
    with_category = _category_of(per_store_item, dim_item)
    return with_category.groupBy("store_id", "item_category").agg(
        M.money(F.coalesce(F.sum("p_revenue"), F.lit(0))).alias("line_revenue"))


def monthly_category_revenue(fct_order_items: DataFrame, dim_item: DataFrame) -> DataFrame:
    dated = fct_order_items.where(F.col("date_day").isNotNull())
    per_item = dated.groupBy(F.year("date_day").cast("int").alias("year"),
                             F.month("date_day").cast("int").alias("month"), "item_code").agg(*line_parts())
    per_category = _category_of(per_item, dim_item).groupBy("year", "month", "item_category").agg(
        *finish_line_metrics())
    return per_category.select("year", "month", "item_category", "line_revenue", "units_sold", "units_returned")


def item_daily_units(fct_order_items: DataFrame) -> DataFrame:
    return fct_order_items.groupBy("item_code", "date_day").agg(
        M.units_sold().alias("units_sold"), M.units_returned().alias("units_returned"),
        M.line_revenue().alias("line_revenue"))


def item_return_rate(fct_order_items: DataFrame) -> DataFrame:
    per_item = fct_order_items.groupBy("item_code").agg(M.units_sold().alias("units_sold"),
                                                        M.units_returned().alias("units_returned"))
    rate = F.col("units_returned").cast(T.DecimalType(20, 0)) / F.col("units_sold").cast(T.DecimalType(20, 0))
    return per_item.withColumn("return_rate",
                               F.when(F.col("units_sold") != 0, rate.cast(T.DecimalType(18, 4))))


def returns_by_store(fct_order_items: DataFrame) -> DataFrame:
    return fct_order_items.groupBy("store_id").agg(M.units_returned().alias("units_returned"),
                                                   M.return_value().alias("return_value"))


def top_items(fct_order_items: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the most units sold (returns not subtracted)."""
    per_item = fct_order_items.groupBy("item_code").agg(M.units_sold().alias("units_sold"))
    best = top_k(per_item, [F.col("units_sold").desc(), F.col("item_code").asc()], k)
    return best.select("rank", "item_code", "units_sold")


def item_pair_baskets(fct_order_items: DataFrame) -> DataFrame:
    """Unordered pairs of different codes sold together, with the number of
    transactions selling both.

    Each transaction's distinct codes form a sorted array, no longer than the
    catalog; each code is then paired with the codes after it.  The count is a
    map-side combined aggregate.
    """
    sold = fct_order_items.where((F.col("quantity") > 0) & F.col("tx_id").isNotNull() & F.col("item_code").isNotNull())
    baskets = sold.groupBy("tx_id").agg(F.array_sort(F.collect_set("item_code")).alias("codes"))
    firsts = baskets.select("codes", F.posexplode("codes").alias("pos", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("codes", F.col("pos") + 2, F.size("codes"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))


def customer_retention_cohorts(fct_orders: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its customers buy again in each later month.

    Orders are reduced to one row per customer and month before anything else,
    so a customer with very many orders costs no more than another.
    """
    identified = fct_orders.where((F.col("is_return_order") == F.lit(False)) & F.col("date_day").isNotNull()
                                  & ~F.col("customer_id").isin(GUEST_ID, UNKNOWN_CUSTOMER_ID))
    months = identified.select("customer_id", F.trunc("date_day", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    per_month = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("customers")))
    # Every customer buys in the month of their cohort, so month 0 holds its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    share = F.col("customers").cast(T.DecimalType(20, 0)) / F.col("cohort_size").cast(T.DecimalType(20, 0))
    return per_month.withColumn("cohort_size", size).withColumn("retention", share.cast(T.DecimalType(9, 4)))
