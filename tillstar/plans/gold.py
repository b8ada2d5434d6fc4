"""Gold layer: the star schema of four dimensions and two facts.

Partitioning plan for the facts: basket tokens are netted per
(tx_id, item_code) with map-side combining, and the netted lines are then
hash-partitioned by transaction id.  Folding unknown codes, joining the
order header, counting lines per order and rolling lines up into orders
all cluster on ``tx_id``, so they reuse that partitioning; the header rows
are partitioned by transaction id once too, before they are parsed.  The item dimension is catalog-sized (it does not
grow with sales), so the planner broadcasts it when its estimated size
is under the broadcast threshold and falls back to a shuffle join above
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import basket
from tillstar.functions.calendar import calendar_columns
from tillstar.operators.modeling import add_row_if_key_absent, date_spine
from tillstar.plans import silver
from tillstar.schemas import FRACTION, GOLD_CONTRACT, PRICE, UNKNOWN_ITEM


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a gold table's contract columns, in order, with contract types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_CONTRACT[table].fields])


def dim_item(stg_catalog: DataFrame) -> DataFrame:
    """Every cleaned catalog row, plus the UNKNOWN_ITEM fallback member when
    the catalog does not supply one (a supplied one keeps its own price)."""
    default = {
        "item_code": F.lit(UNKNOWN_ITEM),
        "item_category": F.lit("Unknown"),
        "item_category_sub": F.lit("Unknown"),
        "unit_price": F.lit(0).cast(PRICE),
    }
    return conform(add_row_if_key_absent(stg_catalog, "item_code", default), "dim_item")


def inferred_customers(stg_pos_orders: DataFrame, members: DataFrame) -> DataFrame:
    """Readable till emails with no loyalty record, dated by their first sale.

    Emails are aggregated first (combined map-side, so a shared address on
    a tenth of all rows costs one row per task), then anti-joined to members.
    """
    emails = (stg_pos_orders.where(F.col("contact_type") == "email")
              .groupBy("customer_contact").agg(F.min("sale_timestamp").alias("updated_at")))
    unknown = emails.join(members.select(F.col("customer_id").alias("customer_contact")),
                          "customer_contact", "left_anti")
    return unknown.select(
        F.col("customer_contact").alias("customer_id"),
        F.col("customer_contact").alias("cust_email"),
        F.lit("Unknown").alias("full_name"),
        F.lit("None").alias("tier"),
        "updated_at",
        F.lit("inferred").alias("customer_type"))


def sentinel_customers(spark) -> DataFrame:
    """The guest and unknown members that guest and unreadable sales join to."""
    rows = [("__guest__", None, "Guest", "None", None, "guest"),
            ("__unknown__", None, "Unknown", "None", None, "unknown")]
    return spark.createDataFrame(rows, GOLD_CONTRACT["dim_customer"])


def dim_customer(members: DataFrame, stg_pos_orders: DataFrame) -> DataFrame:
    """Current members, inferred till customers and the two sentinel rows."""
    parts = [members, inferred_customers(stg_pos_orders, members),
             sentinel_customers(stg_pos_orders.sparkSession)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return conform(out, "dim_customer")


def dim_store(stg_pos_orders: DataFrame) -> DataFrame:
    """Distinct (store_id, city, region) triples; conflicts are kept as rows."""
    return conform(stg_pos_orders.select("store_id", "city", "region").distinct(), "dim_store")


def dim_store_latest(stg_pos_orders: DataFrame) -> DataFrame:
    """One row per store id, with the city and region that its latest sale reports (ties: the greatest tx_id)."""
    latest = F.max(F.struct("sale_timestamp", "tx_id", "city", "region")).alias("latest")
    stores = stg_pos_orders.groupBy("store_id").agg(latest)
    return conform(stores.select("store_id", "latest.city", "latest.region"), "dim_store")


def dim_date(stg_pos_orders: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last parsed sale date."""
    days = date_spine(stg_pos_orders.select(F.to_date("sale_timestamp").alias("d")), "d")
    return conform(days.select("date_day", *[c.alias(n) for n, c in calendar_columns(F.col("date_day")).items()]),
                   "dim_date")


def lines_by_transaction(pos_feed: DataFrame) -> DataFrame:
    """Netted (tx_id, item_code, quantity) lines, hash-partitioned by tx_id.

    Tokens are netted per (tx_id, item_code) first, combined map-side, so a
    transaction delivered many times is reduced before any shuffle; only the
    netted lines are then repartitioned by tx_id, the partitioning that
    folding, the header join, the line count and the order roll-up reuse.
    """
    return silver.stg_pos_order_items(pos_feed).repartition("tx_id")


def fold_unknown_codes(lines: DataFrame, dim_item_df: DataFrame) -> DataFrame:
    """Codes missing from the item dimension (NULL included) become
    UNKNOWN_ITEM, and lines are netted again so all unknown codes of an
    order make one line.  Keeps the input's tx_id partitioning."""
    known = (dim_item_df.select(F.col("item_code").alias("known_code"))
             .where(F.col("known_code").isNotNull()).dropDuplicates())
    folded = (lines.join(known, lines["item_code"] == known["known_code"], "left")
              .select("tx_id", F.coalesce("known_code", F.lit(UNKNOWN_ITEM)).alias("item_code"), "quantity"))
    return silver.net_lines(folded)


def fct_order_items(lines: DataFrame, stg_pos_orders: DataFrame, dim_item_df: DataFrame) -> DataFrame:
    """Order-line fact: netted lines, order header, current price, signed
    revenue and an equal share of the order per line.

    ``lines`` are netted (tx_id, item_code, quantity) rows, ideally already
    partitioned by tx_id (see :func:`lines_by_transaction`).
    """
    lines = fold_unknown_codes(lines, dim_item_df)
    headers = stg_pos_orders.select(
        "tx_id", "sale_timestamp", silver.customer_key().alias("customer_id"), "store_id")
    prices = dim_item_df.select("item_code", "unit_price")
    joined = lines.join(headers, "tx_id").join(prices, "item_code")
    # The join output is already hash-partitioned and sorted by tx_id, so
    # this window adds neither a shuffle nor a sort.
    lines_in_order = F.count(F.lit(1)).over(Window.partitionBy("tx_id"))
    one = F.lit(1).cast(T.DecimalType(20, 0))
    return conform(joined.withColumn("lines_in_order", lines_in_order).select(
        "tx_id", "item_code", "sale_timestamp",
        F.to_date("sale_timestamp").alias("date_day"),
        "customer_id", "store_id", "quantity",
        (F.col("quantity") < 0).alias("is_return"),
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast(PRICE).alias("line_revenue"),
        (one / F.col("lines_in_order").cast(T.DecimalType(20, 0))).cast(FRACTION).alias("order_fraction"),
    ), "fct_order_items")


def fct_orders(fct_order_items_df: DataFrame) -> DataFrame:
    """Order fact rolled up from the line fact, so the two always agree.

    ``is_return_order`` is true only when every line is a return.  The
    grouping starts with tx_id, so it reuses the line fact's partitioning.
    """
    grouped = fct_order_items_df.groupBy("tx_id", "sale_timestamp", "date_day", "customer_id", "store_id")
    return conform(grouped.agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum("quantity").try_cast("int").alias("unit_count"),
        F.sum("line_revenue").try_cast(PRICE).alias("order_revenue"),
        F.bool_and("is_return").alias("is_return_order"),
    ), "fct_orders")
