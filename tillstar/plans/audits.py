"""Feed audits: what the vendors delivered, before any netting.

These read the raw feeds (or silver) and describe delivery quality: late
files, resent and corrected transactions, unreadable contacts and times,
and loyalty tier history.  All are aggregates combined map-side, so a
skewed store or a transaction resent many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_money, parse_till_timestamp
from tillstar.functions.text import normalize_code
from tillstar.plans import silver

MICROS_PER_DAY = 86_400_000_000


def contact_quality_by_store(stg_pos_orders: DataFrame) -> DataFrame:
    """Per store: till rows and how many are email, guest, invalid and bad-time rows."""
    ctype = F.col("contact_type")
    return stg_pos_orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ctype == "email").alias("email_rows"),
        F.count_if(ctype == "guest").alias("guest_rows"),
        F.count_if(ctype == "invalid").alias("invalid_rows"),
        F.count_if(F.col("sale_timestamp").isNull()).alias("bad_time_rows"))


def late_arrivals_report(pos_feed: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Per delivered file: rows, unreadable sale times, late rows and the longest delay.

    The delay is ``loaded_at - sale time`` in fractional days, computed
    without any time zone.
    """
    sale = parse_till_timestamp(F.col("sale_timestamp"))
    delay_us = F.timestamp_diff("MICROSECOND", sale, F.col("loaded_at"))
    threshold_us = F.lit(int(late_after_days * MICROS_PER_DAY))
    return pos_feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sale.isNull()).alias("unparsed_rows"),
        F.count_if(delay_us > threshold_us).alias("late_rows"),
        (F.max(delay_us).cast("double") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        F.min("loaded_at").alias("first_loaded"))


def duplicate_transactions(pos_feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, distinct versions, first and last load."""
    version = F.struct("sale_timestamp", "customer_contact", "items_sold", "store_metadata")
    keyed = pos_feed.select(F.trim("tx_id").alias("tx_id"), version.alias("version"), "loaded_at")
    per_id = keyed.where(F.col("tx_id").isNotNull()).groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("version").alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    return per_id.where(F.col("copies") > 1)


def loyalty_tier_transitions(loyalty_feed: DataFrame) -> DataFrame:
    """Every change of cleaned tier between consecutive records of a member.

    Exact repeats count once; records are ordered by update time, then
    name, then tier (NULL names last, as in the latest-record rule).
    """
    history = (silver.clean_customers(loyalty_feed)
               .where(F.col("cust_email").isNotNull() & F.col("updated_at").isNotNull())
               .distinct())
    in_order = Window.partitionBy("cust_email").orderBy("updated_at", F.col("full_name").asc_nulls_last(), "tier")
    paired = history.withColumn("previous_tier", F.lag("tier").over(in_order))
    changed = paired.where(F.col("previous_tier").isNotNull() & (F.col("previous_tier") != F.col("tier")))
    return changed.select("cust_email", F.col("updated_at").alias("changed_at"),
                          F.col("previous_tier").alias("from_tier"), F.col("tier").alias("to_tier"))


def customer_first_seen(stg_pos_orders: DataFrame) -> DataFrame:
    """First and last purchase time and transaction count per readable till email."""
    emails = stg_pos_orders.where(F.col("contact_type") == "email")
    return emails.groupBy("customer_contact").agg(
        F.min("sale_timestamp").alias("first_seen"),
        F.max("sale_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("transactions"))


def approx_distinct_customers_by_store(stg_pos_orders: DataFrame) -> DataFrame:
    """Approximate number of distinct email customers per store.

    Each task keeps one sketch of fixed size per store; the sketches are then merged.
    """
    emails = stg_pos_orders.where(F.col("contact_type") == "email")
    return emails.groupBy("store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_contact", F.lit(14))).cast("double").alias("distinct_customers"))


def price_deliveries(price_feed: DataFrame) -> DataFrame:
    """Every delivery of an item's price: item_code, delivered_at and price.

    Rows without a readable code or price are left out.  Where one delivery has
    several prices for a code, the largest counts.
    """
    cleaned = price_feed.select(normalize_code("item_code").alias("item_code"), F.col("loaded_at").alias("delivered_at"),
                                parse_money(F.col("unit_price")).alias("price"))
    return (cleaned.where(F.col("item_code").isNotNull() & F.col("price").isNotNull())
            .groupBy("item_code", "delivered_at").agg(F.max("price").alias("price")))


def item_price_changes(price_feed: DataFrame) -> DataFrame:
    """Every delivery whose price for an item differs from the item's delivery before (see :func:`price_deliveries`)."""
    before = F.lag("price").over(Window.partitionBy("item_code").orderBy("delivered_at"))
    changes = price_deliveries(price_feed).withColumn("old_price", before).where("old_price != price")
    return changes.select("item_code", F.col("delivered_at").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
