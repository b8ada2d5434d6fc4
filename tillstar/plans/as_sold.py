"""Order lines as they were sold: with the price and loyalty tier of that time.

The line fact is priced from the current catalog, so every rebuild reprices the
past.  Here each line takes the price and tier that had been delivered by the
time of its sale, which no later delivery changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.asof import join_as_of
from tillstar.operators.modeling import first_per_key
from tillstar.plans.audits import price_deliveries


def order_items_as_sold(fct_order_items: DataFrame, stg_customers: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Each order line with ``sale_price``, ``sale_revenue`` and ``sale_tier``.

    An item without an earlier delivery keeps the line's current price; a
    customer without an earlier record has tier None.  Of loyalty records with
    the same time, the smallest name and then the smallest tier counts.
    """
    lines = fct_order_items.select("tx_id", "item_code", "sale_timestamp", "customer_id", "store_id", "quantity", "unit_price")
    priced = join_as_of(lines, price_deliveries(price_feed).withColumnRenamed("item_code", "priced_code"),
                        "item_code", "sale_timestamp", "priced_code", "delivered_at", ["price"])
    records = first_per_key(stg_customers, ["cust_email", "updated_at"], [("full_name", "asc"), ("tier", "asc")],
                            ["cust_email", "updated_at", "tier"])
    tiered = join_as_of(priced, records, "customer_id", "sale_timestamp", "cust_email", "updated_at", ["tier"])
    price = F.coalesce("price", "unit_price")
    return tiered.select(
        "tx_id", "item_code", "sale_timestamp", "customer_id", "store_id", "quantity", price.alias("sale_price"),
        (F.col("quantity") * price).cast("decimal(20,2)").alias("sale_revenue"), F.coalesce("tier", F.lit("None")).alias("sale_tier"))
