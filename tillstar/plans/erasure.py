"""Erasing the personal data of inactive customers from the raw feeds.

Rebuilt tables hold whatever the feeds hold, so the data must go from the
feeds themselves.  Sales stay, as sales to guests: revenue doesn't change.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import text
from tillstar.plans import silver
from tillstar.plans.build import stage, stage_all
from tillstar.sources.feeds import Feeds


def inactive_customers(feeds: Feeds, today: date, after_days: int) -> DataFrame:
    """Customers (cleaned addresses) whose latest loyalty update and sale both lie before ``today - after_days``.

    Customers of whom no time can be read are not known to be inactive, so they are left out.
    """
    updates = silver.clean_customers(feeds.loyalty).select(F.col("cust_email").alias("customer"), F.col("updated_at").alias("seen_at"))
    sales = silver.stg_pos_orders(feeds.pos).select(F.col("customer_contact").alias("customer"), F.col("sale_timestamp").alias("seen_at"))
    last_seen = (updates.unionByName(sales).where(F.col("customer").isNotNull())
                 .groupBy("customer").agg(F.max("seen_at").alias("seen_at")))
    since = F.lit((today - timedelta(days=after_days)).isoformat()).cast("timestamp_ntz")
    return last_seen.where(F.col("seen_at") < since).select("customer")


def erase_inactive(feeds: Feeds, today: date, after_days: int, folder: str) -> Feeds:
    """Write the loyalty and till feeds anew under ``folder`` without the data of inactive customers.

    Their loyalty rows go, and their till rows lose the contact.  All other
    rows and values stay as delivered.  The inactive customers are looked up
    once; adaptive execution broadcasts them when few, and splits the till
    rows of a very frequent contact otherwise.
    """
    inactive = stage(inactive_customers(feeds, today, after_days), f"{folder}/inactive")
    members = text.normalize_email("cust_email", text.LOYALTY_NULL_EMAILS) == F.col("customer")
    buyers = text.normalize_email("customer_contact") == F.col("customer")
    contact = F.when(F.col("customer").isNull(), F.col("customer_contact"))
    erased = stage_all({
        "loyalty_feed": feeds.loyalty.join(inactive, members, "left_anti"),
        "pos_feed": feeds.pos.join(inactive, buyers, "left").withColumn("customer_contact", contact).drop("customer"),
    }, folder)
    return Feeds(feeds.catalog, erased["loyalty_feed"], erased["pos_feed"])
