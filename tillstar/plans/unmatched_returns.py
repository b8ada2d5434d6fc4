"""Returns that no earlier purchase of the customer explains.

Per customer and item, purchases add to the units held and returns take from
them, down to none.  What a return could not take is unmatched.  With the
running sum of all quantities, and the lowest value that it has had so far
(0 at the start), a return's unmatched units are what it takes the sum below
that lowest value.  So no state has to be carried row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import basket
from tillstar.plans import silver

LINE = ["tx_id", "customer_id", "sale_timestamp", "store_id", "item_code"]


def customer_movements(pos_feed: DataFrame) -> DataFrame:
    """Netted lines of identified customers, from the latest version of each transaction.

    ``day_level`` is the sum of the customer's quantities of the item since
    the day began, and ``day_lowest`` the lowest such sum before this line.
    Sums start anew each day, so that an address shared by very many buyers is
    spread over its days.
    """
    headers = silver.stg_pos_orders(silver.latest_versions(pos_feed), {"items_sold": F.col("items_sold")})
    known = headers.where((F.col("contact_type") == "email") & F.col("sale_timestamp").isNotNull())
    tokens = known.withColumnRenamed("customer_contact", "customer_id").select(
        *LINE[:-1], F.explode(basket.split_basket(F.col("items_sold"))).alias("token"))
    token = F.trim("token")
    lines = (tokens.select(*LINE[:-1], basket.token_code(token).alias("item_code"), basket.token_quantity(token).alias("quantity"))
             .where(F.col("item_code").isNotNull())
             .groupBy(*LINE).agg(F.sum("quantity").try_cast("int").alias("quantity")).where(F.col("quantity").isNotNull())
             .withColumn("day", F.to_date("sale_timestamp")))
    # At equal times purchases come first.
    in_order = Window.partitionBy("customer_id", "item_code", "day").orderBy("sale_timestamp", F.col("quantity") < 0, "tx_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lines.withColumn("day_level", F.sum("quantity").over(so_far))
            .withColumn("day_lowest", F.min("day_level").over(in_order.rowsBetween(Window.unboundedPreceding, -1))))


def returns_without_purchase(movements: DataFrame) -> DataFrame:
    """Returns with unmatched units, from :func:`customer_movements` (written out first, as they are read twice)."""
    per_day = movements.groupBy("customer_id", "item_code", "day").agg(F.sum("quantity").alias("change"),
                                                                       F.min("day_level").alias("lowest"))
    earlier = Window.partitionBy("customer_id", "item_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (per_day.withColumn("level", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
               .withColumn("lowest_before", F.least(F.lit(0), F.min(F.col("level") + F.col("lowest")).over(earlier)))
               .select("customer_id", "item_code", "day", "level", "lowest_before"))
    lowest = F.least("lowest_before", F.col("level") + F.col("day_lowest"))  # the latter is NULL for a day's first line
    unmatched = lowest - (F.col("level") + F.col("day_level"))
    return (movements.where("quantity < 0").join(opening, ["customer_id", "item_code", "day"])
            .select("tx_id", "item_code", "customer_id", "sale_timestamp", "store_id",
                    (-F.col("quantity").cast("bigint")).alias("units_returned"), unmatched.alias("units_unmatched"))
            .where("units_unmatched > 0"))
