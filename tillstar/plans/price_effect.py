"""What price changes did to an item's sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.plans.audits import price_deliveries


def price_change_effect(price_feed: DataFrame, item_daily_units: DataFrame, first_day: date | None,
                        last_day: date | None) -> DataFrame:
    """Units sold per day at the old and at the new price, for every price change.

    A price's days run from the date of its delivery to the day before the
    item's next change, within ``first_day`` to ``last_day``, the days that
    sales are known for (None when there are none).  A price that is replaced
    on the day it came has no days.  Each day of sales belongs to one price,
    so the join yields at most one row for it.
    """
    in_order = Window.partitionBy("item_code").orderBy("delivered_at")
    prices = (price_deliveries(price_feed).withColumn("old_price", F.lag("price").over(in_order))
              .where("old_price is null or old_price != price"))
    # Without known days, both ends are the same day, so every period is empty.
    opening, closing = (first_day, last_day + timedelta(days=1)) if first_day and last_day else (date(2000, 1, 1),) * 2
    periods = (prices.withColumn("since", F.greatest(F.to_date("delivered_at"), F.lit(opening)))
               .withColumn("until", F.least(F.to_date(F.lead("delivered_at").over(in_order)), F.lit(closing)))
               .withColumn("days", F.greatest(F.datediff("until", "since"), F.lit(0))))
    sales = item_daily_units.select(F.col("item_code").alias("sold_code"), "date_day", "units_sold")
    on_sale = (F.col("item_code") == F.col("sold_code")) & (F.col("date_day") >= F.col("since")) & (F.col("date_day") < F.col("until"))
    sold = (periods.join(sales, on_sale, "left").groupBy("item_code", "delivered_at", "old_price", "price", "days")
            .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units")))
    both = sold.select("item_code", F.col("delivered_at").alias("changed_at"), "old_price", F.col("price").alias("new_price"),
                       F.lag("days").over(in_order).alias("old_days"), F.col("days").alias("new_days"),
                       F.lag("units").over(in_order).alias("old_units"), F.col("units").alias("new_units"))
    return both.where("old_price is not null").select("*", *[
        F.when(F.col(f"{which}_days") > 0, F.col(f"{which}_units") / F.col(f"{which}_days")).alias(f"{which}_units_per_day")
        for which in ("old", "new")])
