"""Weekly demand per item: what was sold, what would have been forecast, and the weeks to come.

The forecast of an item is its mean weekly demand over the latest weeks.  How
many weeks to look back on is chosen by trying each length on the four weeks
before those to be forecast, over all items together.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 4
LOOK_BACK = (4, 8, 13, 26, 52)


def weekly_demand(fct_order_items: DataFrame) -> DataFrame:
    """Units sold per item and week (by its Monday); weeks without sales have no row."""
    sold = fct_order_items.where(~F.col("is_return") & F.col("date_day").isNotNull())
    return sold.groupBy("item_code", F.trunc("date_day", "week").alias("week_start")).agg(F.sum("quantity").alias("units"))


def _between(start: date, weeks: int) -> Column:
    """Whether a week is one of ``weeks`` from ``start`` on; negative for those before it."""
    first, end = sorted((start, start + timedelta(weeks=weeks)))
    return (F.col("week_start") >= F.lit(first)) & (F.col("week_start") < F.lit(end))


def _mean(start: date, weeks: int) -> Column:
    """Mean weekly demand over the ``weeks`` before ``start``, weeks without sales included."""
    return F.coalesce(F.sum(F.when(_between(start, -weeks), F.col("units"))), F.lit(0)) / F.lit(float(weeks))


def best_look_back(weekly: DataFrame, start: date) -> int:
    """The number of weeks whose mean came closest to the demand of the ``HORIZON`` weeks before ``start``.

    The squared error of a constant over some weeks follows from the sum and the
    sum of squares of their demand, so one aggregate per item is enough.
    """
    before = start - timedelta(weeks=HORIZON)
    tried = F.when(_between(before, HORIZON), F.col("units"))
    per_item = weekly.groupBy("item_code").agg(
        F.coalesce(F.sum(tried), F.lit(0)).alias("total"), F.coalesce(F.sum(tried.cast("double") * tried), F.lit(0.0)).alias("squares"),
        *[_mean(before, weeks).alias(f"mean_{weeks}") for weeks in LOOK_BACK])
    errors = per_item.agg(*[F.sum(F.col("squares") - 2 * F.col(f"mean_{weeks}") * F.col("total")
                                  + HORIZON * F.col(f"mean_{weeks}") ** 2).alias(str(weeks)) for weeks in LOOK_BACK]).first()
    return min(reversed(LOOK_BACK), key=lambda weeks: errors[str(weeks)] or 0)


def item_demand_forecast(weekly: DataFrame, last_day: date | None) -> DataFrame:
    """Forecasts for the last ``HORIZON`` whole weeks up to ``last_day``, and for as many after them.

    ``weekly`` is :func:`weekly_demand`, best written before, as it is read
    several times.  One row for each item that sold anything before the test
    weeks and each week: ``units_sold`` is NULL in weeks to come.  Forecasts of
    test weeks use nothing from the test weeks on.
    """
    last_day = last_day or date(1970, 1, 1)
    future = last_day + timedelta(days=1) - timedelta(days=(last_day.weekday() + 1) % 7)  # the Monday after the last whole week
    test = future - timedelta(weeks=HORIZON)
    in_test, ahead = (_mean(start, best_look_back(weekly, start)) for start in (test, future))
    weeks = [test + timedelta(weeks=k) for k in range(HORIZON)]
    sold = [F.coalesce(F.sum(F.when(F.col("week_start") == F.lit(week), F.col("units"))), F.lit(0)) for week in weeks]
    rows = [F.struct(F.lit(week).alias("week_start"), units.cast("long").alias("units_sold"), in_test.alias("forecast"))
            for week, units in zip(weeks, sold)]
    rows += [F.struct(F.lit(future + timedelta(weeks=k)).alias("week_start"), F.lit(None).cast("long").alias("units_sold"),
                      ahead.alias("forecast")) for k in range(HORIZON)]
    known = F.sum(F.when(F.col("week_start") < F.lit(test), F.col("units")))
    per_item = weekly.groupBy("item_code").agg(known.alias("known"), F.array(*rows).alias("weeks")).where("known > 0")
    return per_item.select("item_code", F.inline("weeks"))
