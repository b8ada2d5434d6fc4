"""Calendar attributes of a date column (English names, ISO weekdays)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Year, month, month name, Monday week start, ISO weekday, day name, weekend flag."""
    dow = day_of_week(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "week_start_date": F.trunc(d, "week"),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow.isin(6, 7),
    }
