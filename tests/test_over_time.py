"""Lines as they were sold, and demand forecasts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from tillstar.operators.asof import join_as_of
from tillstar.plans.as_sold import order_items_as_sold
from tillstar.plans.forecast import item_demand_forecast, weekly_demand

LINES = ("tx_id string, item_code string, sale_timestamp timestamp_ntz, customer_id string, store_id string, quantity int, "
         "unit_price decimal(10,2)")
CUSTOMERS = "cust_email string, full_name string, tier string, updated_at timestamp_ntz, is_latest boolean"
PRICES = "item_code string, unit_price string, source_file string, loaded_at timestamp_ntz"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def test_lines_keep_the_price_and_tier_of_their_time(spark):
    lines = spark.createDataFrame([
        ("1", "A", at(1), "ann", "S1", 2, D("9.00")),       # before any delivery: the line's own price
        ("2", "A", at(5), "ann", "S1", 2, D("9.00")),       # at the moment of a delivery and of a record
        ("3", "A", at(9, 23), "ann", "S1", -1, D("9.00")),  # just before the next
        ("4", "A", at(20), "ann", "S1", None, D("9.00")),
        ("5", "A", None, "ann", "S1", 1, D("9.00")),
        ("6", "B", at(20), "__guest__", None, 1, None),
        ("7", "A", at(20), "bob", "S1", 1, D("9.00")),
        ("7", "A", at(20), "bob", "S1", 1, D("9.00")),
    ], LINES)
    customers = spark.createDataFrame([
        ("ann", "Ann", "Gold", at(5), False), ("ann", "Ann", "Silver", at(5), False), ("ann", "Ana", "None", at(5), False),
        ("ann", "Ann", "Silver", at(10), True), ("bob", None, "Gold", at(2), False), ("bob", "Bob", "Silver", at(2), False),
        ("bob", "Bob", "Gold", at(21), True), ("bob", "Bob", "Gold", None, False), (None, "X", "Gold", at(1), False),
    ], CUSTOMERS)
    prices = spark.createDataFrame([
        ("a ", "$1.00", "p1", at(5)), ("A", "1.50", "p1", at(5)), ("A", "2.00", "p2", at(10)), ("A", "n/a", "p3", at(12)),
        ("A", "7.00", "p4", at(25)), (None, "3.00", "p1", at(1)),
    ], PRICES)
    got = sorted(((r.tx_id, r.sale_price, r.sale_revenue, r.sale_tier)
                  for r in order_items_as_sold(lines, customers, prices).collect()), key=str)
    assert got == [
        ("1", D("9.00"), D("18.00"), "None"), ("2", D("1.50"), D("3.00"), "None"), ("3", D("1.50"), D("-1.50"), "None"),
        ("4", D("2.00"), None, "Silver"), ("5", D("9.00"), D("9.00"), "None"), ("6", None, None, "None"),
        ("7", D("2.00"), D("2.00"), "Silver"), ("7", D("2.00"), D("2.00"), "Silver")]


def test_join_as_of_equals_brute_force(spark):
    rng = random.Random(2)
    events = [(rng.choice("aaaaab") if rng.random() < 0.95 else None, rng.choice([None, *range(50)]), k) for k in range(2000)]
    versions = [(key, since, f"{key}{since}") for key in ("a", "b", "c") for since in rng.sample(range(50), 12)]
    found = join_as_of(spark.createDataFrame(events, "key string, at int, id int"),
                       spark.createDataFrame([*versions, (None, 1, "x"), ("a", None, "y")], "k string, since int, value string"),
                       "key", "at", "k", "since", ["value"]).collect()

    def held(key, time):
        before = [(since, value) for k, since, value in versions if k == key and time is not None and since <= time]
        return max(before)[1] if before else None

    assert sorted((r.id, r.value) for r in found) == [(k, held(key, time)) for key, time, k in events]


def lines_of(spark, demand: dict[str, list[int]], last: dt.date):
    """One line per item and week, the last of them in the week of ``last``."""
    rows = [(item, last - dt.timedelta(weeks=len(units) - 1 - k), n, False) for item, units in demand.items()
            for k, n in enumerate(units) if n]
    return spark.createDataFrame(rows + [("A", last, -50, True), ("A", None, 50, False)],
                                 "item_code string, date_day date, quantity int, is_return boolean")


def test_forecast_rows(spark):
    wednesday = dt.date(2026, 7, 8)
    weekly = weekly_demand(lines_of(spark, {"A": [5] * 60, "B": [8] * 56 + [0, 3, 0, 0], "new": [0] * 57 + [9, 9, 9]}, wednesday))
    rows = {(r.item_code, r.week_start): (r.units_sold, r.forecast) for r in item_demand_forecast(weekly, wednesday).collect()}
    mondays = [dt.date(2026, 6, 8) + dt.timedelta(weeks=k) for k in range(8)]  # the week of the last day is not whole
    assert set(rows) == {(item, monday) for item in "AB" for monday in mondays}
    assert [rows["A", monday] for monday in mondays] == [(5, 5.0)] * 4 + [(None, 5.0)] * 4
    assert [rows["B", monday][0] for monday in mondays] == [8, 0, 3, 0] + [None] * 4
    assert all(rows["B", monday][1] == 8.0 for monday in mondays[:4])
    assert item_demand_forecast(weekly.limit(0), None).count() == 0


def test_forecast_follows_a_lasting_change(spark):
    rng, sunday = random.Random(4), dt.date(2026, 7, 5)
    demand = {f"I{k}": [rng.randint(1, 5) for _ in range(40)] + [rng.randint(20, 30) for _ in range(20)] for k in range(30)}
    rows = item_demand_forecast(weekly_demand(lines_of(spark, demand, sunday)), sunday).where("units_sold is not null").collect()
    error = sum((r.forecast - r.units_sold) ** 2 for r in rows)
    plain = sum((sum(demand[r.item_code][4:56]) / 52 - r.units_sold) ** 2 for r in rows)
    assert len(rows) == 120 and error < 0.2 * plain
