"""Restated revenue, unmatched returns and effects of price changes, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from sample_feeds import  store
from tillstar.plans.price_effect import price_change_effect
from tillstar.plans.unmatched_returns import customer_movements, returns_without_purchase
from tillstar.schemas import POS_FEED, PRICE_FEED

MONDAY = dt.datetime(2026, 3, 2, 2)


def random_deliveries(rng: random.Random, rows: int) -> list[tuple]:
    """Till rows of few transactions, so that most are resent or corrected, some within one delivery date."""
    times = ["2026-02-27 10:00:00", "02/28/2026 9:30", "2026-02-28 18:00:00", "unreadable", None]
    baskets = ["1x DRNK-001", "2x FOOD-001|-1x FOOD-002", "-1x DRNK-003", "3x NEW-1|1x NEW-2", "junk", "", None, "900000000x MERCH-001"]
    stores = [store("S-1", "Seattle", "WA"), store("S-2", "Portland", "OR"), None]
    return [(rng.choice([" T1", "T1", "T2", "T3", "T4", "T5", "T6", "T7", "T8", None]), rng.choice(times), rng.choice(["a@b.co", "A@b.co ", "x", None]),
             rng.choice(baskets), rng.choice(stores), "till.csv", MONDAY + dt.timedelta(days=rng.randrange(5), hours=rng.randrange(3)))
            for _ in range(rows)]


def sale(tx_id, time, contact, items, loaded=0):
    return tx_id, time, contact, items, store("S-1", "Seattle", "WA"), "till.csv", MONDAY + dt.timedelta(hours=loaded)


def unmatched(spark, rows):
    movements = customer_movements(spark.createDataFrame(rows, POS_FEED))
    return sorted((r.tx_id, r.item_code, r.customer_id, r.units_returned, r.units_unmatched)
                  for r in returns_without_purchase(movements).collect())


def test_returns_without_purchase(spark):
    assert unmatched(spark, [
        sale("1", "2026-03-01 10:00:00", "Ann@x.co", "2x A|1x B"),
        sale("2", "2026-03-01 11:00:00", "ann@x.co ", "-1x a"),
        sale("3", "2026-03-02 09:00:00", "ann@x.co", "-3x A|-1x B"),   # one A is left
        sale("4", "2026-03-05 09:00:00", "ann@x.co", "5x A"),
        sale("5", "2026-03-05 09:00:00", "ann@x.co", "-5x A"),         # at the time of the purchase
        sale("6", "2026-03-06 09:00:00", "ann@x.co", "-2x A", 1), sale("6", "2026-03-06 09:00:00", "ann@x.co", "-2x A", 2),  # resent
        sale("7", "2026-03-06 09:00:00", "ann@x.co", "-9x A", 1), sale(" 7", "2026-03-06 09:00:00", "ann@x.co", "1x B", 2),  # corrected
        sale("8", "2026-03-06 09:00:00", "bob@x.co", "1x A|-1x A|junk"),  # nets to none
        sale("9", "unreadable", "bob@x.co", "-1x A"), sale("10", "2026-03-06 09:00:00", None, "-1x A"),
        sale("11", "2026-03-06 09:00:00", "not an address", "-1x A"), sale(None, "2026-03-06 09:00:00", "bob@x.co", "-1x A"),
        sale("12", "2026-03-06 09:00:00", "bob@x.co", None),
    ]) == [("3", "A", "ann@x.co", 3, 2), ("6", "A", "ann@x.co", 2, 2)]


def test_unmatched_units_equal_a_count_row_by_row(spark):
    rng = random.Random(5)
    events = [(f"{k:04}", dt.datetime(2026, 3, rng.randint(1, 6), rng.randrange(4)), rng.choice(["a@x.co", "a@x.co", "b@x.co"]),
               rng.choice("AB"), rng.choice([-4, -2, -1, 1, 2, 3])) for k in range(600)]
    held, expected = {}, []
    for tx_id, _, customer, item, units in sorted(events, key=lambda e: (e[1], e[4] < 0, e[0])):
        left = held.get((customer, item), 0) + units
        held[customer, item] = max(left, 0)
        if left < 0:
            expected.append((tx_id, item, customer, -units, -left))
    assert expected
    assert unmatched(spark, [sale(tx, str(at), who, f"{n}x {item}") for tx, at, who, item, n in events]) == sorted(expected)


def test_price_change_effect(spark):
    def at(day, hour=1):
        return dt.datetime(2026, 3, day, hour)

    prices = spark.createDataFrame([
        ("A", "$1.00", "p", at(1)), ("a", "1.00", "p", at(3)), ("A", "2.00", "p", at(5)), ("A", "2.00", "p", at(6)),
        ("A", "3.00", "p", at(8, 2)), ("A", "1.00", "p", at(8, 9)),  # the price of 3.00 has no days
        ("B", "1.00", "p", at(2)), ("B", "5.00", "p", at(20)),       # changes after the last day
        ("C", "1.00", "p", at(2)), (None, "1.00", "p", at(2)), ("A", "n/a", "p", at(7)),
    ], PRICE_FEED)
    units = spark.createDataFrame([("A", at(day).date(), day) for day in range(2, 11)] + [("A", None, 100), ("B", at(4).date(), 7)],
                                  "item_code string, date_day date, units_sold bigint")
    found = price_change_effect(prices, units, at(2).date(), at(10).date())
    got = sorted((r.item_code, r.changed_at, r.old_price, r.new_price, r.old_days, r.new_days, r.old_units, r.new_units,
                  r.old_units_per_day, r.new_units_per_day) for r in found.collect())
    assert got == [
        ("A", at(5), D(1), D(2), 3, 3, 2 + 3 + 4, 5 + 6 + 7, 3.0, 6.0),
        ("A", at(8, 2), D(2), D(3), 3, 0, 18, 0, 6.0, None),
        ("A", at(8, 9), D(3), D(1), 0, 3, 0, 8 + 9 + 10, None, 9.0),
        ("B", at(20), D(1), D(5), 9, 0, 7, 0, 7 / 9, None)]
    assert {(r.old_days, r.new_days) for r in price_change_effect(prices, units.limit(0), None, None).collect()} == {(0, 0)}
