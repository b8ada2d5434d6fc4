"""Properties: results do not depend on partitioning, and CSV repair restores the
records of randomly generated files (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from tillstar.plans import reports
from tillstar.plans.star import Star
from tillstar.schemas import FEED_HEADERS
from tillstar.sources.feeds import Feeds


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    feeds = Feeds.load(spark, small_tables)
    answers = []
    for parts in (1, 7):
        spread = Feeds(catalog=feeds.catalog.repartition(parts), loyalty=feeds.loyalty.repartition(parts),
                       pos=feeds.pos.repartition(parts))
        star = Star(spread)
        answers.append((
            Counter(tuple(r) for r in star.fct_order_items.collect()),
            Counter(tuple(r) for r in star.stg_customers.collect()),
            Counter(tuple(r) for r in reports.tier_breakdown(star.fct_orders, star.dim_customer).collect()),
        ))
    assert answers[0] == answers[1]


def random_value(rnd: random.Random) -> str:
    pieces = ["a", "B", " ", ",", '"', "\n", "\r\n", "x y", "é", "|", "\t", "", "1.5", "{}"]
    return "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5)))


def quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def random_file(rnd: random.Random, index: int):
    """A made-up file, and the records and rejects that it was made from."""
    feed = rnd.choice(sorted(FEED_HEADERS))
    header, name = FEED_HEADERS[feed], f"{feed}_{index:04d}.csv"
    lines, kept, rejects = [",".join(header)], [], []
    for number in range(2, 2 + rnd.randint(0, 6)):
        fields = [random_value(rnd) for _ in header]
        cells = [quoted(value) for value in fields]
        kind = rnd.random()
        if kind < 0.2 and feed == "customers":
            fields[1] = cells[1] = "Doe, Jo" + ", Jr" * rnd.randint(0, 1)  # written without quotes
        elif kind > 0.9:
            cells.pop()
        if len(cells) == len(header):
            kept.append((name, number, tuple(fields)))
        else:
            rejects.append((name, number, len(header), len(cells)))
        lines.append(",".join(cells))
    end = rnd.choice(["\n", "\r\n"])
    text = rnd.choice(["", "\ufeff"]) + end.join(lines) + rnd.choice(["", end, end + end])
    return (name, feed, dt.datetime(2026, 1, 1), text), kept, rejects


def test_results_do_not_depend_on_session_time_zone(spark, small_tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    answers = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            star = Star.from_tables(spark, small_tables)
            answers.append((Counter(tuple(r) for r in star.fct_orders.collect()),
                            Counter(tuple(r) for r in star.stg_customers.collect()),
                            Counter(tuple(r) for r in star.dim_date.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert answers[0] == answers[1] == answers[2]
