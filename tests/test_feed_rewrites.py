"""Feeds written anew: unsound records in quarantine, inactive customers erased.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from sample_feeds import LOADED, sample_feeds, store

from tillstar.plans import build, gold, reports
from tillstar.plans.erasure import erase_inactive
from tillstar.plans.sound_feeds import write_sound_feeds
from tillstar.plans.star import STAR_TABLES, Star
from tillstar.schemas import LOYALTY_FEED, POS_FEED
from tillstar.sources.feeds import Feeds

SEATTLE = store("S-1", "Seattle", "WA")


def sale(tx_id, items="1x A", time="2026-03-01 10:00:00", contact="ann@x.co", place=SEATTLE, hour=0):
    return tx_id, time, contact, items, place, "till.csv", LOADED + dt.timedelta(hours=hour)


def dirty_feeds(spark) -> Feeds:
    catalog = [("A", "Food - Bun", "1.00"), ("a ", "Food - Bun", "$2.00"), ("A", "Drink - Bun", "2.00"), ("B", None, "1.00"),
               ("C", "Food - Pie", "n/a"), (None, "Food - Pie", "1.00")]
    loyalty = [("ann@x.co", "Ann", "gold", "2026-01-01"), ("bob@x.co", None, "gold", "2026-01-01"),
               ("eve@x.co", "Eve", "Platinum", "2026-01-01"), ("kim@x.co", "Kim", None, "soon")]
    pos = [sale("1"), sale("1 ", "2x A", hour=1), sale("1", "3x A|junk", hour=2), sale("2", "1x B", place=store("S-1", "Tacoma", "WA")),
           sale("3", "1x A", "2026-03-02 10:00:00", "bob@x.co", store("S-1", "Everett", "WA")), sale("4", None), sale(None), sale("5", time="soon"),
           sale("6", place=None), sale("7", "99999999999x A"), sale("8", "1x A|")]
    sample = sample_feeds(spark, catalog, loyalty)
    return Feeds(sample.catalog, sample.loyalty, spark.createDataFrame(pos, POS_FEED))


def test_sound_feeds_pass_every_error_check(spark, scratch):
    feeds = dirty_feeds(spark)
    sound = write_sound_feeds(feeds, f"{scratch}/feeds")
    assert sorted(map(tuple, sound.catalog.collect())) == [("A", "Drink - Bun", "2.00")]
    assert [r.cust_email for r in sound.loyalty.collect()] == ["ann@x.co"]
    assert sorted((r.tx_id, r.items_sold) for r in sound.pos.collect()) == [("1", "2x A"), ("2", "1x B"), ("3", "1x A")]

    rejected = spark.read.parquet(f"{scratch}/feeds/judged/pos_feed").where("not is_sound").collect()
    assert sorted((str(r.tx_id), *r.reasons) for r in rejected) == [
        ("1", "unreadable basket"), ("4", "no basket"), ("5", "no readable sale_timestamp"),
        ("6", "no readable store_id", "no readable city", "no readable region"), ("7", "unreadable basket"),
        ("8", "unreadable basket"), ("None", "no readable tx_id")]
    judged = spark.read.parquet(f"{scratch}/feeds/judged/loyalty_feed").select(*feeds.loyalty.columns)
    assert sorted(map(str, judged.collect())) == sorted(map(str, feeds.loyalty.collect()))

    outcome = build.build_star(spark, sound, f"{scratch}/warehouse", dim_store=gold.dim_store_latest)
    assert outcome.report.where("status = 'error'").count() == 0
    assert sorted(outcome.published) == sorted(STAR_TABLES)
    assert [tuple(r) for r in outcome.built.dim_store.collect()] == [("S-1", "Everett", "WA")]
    assert build.build_star(spark, feeds, f"{scratch}/raw").report.where("status = 'error'").count() > 0


def test_sound_feeds_of_empty_feeds(spark, scratch):
    feeds = dirty_feeds(spark)
    sound = write_sound_feeds(Feeds(feeds.catalog.limit(0), feeds.loyalty.limit(0), feeds.pos.limit(0)), f"{scratch}/feeds")
    assert [sound.catalog.count(), sound.loyalty.count(), sound.pos.count()] == [0, 0, 0]


def test_inactive_customers_are_erased(spark, scratch):
    loyalty = [(*row, "loyalty.csv", LOADED) for row in [
        ("Old@x.co", "Old", "Gold", "2025-01-01"), (" old@x.co", "Old", "Gold", None), ("edge@x.co", "Edge", "Gold", "2026-01-04"),
        ("buyer@x.co", "Buyer", "Gold", "2024-01-01"), ("timeless@x.co", "Timeless", "Gold", "soon"), ("null", "Nobody", None, "2020-01-01"),
        ("buyer@x.co", "Buyer", "Gold", "2024-01-01")]]
    pos = [sale("1", time="2025-06-01 10:00:00", contact="OLD@x.co "), sale("2", time="2026-06-01 10:00:00", contact="Buyer@x.co"),
           sale("3", time="2026-01-03 23:59:59", contact="no address"), sale("4", time="2020-01-01 10:00:00", contact=None),
           sale("5", time="2020-01-01 10:00:00", contact="edge@x.co"), sale("5", time="2020-01-01 10:00:00", contact="edge@x.co")]
    catalog = sample_feeds(spark, [("A", "Food - Bun", "1.00")]).catalog
    feeds = Feeds(catalog, spark.createDataFrame(loyalty, LOYALTY_FEED), spark.createDataFrame(pos, POS_FEED))
    erased = erase_inactive(feeds, dt.date(2027, 1, 4), 365, f"{scratch}/erased")
    assert sorted(map(str, erased.loyalty.collect())) == sorted(str(r) for r in feeds.loyalty.collect() if "old" not in r.cust_email.lower())
    kept = [row if row[0] not in "13" else (*row[:2], None, *row[3:]) for row in pos]
    assert sorted(map(str, map(tuple, erased.pos.collect()))) == sorted(map(str, kept))

    def revenue(source):
        return sorted(map(str, reports.daily_store_revenue(Star(source).fct_orders).collect()))

    assert revenue(erased) == revenue(feeds)
