"""The star from vendor files, its export, and the dashboard on exported and sliced stars."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from sample_feeds import CATALOG, LOYALTY, POS, sample_feeds
from tillstar.plans.dashboard import dashboard_reports, sliced_reports
from tillstar.plans.star import STAR_TABLES, Star
from tillstar.plans.vendor import feeds_from_files
from tillstar.schemas import FEED_FILES, FEED_HEADERS
from tillstar.sources import csv_files, export

DAYS = [dt.datetime(2026, 8, day) for day in range(1, 9)]


def csv_text(columns, rows, end="\n") -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([columns, *rows])
    return out.getvalue()


def vendor_files():
    """The sample rows as made-up files, with an older catalog whose prices no longer hold."""
    catalog, customers, pos = (FEED_HEADERS[feed] for feed in ("catalog", "customers", "pos"))
    old = [(code.lower(), "Old - Old", "99.00") for code, *_ in CATALOG]
    turned = [(price, code, text) for code, text, price in CATALOG]
    return [
        ("b.csv", "catalog", DAYS[1], csv_text(["unit_price", "item_code", "description"], turned, "\r\n")),
        ("a.csv", "catalog", DAYS[1], csv_text(catalog, old)),
        ("c.csv", "catalog", DAYS[0], "﻿" + csv_text(catalog, old)),
        ("d.csv", "customers", DAYS[0], csv_text(customers, LOYALTY[:3])),
        ("e.csv", "customers", DAYS[2], csv_text(customers, LOYALTY[3:]) + "\nonly,two\n"),
        ("f.csv", "pos", DAYS[3], csv_text(pos, POS[4:])),
        ("g.csv", "pos", DAYS[4], csv_text(pos, POS[:4], "\r\n")),
        ("h.csv", "weather", DAYS[4], "day,rain\n1,2\n"),
    ]


def test_latest_record_of_a_code_counts(spark):
    rows = [["X-1", "A - B", "1"], ["x-1 ", "A - B", "2"], ["", "C - D", "3"], ["", "C - D", "4"]]
    files = [("a.csv", "catalog", DAYS[0], csv_text(FEED_HEADERS["catalog"], rows))]
    catalog = feeds_from_files(csv_files.parsed_files(spark.createDataFrame(files, FEED_FILES))).catalog.collect()
    assert sorted(row.unit_price for row in catalog) == ["2", "4"]


def test_strict_mode_names_the_first_wrong_record(spark):
    files = [("bad.csv", "pos", DAYS[0], csv_text(FEED_HEADERS["pos"], [POS[0], ("a", "b", "c"), ("d",)]))]
    df = spark.createDataFrame(files, FEED_FILES)
    with pytest.raises(Exception, match="bad.csv: record 3 has 3 fields, the header has 5"):
        csv_files.kept_records(csv_files.parsed_files(df, strict=True)).collect()
    good = spark.createDataFrame(vendor_files()[:4], FEED_FILES)
    assert csv_files.kept_records(csv_files.parsed_files(good, strict=True)).count() == 3 * len(CATALOG) + 3


def test_second_export_replaces_the_first(spark, scratch):
    export.export_gold(spark, Star(sample_feeds(spark)).tables(STAR_TABLES), scratch)
    export.export_gold(spark, Star(sample_feeds(spark, pos=POS[:2])).tables(STAR_TABLES), scratch)
    assert export.read_star(spark, scratch).fct_orders.count() == 2
    with pytest.raises(ValueError):
        export.export_gold(spark, {}, scratch)
    assert export.read_star(spark, scratch, ["dim_item"]).tables().keys() == {"dim_item"}
