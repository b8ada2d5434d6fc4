"""Column cleaners and parsers on small, deliberately odd values (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar.functions import basket, parsing, text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_title_case(spark):
    got = one_col(spark, ["mARY-ann   o'neil", None, "   ", "  bob  smith "], text.title_case)
    assert got == ["Mary-ann O'neil", None, "", "Bob Smith"]


def test_reorder_name(spark):
    got = one_col(spark, ["Smith, Alice", "Doe, Jo, Jr", "wilson diana", None], text.reorder_name)
    assert got == ["Alice Smith", "Jo Doe", "Wilson Diana", None]


def test_normalize_tier(spark):
    got = one_col(spark, [None, "", "  ", "none", "NONE", "silver", "platinum"], text.normalize_tier)
    assert got == ["None", "None", "None", "None", "None", "Silver", "Platinum"]


def test_emails(spark):
    loyalty = one_col(spark, ["  A@B.com ", "null", "NULL", "", None],
                      lambda c: text.normalize_email(c, text.LOYALTY_NULL_EMAILS))
    assert loyalty == ["a@b.com", None, None, None, None]
    till = one_col(spark, ["null", "   ", None], text.normalize_email)
    assert till == ["null", None, None]


def test_money(spark):
    got = one_col(spark, ["$3.50", "3.50", "$3.50 ", "$ 12.5", "12", "1,234.50", "-3.50", "N/A", "", "$",
                          None, "99999999999", "$ 1 2.5"], parsing.parse_money)
    assert got == [D("3.50"), D("3.50"), D("3.50"), D("12.50"), D("12.00"), None, D("-3.50"), None, None, None,
                   None, None, D("12.50")]


def test_split_category(spark):
    df = spark.createDataFrame([(v,) for v in ["A - B - C", "Cold-Brew", "Merch | Mug", None, "  x  -  y  "]],
                               "v string")
    cat, sub = parsing.split_category(F.col("v"))
    got = [tuple(r) for r in df.select(cat, sub).collect()]
    assert got == [("A", "B - C"), ("Unknown", "Cold-Brew"), ("Merch", "Mug"), ("Unknown", None), ("x", "y")]


def test_iso_timestamps(spark):
    got = one_col(spark, ["2026-01-01", " 2026-01-01 10:11:12 ", "2026-01-01T10:11:12", "2025", "01/02/2026",
                          "2026-02-30", "2026-01-01 24:00:00", "2026-01-01 10:11:60", None], parsing.parse_iso_timestamp)
    assert got == [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 10, 11, 12), dt.datetime(2026, 1, 1, 10, 11, 12),
                   None, None, None, None, None, None]


def test_till_timestamps(spark):
    got = one_col(spark, ["3/4/2026 6:05", "08/01/2026 07:15", "2026-08-01 08:22:00", "02/30/2026 07:00",
                          "2026-08-01", "2026-08-01T08:22:00", "1.8.2026 07:15", "8/1/2026 25:00", " 8/1/2026 7:15 "],
                      parsing.parse_till_timestamp)
    assert got == [dt.datetime(2026, 3, 4, 6, 5), dt.datetime(2026, 8, 1, 7, 15), dt.datetime(2026, 8, 1, 8, 22),
                   None, None, None, None, None, dt.datetime(2026, 8, 1, 7, 15)]


def test_till_timestamps_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_col(spark, ["03/08/2026 02:30"], parsing.parse_till_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2026, 3, 8, 2, 30)]


def test_contacts(spark):
    got = one_col(spark, ["a@b.co", "a@b", "a b@c.d", "x@y", None, "n/a", "first.last@mail.example"],
                  parsing.classify_contact)
    assert got == ["email", "invalid", "invalid", "invalid", "guest", "invalid", "email"]


def test_store_json(spark):
    df = spark.createDataFrame([('{"region": " wa ", "city": "SEATTLE  north", "store_id": " S-1 ", "x": 1}',),
                                ('{"store_id": "S-2"',), (None,), ('{"store_id": "S-3", "city": null}',)],
                               "m string")
    cols = parsing.store_columns(parsing.parse_store(F.col("m")))
    got = [tuple(r) for r in df.select(*cols.values()).collect()]
    assert got == [("S-1", "Seattle North", "WA"), (None, None, None), (None, None, None), ("S-3", None, None)]


def test_store_json_is_parsed_once(spark):
    df = spark.createDataFrame([("{}",)], "m string").select(parsing.parse_store(F.col("m")))
    # Spark shares equal expressions, but not with those inside a branch.
    assert "THEN from_json" not in df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("token,quantity,code", [
    ("2 X ab", 2, "AB"), ("2xAB", None, None), ("+1x AB", None, None), ("1.5x AB", None, None),
    ("-1x food-002", -1, "FOOD-002"), ("3x\tA", 3, "A"), ("2 CODE", None, None), ("", None, None),
])
def test_basket_tokens(spark, token, quantity, code):
    df = spark.createDataFrame([(token,)], "t string")
    r = df.select(basket.token_quantity(F.col("t")), basket.token_code(F.col("t"))).first()
    assert (r[0], r[1]) == (quantity, code)


def test_raw_units(spark):
    got = one_col(spark, ["1x A|2x B", "+1x A", "1.5x A", "2xA", None, "-3X B|"], basket.raw_units)
    assert got == [3, 1, 5, None, None, -3]
