"""Typed parsing of feed text: money, timestamps, contacts and store JSON.

Every parser is a built-in Column expression that yields NULL on bad
input instead of raising, so one dirty value never fails a job.
Timestamps are built from their digits with ``try_make_timestamp_ntz``:
no session time zone is involved and impossible dates give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.text import normalize_code, title_case

# Characters stripped from a price before it is read: currency sign and whitespace.
MONEY_NOISE = r"[$\s]"
# Catalog description separator: whitespace, a hyphen or pipe, whitespace.
CATEGORY_SEPARATOR = r"\s[-|]\s"
# A till contact that is a readable email address.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Loyalty update times: YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS.
ISO_DATE_TIME = r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"
# Till sale times: month/day/year hour:minute with one- or two-digit month, day and hour ...
TILL_MONTH_FIRST = r"\A\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
# ... or YYYY-MM-DD HH:MM:SS.
TILL_ISO = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

STORE_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])


def parse_money(c: Column) -> Column:
    """Strip every ``$`` and whitespace and read the rest as decimal(10,2).

    Empty, unparseable (``1,234.50``, ``N/A``) or out-of-range text is NULL.
    """
    digits = F.regexp_replace(c, MONEY_NOISE, "")
    return F.when(digits != "", digits.try_cast(T.DecimalType(10, 2)))


def split_category(description: Column) -> tuple[Column, Column]:
    """Split a trimmed description at its first spaced separator.

    Returns (category, sub-category); with no separator the category is
    ``Unknown`` and the sub-category the whole text.
    """
    text = F.trim(description)
    parts = F.split(text, CATEGORY_SEPARATOR, 2)
    has_separator = F.size(parts) == 2
    category = F.when(has_separator, F.trim(F.get(parts, 0))).otherwise(F.lit("Unknown"))
    sub = F.when(has_separator, F.trim(F.get(parts, 1))).otherwise(text)
    return category, sub


def _timestamp(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Assemble a timestamp_ntz from text fields; invalid fields give NULL."""
    sec = second.try_cast("int")
    # make_timestamp would roll second 60 into the next minute; 60 is not a valid second here.
    stamp = F.try_make_timestamp_ntz(year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
                                     hour.try_cast("int"), minute.try_cast("int"), sec)
    return F.when(sec < 60, stamp)


def _iso_fields(text: Column) -> tuple[Column, ...]:
    """Fixed positions of YYYY-MM-DD HH:MM:SS (the time may be absent)."""
    return tuple(F.substring(text, pos, width) for pos, width in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))


def parse_iso_timestamp(c: Column) -> Column:
    """``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD[ T]HH:MM:SS`` as timestamp_ntz."""
    text = F.trim(c)
    y, mo, d, h, mi, s = _iso_fields(text)
    zero = F.lit("0")
    date_only = F.length(text) == 10
    stamp = _timestamp(y, mo, d, F.when(date_only, zero).otherwise(h), F.when(date_only, zero).otherwise(mi),
                       F.when(date_only, zero).otherwise(s))
    return F.when(text.rlike(ISO_DATE_TIME), stamp)


def parse_till_timestamp(c: Column) -> Column:
    """Till sale time: month-first ``M/D/YYYY H:MM`` first, else
    ``YYYY-MM-DD HH:MM:SS``; anything else, or an impossible date, is NULL.

    Fields are cut with fixed positions or ``substring_index`` once the
    whole text has matched its pattern, so no field needs its own regex.
    """
    text = F.trim(c)
    date_part, time_part = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    month_first = _timestamp(
        F.substring_index(date_part, "/", -1), F.substring_index(date_part, "/", 1),
        F.substring_index(F.substring_index(date_part, "/", 2), "/", -1),
        F.substring_index(time_part, ":", 1), F.substring_index(time_part, ":", -1), F.lit("0"))
    iso = _timestamp(*_iso_fields(text))
    return (F.when(text.rlike(TILL_MONTH_FIRST), month_first)
            .when(text.rlike(TILL_ISO), iso))


def classify_contact(contact: Column) -> Column:
    """``guest`` for no contact, ``email`` for a readable address, else ``invalid``."""
    return (F.when(contact.isNull(), F.lit("guest"))
            .when(contact.rlike(EMAIL_PATTERN), F.lit("email"))
            .otherwise(F.lit("invalid")))


def parse_store(metadata: Column) -> Column:
    """Parse the store JSON once; text that is not exactly one JSON object gives NULL fields.

    The text is read as the only element of an array, because the parser
    would otherwise ignore what follows the first object.  The condition stands
    in the index, because a text parsed inside a branch is parsed once more.
    """
    parsed = F.from_json(F.concat(F.lit("["), metadata, F.lit("]")), T.ArrayType(STORE_SCHEMA), {"allowSingleQuotes": "false"})
    return F.get(parsed, F.when(F.size(parsed) == 1, F.lit(0)))


def store_columns(parsed: Column) -> dict[str, Column]:
    """store_id (trimmed), city (title case) and region (code) from parsed JSON."""
    return {
        "store_id": F.trim(parsed.getField("store_id")),
        "city": title_case(parsed.getField("city")),
        "region": normalize_code(parsed.getField("region")),
    }
