"""Basket strings: ``<signed quantity>x <item code>`` tokens joined by pipes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split point between basket tokens: a literal pipe.
TOKEN_SEPARATOR = r"[|]"
# A whole token: optional minus, digits, optional whitespace, x or X, whitespace, the code.
TOKEN_PATTERN = r"\A(-?\d+)\s*[xX]\s+(\S+)\z"
# The looser quantity pattern used to re-read units straight from raw baskets.
RAW_QUANTITY_PATTERN = r"(-?\d+)\s*[xX]\s"


def split_basket(items_sold: Column) -> Column:
    """Array of tokens, empty ones kept; NULL basket gives NULL."""
    return F.split(items_sold, TOKEN_SEPARATOR)


def token_quantity(token: Column) -> Column:
    """Signed quantity of a well-formed token, else NULL."""
    return F.regexp_extract(token, TOKEN_PATTERN, 1).try_cast("int")


def token_code(token: Column) -> Column:
    """Upper-cased item code of a well-formed token, else NULL."""
    return F.nullif(F.upper(F.regexp_extract(token, TOKEN_PATTERN, 2)), F.lit(""))


def raw_units(items_sold: Column) -> Column:
    """Sum of every quantity the loose pattern finds in a raw basket string
    (NULL when it finds none).  Used as an independent reconciliation route."""
    found = F.regexp_extract_all(items_sold, F.lit(RAW_QUANTITY_PATTERN), 1)
    as_longs = F.transform(found, lambda q: q.try_cast("bigint"))
    return F.when(F.size(found) > 0, F.aggregate(as_longs, F.lit(0).cast("bigint"), lambda acc, q: acc + q))
