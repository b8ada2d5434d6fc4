"""Text cleaners, each a Column expression that stays inside codegen.

Trimming removes the space character (U+0020) only, which is what Spark's
``trim`` does; tabs and other whitespace are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty-feed email values that mean "no email".
LOYALTY_NULL_EMAILS = ["", "null"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _title_case_words(c: Column) -> Column:
    words = F.filter(F.split(F.lower(F.trim(c)), " "), lambda w: w != "")
    capitalised = F.transform(words, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substr(w, F.lit(2))))
    return F.array_join(capitalised, " ")


def title_case(c: Column | str) -> Column:
    """Lower-case, split on spaces, drop empty words, upper-case each word's
    first character and join with single spaces.  NULL stays NULL.

    ASCII text runs as the built-in ``initcap`` on space-collapsed text.  Some
    other letters have a title case that is not their upper case, so all other
    text takes the word-by-word path.
    """
    c = _col(c)
    fast = F.initcap(F.regexp_replace(F.trim(c), " +", " "))
    return F.when(F.length(c) != F.octet_length(c), _title_case_words(c)).otherwise(fast)


def normalize_code(c: Column | str) -> Column:
    """Item and region codes: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def normalize_email(c: Column | str, null_tokens: list[str] | None = None) -> Column:
    """Trimmed, lower-cased email; values in ``null_tokens`` become NULL.

    The till feed only treats an empty value as missing, the loyalty feed
    also the word ``null``.
    """
    email = F.lower(F.trim(_col(c)))
    tokens = [""] if null_tokens is None else null_tokens
    return F.when(~email.isin(tokens), email)


def reorder_name(c: Column | str) -> Column:
    """``Last, First`` becomes ``First Last`` (text after a second comma is
    dropped); then title case."""
    name = F.trim(_col(c))
    swapped = F.concat(F.split_part(name, F.lit(","), F.lit(2)), F.lit(" "), F.split_part(name, F.lit(","), F.lit(1)))
    return title_case(F.when(name.contains(","), swapped).otherwise(name))


def normalize_tier(c: Column | str) -> Column:
    """NULL, blank or any casing of ``none`` becomes ``None``; other tiers are
    title-cased (and checked against the accepted list later)."""
    tier = F.trim(_col(c))
    return F.when(tier.isNull() | F.upper(tier).isin("", "NONE"), F.lit("None")).otherwise(title_case(tier))
