"""Silver layer: cleaned, typed views of the three raw feeds.

Each builder is a pure ``DataFrame -> DataFrame`` function made only of
built-in expressions (whole-stage codegen, no Python per row).  Silver
keeps every delivered row: duplicates are reported by the checks, not
silently repaired.  Only loyalty history is reduced, by flagging the
latest record per email.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import basket, parsing, text
from tillstar.operators.modeling import first_per_key, flag_first_per_key
from tillstar.schemas import GUEST_ID, UNKNOWN_CUSTOMER_ID

# Which loyalty record is current for an email: newest update, then the
# smallest cleaned name, then the smallest tier (NULLs last throughout).
LATEST_RECORD_ORDER = [("updated_at", "desc"), ("full_name", "asc"), ("tier", "asc")]

# Columns of the delivered row to carry along with its cleaned values, by their new names.
Carried = Mapping[str, Column]


def _carried(columns: Carried | None) -> list[Column]:
    return [column.alias(name) for name, column in (columns or {}).items()]


def stg_catalog(catalog_feed: DataFrame, carried: Carried | None = None) -> DataFrame:
    """Catalog rows with normalised codes, category split and parsed price.

    Repeated rows and codes stay (the unique-key check reports them).
    """
    category, sub = parsing.split_category(F.col("description"))
    return catalog_feed.select(
        text.normalize_code("item_code").alias("item_code"),
        category.alias("item_category"),
        sub.alias("item_category_sub"),
        parsing.parse_money(F.col("unit_price")).alias("unit_price"),
        *_carried(carried),
    )


def clean_customers(loyalty_feed: DataFrame, carried: Carried | None = None) -> DataFrame:
    """Loyalty records cleaned column by column, history kept, not yet flagged."""
    return loyalty_feed.select(
        text.normalize_email("cust_email", text.LOYALTY_NULL_EMAILS).alias("cust_email"),
        text.reorder_name("full_name").alias("full_name"),
        text.normalize_tier("tier").alias("tier"),
        parsing.parse_iso_timestamp(F.col("updated_at")).alias("updated_at"),
        *_carried(carried),
    )


def stg_customers(loyalty_feed: DataFrame) -> DataFrame:
    """Cleaned loyalty history with ``is_latest`` on exactly one record per email."""
    return flag_first_per_key(clean_customers(loyalty_feed), "cust_email", LATEST_RECORD_ORDER, "is_latest")


def current_members(loyalty_feed: DataFrame) -> DataFrame:
    """The latest cleaned loyalty record per email, as member rows.

    Computed straight from the cleaned history with one map-side combined
    aggregate; it equals the ``is_latest`` rows of :func:`stg_customers`.
    """
    latest = first_per_key(clean_customers(loyalty_feed), "cust_email", LATEST_RECORD_ORDER)
    return latest.select(
        F.col("cust_email").alias("customer_id"), "cust_email", "full_name", "tier", "updated_at",
        F.lit("member").alias("customer_type"))


def members_from_history(stg_customers_df: DataFrame) -> DataFrame:
    """Member rows from an already flagged loyalty history (its latest records)."""
    return stg_customers_df.where(F.col("is_latest")).select(
        F.col("cust_email").alias("customer_id"), "cust_email", "full_name", "tier", "updated_at",
        F.lit("member").alias("customer_type"))


def stg_pos_orders(pos_feed: DataFrame, carried: Carried | None = None) -> DataFrame:
    """Till transaction headers: id, parsed sale time, contact and store attributes."""
    # The JSON is parsed once into a struct; the three fields are read from it.
    return (pos_feed
            .select(F.trim("tx_id").alias("tx_id"),
                    parsing.parse_till_timestamp(F.col("sale_timestamp")).alias("sale_timestamp"),
                    text.normalize_email("customer_contact").alias("customer_contact"),
                    parsing.parse_store(F.col("store_metadata")).alias("store"),
                    *_carried(carried))
            .select("tx_id", "sale_timestamp", "customer_contact",
                    parsing.classify_contact(F.col("customer_contact")).alias("contact_type"),
                    *[c.alias(name) for name, c in parsing.store_columns(F.col("store")).items()],
                    *(carried or {})))


def latest_versions(pos_feed: DataFrame) -> DataFrame:
    """One till row per trimmed transaction id, the one delivered last.

    Of rows delivered together, the one with the largest texts counts (column
    by column, NULL smallest).  Rows without an id are left out.
    """
    columns = ["sale_timestamp", "customer_contact", "items_sold", "store_metadata", "source_file"]
    newest = F.max(F.struct("loaded_at", *columns)).alias("newest")
    latest = pos_feed.where(F.col("tx_id").isNotNull()).groupBy(F.trim("tx_id").alias("tx_id")).agg(newest)
    return latest.select("tx_id", *[f"newest.{name}" for name in [*columns, "loaded_at"]])


def customer_key(contact_type: str = "contact_type", contact: str = "customer_contact"):
    """Customer dimension key of a till contact: guests and unreadable contacts
    map to sentinel members, emails to themselves."""
    return (F.when(F.col(contact_type) == "guest", F.lit(GUEST_ID))
            .when(F.col(contact_type) == "invalid", F.lit(UNKNOWN_CUSTOMER_ID))
            .otherwise(F.col(contact)))


def basket_tokens(pos_feed: DataFrame) -> DataFrame:
    """One row per basket token, parsed but not netted.

    Columns: tx_id, token_no (1-based, empty tokens counted), token,
    quantity, item_code, is_parsed, source_file, loaded_at.
    """
    exploded = pos_feed.select(
        F.trim("tx_id").alias("tx_id"),
        F.posexplode(basket.split_basket(F.col("items_sold"))).alias("pos", "raw_token"),
        "source_file", "loaded_at")
    token = F.trim("raw_token")
    quantity = basket.token_quantity(token)
    return exploded.select(
        "tx_id",
        (F.col("pos") + 1).cast("int").alias("token_no"),
        token.alias("token"),
        quantity.alias("quantity"),
        basket.token_code(token).alias("item_code"),
        quantity.isNotNull().alias("is_parsed"),
        "source_file", "loaded_at")


def parsed_lines(pos_feed: DataFrame) -> DataFrame:
    """(tx_id, item_code, quantity) per token, before netting."""
    exploded = pos_feed.select(F.trim("tx_id").alias("tx_id"),
                               F.explode(basket.split_basket(F.col("items_sold"))).alias("raw_token"))
    token = F.trim("raw_token")
    return exploded.select("tx_id", basket.token_code(token).alias("item_code"),
                           basket.token_quantity(token).alias("quantity"))


def net_lines(lines: DataFrame, key: str = "item_code") -> DataFrame:
    """Sum signed quantities per (tx_id, key); a net of zero stays a line."""
    return lines.groupBy("tx_id", key).agg(F.sum("quantity").try_cast("int").alias("quantity"))


def stg_pos_order_items(pos_feed: DataFrame) -> DataFrame:
    """Signed item lines, netted per (tx_id, item_code) over the whole feed."""
    return net_lines(parsed_lines(pos_feed))
