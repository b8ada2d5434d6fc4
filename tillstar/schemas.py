"""Declared schemas: the raw feeds as delivered and the gold star contract.

Schemas are fixed, never inferred.  Feeds are read with an all-text schema
(plus the landing columns) and typed in the silver layer, so a value that
fails to parse becomes NULL and is caught by the quality checks instead of
failing a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feeds, as landed.
CATALOG_FEED = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit_price", T.StringType()),
])

LOYALTY_FEED = T.StructType([
    T.StructField("cust_email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

POS_FEED = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("sale_timestamp", T.StringType()),
    T.StructField("customer_contact", T.StringType()),
    T.StructField("items_sold", T.StringType()),
    T.StructField("store_metadata", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FEED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

PRICE_FEED = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FEEDS = {
    "catalog_feed": CATALOG_FEED,
    "loyalty_feed": LOYALTY_FEED,
    "pos_feed": POS_FEED,
    "feed_files": FEED_FILES,
    "price_feed": PRICE_FEED,
}

# The five text columns of a till record, in file order.
POS_RECORD_COLUMNS = ["tx_id", "sale_timestamp", "customer_contact", "items_sold", "store_metadata"]

# Header of each vendor CSV feed, and the column that absorbs unquoted-comma
# overflow (only loyalty names are typed as "Last, First" without quotes).
FEED_HEADERS = {
    "catalog": ["item_code", "description", "unit_price"],
    "customers": ["cust_email", "full_name", "tier", "updated_at"],
    "pos": POS_RECORD_COLUMNS,
}
MERGE_COLUMNS = {"customers": "full_name"}


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2), "decimal(10,4)": T.DecimalType(10, 4),
}


def _fields(*columns: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in columns])


# Gold star contract: column names, order and types, plus the declared keys.
GOLD_CONTRACT: dict[str, T.StructType] = {
    "dim_customer": _fields(
        ("customer_id", "string"), ("cust_email", "string"), ("full_name", "string"), ("tier", "string"),
        ("updated_at", "timestamp_ntz"), ("customer_type", "string")),
    "dim_date": _fields(
        ("date_day", "date"), ("year", "int"), ("month", "int"), ("month_name", "string"),
        ("week_start_date", "date"), ("day_of_week", "int"), ("day_name", "string"), ("is_weekend", "boolean")),
    "dim_item": _fields(
        ("item_code", "string"), ("item_category", "string"), ("item_category_sub", "string"),
        ("unit_price", "decimal(10,2)")),
    "dim_store": _fields(("store_id", "string"), ("city", "string"), ("region", "string")),
    "fct_order_items": _fields(
        ("tx_id", "string"), ("item_code", "string"), ("sale_timestamp", "timestamp_ntz"), ("date_day", "date"),
        ("customer_id", "string"), ("store_id", "string"), ("quantity", "int"), ("is_return", "boolean"),
        ("unit_price", "decimal(10,2)"), ("line_revenue", "decimal(10,2)"), ("order_fraction", "decimal(10,4)")),
    "fct_orders": _fields(
        ("tx_id", "string"), ("sale_timestamp", "timestamp_ntz"), ("date_day", "date"), ("customer_id", "string"),
        ("store_id", "string"), ("line_count", "int"), ("unit_count", "int"), ("order_revenue", "decimal(10,2)"),
        ("is_return_order", "boolean")),
}

GOLD_KEYS: dict[str, list[str]] = {
    "dim_customer": ["customer_id"],
    "dim_date": ["date_day"],
    "dim_item": ["item_code"],
    "dim_store": ["store_id"],
    "fct_order_items": ["tx_id", "item_code"],
    "fct_orders": ["tx_id"],
}

GOLD_TABLES = sorted(GOLD_CONTRACT)

# Accepted values of the coded columns.
TIERS = ["Gold", "Silver", "None"]
CONTACT_TYPES = ["email", "invalid", "guest"]
CUSTOMER_TYPES = ["member", "inferred", "guest", "unknown"]

# Sentinel members that let every sale join a dimension row.
GUEST_ID = "__guest__"
UNKNOWN_CUSTOMER_ID = "__unknown__"
UNKNOWN_ITEM = "UNKNOWN_ITEM"

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)
FRACTION = T.DecimalType(10, 4)
