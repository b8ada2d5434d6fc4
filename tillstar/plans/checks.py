"""The declared data-quality suite over silver and gold, and the gate.

Checks take a table source (``Star`` or ``LoadedStar``) so the same suite
runs on lazily built tables or on the staged copies a build is about to
publish.  Reconciliations deliberately take a different route from the
models they check: quantities are re-read from the raw basket strings,
revenue is recomputed from silver lines and catalog prices.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.basket import raw_units
from tillstar.operators import quality as Q
from tillstar.plans import silver
from tillstar.schemas import (CONTACT_TYPES, CUSTOMER_TYPES, GOLD_CONTRACT, GOLD_KEYS, TIERS,
                              UNKNOWN_ITEM)

# Declared keys of silver and gold tables.
UNIQUE_KEYS = {
    "stg_catalog": ["item_code"],
    "stg_pos_orders": ["tx_id"],
    "stg_pos_order_items": ["tx_id", "item_code"],
    "dim_customer": ["customer_id"],
    "dim_item": ["item_code"],
    "dim_store": ["store_id"],
    "dim_date": ["date_day"],
    "fct_order_items": ["tx_id", "item_code"],
    "fct_orders": ["tx_id"],
}

# Columns declared not null.
NOT_NULL = {
    "stg_catalog": ["item_code", "item_category", "item_category_sub", "unit_price"],
    "stg_customers": ["updated_at"],
    "stg_pos_orders": ["tx_id", "sale_timestamp", "store_id"],
    "stg_pos_order_items": ["tx_id", "item_code", "quantity"],
    "dim_customer": ["customer_id", "full_name", "tier"],
    "dim_item": ["item_code", "item_category", "item_category_sub", "unit_price"],
    "dim_store": ["store_id", "city", "region"],
    "dim_date": ["date_day"],
    "fct_order_items": ["tx_id", "item_code", "date_day", "customer_id", "store_id", "quantity",
                        "unit_price", "line_revenue"],
    "fct_orders": ["tx_id", "date_day", "customer_id", "store_id", "order_revenue"],
}

# Coded columns and their accepted values.
ACCEPTED_VALUES = [
    ("stg_customers", "tier", TIERS),
    ("stg_pos_orders", "contact_type", CONTACT_TYPES),
    ("dim_customer", "tier", TIERS),
    ("dim_customer", "customer_type", CUSTOMER_TYPES),
]

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("stg_pos_order_items", "tx_id", "stg_pos_orders", "tx_id"),
    ("fct_order_items", "tx_id", "fct_orders", "tx_id"),
    ("fct_order_items", "customer_id", "dim_customer", "customer_id"),
    ("fct_order_items", "item_code", "dim_item", "item_code"),
    ("fct_order_items", "store_id", "dim_store", "store_id"),
    ("fct_order_items", "date_day", "dim_date", "date_day"),
    ("fct_orders", "customer_id", "dim_customer", "customer_id"),
    ("fct_orders", "store_id", "dim_store", "store_id"),
    ("fct_orders", "date_day", "dim_date", "date_day"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ suites


def unique_key_items(tables) -> list[tuple[str, list[str], DataFrame]]:
    out = []
    for table, keys in UNIQUE_KEYS.items():
        df = tables.table(table)
        dupes = Q.duplicate_keys(df, keys)
        types = {f.name: f.dataType for f in df.schema.fields}
        key_value = F.concat_ws("|", *[Q.as_text(F.col(k), types[k]) for k in keys])
        out.append((table, keys, dupes.select(F.lit(table).alias("table_name"),
                                              F.lit(",".join(keys)).alias("key_columns"),
                                              key_value.alias("key_value"), "occurrences")))
    return out


def check_unique_keys(tables) -> DataFrame:
    """Key values occurring more than once in the declared keys (NULL keys ignored)."""
    return _union([df for _, _, df in unique_key_items(tables)])


def check_not_null(tables) -> DataFrame:
    """Null counts of every declared not-null column, one aggregate per table."""
    frames = [Q.null_counts(tables.table(t), cols).select(F.lit(t).alias("table_name"), "column_name", "null_rows")
              for t, cols in NOT_NULL.items()]
    return _union(frames)


def accepted_value_items(tables) -> list[tuple[str, str, DataFrame]]:
    return [(t, c, Q.values_outside(tables.table(t), c, values).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"))
        for t, c, values in ACCEPTED_VALUES]


def check_accepted_values(tables) -> DataFrame:
    """Values outside the accepted lists of tier, contact type and customer type."""
    return _union([df for _, _, df in accepted_value_items(tables)])


def relationship_items(tables) -> list[tuple[str, str, str, DataFrame]]:
    """One orphan frame per relationship (used where a single relationship is wanted)."""
    out = []
    for child, column, parent, parent_column in RELATIONSHIPS:
        child_df = tables.table(child)
        data_type = child_df.schema[column].dataType
        missing = Q.orphans(child_df, column, tables.table(parent), parent_column)
        out.append((child, column, parent, missing.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), Q.as_text(F.col("value"), data_type).alias("value"), "rows")))
    return out


def check_relationships(tables) -> DataFrame:
    """Foreign-key values with no parent row, for all relationships in one pass.

    Each child table is read once: its foreign-key columns are stacked into
    (relationship, value) rows and counted with one map-side combined
    aggregate; parent keys are stacked the same way, and one anti join on
    (relationship, value) finds the orphans.  Values are compared as text
    (dates as YYYY-MM-DD), which is exact for the key types used.
    """
    rels = list(enumerate(RELATIONSHIPS))
    child_frames, parent_frames = [], []
    for child in dict.fromkeys(c for _, (c, _, _, _) in rels):
        df = tables.table(child)
        mine = [(i, col) for i, (c, col, _, _) in rels if c == child]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(i).alias("rel"), Q.as_text(F.col(col), df.schema[col].dataType).alias("value"))
            for i, col in mine]))
        child_frames.append(df.select(stacked.alias("kv")).select("kv.rel", "kv.value"))
    for i, (_, _, parent, parent_column) in rels:
        pdf = tables.table(parent)
        parent_frames.append(pdf.select(F.lit(i).alias("rel"),
                                        Q.as_text(F.col(parent_column), pdf.schema[parent_column].dataType)
                                        .alias("value")))
    counts = (_union(child_frames).where(F.col("value").isNotNull())
              .groupBy("rel", "value").agg(F.count(F.lit(1)).alias("rows")))
    missing = counts.join(_union(parent_frames).where(F.col("value").isNotNull()), ["rel", "value"], "left_anti")
    names = F.array(*[F.struct(F.lit(c).alias("child_table"), F.lit(col).alias("child_column"),
                               F.lit(p).alias("parent_table")) for _, (c, col, p, _) in rels])
    return missing.select(names[F.col("rel")].alias("r"), "value", "rows").select(
        "r.child_table", "r.child_column", "r.parent_table", "value", "rows")


# ---------------------------------------------------------- reconciliations


def reconcile_quantity(pos_feed: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Units re-read from raw baskets with a looser pattern must equal the line fact's units."""
    bronze = pos_feed.select(raw_units(F.col("items_sold")).alias("q"))
    gold = fct_order_items.select(F.col("quantity").cast("bigint").alias("q"))
    return Q.differing_totals(bronze, gold, "bronze_qty", "gold_qty", null_safe=True)


def reconcile_order_count(pos_feed: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Distinct raw transaction ids must equal the order fact's row count."""
    ids = pos_feed.select(F.trim("tx_id").alias("id"), F.lit(None).cast("int").alias("o"))
    orders = fct_orders.select(F.lit(None).cast("string").alias("id"), F.lit(1).alias("o"))
    totals = ids.unionByName(orders).agg(F.count_distinct("id").alias("bronze_orders"),
                                         F.count("o").alias("gold_orders"))
    return totals.where(F.col("bronze_orders") != F.col("gold_orders"))


def reconcile_revenue(stg_pos_order_items: DataFrame, stg_catalog: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Revenue recomputed from silver must equal the order fact's revenue exactly.

    Lines are priced from every catalog row of their code; lines without a
    price take the catalog's UNKNOWN_ITEM price (its largest), else 0.  As
    that fallback is one scalar, revenue = priced sum + unpriced units x
    fallback, and all three parts plus the gold total come from one
    aggregate over stacked rows: no cross join.
    """
    dec = T.DecimalType(38, 2)
    priced = stg_pos_order_items.join(stg_catalog.select("item_code", "unit_price"), "item_code", "left")
    line_rows = priced.select(
        F.when(F.col("unit_price").isNotNull(), F.col("quantity") * F.col("unit_price")).cast(dec).alias("priced"),
        F.when(F.col("unit_price").isNull(), F.col("quantity")).cast("bigint").alias("unpriced_units"),
        F.lit(None).cast(T.DecimalType(10, 2)).alias("fallback"),
        F.lit(None).cast(dec).alias("gold"))
    fallback_rows = stg_catalog.where(F.col("item_code") == UNKNOWN_ITEM).select(
        F.lit(None).cast(dec).alias("priced"), F.lit(None).cast("bigint").alias("unpriced_units"),
        F.col("unit_price").alias("fallback"), F.lit(None).cast(dec).alias("gold"))
    gold_rows = fct_orders.select(
        F.lit(None).cast(dec).alias("priced"), F.lit(None).cast("bigint").alias("unpriced_units"),
        F.lit(None).cast(T.DecimalType(10, 2)).alias("fallback"), F.col("order_revenue").cast(dec).alias("gold"))
    totals = line_rows.unionByName(fallback_rows).unionByName(gold_rows).agg(
        F.coalesce(F.sum("priced"), F.lit(0)).alias("priced"),
        F.coalesce(F.sum("unpriced_units"), F.lit(0)).alias("unpriced_units"),
        F.coalesce(F.max("fallback"), F.lit(0)).alias("fallback"),
        F.coalesce(F.sum("gold"), F.lit(0)).cast(dec).alias("gold_revenue"))
    silver_revenue = (F.col("priced") + F.col("unpriced_units").cast(T.DecimalType(20, 0)) * F.col("fallback")).cast(dec)
    return (totals.select(silver_revenue.alias("silver_revenue"), "gold_revenue")
            .where(F.col("silver_revenue") != F.col("gold_revenue")))


def fraction_tolerance(line_count: Column) -> Column:
    """Default tolerance: the larger of 0.001 and 0.00005 per line, because
    each line's fraction is rounded to four places."""
    return F.greatest(F.lit(Decimal("0.001")), F.lit(Decimal("0.00005")) * line_count)


def check_fraction_sums(fct_order_items: DataFrame, tolerance: float | None = None) -> DataFrame:
    """Orders whose line fractions miss 1 by more than the tolerance."""
    per_order = fct_order_items.groupBy("tx_id").agg(
        F.sum("order_fraction").cast(T.DecimalType(20, 4)).alias("total_fraction"),
        F.count(F.lit(1)).alias("line_count"))
    tol = (F.lit(Decimal(str(tolerance))) if tolerance is not None
           else fraction_tolerance(F.col("line_count")))
    off = F.abs(F.col("total_fraction") - F.lit(1))
    return per_order.where(off > tol)


def check_latest_members(stg_customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every silver email has its newest record as a member; no member lacks a silver email.

    Uses ``max`` rather than the model's own pick, as an independent route.
    """
    expected = (stg_customers.where(F.col("cust_email").isNotNull())
                .groupBy(F.col("cust_email").alias("email")).agg(F.max("updated_at").alias("expected_at")))
    members = (dim_customer.where(F.col("customer_type") == "member")
               .select(F.col("customer_id").alias("email"), F.col("updated_at").alias("member_at"),
                       F.lit(True).alias("is_member")))
    joined = expected.join(members, "email", "left")
    stale = (F.col("is_member").isNull()
             | (F.col("member_at").isNotNull() & F.col("expected_at").isNotNull()
                & (F.col("member_at") != F.col("expected_at"))))
    missing = joined.where(stale).select(F.col("email").alias("problem_id"),
                                         F.lit("missing or stale member").alias("problem"))
    orphaned = (members.join(expected, "email", "left_anti")
                .select(F.col("email").alias("problem_id"), F.lit("member without Silver email").alias("problem")))
    return missing.unionByName(orphaned).distinct()


def check_uncatalogued_items(stg_pos_order_items: DataFrame, stg_catalog: DataFrame) -> DataFrame:
    """Warn: (tx_id, item_code) sold at the till with a code the catalog lacks."""
    codes = stg_catalog.select("item_code")
    return stg_pos_order_items.join(codes, "item_code", "left_anti").select("tx_id", "item_code").distinct()


def check_unsplit_descriptions(stg_catalog: DataFrame) -> DataFrame:
    """Warn: catalog items in category Unknown only because the description has no separator."""
    return (stg_catalog.where((F.col("item_category") == "Unknown") & (F.col("item_code") != UNKNOWN_ITEM))
            .select("item_code", "item_category", "item_category_sub"))


def check_hidden_returns(pos_feed: DataFrame) -> DataFrame:
    """Warn: a code both sold and returned in one transaction, which netting hides."""
    tokens = silver.parsed_lines(pos_feed)
    per_code = tokens.groupBy("tx_id", "item_code").agg(F.min("quantity").alias("lo"), F.max("quantity").alias("hi"))
    return per_code.where((F.col("lo") < 0) & (F.col("hi") > 0)).select("tx_id", "item_code")


# ------------------------------------------------------------ table contract


def check_table_contract(spark, tables: dict[str, DataFrame],
                         contract: dict[str, T.StructType] | None = None,
                         keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Compare built gold tables with the contract of names, order, types and keys.

    Schema problems are found from table metadata; key problems ('null key',
    'duplicate key') with one aggregate per table, reported once per table.
    """
    contract = contract or GOLD_CONTRACT
    keys = keys or GOLD_KEYS
    schema_rows: list[tuple[str, str | None, str]] = []
    key_frames: list[DataFrame] = []
    for table, expected in contract.items():
        if table not in tables:
            schema_rows.append((table, None, "missing table"))
            continue
        df = tables[table]
        actual = {f.name: (i, f.dataType) for i, f in enumerate(df.schema.fields)}
        wanted = {f.name: (i, f.dataType) for i, f in enumerate(expected.fields)}
        for name, (pos, data_type) in wanted.items():
            if name not in actual:
                schema_rows.append((table, name, "missing column"))
                continue
            if actual[name][0] != pos:
                schema_rows.append((table, name, "wrong position"))
            if actual[name][1] != data_type:
                schema_rows.append((table, name, "wrong type"))
        for name in actual:
            if name not in wanted:
                schema_rows.append((table, name, "extra column"))
        key = [k for k in keys.get(table, []) if k in actual]
        if key:
            label = ",".join(key)
            nulls = df.agg(F.count_if(Q.any_null(key)).alias("n")).where(F.col("n") > 0)
            key_frames.append(nulls.select(F.lit(table).alias("table_name"), F.lit(label).alias("column_name"),
                                           F.lit("null key").alias("problem")))
            dupes = Q.duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
            key_frames.append(dupes.select(F.lit(table).alias("table_name"), F.lit(label).alias("column_name"),
                                           F.lit("duplicate key").alias("problem")))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("problem", T.StringType())])
    out = spark.createDataFrame(schema_rows, schema)
    return _union([out, *key_frames]) if key_frames else out


# -------------------------------------------------------------------- gate


@dataclass(frozen=True)
class Check:
    """One entry of the gate: its name, checked table, severity, the tables
    it reads, and the DataFrame of its failing rows (or of a count)."""

    name: str
    table: str
    severity: str
    reads: tuple[str, ...]
    failures: DataFrame
    counted: bool = False


def declared_suite(tables, pos_feed: DataFrame, fraction_tol: float | None = None) -> list[Check]:
    """Every check of the declared suite over ``tables`` (silver and gold).

    Checks of one table that share an aggregate carry the same ``counted``
    frame of (check_name, failures) rows, so the gate computes it once.
    """
    checks: list[Check] = []
    for table, keys, df in unique_key_items(tables):
        checks.append(Check(f"check_unique_keys:{table}:{','.join(keys)}", table, "error", (table,), df))
    for table, cols in NOT_NULL.items():
        counts = Q.null_counts(tables.table(table), cols).select(
            F.concat(F.lit(f"check_not_null:{table}:"), F.col("column_name")).alias("check_name"),
            F.col("null_rows").alias("failures"))
        for c in cols:
            checks.append(Check(f"check_not_null:{table}:{c}", table, "error", (table,), counts, counted=True))
    for table, column, df in accepted_value_items(tables):
        checks.append(Check(f"check_accepted_values:{table}:{column}", table, "error", (table,), df))
    orphans = check_relationships(tables)
    per_relationship = orphans.groupBy("child_table", "child_column").agg(F.count(F.lit(1)).alias("failures")).select(
        F.concat(F.lit("check_relationships:"), F.col("child_table"), F.lit(":"), F.col("child_column"))
        .alias("check_name"), "failures")
    for child, column, parent, _ in RELATIONSHIPS:
        checks.append(Check(f"check_relationships:{child}:{column}", child, "error", (child, parent),
                            per_relationship, counted=True))
    t = tables.table
    checks += [
        Check("reconcile_quantity", "fct_order_items", "error", ("pos_feed", "fct_order_items"),
              reconcile_quantity(pos_feed, t("fct_order_items"))),
        Check("reconcile_order_count", "fct_orders", "error", ("pos_feed", "fct_orders"),
              reconcile_order_count(pos_feed, t("fct_orders"))),
        Check("reconcile_revenue", "fct_orders", "error", ("stg_pos_order_items", "stg_catalog", "fct_orders"),
              reconcile_revenue(t("stg_pos_order_items"), t("stg_catalog"), t("fct_orders"))),
        Check("check_fraction_sums", "fct_order_items", "error", ("fct_order_items",),
              check_fraction_sums(t("fct_order_items"), fraction_tol)),
        Check("check_latest_members", "dim_customer", "error", ("stg_customers", "dim_customer"),
              check_latest_members(t("stg_customers"), t("dim_customer"))),
        Check("check_uncatalogued_items", "stg_pos_order_items", "warn", ("stg_pos_order_items", "stg_catalog"),
              check_uncatalogued_items(t("stg_pos_order_items"), t("stg_catalog"))),
        Check("check_unsplit_descriptions", "stg_catalog", "warn", ("stg_catalog",),
              check_unsplit_descriptions(t("stg_catalog"))),
        Check("check_hidden_returns", "stg_pos_order_items", "warn", ("pos_feed", "stg_pos_order_items"),
              check_hidden_returns(pos_feed)),
    ]
    return checks


def gate_report(spark, checks: list[Check]) -> DataFrame:
    """One row per check: check_name, table_name, severity, failures, status.

    Row-returning checks contribute a count each; checks that share a
    ``counted`` frame (null counts per table, orphans per relationship) are
    computed once per frame.  Checks with no counted row have 0 failures.
    """
    frames: list[DataFrame] = []
    shared: list[DataFrame] = []
    for c in checks:
        if c.counted:
            if not any(c.failures is f for f in shared):
                shared.append(c.failures)
        else:
            frames.append(c.failures.agg(F.count(F.lit(1)).alias("failures"))
                          .select(F.lit(c.name).alias("check_name"), "failures"))
    counts = _union(frames + shared)
    schema = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("severity", T.StringType())])
    meta = spark.createDataFrame([(c.name, c.table, c.severity) for c in checks], schema)
    report = meta.join(counts, "check_name", "left").select(
        "check_name", "table_name", "severity", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)
