"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed feed tables
(``catalog_feed``, ``loyalty_feed``, ``pos_feed``, ``feed_files``, one
Parquet table each).  Every job returns a DataFrame; jobs that also write
(the build, exports, CSV repair, streams) put their output in a fresh
folder under the shared ``spark.checkpoint.dir`` and return what they
wrote.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import rows_as_text
from tillstar.plans import (audits, build, checks, dashboard, erasure, forecast, gold, price_effect, reports, restatements,
                            silver, sound_feeds, unmatched_returns)
from tillstar.plans.as_sold import order_items_as_sold as lines_as_sold
from tillstar.plans.star import STAR_TABLES, Star
from tillstar.plans.vendor import feeds_from_files
from tillstar.schemas import POS_RECORD_COLUMNS
from tillstar.session import new_run_id, run_dir, shared_dir
from tillstar.sources import csv_files, csv_io, export
from tillstar.sources.feeds import Feeds, read_feed

# ------------------------------------------------------------------ silver


def stg_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog: codes, category split, parsed prices."""
    return Star.from_tables(spark, tables_dir).stg_catalog


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned loyalty history with the latest record per email flagged."""
    return Star.from_tables(spark, tables_dir).stg_customers


def stg_pos_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed till transaction headers."""
    return Star.from_tables(spark, tables_dir).stg_pos_orders


def stg_pos_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till baskets exploded into netted, signed item lines."""
    return Star.from_tables(spark, tables_dir).stg_pos_order_items


def basket_token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket token, parsed but not netted."""
    return silver.basket_tokens(read_feed(spark, tables_dir, "pos_feed"))


def current_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loyalty record per email as member rows."""
    return Star.from_tables(spark, tables_dir).current_members


def customer_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase and transaction count per readable till email."""
    return audits.customer_first_seen(Star.from_tables(spark, tables_dir).stg_pos_orders)


# -------------------------------------------------------------------- gold


def dim_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item dimension: cleaned catalog rows plus the UNKNOWN_ITEM member when the catalog lacks one."""
    return Star.from_tables(spark, tables_dir).dim_item


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: current members, inferred till customers and the guest and unknown members."""
    return Star.from_tables(spark, tables_dir).dim_customer


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension: distinct store id, city and region reported by the tills (conflicts kept)."""
    return Star.from_tables(spark, tables_dir).dim_store


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free calendar from the first to the last parsed sale date."""
    return Star.from_tables(spark, tables_dir).dim_date


def fct_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line fact: netted lines, current price, signed revenue and an equal share of the order."""
    return Star.from_tables(spark, tables_dir).fct_order_items


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order fact rolled up from the line fact: counts, signed revenue and the return-only flag."""
    return Star.from_tables(spark, tables_dir).fct_orders


# ----------------------------------------------------------------- reports

# The slicer selection reported by the sliced headline cards job.
SAMPLE_SLICERS = reports.Slicers(
    date_from=date(2025, 7, 1), date_to=date(2025, 12, 31),
    stores=tuple(f"S-{n:03d}" for n in range(1, 21)),
    customer_types=("member", "inferred"),
    categories=("Beverage", "Food"),
)


def kpi_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards over the whole star: revenue, orders, average order value, units sold and returned."""
    s = Star.from_tables(spark, tables_dir)
    return reports.kpi_overview(s.fct_orders, s.fct_order_items)


def sliced_kpi_overview(spark: SparkSession, tables_dir: str, slicers: reports.Slicers = SAMPLE_SLICERS) -> DataFrame:
    """Headline cards under dashboard slicers (date range, stores, customer types, categories)."""
    s = Star.from_tables(spark, tables_dir)
    return reports.sliced_kpi_overview(s.fct_orders, s.fct_order_items, s.dim_customer, s.dim_item, slicers)


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average order value per store, ranked by revenue."""
    return reports.store_performance(Star.from_tables(spark, tables_dir).fct_orders)


def daily_revenue_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and orders per sale day."""
    return reports.daily_revenue_orders(Star.from_tables(spark, tables_dir).fct_orders)


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per sale day and store."""
    return reports.daily_store_revenue(Star.from_tables(spark, tables_dir).fct_orders)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day orders, revenue, average order value and units, with a grand-total row."""
    s = Star.from_tables(spark, tables_dir)
    return reports.daily_summary(s.fct_orders, s.fct_order_items)


def weekly_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average order value per store and Monday-starting week."""
    return reports.weekly_store_revenue(Star.from_tables(spark, tables_dir).fct_orders)


def store_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly store revenue beside the store's previous week, with the change."""
    return reports.store_week_over_week(Star.from_tables(spark, tables_dir).fct_orders)


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average order value per day of the week."""
    return reports.weekday_revenue_profile(Star.from_tables(spark, tables_dir).fct_orders)


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per store and hour of day, for staffing."""
    return reports.hourly_sales_profile(Star.from_tables(spark, tables_dir).fct_orders)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    return reports.basket_size_distribution(Star.from_tables(spark, tables_dir).fct_orders)


def region_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and store rollup with region subtotals and a grand total."""
    s = Star.from_tables(spark, tables_dir)
    return reports.region_store_rollup(s.fct_orders, s.dim_store)


def tier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average order value per loyalty tier of the buying customer."""
    s = Star.from_tables(spark, tables_dir)
    return reports.tier_performance(s.fct_orders, s.dim_customer)


def orders_by_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per customer type (member, inferred, guest, unknown)."""
    s = Star.from_tables(spark, tables_dir)
    return reports.orders_by_customer_type(s.fct_orders, s.dim_customer)


def tier_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier and customer-type rollup with subtotals and a grand total."""
    s = Star.from_tables(spark, tables_dir)
    return reports.tier_breakdown(s.fct_orders, s.dim_customer)


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: type, tier, orders, revenue, first and last day, stores visited."""
    s = Star.from_tables(spark, tables_dir)
    return reports.customer_spend_summary(s.fct_orders, s.dim_customer)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-spending identified customers."""
    s = Star.from_tables(spark, tables_dir)
    return reports.top_customers(s.fct_orders, s.dim_customer)


def signup_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-spending till emails not yet in the loyalty programme."""
    s = Star.from_tables(spark, tables_dir)
    return reports.signup_targets(s.fct_orders, s.dim_customer)


def order_value_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per store."""
    return reports.order_value_quantiles_by_store(Star.from_tables(spark, tables_dir).fct_orders)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per item category and its share of the total."""
    s = Star.from_tables(spark, tables_dir)
    return reports.revenue_by_category(s.fct_order_items, s.dim_item)


def orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional orders per category, so categories add up to total orders."""
    s = Star.from_tables(spark, tables_dir)
    return reports.orders_by_category(s.fct_order_items, s.fct_orders, s.dim_item)


def item_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: units, revenue, revenue share and fractional orders, ranked by revenue."""
    s = Star.from_tables(spark, tables_dir)
    return reports.item_performance(s.fct_order_items, s.fct_orders)


def store_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue per store and item category."""
    s = Star.from_tables(spark, tables_dir)
    return reports.store_category_matrix(s.fct_order_items, s.dim_item)


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue and units per calendar month and item category."""
    s = Star.from_tables(spark, tables_dir)
    return reports.monthly_category_revenue(s.fct_order_items, s.dim_item)


def item_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per item and day, the base series for demand planning."""
    return reports.item_daily_units(Star.from_tables(spark, tables_dir).fct_order_items)


def item_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per item and the share returned."""
    return reports.item_return_rate(Star.from_tables(spark, tables_dir).fct_order_items)


def returns_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units returned and the value of returned items per store."""
    return reports.returns_by_store(Star.from_tables(spark, tables_dir).fct_order_items)


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items with the most units sold."""
    return reports.top_items(Star.from_tables(spark, tables_dir).fct_order_items)


def item_pair_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items sold together, with the number of transactions selling both."""
    return reports.item_pair_baskets(Star.from_tables(spark, tables_dir).fct_order_items)


# ------------------------------------------------------------------ audits


def contact_quality_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: guest, invalid-contact, email and unreadable-time till rows."""
    return audits.contact_quality_by_store(Star.from_tables(spark, tables_dir).stg_pos_orders)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered till file: rows, unreadable times, late rows and the longest delay."""
    return audits.late_arrivals_report(read_feed(spark, tables_dir, "pos_feed"))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with versions and load times."""
    return audits.duplicate_transactions(read_feed(spark, tables_dir, "pos_feed"))


def loyalty_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of loyalty tier in a member's history."""
    return audits.loyalty_tier_transitions(read_feed(spark, tables_dir, "loyalty_feed"))


def approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct email customers per store."""
    return audits.approx_distinct_customers_by_store(Star.from_tables(spark, tables_dir).stg_pos_orders)


# ------------------------------------------------------------------ checks


def _staged_star(spark: SparkSession, tables_dir: str):
    """The star written once to the shared folder, for checks that read its tables many times."""
    return build.stage_star(Feeds.load(spark, tables_dir), f"{run_dir(spark, 'checks')}/staging")


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in the declared silver and gold keys."""
    return checks.check_unique_keys(_staged_star(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every column declared not null."""
    return checks.check_not_null(_staged_star(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier, contact-type and customer-type values outside their accepted lists."""
    return checks.check_accepted_values(Star.from_tables(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values in silver and gold with no parent row."""
    return checks.check_relationships(_staged_star(spark, tables_dir))


def reconcile_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units re-read from raw baskets against the line fact; a row only when they differ."""
    s = Star.from_tables(spark, tables_dir)
    return checks.reconcile_quantity(s.feeds.pos, s.fct_order_items)


def reconcile_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw transaction ids against the order count; a row only when they differ."""
    s = Star.from_tables(spark, tables_dir)
    return checks.reconcile_order_count(s.feeds.pos, s.fct_orders)


def reconcile_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue recomputed from silver against the order fact; a row only when they differ."""
    s = Star.from_tables(spark, tables_dir)
    return checks.reconcile_revenue(s.stg_pos_order_items, s.stg_catalog, s.fct_orders)


def check_fraction_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose line fractions miss 1 by more than the tolerance."""
    return checks.check_fraction_sums(Star.from_tables(spark, tables_dir).fct_order_items)


def check_latest_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails whose member row is missing or stale, and members with no silver email."""
    s = Star.from_tables(spark, tables_dir)
    return checks.check_latest_members(s.stg_customers, s.dim_customer)


def check_uncatalogued_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: codes sold at the till that the catalog does not list."""
    s = Star.from_tables(spark, tables_dir)
    return checks.check_uncatalogued_items(s.stg_pos_order_items, s.stg_catalog)


def check_unsplit_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: catalog items in category Unknown only because of an unsplit description."""
    return checks.check_unsplit_descriptions(Star.from_tables(spark, tables_dir).stg_catalog)


def check_hidden_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: a code both sold and returned in one transaction, hidden by netting."""
    return checks.check_hidden_returns(read_feed(spark, tables_dir, "pos_feed"))


def check_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the built gold tables against their contract of columns, types and keys."""
    s = _staged_star(spark, tables_dir)
    gold = {name: s.table(name) for name in ["dim_customer", "dim_date", "dim_item", "dim_store",
                                             "fct_order_items", "fct_orders"]}
    return checks.check_table_contract(spark, gold)


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers that buys again in each later month."""
    return reports.customer_retention_cohorts(Star.from_tables(spark, tables_dir).fct_orders)


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of a catalog item between deliveries of its price."""
    return audits.item_price_changes(read_feed(spark, tables_dir, "price_feed"))


def order_items_as_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the price and loyalty tier that held at the time of sale."""
    s = Star.from_tables(spark, tables_dir)
    return lines_as_sold(s.fct_order_items, s.stg_customers, read_feed(spark, tables_dir, "price_feed"))


def item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly unit sales per item: forecasts for the last four known weeks and the next four."""
    s = Star.from_tables(spark, tables_dir)
    path = f"{run_dir(spark, 'demand')}/weekly"
    forecast.weekly_demand(s.fct_order_items).write.parquet(path)
    last_day = s.dim_date.agg(F.max("date_day")).first()[0]
    return forecast.item_demand_forecast(spark.read.parquet(path), last_day)


def daily_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's published revenue and orders changed with later deliveries."""
    s = Star.from_tables(spark, tables_dir)
    return restatements.daily_revenue_restatements(s.feeds.pos, s.dim_item)


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price change of an item, its unit sales per day at the old and at the new price."""
    s = Star.from_tables(spark, tables_dir)
    first_day, last_day = s.dim_date.agg(F.min("date_day"), F.max("date_day")).first()
    units = reports.item_daily_units(s.fct_order_items)
    return price_effect.price_change_effect(read_feed(spark, tables_dir, "price_feed"), units, first_day, last_day)


def returns_without_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns by identified customers that none of their earlier purchases of the item explains."""
    movements = unmatched_returns.customer_movements(read_feed(spark, tables_dir, "pos_feed"))
    return unmatched_returns.returns_without_purchase(build.stage(movements, f"{run_dir(spark, 'returns')}/movements"))


# ------------------------------------------------------- files and outputs


def _warehouse(spark: SparkSession, tables_dir: str) -> str:
    """The published-star folder for one input, under the shared folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillstar/warehouse/{digest}"


def feed_file_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair every vendor CSV file; writes normalized CSVs, quarantine and counts."""
    files = read_feed(spark, tables_dir, "feed_files")
    return csv_files.kept_records(csv_files.write_normalized(files, run_dir(spark, "feed_repair")).parsed)


def feed_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor CSV records whose width after the overflow merge differs from the header."""
    return csv_files.feed_file_rejects(read_feed(spark, tables_dir, "feed_files"))


def feed_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor file: data records, records kept and records rejected."""
    return csv_files.feed_ingest_counts(read_feed(spark, tables_dir, "feed_files"))


def feed_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the till feed's record columns as normalized CSV and read them back as text."""
    pos = read_feed(spark, tables_dir, "pos_feed").select(*POS_RECORD_COLUMNS)
    return csv_io.csv_roundtrip(pos, run_dir(spark, "csv_roundtrip"))


def _exported_star(spark: SparkSession, feeds: Feeds, purpose: str) -> tuple[str, DataFrame]:
    """Build the star of ``feeds`` and export its gold tables; returns the export folder and the manifest."""
    staged = build.stage_star(feeds, f"{run_dir(spark, purpose)}/staging")
    folder = f"{run_dir(spark, purpose)}/export"
    return folder, export.export_gold(spark, staged.tables(STAR_TABLES), folder)


def gold_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the six gold tables, built from the feeds, as the input's current export; return the manifest."""
    staged = build.stage_star(Feeds.load(spark, tables_dir), f"{run_dir(spark, 'gold_export')}/staging")
    return export.export_gold(spark, staged.tables(STAR_TABLES), f"{_warehouse(spark, tables_dir)}/exports")


def vendor_files_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the vendor files, build the star from their records and export it; every row of its tables, as text."""
    out = csv_files.write_normalized(read_feed(spark, tables_dir, "feed_files"), run_dir(spark, "vendor_files"))
    folder, _ = _exported_star(spark, feeds_from_files(out.parsed), "vendor_star")
    return rows_as_text(export.read_star(spark, folder).tables())


def published_star_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the star, then run every dashboard report on the exported tables alone; their rows, as text."""
    folder, _ = _exported_star(spark, Feeds.load(spark, tables_dir), "published_reports")
    star = export.read_star(spark, folder)
    cards = {"kpi_overview": reports.kpi_overview(star.fct_orders, star.fct_order_items)}
    return rows_as_text(cards | dashboard.dashboard_reports(star), "report")


def sliced_dashboard_reports(spark: SparkSession, tables_dir: str, slicers: reports.Slicers = SAMPLE_SLICERS) -> DataFrame:
    """Every dashboard report but the headline cards, under one set of slicers; their rows, as text.

    The star is written once, since every report reads it; the slicers reach its scans.
    """
    folder = run_dir(spark, "sliced_reports")
    star = build.stage_star(Feeds.load(spark, tables_dir), f"{folder}/staging")
    return rows_as_text(dashboard.sliced_reports(star, slicers), "report")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the star, run the declared suite on the staged tables and return the written report."""
    feeds = Feeds.load(spark, tables_dir)
    folder = run_dir(spark, "quality_gate")
    staged = build.stage_star(feeds, f"{folder}/staging")
    report, _ = build.run_gate(staged, feeds.pos, f"{folder}/report")
    return report


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, check and publish the star for this input; one row per gold table."""
    return build.build_star(spark, Feeds.load(spark, tables_dir), _warehouse(spark, tables_dir)).result


def publishable_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unsound records, then build, check and publish the star of the sound ones; its rows, as text.

    It is published beside the star of all records, which :func:`star_build` keeps.
    """
    warehouse = f"{_warehouse(spark, tables_dir)}/sound"
    feeds = sound_feeds.write_sound_feeds(Feeds.load(spark, tables_dir), f"{warehouse}/feeds/{new_run_id()}")
    outcome = build.build_star(spark, feeds, warehouse, dim_store=gold.dim_store_latest)
    return rows_as_text(outcome.built.tables(STAR_TABLES))


def inactive_customer_erasure(spark: SparkSession, tables_dir: str, today: date = date(2027, 1, 4),
                              after_days: int = 365) -> DataFrame:
    """Write the feeds anew without the data of customers inactive for ``after_days``, and export the star built from them.

    Returns every row of the two new feeds, as text.
    """
    feeds = erasure.erase_inactive(Feeds.load(spark, tables_dir), today, after_days, run_dir(spark, "erasure"))
    _exported_star(spark, feeds, "erased_star")
    return rows_as_text({"loyalty_feed": feeds.loyalty, "pos_feed": feeds.pos})
