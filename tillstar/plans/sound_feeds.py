"""Feeds fit to publish: unsound records go to quarantine, and each key keeps one record.

The star keeps every delivered row and lets the checks report what is wrong,
so a single unreadable price or resent transaction blocks a table.  Feeds
that went through here pass those checks: what cannot be read is set aside
with its reasons, for the vendor to correct, and of repeated and corrected
records one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import basket
from tillstar.operators.modeling import first_per_key
from tillstar.plans import silver
from tillstar.plans.build import stage_all
from tillstar.schemas import TIERS
from tillstar.sources.feeds import Feeds


def _delivered() -> dict[str, Column]:
    """Carries the whole row as delivered beside its cleaned values."""
    return {"delivered": F.struct("*")}


def _judged(cleaned: DataFrame, problems: dict[str, Column]) -> DataFrame:
    """The delivered rows, unchanged, with ``reasons``: the names of the problems that each has."""
    found = F.array_compact(F.array(*[F.when(problem, F.lit(name)) for name, problem in problems.items()]))
    return cleaned.select("delivered.*", found.alias("reasons")).withColumn("is_sound", F.size("reasons") == 0)


def _missing(*columns: str) -> dict[str, Column]:
    return {f"no readable {name}": F.col(name).isNull() for name in columns}


def judge_catalog(catalog_feed: DataFrame) -> DataFrame:
    """Catalog rows with ``reasons`` and ``is_sound``: every cleaned value must be readable."""
    return _judged(silver.stg_catalog(catalog_feed, _delivered()),
                   _missing("item_code", "item_category", "item_category_sub", "unit_price"))


def judge_loyalty(loyalty_feed: DataFrame) -> DataFrame:
    """Loyalty rows with ``reasons`` and ``is_sound``: a name, an update time and an accepted tier are needed."""
    return _judged(silver.clean_customers(loyalty_feed, _delivered()),
                   _missing("full_name", "updated_at") | {"unknown tier": ~F.col("tier").isin(TIERS)})


def judge_pos(pos_feed: DataFrame) -> DataFrame:
    """Till rows with ``reasons`` and ``is_sound``: id, time and store must be readable, and every basket token."""
    items = F.col("delivered.items_sold")
    unreadable = F.exists(basket.split_basket(items), lambda token: basket.token_quantity(F.trim(token)).isNull())
    return _judged(silver.stg_pos_orders(pos_feed, _delivered()),
                   _missing("tx_id", "sale_timestamp", "store_id", "city", "region")
                   | {"no basket": items.isNull(), "unreadable basket": unreadable})


def one_row_per_item(catalog_feed: DataFrame) -> DataFrame:
    """The catalog row of each cleaned code with the highest price, then the smallest category and sub-category."""
    order = [("unit_price", "desc"), ("item_category", "asc"), ("item_category_sub", "asc")]
    return first_per_key(silver.stg_catalog(catalog_feed, _delivered()), "item_code", order, ["delivered"]).select("delivered.*")


def write_sound_feeds(feeds: Feeds, folder: str) -> Feeds:
    """Judge every delivered row, and return the feeds made of the sound ones.

    ``<folder>/judged/<feed>`` holds all rows as delivered, parted by
    ``is_sound``: the part ``is_sound=false`` is the quarantine.  Earlier
    versions of a corrected record are sound; they just don't count.
    """
    judged = stage_all({"catalog_feed": judge_catalog(feeds.catalog), "loyalty_feed": judge_loyalty(feeds.loyalty),
                        "pos_feed": judge_pos(feeds.pos)}, f"{folder}/judged", "is_sound")
    catalog, loyalty, pos = (df.where("is_sound").drop("is_sound", "reasons") for df in judged.values())
    kept = stage_all({"catalog": one_row_per_item(catalog), "pos": silver.latest_versions(pos)}, f"{folder}/kept")
    return Feeds(kept["catalog"], loyalty, kept["pos"])
