"""The star as a set of lazily built tables.

``Star.build(feeds)`` composes one logical plan per table from the raw
feeds; nothing runs until an action.  Reports take the tables they need
from a ``Star``, or from a published star read back with
:func:`tillstar.sources.export.read_star`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import gold, silver
from tillstar.sources.feeds import Feeds

SILVER_TABLES = ["stg_catalog", "stg_customers", "stg_pos_orders", "stg_pos_order_items"]
STAR_TABLES = ["dim_customer", "dim_date", "dim_item", "dim_store", "fct_order_items", "fct_orders"]


class Star:
    """Silver and gold tables of one build, each built on first use."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Star":
        return cls(Feeds.load(spark, tables_dir))

    @property
    def spark(self) -> SparkSession:
        return self.feeds.pos.sparkSession

    @cached_property
    def stg_catalog(self) -> DataFrame:
        return silver.stg_catalog(self.feeds.catalog)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return silver.stg_customers(self.feeds.loyalty)

    @cached_property
    def stg_pos_orders(self) -> DataFrame:
        return silver.stg_pos_orders(self.feeds.pos)

    @cached_property
    def stg_pos_order_items(self) -> DataFrame:
        return silver.stg_pos_order_items(self.feeds.pos)

    @cached_property
    def current_members(self) -> DataFrame:
        return silver.current_members(self.feeds.loyalty)

    @cached_property
    def dim_item(self) -> DataFrame:
        return gold.dim_item(self.stg_catalog)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.current_members, self.stg_pos_orders)

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.stg_pos_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.stg_pos_orders)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        # Headers are parsed after being hash-partitioned by transaction id: the
        # join needs that partitioning anyway, and parsing then runs in every
        # shuffle partition instead of only in the scan's input splits.
        headers = silver.stg_pos_orders(self.feeds.pos.repartition(F.trim("tx_id")))
        return gold.fct_order_items(gold.lines_by_transaction(self.feeds.pos), headers, self.dim_item)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return gold.fct_orders(self.fct_order_items)

    def table(self, name: str) -> DataFrame:
        if name not in SILVER_TABLES + STAR_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def register_views(self) -> list[str]:
        """Expose every layer to SQL as temporary views, named by layer.

        Raw feeds appear unchanged as ``bronze_<feed>``; silver and gold
        tables under ``silver_<name>`` and ``gold_<name>``.  Views are lazy:
        a query over them plans the whole chain from the feeds.
        """
        views = {f"bronze_{name}": df for name, df in
                 (("catalog_feed", self.feeds.catalog), ("loyalty_feed", self.feeds.loyalty),
                  ("pos_feed", self.feeds.pos))}
        views.update({f"silver_{name}": self.table(name) for name in SILVER_TABLES})
        views.update({f"gold_{name}": self.table(name) for name in STAR_TABLES})
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return sorted(views)

    def tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or SILVER_TABLES + STAR_TABLES)}


class LoadedStar:
    """Tables already materialised (published or staged), by name.

    Offers the same attributes as :class:`Star` for the tables it holds.
    """

    def __init__(self, tables: dict[str, DataFrame], feeds: Feeds | None = None):
        self._tables = dict(tables)
        self.feeds = feeds

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    def tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {n: self._tables[n] for n in (names or list(self._tables))}
