"""The eight-order sample: three tiny feeds with one case of each kind of dirt.

These are published sample rows of the three feeds, with published answers.
"""

from __future__ import annotations

import datetime as dt
import json

from tillstar.schemas import CATALOG_FEED, LOYALTY_FEED, POS_FEED
from tillstar.sources.feeds import Feeds

LOADED = dt.datetime(2026, 8, 10, 2, 0, 0)

CATALOG = [
    ("DRNK-001", "Beverage - Espresso", "$3.50"),
    ("drnk-002", "Beverage - Latte", "$4.75"),
    ("DRNK-003", "Beverage - Cold Brew", "4.50"),
    ("FOOD-001", "Food - Croissant", "$3.00 "),
    ("FOOD-002", "Food - Blueberry Muffin", "3.50"),
    ("MERCH-001", "Merch | Ceramic Mug", "$12.00"),
    ("UNKNOWN_ITEM", "Mystery Box", "0.00"),
]

LOYALTY = [
    ("Alice.Smith@Example.com", "Smith, Alice", "Gold", "2026-01-01"),
    ("b.jones@example.com", "Bob Jones", "silver", "2026-02-15"),
    ("c.davis@example.com", "Charlie Davis", "NONE", "2026-03-10"),
    ("alice.smith@example.com", "Alice S.", "Gold", "2026-08-01"),
    ("null", "Guest User", "", "2026-04-01"),
    ("d.wilson@example.com", "wilson diana", "GOLD", "2026-05-20"),
]


def store(store_id: str, city: str, region: str) -> str:
    return json.dumps({"store_id": store_id, "city": city, "region": region})


POS = [
    ("TX-1001", "08/01/2026 07:15", "Alice.Smith@Example.com", "1x DRNK-001|2x FOOD-001", store("S-1", "Seattle", "WA")),
    ("TX-1002", "2026-08-01 08:22:00", "b.jones@example.com", "1x drnk-002", store("S-2", "Portland", "OR")),
    ("TX-1003", "08/01/2026 08:45", "", "1x DRNK-003", store("S-1", "Seattle", "WA")),
    ("TX-1004", "2026-08-02 09:10:00", "d.wilson@example.com", "1x MERCH-001|1x drnk-002", store("S-1", "Seattle", "WA")),
    ("TX-1005", "2026-08-02 10:05:00", "e.brown@example.com", "-1x FOOD-002", store("S-2", "Portland", "OR")),
    ("TX-1006", "08/03/2026 07:30", "alice.smith@example.com", "1x DRNK-001", store("S-1", "seattle", "WA")),
    ("TX-1007", "2026-08-03 11:15:00", "c.davis@example.com", "2x DRNK-003", store("S-3", "Vancouver", "BC")),
    ("TX-1008", "2026-08-04 08:00:00", "INVALID_EMAIL", "1x FOOD-001|1x DRNK-002", store("S-1", "Seattle", "WA")),
]


def sample_feeds(spark, catalog=None, loyalty=None, pos=None) -> Feeds:
    """Feeds built from the sample rows (or replacements for any of them)."""
    return Feeds(
        catalog=spark.createDataFrame(catalog if catalog is not None else CATALOG, CATALOG_FEED),
        loyalty=spark.createDataFrame([(*r, "loyalty_w1.csv", LOADED) for r in (loyalty if loyalty is not None else LOYALTY)],
                                      LOYALTY_FEED),
        pos=spark.createDataFrame([(*r, "pos_w1.csv", LOADED) for r in (pos if pos is not None else POS)], POS_FEED),
    )
