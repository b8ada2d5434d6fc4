"""The star from vendor CSV files: repaired records become the three raw feeds.

Till and loyalty files add up; of the catalog only the current state counts, so
for each item code the latest delivered record is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import normalize_code
from tillstar.schemas import CATALOG_FEED, FEED_HEADERS, LOYALTY_FEED, POS_FEED
from tillstar.sources.csv_files import typed_records
from tillstar.sources.feeds import Feeds


def current_catalog(records: DataFrame) -> DataFrame:
    """The record of each cleaned item code that was delivered last.

    Codes that cannot be read count as one.  The latest file wins, by its time
    and then its name, and the last record in it.
    """
    record = F.struct("received_at", "file_name", "record_no", F.struct(*CATALOG_FEED.fieldNames()).alias("row"))
    latest = records.groupBy(normalize_code("item_code").alias("code")).agg(F.max(record).alias("latest"))
    return latest.select("latest.row.*")


def feeds_from_files(parsed: DataFrame) -> Feeds:
    """The feeds held by parsed vendor files; rows keep the name and time of their file."""

    def delivered(feed: str, schema) -> DataFrame:
        return (typed_records(parsed, feed, FEED_HEADERS[feed])
                .withColumnsRenamed({"file_name": "source_file", "received_at": "loaded_at"}).select(*schema.fieldNames()))

    return Feeds(catalog=current_catalog(typed_records(parsed, "catalog", FEED_HEADERS["catalog"])),
                 loyalty=delivered("customers", LOYALTY_FEED), pos=delivered("pos", POS_FEED))
