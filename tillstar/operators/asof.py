"""As-of join: the version of a record that held at the time of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, since: str,
               columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the latest version at or before each event; NULL when there is none.

    ``events`` are matched by ``key`` and time ``at``, ``versions`` by
    ``version_key`` and ``since``, of which each pair must occur once.  Events
    without a key or time have no version; versions without one are ignored.

    Each version is given the time that the next one begins, so the join is an
    equality with a range: at most one row per event, broadcast or shuffled by
    the measured size of the versions, and split by adaptive execution where a
    key has very many events.  Its work grows with the versions of a key.
    """
    following = F.lead(since).over(Window.partitionBy(version_key).orderBy(since))
    periods = versions.where(F.col(version_key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(version_key).alias("_key"), F.col(since).alias("_since"), following.alias("_until"), *columns)
    held = (F.col(key) == F.col("_key")) & (F.col(at) >= F.col("_since")) & (
        F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return events.join(periods, held, "left").drop("_key", "_since", "_until")
