"""Merge fetched profiles into the three cache tables.

Characters and outfits are first-write-wins; memberships are last-write-wins.
`order_by` names the columns that sort the fetched profiles into write order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Profile columns required by `outfit_rows` and `membership_rows`.
OUTFIT_COLUMNS = ("faction_id", "world_id", "outfit_id", "outfit_alias", "outfit_name")


def character_rows(
    profiles: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the earliest record for each character."""
    first_record = F.min_by(
        F.struct("name", "faction_id", "world_id"), F.struct(*order_by)
    )
    return (
        profiles.groupBy(F.col("character_id").alias("id"))
        .agg(first_record.alias("first"))
        .select("id", "first.*")
    )


def outfit_rows(
    profiles: DataFrame, order_by: Sequence[str] = ("seq",), *extra_cols: str
) -> DataFrame:
    """Return the earliest record per outfit, including ID 0, with that member's faction and world."""
    record = F.struct(
        F.col("outfit_alias").alias("alias"),
        F.col("outfit_name").alias("name"),
        "faction_id",
        "world_id",
        *extra_cols,
    )
    return (
        profiles.groupBy(F.col("outfit_id").alias("id"))
        .agg(F.min_by(record, F.struct(*order_by)).alias("first"))
        .select("id", "first.*")
    )


def membership_rows(
    profiles: DataFrame, order_by: Sequence[str] = ("seq",), ts_col: str = "ingest_ts"
) -> DataFrame:
    """Return each character's latest outfit, with `updated` set to the time of that fetch."""
    last_record = F.max_by(
        F.struct("outfit_id", F.col(ts_col).alias("updated")), F.struct(*order_by)
    )
    return (
        profiles.groupBy("character_id")
        .agg(last_record.alias("last"))
        .select("character_id", "last.*")
    )


def filter_newer_memberships(memberships: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep each row of `updates` unless the stored membership is strictly newer."""
    stored = memberships.select("character_id", F.col("updated").alias("stored"))
    return (
        stored.join(updates, "character_id", "right")
        .filter(F.col("stored").isNull() | (F.col("stored") <= F.col("updated")))
        .drop("stored")
    )
