"""Audit discrepancies masked by the cache's write policies and the gauges' inner joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, label
from musterline.operators.directory import (
    NO_OUTFIT,
    filter_affiliated_memberships,
    get_latest_by_key,
)
from musterline.operators.skew import HeavyKeys
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    FACTION_NAMES,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    WORLD_NAMES,
)
from musterline.sources.tables import TableSource


def gauge_coverage(state: TableSource) -> DataFrame:
    """Count online characters per gauge by their first exclusion `reason`, or `counted` if none."""
    online = state.read(ONLINE_PLAYERS)
    factions = state.read(FACTION_NAMES).select(F.col("id").alias("listed_faction"))
    worlds = state.read(WORLD_NAMES).select(F.col("id").alias("listed_world"))

    def check_references(df: DataFrame, key: str) -> DataFrame:
        verdict = (
            F.when(F.col("listed_faction").isNull(), "unlisted_faction")
            .when(F.col("listed_world").isNull(), "unlisted_world")
            .otherwise("counted")
        )
        return (
            df.join(factions, F.col("faction_id") == F.col("listed_faction"), "left")
            .join(worlds, F.col("world_id") == F.col("listed_world"), "left")
            .select(F.col("id").alias(key), verdict.alias("verdict"))
        )

    population_coverage = (
        online.join(
            check_references(state.read(CHARACTER_NAMES), "character_id"),
            "character_id",
            "left",
        )
        .groupBy(
            F.lit(POPULATION_GAUGE.name).alias("metric"),
            F.coalesce("verdict", F.lit("no_profile")).alias("reason"),
        )
        .agg(F.count("*").alias("characters"))
    )
    outfit_id = F.col("outfit_id")
    memberships = state.read(CHARACTER_OUTFIT).withColumn(
        "outfit_id", F.coalesce(outfit_id, F.lit(NO_OUTFIT))
    )
    reason = (
        F.when(outfit_id.isNull(), "no_membership")
        .when(outfit_id == NO_OUTFIT, "no_outfit")
        .otherwise(F.coalesce("verdict", F.lit("unknown_outfit")))
    )
    outfit_coverage = (
        online.join(memberships, "character_id", "left")
        .groupBy(outfit_id)
        .count()
        .join(
            check_references(state.read(OUTFIT_NAMES), "outfit_id"), "outfit_id", "left"
        )
        .groupBy(F.lit(OUTFIT_GAUGE.name).alias("metric"), reason.alias("reason"))
        .agg(F.sum("count").alias("characters"))
    )
    return outfit_coverage.unionByName(population_coverage)


def cache_drift(
    characters: DataFrame, memberships: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per cached `field` that differs from the character's latest profile."""

    def diff_field(field: str, flag_col: str) -> Column:
        stored = F.col(field)
        latest = F.col(f"latest.{field}")
        return F.when(
            F.col(flag_col) & ~stored.eqNullSafe(latest),
            F.struct(
                F.lit(field).alias("field"),
                stored.cast("string").alias("stored_value"),
                latest.cast("string").alias("latest_value"),
            ),
        )

    flag_by_field = dict.fromkeys(["name", "faction_id", "world_id"], "named") | {
        "outfit_id": "member"
    }
    differences = F.array_compact(
        F.array(*[diff_field(*pair) for pair in flag_by_field.items()])
    )
    cached_characters = characters.withColumnRenamed("id", "character_id").withColumn(
        "named", F.lit(True)
    )
    return (
        get_latest_by_key(profiles, "character_id", list(flag_by_field))
        .select("character_id", F.struct(*flag_by_field).alias("latest"))
        .join(cached_characters, "character_id", "left")
        .join(memberships.withColumn("member", F.lit(True)), "character_id", "left")
        .select("character_id", F.inline(differences))
    )


def renamed_outfits(outfits: DataFrame, profiles: DataFrame) -> DataFrame:
    """List the stored outfits whose alias or name differs from their latest directory record."""
    latest = get_latest_by_key(
        filter_affiliated_memberships(profiles),
        "outfit_id",
        ["outfit_alias", "outfit_name"],
    ).toDF("outfit_id", "latest_alias", "latest_name")
    stored = outfits.select(
        F.col("id").alias("outfit_id"),
        label("alias").alias("stored_alias"),
        label("name").alias("stored_name"),
    )
    is_renamed = "stored_alias <> latest_alias OR stored_name <> latest_name"
    return stored.join(latest, "outfit_id").filter(is_renamed)


def label_collisions(labels: DataFrame) -> DataFrame:
    """List the outfits from `get_outfit_labels` that share a gauge series with another outfit."""
    hashed = labels.withColumn("series", F.xxhash64(*OUTFIT_GAUGE.labels))
    collisions = (
        hashed.groupBy("series", *OUTFIT_GAUGE.labels)
        .agg(F.count("*").alias("outfits"), F.min("outfit_id").alias("first_outfit_id"))
        .filter(F.col("outfits") > 1)
    )
    return (
        HeavyKeys.find(hashed, "series")
        .join(hashed, collisions, also_on=OUTFIT_GAUGE.labels)
        .select("outfit_id", *OUTFIT_GAUGE.labels, "outfits", "first_outfit_id")
    )


def compare_outfit_homes(
    outfits: DataFrame, memberships: DataFrame, characters: DataFrame
) -> DataFrame:
    """Compare each outfit's stored faction and world with its members' most common pair."""
    valid_characters = characters.filter(
        (F.col("faction_id") != 0) & (F.col("world_id") != 0)
    )
    sort_key = F.struct((-F.col("count")).alias("rank"), "faction_id", "world_id")
    faction_matches, world_matches = (
        F.col(name).eqNullSafe(F.col("home")[name])
        for name in ("faction_id", "world_id")
    )
    return (
        filter_affiliated_memberships(memberships)
        .join(valid_characters.withColumnRenamed("id", "character_id"), "character_id")
        .groupBy("outfit_id", "faction_id", "world_id")
        .count()
        .groupBy("outfit_id")
        .agg(
            F.sum("count").alias("voters"),
            F.min(sort_key).alias("home"),
            F.max("count").alias("home_voters"),
        )
        .join(outfits.withColumnRenamed("id", "outfit_id"), "outfit_id")
        .select(
            "outfit_id",
            "voters",
            F.col("home.faction_id").alias("home_faction_id"),
            F.col("home.world_id").alias("home_world_id"),
            "home_voters",
            (~faction_matches | ~world_matches).alias("misplaced"),
        )
    )
