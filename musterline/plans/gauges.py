"""Queries for the present value of the gauges, and for who is in them or missing from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.jobs.tracker import publish_gauges
from musterline.operators import cache_audit, gauges
from musterline.operators.cache import OUTFIT_COLUMNS, membership_rows, outfit_rows
from musterline.operators.presence import get_online_ids, compute_presence
from musterline.operators.refresh import get_first_lookups, refresh_schedule
from musterline.plans.common import load, resolve_output_folder
from musterline.sources.schemas import (
    CACHE_TABLES,
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LIST_TABLES,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    WORLD_NAMES,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import FolderSource
from musterline.sources.text import Publisher


def outfit_members_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outfit's online members, straight from the feed and the directory."""
    events, profiles, *lists = load(
        spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS, *LIST_TABLES
    )
    lookups = materialize(refresh_schedule(events, profiles, columns=OUTFIT_COLUMNS))
    return gauges.outfit_members_online(
        get_online_ids(compute_presence(events)),
        membership_rows(lookups),
        gauges.get_outfit_labels(outfit_rows(lookups), *lists),
    )


def population_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players online per faction and server, straight from the feed and the directory."""
    events, profiles, *lists = load(
        spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS, *LIST_TABLES
    )
    characters = get_first_lookups(events, profiles, ["name", "faction_id", "world_id"])
    return gauges.online_players(
        get_online_ids(compute_presence(events)), characters, *lists
    )


def scrape_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer one scrape from the stored tables, with both gauges."""
    return gauges.build_scrape_table(FolderSource(spark, data_dir))


def export_metrics_document(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both gauges of the stored tables as the text that a monitoring system collects."""
    return publish_gauges(
        FolderSource(spark, data_dir),
        Publisher(spark, resolve_output_folder(spark, output)),
    )


def online_outfit_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the online members behind the outfit gauge."""
    labels = gauges.get_outfit_labels(
        *load(spark, data_dir, OUTFIT_NAMES, *LIST_TABLES)
    )
    return gauges.online_outfit_roster(
        *load(spark, data_dir, ONLINE_PLAYERS, CHARACTER_OUTFIT), labels
    )


def online_character_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the online characters behind the population gauge."""
    return gauges.online_character_roster(
        *load(spark, data_dir, ONLINE_PLAYERS, CHARACTER_NAMES, *LIST_TABLES)
    )


def attach_outfit_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every stored character their outfit and server, keeping those who lack either."""
    return gauges.attach_outfit_world(
        *load(spark, data_dir, *CACHE_TABLES, WORLD_NAMES)
    )


def gauge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the online characters that each gauge leaves out, by reason."""
    return cache_audit.gauge_coverage(FolderSource(spark, data_dir))


def outfit_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different outfits that the gauge shows as one series."""
    labels = gauges.get_outfit_labels(
        *load(spark, data_dir, OUTFIT_NAMES, *LIST_TABLES)
    )
    return cache_audit.label_collisions(labels)


def renamed_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outfits that the gauge still shows under a name that they have given up."""
    return cache_audit.renamed_outfits(
        *load(spark, data_dir, OUTFIT_NAMES, PROFILE_VERSIONS)
    )


def outfit_home_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the faction and world that each outfit took from its first member against the rest."""
    return cache_audit.compare_outfit_homes(
        *load(spark, data_dir, OUTFIT_NAMES, CHARACTER_OUTFIT, CHARACTER_NAMES)
    )
