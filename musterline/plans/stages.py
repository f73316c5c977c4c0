"""Queries that run individual tracker stages, for debugging intermediate results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, Gauge
from musterline.jobs.cache import build_profile_writes
from musterline.operators import cache, directory, events, gauges, lookups, responses
from musterline.operators import presence as online
from musterline.operators.instants import get_latest_start_time
from musterline.operators.refresh import refresh_schedule
from musterline.plans.common import DEFAULT_AS_OF, load, open_store
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LIST_TABLES,
    LOOKUP_CALLS,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    PLAYER_EVENTS,
    PROFILE_RESPONSES,
    PROFILE_VERSIONS,
    SERVICE_LOG,
    Table,
)
from musterline.sources.tables import FolderSource


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw responses, including invalid ones, into one row per character record."""
    records = responses.explode_responses(*load(spark, data_dir, PROFILE_RESPONSES))
    character_id = F.try_variant_get("record", "$.character_id", "string").alias(
        "character_id"
    )
    return records.filter(F.col("pos").isNotNull()).select(
        "response_id", "pos", "valid_from", character_id
    )


def character_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's events as delivered, keeping duplicates and excluding heartbeats."""
    return events.character_events(*load(spark, data_dir, PLAYER_EVENTS))


def presence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct logins and logouts used for presence tracking."""
    return events.presence_changes(*load(spark, data_dir, PLAYER_EVENTS)).distinct()


def presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's latest login or logout and the resulting online status."""
    return online.compute_presence(*load(spark, data_dir, PLAYER_EVENTS))


def presence_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored online set plus the characters online at the end of the feed."""
    online_ids = online.get_online_ids(presence(spark, data_dir))
    return online.add_online_ids(*load(spark, data_dir, ONLINE_PLAYERS), online_ids)


def presence_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored online set minus the characters offline at the end of the feed."""
    offline_characters = presence(spark, data_dir).filter(~F.col("online"))
    return online.remove_online_ids(
        *load(spark, data_dir, ONLINE_PLAYERS), offline_characters
    )


def presence_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence from the events since the tracker's latest start."""
    player_events, log = load(spark, data_dir, PLAYER_EVENTS, SERVICE_LOG)
    return online.compute_presence_since_start(
        player_events, get_latest_start_time(log)
    )


def lookup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct character events that are checked against the cache."""
    return events.lookup_candidates(*load(spark, data_dir, PLAYER_EVENTS)).distinct()


def fresh_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the stored memberships that are less than two days old."""
    return lookups.filter_fresh_memberships(
        *load(spark, data_dir, CHARACTER_OUTFIT), as_of
    )


def cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookup candidates whose stored membership is fresh when they arrive."""
    return lookups.cache_hits(
        *load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    ).distinct()


def cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookup candidates whose stored membership is stale or missing when they arrive."""
    return lookups.cache_misses(
        *load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    ).distinct()


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first cache miss for each character."""
    player_events, memberships = load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    return lookups.deduplicate_candidates(
        lookups.cache_misses(player_events, memberships)
    )


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each character with a cache miss to a batch of 40 and a position within it."""
    batches, _ = lookups.assign_batches(distinct_candidates(spark, data_dir))
    return batches


def drop_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs sent to the directory, excluding failed calls."""
    return lookups.explode_answered_ids(*load(spark, data_dir, LOOKUP_CALLS)).distinct()


def outfit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each outfit's row for a cold cache, using its first member's faction and world."""
    return cache.outfit_rows(
        refresh_schedule(*load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS))
    )


def insert_characters(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Warm the character cache from the full directory, using the earliest version per key."""
    return _warm_cache_table(spark, data_dir, state, CHARACTER_NAMES)


def insert_outfits(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Warm the outfit cache from the full directory, using the earliest version per key."""
    return _warm_cache_table(spark, data_dir, state, OUTFIT_NAMES)


def upsert_memberships(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Warm the membership cache from the full directory, using the latest version per key."""
    return _warm_cache_table(spark, data_dir, state, CHARACTER_OUTFIT)


def affiliated_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored memberships that reference an outfit."""
    return directory.filter_affiliated_memberships(
        *load(spark, data_dir, CHARACTER_OUTFIT)
    )


def online_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the population gauge from the stored tables."""
    return gauges.online_players(
        *load(spark, data_dir, ONLINE_PLAYERS, CHARACTER_NAMES, *LIST_TABLES)
    )


def outfit_gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the outfit gauge from the stored tables as text exposition lines."""
    return _render_stored_gauge(spark, data_dir, OUTFIT_GAUGE)


def population_gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the population gauge from the stored tables as text exposition lines."""
    return _render_stored_gauge(spark, data_dir, POPULATION_GAUGE)


def _render_stored_gauge(spark: SparkSession, data_dir: str, gauge: Gauge) -> DataFrame:
    return gauges.render_gauge_lines(
        gauges.compute_gauge_counts(FolderSource(spark, data_dir))[gauge], gauge
    )


def _warm_cache_table(
    spark: SparkSession, data_dir: str, state: str | None, table: Table
) -> DataFrame:
    store = open_store(spark, data_dir, state, table)
    (profiles,) = load(spark, data_dir, PROFILE_VERSIONS)
    writes = build_profile_writes(profiles, ["valid_from", "version_id"], "valid_from")
    store.commit(write for write in writes if write.table is table)
    return store.read(table)
