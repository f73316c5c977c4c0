"""Queries that populate the profile cache, plan its lookups and audit it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from musterline.jobs import cache
from musterline.jobs.state import union_state_tables
from musterline.operators import cache_audit, directory, lookups, refresh
from musterline.operators.events import lookup_candidates
from musterline.plans.common import DEFAULT_AS_OF, load, open_store
from musterline.sources.schemas import (
    CACHE_TABLES,
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LOOKUP_CALLS,
    PLAYER_EVENTS,
    PROFILE_RESPONSES,
    PROFILE_VERSIONS,
)


def refresh_profile_cache(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Look up the feed's uncached and stale characters and return the three cache tables."""
    store = open_store(spark, data_dir, state, *CACHE_TABLES)
    cache.refresh_cache(store, *load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS))
    return union_state_tables(store, CACHE_TABLES)


def store_profile_responses(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Merge raw responses into the cache and return the three cache tables."""
    store = open_store(spark, data_dir, state, *CACHE_TABLES)
    cache.store_responses(store, *load(spark, data_dir, PROFILE_RESPONSES))
    return union_state_tables(store, CACHE_TABLES)


def apply_lookup_calls(
    spark: SparkSession, data_dir: str, state: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge a fetcher's successful calls into the cache and return the three cache tables."""
    store = open_store(spark, data_dir, state, *CACHE_TABLES)
    cache.apply_calls(
        store, *load(spark, data_dir, LOOKUP_CALLS, PROFILE_VERSIONS), strict=strict
    )
    return union_state_tables(store, CACHE_TABLES)


def batched_cache_refresh(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Refresh the cache in batches of 40 and return the cache tables.

    The results of each batch determine which lookups are due next.
    """
    store = open_store(spark, data_dir, state, *CACHE_TABLES)
    cache.refresh_in_batches(
        store, *load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    )
    return union_state_tables(store, CACHE_TABLES)


def plan_lookup_requests(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Write uncached and stale characters as requests of 40 IDs for an external fetcher."""
    store = open_store(spark, data_dir, state, CHARACTER_OUTFIT)
    cache.plan_requests(store, *load(spark, data_dir, PLAYER_EVENTS))
    return store.read(cache.LOOKUP_REQUESTS)


def refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that trigger a lookup from a cold cache, with any matching version."""
    events, profiles = load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    return refresh.refresh_schedule(
        events, profiles, columns=["version_id"], with_failures=True
    )


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the profile as of its arrival time."""
    events, profiles = load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    columns = ["version_id", *directory.PROFILE_COLUMNS]
    return directory.resolve_profiles(lookup_candidates(events), profiles, columns)


def cache_hits_and_misses(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each character in the feed as fresh, stale or missing in the stored cache."""
    return lookups.get_cache_status(
        *load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT), as_of
    )


def lookup_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each directory call's outcome, with the IDs requested and the profiles returned."""
    return lookups.lookup_yield(*load(spark, data_dir, LOOKUP_CALLS, PROFILE_VERSIONS))


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the characters to retry because their latest lookup call failed."""
    return lookups.get_retry_candidates(*load(spark, data_dir, LOOKUP_CALLS))


def cache_ttl_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare directory load and outdated memberships across four cache TTLs."""
    return refresh.compare_ttls(*load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS))


def batch_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare directory call counts and lookup wait times across batch sizes."""
    misses = lookups.cache_misses(
        *load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    )
    return lookups.compare_batch_sizes(lookups.deduplicate_candidates(misses))


def cache_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached names, factions, worlds and memberships that have changed in the directory."""
    return cache_audit.cache_drift(
        *load(spark, data_dir, CHARACTER_NAMES, CHARACTER_OUTFIT, PROFILE_VERSIONS)
    )
