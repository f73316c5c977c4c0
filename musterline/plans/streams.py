"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same `state`, each query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.plans.common import open_store
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    FEED_FRAMES,
    LIST_TABLES,
    ONLINE_PLAYERS,
    PLAYER_EVENTS,
    PRESENCE,
    PROFILE_VERSIONS,
)
from musterline.sources.tables import FolderSource
from musterline.streaming import cache, monitoring, presence, sessions


def stream_presence(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Maintain each character's online status from events that may arrive out of order."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    presence.start_presence_stream(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(PRESENCE)


def stream_population_gauge(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Update the population gauge from the stream, starting from the stored online set."""
    source = FolderSource(spark, data_dir)
    store = open_store(
        spark, data_dir, state, ONLINE_PLAYERS, CHARACTER_NAMES, *LIST_TABLES
    )
    presence.start_population_stream(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(presence.POPULATION)


def stream_refresh_schedule(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Identify the streamed events that trigger a lookup, starting from the stored cache."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state, CHARACTER_OUTFIT)
    events = source.stream(PLAYER_EVENTS)
    profiles = source.read(PROFILE_VERSIONS)
    cache.start_lookups_stream(events, profiles, store).awaitTermination()
    return store.read(cache.LOOKUPS)


def stream_lookup_batches(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Group streamed characters due for a lookup into batches of 40, buffering a partial batch."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    events = source.stream(PLAYER_EVENTS)
    memberships = source.read(CHARACTER_OUTFIT)
    cache.start_requests_stream(events, memberships, store).awaitTermination()
    return store.read(cache.REQUESTED_IDS)


def stream_membership_upserts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Upsert streamed profile versions into the memberships without overwriting newer rows."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state, CHARACTER_OUTFIT)
    cache.start_memberships_stream(
        source.stream(PROFILE_VERSIONS), store
    ).awaitTermination()
    return store.read(CHARACTER_OUTFIT)


def stream_sessions(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Emit each play session once its logout arrives."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    sessions.stream_closed_sessions(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(sessions.CLOSED_SESSIONS)


def stream_idle_alerts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Emit an alert for each login not followed by a logout or another login within 12 hours."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    sessions.stream_idle_login_alerts(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(sessions.IDLE_ALERTS)


def stream_frame_health(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Count the raw stream's events, heartbeats and each kind of rejected frame per hour."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    monitoring.start_frame_health_stream(
        source.stream(FEED_FRAMES), store
    ).awaitTermination()
    return store.read(monitoring.FRAME_HEALTH)


def stream_login_rate(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Count logins and logouts per world in one-hour sliding event-time windows."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    monitoring.start_login_rate_stream(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(monitoring.LOGIN_RATE)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Deduplicate redelivered events so that a duplicate login cannot override a logout."""
    source = FolderSource(spark, data_dir)
    store = open_store(spark, data_dir, state)
    monitoring.start_event_dedup_stream(
        source.stream(PLAYER_EVENTS), store
    ).awaitTermination()
    return store.read(PLAYER_EVENTS)
