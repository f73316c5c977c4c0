"""Queries for play sessions and for character and world activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.operators import activity, concurrency, sessions
from musterline.plans.common import load, open_store
from musterline.sources.schemas import PLAY_SESSIONS, PLAYER_EVENTS, PROFILE_VERSIONS
from musterline.sources.store import Overwrite


def play_sessions(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Pair logins with logouts and store the sessions as a table."""
    store = open_store(spark, data_dir, state)
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    store.commit([Overwrite(PLAY_SESSIONS, sessions.build_play_sessions(events))])
    return store.read(PLAY_SESSIONS)


def character_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's session count, playtime, active days and longest daily streak."""
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    return sessions.character_playtime(sessions.build_sessions_to_feed_end(events))


def hourly_average_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-weighted average concurrency per world and hour, independent of scrape times."""
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    return concurrency.hourly_averages(sessions.build_sessions_to_feed_end(events))


def daily_peak_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact peak concurrency per world and day, which periodic scrapes can miss."""
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    return concurrency.daily_peaks(sessions.build_sessions_to_feed_end(events))


def rolling_active_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active characters and new characters per world and day."""
    return activity.rolling_active_characters(*load(spark, data_dir, PLAYER_EVENTS))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, segmented by whether characters started in an outfit."""
    return activity.retention_cohorts(
        *load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    )


def login_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with an anomalous spike or drop in a world's login count."""
    return activity.login_anomalies(*load(spark, data_dir, PLAYER_EVENTS))
