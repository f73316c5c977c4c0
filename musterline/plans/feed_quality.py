"""Data quality queries for the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.operators import feed_quality
from musterline.plans.common import load
from musterline.sources.schemas import FEED_FRAMES, PLAYER_EVENTS, SERVICE_LOG


def presence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated logins and unmatched logouts, which indicate lost events."""
    return feed_quality.presence_anomalies(*load(spark, data_dir, PLAYER_EVENTS))


def presence_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare presence by arrival order with presence by event time."""
    return feed_quality.presence_by_event_time(*load(spark, data_dir, PLAYER_EVENTS))


def ghost_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the characters still marked online after a day without events."""
    return feed_quality.ghost_players(*load(spark, data_dir, PLAYER_EVENTS))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the raw feed and check whether the service log explains them."""
    return feed_quality.feed_gaps(*load(spark, data_dir, FEED_FRAMES, SERVICE_LOG))


def feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency and counts of events without a valid timestamp, per day and world."""
    return feed_quality.feed_delay(*load(spark, data_dir, PLAYER_EVENTS))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters left online without a logout by each logged outage."""
    return feed_quality.outage_impact(
        *load(spark, data_dir, PLAYER_EVENTS, SERVICE_LOG)
    )


def scripted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters that log in at regular intervals, inflating the gauges without playing."""
    return feed_quality.scripted_clients(*load(spark, data_dir, PLAYER_EVENTS))
