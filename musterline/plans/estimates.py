"""Queries based on probabilistic sketches or ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.models import churn, forecast, habits, lost_logouts, recommend
from musterline.operators import sketches
from musterline.operators.instants import build_scrape_index
from musterline.operators.sessions import build_login_intervals, build_play_sessions
from musterline.plans.common import load, open_store
from musterline.sources.schemas import (
    CHARACTER_FILTER,
    CHARACTER_NAMES,
    LOGIN_RECEIPTS,
    LOGIN_SUMMARIES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    SERVICE_LOG,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import InsertIfAbsent, Overwrite, Upsert


def approx_active_characters(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Store a sketch per day and world, and estimate active characters by day, week and month.

    Loads are incremental and idempotent: late-arriving logins are merged into their day, and
    reprocessing an input has no effect.
    """
    store = open_store(spark, data_dir, state)
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    receipts = store.read(LOGIN_RECEIPTS) if store.holds(LOGIN_RECEIPTS) else None
    new_summaries = materialize(sketches.build_daily_login_summaries(events, receipts))
    merged = sketches.merge_summaries(store.read(LOGIN_SUMMARIES), new_summaries)
    store.commit(
        [Upsert(LOGIN_SUMMARIES, merged), InsertIfAbsent(LOGIN_RECEIPTS, new_summaries)]
    )
    return sketches.estimate_active_characters(store.read(LOGIN_SUMMARIES))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration per world and week."""
    return sketches.estimate_session_quantiles(
        build_play_sessions(*load(spark, data_dir, PLAYER_EVENTS))
    )


def approx_noisy_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stuck or scripted clients that produce at least 1% of a day's events."""
    return sketches.find_heavy_hitters(*load(spark, data_dir, PLAYER_EVENTS))


def approx_cache_filter(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the cached characters and probe it with the feed's characters."""
    store = open_store(spark, data_dir, state)
    events, characters = load(spark, data_dir, PLAYER_EVENTS, CHARACTER_NAMES)
    store.commit([Overwrite(CHARACTER_FILTER, sketches.build_bloom_filter(characters))])
    return sketches.probe_bloom_filter(events, store.read(CHARACTER_FILTER))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual churn, defined as no login during the feed's last week."""
    return churn.predict_churn(*load(spark, data_dir, PLAYER_EVENTS))


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each world's forecast and actual hourly population for the feed's last week."""
    return forecast.forecast_population(*load(spark, data_dir, PLAYER_EVENTS))


def play_habit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into four segments by login time of day."""
    return habits.segment_by_play_time(*load(spark, data_dir, PLAYER_EVENTS))


def estimated_logouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the logout time for each login whose logout event was lost."""
    events, log = load(spark, data_dir, PLAYER_EVENTS, SERVICE_LOG)
    return lost_logouts.estimate_logouts(
        materialize(build_login_intervals(events)), log
    )


def missed_logout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online counts per world and past scrape, both raw and corrected for lost logouts."""
    events, log = load(spark, data_dir, PLAYER_EVENTS, SERVICE_LOG)
    intervals = materialize(build_login_intervals(events))
    estimates = materialize(lost_logouts.estimate_logouts(intervals, log))
    return lost_logouts.corrected_online_counts(
        intervals, estimates, build_scrape_index(log)
    )


def outfit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three outfits to each unaffiliated character."""
    return recommend.recommend_outfits(
        *load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    )
