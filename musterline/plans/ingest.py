"""Queries over the raw feed and the raw directory responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from musterline.jobs import ingest
from musterline.operators import frames, responses
from musterline.operators.events import (
    ALL,
    LOGIN,
    TRACKER_SUBSCRIPTION,
    Subscription,
    route_events,
)
from musterline.plans.common import load, open_store
from musterline.sources.schemas import (
    FEED_FRAMES,
    PLAYER_EVENTS,
    PROFILE_RESPONSES,
    PROFILES,
    REJECTED_FRAMES,
)
from musterline.sources.store import InsertIfAbsent

DEFAULT_SUBSCRIPTIONS = {
    "tracker": TRACKER_SUBSCRIPTION,
    "two_worlds": Subscription(worlds=[6, 19], event_names=[LOGIN]),
    "one_character": Subscription(characters=[9399999999951729], worlds=[ALL]),
}


def ingest_frames(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Validate raw frames, store valid ones as typed events and quarantine the rest."""
    store = open_store(spark, data_dir, state)
    ingest.ingest_frames(store, *load(spark, data_dir, FEED_FRAMES))
    return store.read(PLAYER_EVENTS)


def rejected_frames(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Quarantine every frame that cannot be decoded, with its rejection reason."""
    store = open_store(spark, data_dir, state)
    classified = frames.classify_frames(*load(spark, data_dir, FEED_FRAMES))
    store.commit([InsertIfAbsent(REJECTED_FRAMES, frames.rejected_frames(classified))])
    return store.read(REJECTED_FRAMES)


def ingest_profiles(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Validate raw responses, store valid records as flattened profiles and quarantine the rest."""
    store = open_store(spark, data_dir, state)
    ingest.ingest_profiles(store, *load(spark, data_dir, PROFILE_RESPONSES))
    return store.read(PROFILES)


def profile_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defects in responses and records, flagging those that invalidate a response."""
    return responses.extract_profile_defects(
        responses.decode_responses(*load(spark, data_dir, PROFILE_RESPONSES))
    )


def decode_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's full outfit details: leader, size, merge target and creation time."""
    return responses.extract_outfits(
        responses.decode_responses(*load(spark, data_dir, PROFILE_RESPONSES))
    )


def prune_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into records and drop the fields not needed in the archive."""
    return responses.prune_profiles(*load(spark, data_dir, PROFILE_RESPONSES))


def subscription_filter(
    spark: SparkSession,
    data_dir: str,
    subscriptions: Mapping[str, Subscription] = DEFAULT_SUBSCRIPTIONS,
) -> DataFrame:
    """Route each event to the subscriptions that match its character, world and event name."""
    (events,) = load(spark, data_dir, PLAYER_EVENTS)
    return route_events(
        events.select("seq", "character_id", "event_name", "world_id"), subscriptions
    )
