"""Queries for outfit member activity and transfers between outfits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.operators import concurrency, outfits
from musterline.operators.sessions import (
    build_play_sessions,
    build_sessions_to_feed_end,
)
from musterline.plans.common import load
from musterline.sources.schemas import CHARACTER_OUTFIT, PLAYER_EVENTS, PROFILE_VERSIONS


def top_outfits_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten outfits by playtime, per world and week."""
    events, profiles = load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    return outfits.rank_top_outfits(build_play_sessions(events), profiles)


def outfit_peak_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each outfit's peak concurrent member count and when it was reached."""
    return concurrency.outfit_peaks(_load_member_sessions(spark, data_dir))


def outfit_mate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each member's playtime overlaps with other members of their outfit."""
    return concurrency.outfit_overlap_time(_load_member_sessions(spark, data_dir))


def outfit_rallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect organised play as login bursts of three or more members within 15 minutes."""
    return concurrency.daily_login_bursts(
        *load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    )


def outfit_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outfit's active members in the last week with its known and reported sizes."""
    return outfits.outfit_turnout(
        *load(spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS)
    )


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of outfit membership intervals, which the cache does not retain."""
    return outfits.membership_history(*load(spark, data_dir, PROFILE_VERSIONS))


def outfit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transfers between outfits, including to and from unaffiliated status."""
    return outfits.outfit_transfers(*load(spark, data_dir, PROFILE_VERSIONS))


def outfit_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each outfit's merge chain to its final target."""
    return outfits.resolve_merge_chains(*load(spark, data_dir, PROFILE_VERSIONS))


def outfit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outfits that repeatedly exchange members."""
    return outfits.cluster_outfits(*load(spark, data_dir, PROFILE_VERSIONS))


def outfit_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score outfits by how strongly they attract members from other high-scoring outfits."""
    return outfits.compute_attraction_rank(*load(spark, data_dir, PROFILE_VERSIONS))


def _load_member_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    events, memberships = load(spark, data_dir, PLAYER_EVENTS, CHARACTER_OUTFIT)
    return concurrency.member_sessions(build_sessions_to_feed_end(events), memberships)
