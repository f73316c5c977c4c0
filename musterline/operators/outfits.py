"""Outfit membership, transfer and activity analytics based on the directory's profile history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.times import (
    DAY,
    WIDE_DECIMAL,
    micros_between,
    add_duration,
    to_seconds,
    utc_week,
)
from musterline.operators.directory import (
    NO_OUTFIT,
    filter_affiliated_memberships,
    get_latest_by_key,
    resolve_profiles,
    version_order,
)
from musterline.operators.events import latest_ingest_ts, logins
from musterline.operators.graphs import (
    connected_components,
    resolve_pointer_chains,
    page_rank,
)
from musterline.operators.skew import lookup_join
from musterline.operators.timeline import Timeline, next_non_null, previous_non_null
from musterline.sources.scratch import materialize


def membership_history(profiles: DataFrame) -> DataFrame:
    """Return one row per continuous interval a character spent in one outfit or unaffiliated."""
    timeline, versions = _build_membership_timeline(profiles)
    is_interval_start = ~F.col("outfit_id").eqNullSafe(F.col("previous_outfit_id"))
    interval_start = F.when(is_interval_start, F.col("valid_from"))
    return (
        timeline.scan(
            versions.withColumn("spell", interval_start),
            ongoing=previous_non_null("spell"),
        )
        .groupBy(
            "character_id", F.coalesce("spell", "ongoing").alias("spell"), "outfit_id"
        )
        .agg(
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.count("*").alias("versions"),
        )
        .select(
            "character_id",
            F.col("spell").alias("valid_from"),
            "valid_to",
            "outfit_id",
            "versions",
        )
    )


def get_outfit_moves(profiles: DataFrame) -> DataFrame:
    """Return `character_id, from_outfit_id, to_outfit_id, moved_at` per move; 0 means no outfit."""
    _, versions = _build_membership_timeline(profiles)
    return _extract_moves(versions)


def outfit_transfers(profiles: DataFrame) -> DataFrame:
    """Count moves and distinct characters for each source and destination outfit pair."""
    return (
        get_outfit_moves(profiles)
        .groupBy("from_outfit_id", "to_outfit_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("character_id").alias("characters"),
            F.max("moved_at").alias("last_move_ts"),
        )
    )


def cluster_outfits(profiles: DataFrame, min_characters: int = 2) -> DataFrame:
    """Find connected components of outfits that exchanged at least `min_characters` characters."""
    outfits, moves = _build_transfer_graph(profiles)
    endpoint_cols = ("from_outfit_id", "to_outfit_id")
    edges = (
        moves.groupBy(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .agg(F.count_distinct("character_id").alias("characters"))
        .filter(F.col("characters") >= min_characters)
    )
    clusters = materialize(
        outfits.join(connected_components(edges), "node", "left").select(
            F.col("node").alias("outfit_id"),
            F.coalesce("root", "node").alias("family_id"),
        )
    )
    cluster_sizes = clusters.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return lookup_join(clusters, cluster_sizes, "family_id").select(
        "outfit_id", "family_id", "family_size"
    )


def compute_attraction_rank(profiles: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score outfits by PageRank on the transfer graph, with inbound and outbound move counts."""
    outfits, moves = _build_transfer_graph(profiles)
    edges = materialize(
        moves.groupBy("from_outfit_id", "to_outfit_id")
        .count()
        .toDF("source", "target", "weight")
    )

    def count_moves_by(endpoint_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(outfits, edges, damping)
        .join(count_moves_by("target", "moves_in"), "node", "left")
        .join(count_moves_by("source", "moves_out"), "node", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select(F.col("node").alias("outfit_id"), "moves_in", "moves_out", "score")
    )


def get_merge_targets(profiles: DataFrame) -> DataFrame:
    """Return the latest merge `target` for each `outfit_id`, or null if it has not merged."""
    merged_id = F.col("outfit_id_merged")
    has_target = (merged_id != NO_OUTFIT) & (merged_id != F.col("outfit_id"))
    latest = get_latest_by_key(
        filter_affiliated_memberships(profiles), "outfit_id", ["outfit_id_merged"]
    )
    return latest.select("outfit_id", F.when(has_target, merged_id).alias("target"))


def resolve_merge_chains(profiles: DataFrame) -> DataFrame:
    """Resolve each outfit's latest merge target transitively to its final outfit."""
    is_resolved = F.col("ended")
    return resolve_pointer_chains(
        get_merge_targets(profiles).toDF("node", "target")
    ).select(
        F.col("node").alias("outfit_id"),
        F.when(is_resolved, F.col("target")).alias("final_outfit_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("endless"),
    )


def outfit_turnout(
    events: DataFrame, profiles: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Compare each outfit's members with a login in `lookback` to its known and reported sizes."""
    order_cols = version_order(profiles)
    outfit_details = F.struct(
        F.col("outfit_alias").alias("alias"),
        F.col("outfit_name").alias("name"),
        "member_count",
    )
    latest = get_latest_by_key(
        profiles,
        "character_id",
        ["outfit_id", "outfit_alias", "outfit_name", "member_count", *order_cols],
    )
    active = (
        logins(events)
        .filter(F.col("ingest_ts") > add_duration(latest_ingest_ts(events), -lookback))
        .select("character_id", F.lit(True).alias("active"))
        .distinct()
    )
    member_count = F.col("member_count")
    return (
        filter_affiliated_memberships(latest)
        .join(active, "character_id", "left")
        .groupBy("outfit_id")
        .agg(
            F.max_by(outfit_details, F.struct(*order_cols)).alias("outfit"),
            F.count("*").alias("known_members"),
            F.count("active").alias("active_members"),
        )
        .select("outfit_id", "outfit.*", "known_members", "active_members")
        .withColumn(
            "turnout", F.when(member_count > 0, F.col("active_members") / member_count)
        )
    )


def rank_top_outfits(
    sessions: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank outfits per world and week by closed-session play time, using membership at login."""
    closed_sessions = materialize(
        sessions.filter(F.col("end_ts").isNotNull()).select(
            "login_seq",
            "character_id",
            "world_id",
            "start_ts",
            micros_between("start_ts", "end_ts").alias("played"),
        )
    )
    enriched_sessions = resolve_profiles(
        closed_sessions, profiles, ["outfit_id"], at="start_ts", identity=["login_seq"]
    )
    partition_cols = ["week_start", "world_id"]
    # Spark applies the top-N limit within each partition before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("played"), "outfit_id")
    )
    return (
        filter_affiliated_memberships(enriched_sessions)
        .withColumn("week_start", utc_week("start_ts"))
        .groupBy(*partition_cols, "outfit_id", "character_id")
        .agg(F.sum("played").alias("played"))
        .groupBy(*partition_cols, "outfit_id")
        .agg(
            F.sum(F.col("played").cast(WIDE_DECIMAL)).alias("played"),
            F.count("*").alias("members"),
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .select(
            *partition_cols,
            "place",
            "outfit_id",
            to_seconds(F.col("played")).alias("play_seconds"),
            "members",
        )
    )


def _build_membership_timeline(profiles: DataFrame) -> tuple[Timeline, DataFrame]:
    """Keep the last version per character and timestamp, with `valid_to` and previous outfit."""
    order_cols = version_order(profiles)
    versions = profiles.select("character_id", *order_cols, "outfit_id")
    timeline = Timeline.measure(versions, "character_id", order_cols)
    effective_versions = timeline.scan(
        versions, valid_to=next_non_null("valid_from")
    ).filter(~F.col("valid_from").eqNullSafe(F.col("valid_to")))
    return timeline, timeline.scan(
        effective_versions, previous_outfit_id=previous_non_null("outfit_id")
    )


def _extract_moves(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("outfit_id") != F.col("previous_outfit_id")).select(
        "character_id",
        F.col("previous_outfit_id").alias("from_outfit_id"),
        F.col("outfit_id").alias("to_outfit_id"),
        F.col("valid_from").alias("moved_at"),
    )


def _build_transfer_graph(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every outfit as a `node`, and the direct moves between outfits."""
    _, versions = _build_membership_timeline(profiles)
    versions = materialize(
        filter_affiliated_memberships(versions)
        .filter(~F.col("outfit_id").eqNullSafe(F.col("previous_outfit_id")))
        .select("character_id", "valid_from", "previous_outfit_id", "outfit_id")
    )
    outfits = versions.select(F.col("outfit_id").alias("node")).distinct()
    return outfits, _extract_moves(versions).filter(
        F.col("from_outfit_id") != NO_OUTFIT
    )
