"""The two gauges, the rosters behind them and the document that carries them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, Gauge, label
from musterline.operators.directory import NO_OUTFIT, filter_affiliated_memberships
from musterline.operators.skew import HeavyKeys, lookup_join
from musterline.operators.timeline import assign_row_numbers
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    FACTION_NAMES,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    WORLD_NAMES,
)
from musterline.sources.tables import TableSource

# Within a block "# HELP" sorts before "# TYPE", and both before any metric name.
DOCUMENT_ORDER = ("block", "line")


def with_faction_world_labels(
    rows: DataFrame, factions: DataFrame, worlds: DataFrame
) -> DataFrame:
    """Add `faction`, `faction_name` and `server`. Rows with an unlisted id drop out.

    The lists get no hint: the planner broadcasts them because it finds them small.
    """
    faction_labels = factions.select(
        F.col("id").alias("faction_id"),
        label("tag").alias("faction"),
        label("name").alias("faction_name"),
    )
    world_labels = worlds.select(
        F.col("id").alias("world_id"), label("name").alias("server")
    )
    return rows.join(faction_labels, "faction_id").join(world_labels, "world_id")


def get_outfit_labels(
    outfits: DataFrame, factions: DataFrame, worlds: DataFrame, *keep: str
) -> DataFrame:
    """Return `outfit_id` and the four gauge labels of each outfit that the gauge can show."""
    return with_faction_world_labels(
        outfits.filter(F.col("id") != NO_OUTFIT), factions, worlds
    ).select(
        F.col("id").alias("outfit_id"),
        label("alias").alias("alias"),
        label("name").alias("name"),
        "faction",
        "server",
        *keep,
    )


def online_outfit_roster(
    online: DataFrame, memberships: DataFrame, labels: DataFrame
) -> DataFrame:
    """List the online members with their outfit's `labels`, however old the membership is."""
    members = filter_affiliated_memberships(memberships)
    return (
        HeavyKeys.find(members, "outfit_id")
        .join(members.join(online, "character_id", "left_semi"), labels)
        .select("character_id", "outfit_id", "updated", *OUTFIT_GAUGE.labels)
    )


def online_character_roster(
    online: DataFrame, characters: DataFrame, factions: DataFrame, worlds: DataFrame
) -> DataFrame:
    """List the online characters with their own faction and server."""
    present = characters.withColumnRenamed("id", "character_id").join(
        online, "character_id", "left_semi"
    )
    return with_faction_world_labels(present, factions, worlds).select(
        "character_id", label("name").alias("name"), "faction", "faction_name", "server"
    )


def outfit_members_online(
    online: DataFrame, memberships: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count online members per set of outfit `labels`; outfits with equal labels merge.

    Members are counted per outfit id first, so a giant outfit reaches the join as one row and the
    labels never travel with the players.
    """
    return (
        filter_affiliated_memberships(memberships)
        .join(online, "character_id", "left_semi")
        .groupBy("outfit_id")
        .count()
        .join(labels, "outfit_id")
        .groupBy(*OUTFIT_GAUGE.labels)
        .agg(F.sum("count").alias("online"))
    )


def online_players(
    online: DataFrame, characters: DataFrame, factions: DataFrame, worlds: DataFrame
) -> DataFrame:
    """Count online characters, with or without an outfit, per faction and server."""
    return (
        online_character_roster(online, characters, factions, worlds)
        .groupBy(*POPULATION_GAUGE.labels)
        .agg(F.count("*").alias("online"))
    )


def compute_gauge_counts(state: TableSource) -> dict[Gauge, DataFrame]:
    """Evaluate both gauges on one state, in the order in which they are published."""
    online = state.read(ONLINE_PLAYERS)
    factions = state.read(FACTION_NAMES)
    worlds = state.read(WORLD_NAMES)
    labels = get_outfit_labels(state.read(OUTFIT_NAMES), factions, worlds)
    return {
        OUTFIT_GAUGE: outfit_members_online(
            online, state.read(CHARACTER_OUTFIT), labels
        ),
        POPULATION_GAUGE: online_players(
            online, state.read(CHARACTER_NAMES), factions, worlds
        ),
    }


def build_scrape_table(state: TableSource) -> DataFrame:
    """Return both gauges as one table of `metric`, labels and `online`; unused labels are empty."""
    outfits, population = (
        counts.select(F.lit(gauge.name).alias("metric"), "*")
        for gauge, counts in compute_gauge_counts(state).items()
    )
    return outfits.unionByName(population, allowMissingColumns=True).fillna("")


def render_gauge_lines(counts: DataFrame, gauge: Gauge) -> DataFrame:
    """Render one gauge as a `line` per sample, and its two header lines even without samples."""
    header = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(gauge.header))
    )
    return counts.select(
        F.concat_ws(" ", gauge.series(), "online").alias("line")
    ).union(header)


def render_document_lines(gauges: Mapping[Gauge, DataFrame]) -> DataFrame:
    """Render gauges as `block, line`, which in `DOCUMENT_ORDER` make up the document."""
    blocks = [
        render_gauge_lines(counts, gauge).withColumn("block", F.lit(block))
        for block, (gauge, counts) in enumerate(gauges.items())
    ]
    return reduce(DataFrame.union, blocks)


def render_metrics_document(state: TableSource) -> DataFrame:
    """Render both gauges as `line_no, line`: for each its header, then its sorted samples."""
    document, _ = assign_row_numbers(
        render_document_lines(compute_gauge_counts(state)),
        DOCUMENT_ORDER,
        "line_no",
        start=1,
    )
    return document.select("line_no", "line")


def attach_outfit_world(
    characters: DataFrame, memberships: DataFrame, outfits: DataFrame, worlds: DataFrame
) -> DataFrame:
    """Give every character their server and outfit, with nulls for whichever is missing."""
    names = outfits.select(
        F.col("id").alias("outfit_id"),
        F.col("alias").alias("outfit_alias"),
        F.col("name").alias("outfit_name"),
    )
    members = lookup_join(
        filter_affiliated_memberships(memberships), names, "outfit_id", "left"
    )
    servers = worlds.select(
        F.col("id").alias("world_id"), F.col("name").alias("server")
    )
    return (
        characters.withColumnRenamed("id", "character_id")
        .join(members, "character_id", "left")
        .join(servers, "world_id", "left")
        .select(
            "character_id",
            "name",
            "faction_id",
            "world_id",
            "server",
            "outfit_id",
            "outfit_alias",
            "outfit_name",
        )
    )
