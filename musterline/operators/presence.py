"""Track online status from each character's latest login or logout by `seq`, with no timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.operators.events import LOGIN, LOGOUT, presence_changes


def compute_presence(events: DataFrame, *flag_cols: str) -> DataFrame:
    """Return `online, last_seq, last_ts` per character with a login or logout.

    This is a plain aggregation, so it supports partial aggregation before the shuffle, is
    unaffected by row order or duplicates, and runs unchanged on a stream. `flag_cols` are boolean
    columns to retain: each is true if it is true for any of the character's logins and logouts.
    """
    return (
        presence_changes(events, *flag_cols)
        .groupBy("character_id")
        .agg(
            F.max_by("is_login", "seq").alias("online"),
            F.max("seq").alias("last_seq"),
            F.max_by("ingest_ts", "seq").alias("last_ts"),
            *[F.bool_or(name).alias(name) for name in flag_cols],
        )
    )


def compute_presence_for_all(events: DataFrame, is_applied: Column) -> DataFrame:
    """Compute presence for every character in `events`, using only rows matching `is_applied`.

    `has_presence` is false for characters with no login or logout among those rows.
    """
    affects_presence = (
        is_applied & F.col("event_name").isin(LOGIN, LOGOUT)
    ).eqNullSafe(True)
    # Mask other events as logouts with a null `seq` to retain the character without changing state.
    masked_cols = {
        "has_presence": affects_presence,
        "seq": F.when(affects_presence, F.col("seq")),
        "event_name": F.when(affects_presence, F.col("event_name")).otherwise(LOGOUT),
    }
    return compute_presence(events.withColumns(masked_cols), "has_presence")


def get_online_ids(states: DataFrame) -> DataFrame:
    """Return the ids of online characters from a `compute_presence` result."""
    return states.filter("online").select("character_id")


def add_online_ids(online_ids: DataFrame, ids: DataFrame) -> DataFrame:
    """Add characters to the online set. Adding an existing id is a no-op."""
    return online_ids.unionByName(ids.select("character_id")).distinct()


def remove_online_ids(online_ids: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove characters from the online set. Removing a missing id is a no-op."""
    return online_ids.join(ids, "character_id", "left_anti")


def compute_presence_since_start(events: DataFrame, started_at: Column) -> DataFrame:
    """Compute presence after a tracker state reset at `started_at`. If null, use all events."""
    return compute_presence(
        events.filter(started_at.isNull() | (F.col("ingest_ts") >= started_at))
    )


def apply_presence(online_ids: DataFrame, states: DataFrame) -> DataFrame:
    """Update an online set with a `compute_presence` result."""
    return add_online_ids(remove_online_ids(online_ids, states), get_online_ids(states))


def filter_newer_presence(stored_states: DataFrame, states: DataFrame) -> DataFrame:
    """Keep the `states` that supersede `stored_states`, so late data never overwrites state."""
    stored_seqs = stored_states.select(
        "character_id", F.col("last_seq").alias("seen_seq")
    )
    return (
        states.join(stored_seqs, "character_id", "left")
        .filter(F.col("seen_seq").isNull() | (F.col("last_seq") > F.col("seen_seq")))
        .drop("seen_seq")
    )


def diff_presence(online_ids: DataFrame, states: DataFrame) -> DataFrame:
    """Label each character online before or after `apply_presence` as added, removed or kept."""
    was_online = F.col("was_online").isNotNull()
    is_online = F.coalesce("online", was_online)
    change = F.when(~was_online, "added").when(is_online, "kept").otherwise("removed")
    return (
        online_ids.withColumn("was_online", F.lit(True))
        .join(states, "character_id", "full")
        .filter(was_online | is_online)
        .select("character_id", change.alias("change"), "last_seq")
    )
