"""Filters and projections on the typed event feed, for batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed's names for the two presence events, and its subscription wildcard.
LOGIN = "PlayerLogin"
LOGOUT = "PlayerLogout"
ALL = "all"

NO_CHARACTER = 0


@dataclass(frozen=True)
class Subscription:
    """Three filters an event must match. A filter that is empty or contains `all` matches anything."""

    characters: Sequence[int | str] = ()
    worlds: Sequence[int | str] = ()
    event_names: Sequence[str] = ()

    def matches(self) -> Column:
        condition = F.lit(True)
        for column, value_type, allowed_values in (
            ("character_id", int, self.characters),
            ("world_id", int, self.worlds),
            ("event_name", str, self.event_names),
        ):
            if allowed_values and ALL not in allowed_values:
                condition &= F.col(column).isin(
                    [value_type(value) for value in allowed_values]
                )
        return condition


TRACKER_SUBSCRIPTION = Subscription(characters=[ALL], event_names=[LOGIN, LOGOUT])


def filter_by_subscription(events: DataFrame, subscription: Subscription) -> DataFrame:
    """Keep the events that match the subscription."""
    return events.filter(subscription.matches())


def route_events(
    events: DataFrame, subscriptions: Mapping[str, Subscription]
) -> DataFrame:
    """Return one row per distinct event and matching `subscription`, in a single pass."""
    matches_any, names = F.lit(False), []
    for name, subscription in subscriptions.items():
        matches_any |= subscription.matches()
        names.append(F.when(subscription.matches(), name))
    matched_name = F.explode(F.array(*names).cast("array<string>")).alias(
        "subscription"
    )
    return (
        events.filter(matches_any)
        .distinct()
        .select(matched_name, "*")
        .dropna(subset="subscription")
    )


def character_events(events: DataFrame) -> DataFrame:
    """Drop heartbeats, which do not reference a character."""
    return events.filter(F.col("character_id") != NO_CHARACTER)


def lookup_candidates(events: DataFrame) -> DataFrame:
    """Return all character events as lookup candidates, since any event type can trigger a lookup."""
    return character_events(events).select("seq", "ingest_ts", "character_id")


def presence_changes(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return logins and logouts as `seq, ingest_ts, character_id, is_login`, plus `extra_cols`."""
    event_name = F.col("event_name")
    return (
        character_events(events)
        .filter(event_name.isin(LOGIN, LOGOUT))
        .select(
            "seq",
            "ingest_ts",
            "character_id",
            (event_name == LOGIN).alias("is_login"),
            *extra_cols,
        )
    )


def logins(events: DataFrame) -> DataFrame:
    """Return login events, including duplicates."""
    return (
        character_events(events)
        .filter(F.col("event_name") == LOGIN)
        .select("seq", "ingest_ts", "character_id", "world_id")
    )


def latest(df: DataFrame, ts_col: str) -> Column:
    """Collect the maximum of a timestamp column and return it as a literal."""
    microseconds = df.agg(F.unix_micros(F.max(ts_col))).first()[0]
    return F.timestamp_micros(F.lit(microseconds).cast("bigint"))


def latest_ingest_ts(events: DataFrame) -> Column:
    """Return the latest ingestion time, used as the current time to keep reruns deterministic."""
    return latest(events, "ingest_ts")
