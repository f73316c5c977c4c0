"""Monitoring and deduplication of the live feed.

Duplicate rows are counted once however late they arrive, and late rows are never dropped. The state
therefore grows with the feed, and is kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterline.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    parse_event_seconds,
    utc_hour,
)
from musterline.operators.events import character_events, presence_changes
from musterline.operators.frames import classify_frames
from musterline.sources.schemas import (
    BIGINT,
    PLAYER_EVENTS,
    STRING,
    TIMESTAMP,
    Table,
    table,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import Append, Store, Upsert, Write
from musterline.streaming.runner import start

FRAME_HEALTH = table(
    "frame_health",
    "hour_start outcome",
    hour_start=TIMESTAMP,
    outcome=STRING,
    frames=BIGINT,
    last_seq=BIGINT,
)
LOGIN_RATE = table(
    "login_rate",
    "window_start world_id",
    window_start=TIMESTAMP,
    world_id=BIGINT,
    logins=BIGINT,
    logouts=BIGINT,
)


def start_frame_health_stream(
    frames: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain frame counts per hour and outcome in `frame_health`."""

    def build_writes(batch_df: DataFrame) -> list[Write]:
        counts = batch_df.groupBy(
            utc_hour("ingest_ts").alias("hour_start"), "outcome"
        ).agg(F.count("*").alias("frames"), F.max("seq").alias("last_seq"))
        return [
            _build_totals_upsert(
                store, FRAME_HEALTH, counts, frames=F.sum, last_seq=F.max
            )
        ]

    outcomes = _deduplicate_by_seq(
        classify_frames(frames).select("seq", "ingest_ts", "outcome")
    )
    return start("frame_health", outcomes, store, build_writes, every=every)


def start_login_rate_stream(
    events: DataFrame,
    store: Store,
    max_clock_skew: timedelta = 2 * HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Count logins and logouts per world in `login_rate`, in 1-hour windows sliding by 15 minutes.

    Rows are windowed by the sender's event time. They are excluded if that time is invalid, or
    differs from their ingestion time by more than `max_clock_skew`.
    """

    def build_writes(batch_df: DataFrame) -> list[Write]:
        is_login = F.col("is_login")
        counts = (
            batch_df.groupBy(F.window("sent_at", "1 hour", "15 minutes"), "world_id")
            .agg(
                F.count_if(is_login).alias("logins"),
                F.count_if(~is_login).alias("logouts"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        return [
            _build_totals_upsert(store, LOGIN_RATE, counts, logins=F.sum, logouts=F.sum)
        ]

    sent_at = F.timestamp_seconds(parse_event_seconds(F.col("event_time"))).alias(
        "sent_at"
    )
    changes = (
        presence_changes(events, "world_id", sent_at)
        .filter(
            F.abs(micros_between("sent_at", "ingest_ts")) <= to_micros(max_clock_skew)
        )
        .drop("character_id", "ingest_ts")
    )
    return start(
        "login_rate", _deduplicate_by_seq(changes), store, build_writes, every=every
    )


def start_event_dedup_stream(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append events to the store's `player_events`, dropping duplicates that the feed resent.

    Events are duplicates if they match on character, name, world and a valid event time. The first
    to arrive is kept, with ties within a micro-batch broken by the lowest `seq`.
    """
    fallback_key = F.when(
        parse_event_seconds(F.col("event_time")).isNull(), F.col("seq")
    )
    deduplicated = _deduplicate_stream(
        character_events(events).withColumn("own_seq", fallback_key),
        ["character_id", "event_name", "event_time", "world_id", "own_seq"],
        F.min("seq").alias("seq"),
        F.min_by("ingest_ts", "seq").alias("ingest_ts"),
    )
    return start(
        "first_sends",
        deduplicated,
        store,
        lambda batch_df: [Append(PLAYER_EVENTS, batch_df)],
        every=every,
    )


def _deduplicate_stream(
    df: DataFrame, key_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Emit each key once, with its `aggregations`, in the micro-batch where it first appears.

    Unlike `dropDuplicates` on a stream, an aggregation combines duplicates before the shuffle, so a
    row that is repeated a million times does not overload one task.
    """
    # On a stream this is the micro-batch's recorded timestamp, which is unchanged on replay.
    batch_time = F.current_timestamp()
    return (
        df.withColumn("batch_time", batch_time)
        .groupBy(*key_columns)
        .agg(
            *aggregations, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .filter("is_new")
    )


def _deduplicate_by_seq(df: DataFrame) -> DataFrame:
    aggregations = [F.first(name).alias(name) for name in df.columns if name != "seq"]
    return _deduplicate_stream(df, ["seq"], *aggregations)


def _build_totals_upsert(
    store: Store,
    totals_table: Table,
    counts: DataFrame,
    **agg_functions: Callable[[str], Column],
) -> Write:
    """Return the upsert that merges a micro-batch's `counts` into `totals_table`."""
    counts = materialize(counts)
    merged = (
        store.read(totals_table)
        .join(counts, list(totals_table.key), "left_semi")
        .unionByName(counts)
        .groupBy(*totals_table.key)
        .agg(*[function(name).alias(name) for name, function in agg_functions.items()])
    )
    return Upsert(totals_table, merged)
