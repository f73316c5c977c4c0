"""Data quality checks for missing, late and malformed events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    seconds_between,
    parse_event_seconds,
    add_duration,
    utc_day,
)
from musterline.operators.events import (
    LOGIN,
    LOGOUT,
    character_events,
    latest_ingest_ts,
    logins,
    presence_changes,
)
from musterline.operators.instants import (
    OUTAGE_START_KINDS,
    TimestampIndex,
    get_log_timestamps,
    find_outages,
)
from musterline.operators.sessions import TIME_ORDER, build_login_intervals
from musterline.operators.spans import count_covering_spans
from musterline.operators.timeline import (
    Timeline,
    previous_non_null,
    max_before,
    assign_row_numbers,
    running_sum,
    with_previous_value,
)
from musterline.sources.scratch import materialize

# How long the collector waits before reconnecting.
RECONNECT_DELAY = timedelta(seconds=15)


def presence_anomalies(events: DataFrame) -> DataFrame:
    """Count logins while already online and logouts while offline, per day and world."""
    changes = presence_changes(events, "world_id")
    is_login = F.col("is_login")
    was_online = F.col("was_online").eqNullSafe(True)
    return (
        Timeline.measure(changes, "character_id", ["seq"])
        .scan(
            changes,
            previous_seq=previous_non_null("seq"),
            was_online=previous_non_null("is_login"),
        )
        .filter(_is_first_occurrence())
        .groupBy(utc_day("ingest_ts").alias("day"), "world_id")
        .agg(
            F.count_if(is_login).alias("logins"),
            F.count_if(~is_login).alias("logouts"),
            F.count_if(is_login & was_online).alias("repeated_logins"),
            F.count_if(~is_login & ~was_online).alias("stray_logouts"),
        )
    )


def presence_by_event_time(events: DataFrame) -> DataFrame:
    """Return each character's presence by arrival order and event time, and an out-of-order count."""
    event_seconds = F.coalesce(
        parse_event_seconds(F.col("event_time")), F.unix_seconds("ingest_ts")
    )
    changes = presence_changes(events, event_seconds.alias("own_time")).drop(
        "ingest_ts"
    )
    is_out_of_order = F.coalesce(
        F.col("own_time") < F.col("latest_so_far"), F.lit(False)
    )
    return (
        Timeline.measure(changes, "character_id", ["seq"])
        .scan(
            changes,
            previous_seq=previous_non_null("seq"),
            latest_so_far=max_before("own_time"),
        )
        .filter(_is_first_occurrence())
        .groupBy("character_id")
        .agg(
            F.max_by("is_login", "seq").alias("online_by_arrival"),
            # The last in-order row has the latest event time, with ties broken by the highest `seq`.
            F.max_by("is_login", F.when(~is_out_of_order, F.col("seq"))).alias(
                "online_by_event_time"
            ),
            F.count_if(is_out_of_order).alias("out_of_order"),
        )
    )


def ghost_players(events: DataFrame, idle_timeout: timedelta = DAY) -> DataFrame:
    """List the characters still marked online that have had no events for at least `idle_timeout`."""
    now = latest_ingest_ts(events)
    event_name = F.col("event_name")
    change_seq = F.when(event_name.isin(LOGIN, LOGOUT), F.col("seq"))
    return (
        character_events(events)
        .groupBy("character_id")
        .agg(
            F.max_by(event_name == LOGIN, change_seq).alias("online"),
            F.max_by("ingest_ts", change_seq).alias("login_ts"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .filter(
            F.col("online") & (F.col("last_seen") <= add_duration(now, -idle_timeout))
        )
        .select(
            "character_id",
            "login_ts",
            "last_seen",
            seconds_between("last_seen", now).alias("idle_seconds"),
        )
    )


def feed_gaps(
    frames: DataFrame, service_log: DataFrame, min_gap: timedelta = RECONNECT_DELAY
) -> DataFrame:
    """Find gaps of at least `min_gap` between frames, flagging those with a logged disconnect or stop.

    No such gap fits inside a time bucket of size `min_gap`, so only each bucket's first and last
    timestamps need to be sorted.
    """
    buckets = frames.groupBy(period_index("ingest_ts", min_gap).alias("cell")).agg(
        F.min("ingest_ts").alias("gap_end"), F.max("ingest_ts").alias("last_frame")
    )
    buckets, _ = assign_row_numbers(buckets, ["cell"], "cell_no")
    start, end = F.col("gap_start"), F.col("gap_end")
    outage_in_gap = (period_index("logged_at", DAY) == F.col("day")) & F.col(
        "logged_at"
    ).between(start, end)
    return (
        with_previous_value(buckets, "cell_no", "last_frame", "gap_start")
        .filter(micros_between(start, end) >= to_micros(min_gap))
        .withColumn(
            "day",
            F.explode(F.sequence(period_index(start, DAY), period_index(end, DAY))),
        )
        .join(
            get_log_timestamps(service_log, *OUTAGE_START_KINDS), outage_in_gap, "left"
        )
        .groupBy(start, end, seconds_between(start, end).alias("seconds"))
        .agg((F.count("logged_at") > 0).alias("explained"))
    )


def feed_delay(events: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Report ingestion delay per day and world, with exact percentiles from a histogram."""
    group_keys = ["day", "world_id"]
    delay, count = F.col("delay"), F.col("events")
    histogram = materialize(
        character_events(events)
        .groupBy(
            utc_day("ingest_ts").alias("day"),
            "world_id",
            (
                F.unix_seconds("ingest_ts") - parse_event_seconds(F.col("event_time"))
            ).alias("delay"),
        )
        .agg(F.count_distinct("seq").alias("events"))
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("position") >= percent * F.col("usable"), delay)
        )

    valid_totals = histogram.groupBy(*group_keys).agg(
        count_events_if(delay.isNotNull()).alias("usable")
    )
    weighted_bins = histogram.withColumn(
        "timed", F.when(delay.isNotNull(), count).otherwise(0)
    )
    return (
        Timeline.banded(weighted_bins, group_keys, "delay")
        .scan(weighted_bins, position=running_sum("timed"))
        .join(valid_totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("events"),
            count_events_if(delay.isNull()).alias("unusable"),
            count_events_if(delay < 0).alias("early"),
            count_events_if(delay > late_seconds).alias("late"),
            percentile(50).alias("p50_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def outage_impact(
    events: DataFrame, service_log: DataFrame, lookback: timedelta = 3 * HOUR
) -> DataFrame:
    """Count the characters `playing` at each outage's start, and those with no logout (`stranded`).

    Only logins within `lookback` count, so that logouts lost earlier are not attributed to the outage.
    An ongoing outage has null `back_at` and `seconds`.
    """
    outages = find_outages(service_log)
    start_index = TimestampIndex(outages.select("lost_at"))
    intervals = build_login_intervals(events).withColumn(
        "until", F.least("until", add_duration("start_ts", lookback))
    )
    counts = (
        count_covering_spans(
            start_index.spans(intervals, "start_ts", "until"),
            ["logged_out"],
            "tick",
            "count",
        )
        .join(start_index.rows, "tick")
        .withColumnRenamed("sample_ts", "lost_at")
    )
    return (
        outages.join(counts, "lost_at", "left")
        .groupBy(
            "lost_at", "back_at", seconds_between("lost_at", "back_at").alias("seconds")
        )
        .agg(
            F.sum(F.zeroifnull("count")).alias("playing"),
            F.sum(F.when(~F.col("logged_out"), F.col("count")).otherwise(0)).alias(
                "stranded"
            ),
        )
    )


def scripted_clients(events: DataFrame, min_repeats: int = 5) -> DataFrame:
    """Find characters with at least half of their logins at a fixed interval (`period_minutes`).

    A period of 0 or 1 indicates a flapping client; a longer one indicates a scheduled script.
    """
    login_events = logins(events).drop("world_id")
    gap_minutes = floor_div(
        micros_between("previous_ts", "ingest_ts") + to_micros(MINUTE / 2),
        to_micros(MINUTE),
    )
    repeats = F.col("repeats")
    return (
        Timeline.measure(login_events, "character_id", TIME_ORDER)
        .scan(
            login_events,
            previous_seq=previous_non_null("seq"),
            previous_ts=previous_non_null("ingest_ts"),
        )
        .filter(F.col("seq") != F.col("previous_seq"))
        .groupBy("character_id", gap_minutes.alias("minutes"))
        .count()
        .groupBy("character_id")
        .agg(
            (F.sum("count") + 1).alias("logins"),
            F.max_by("minutes", "count").alias("period_minutes"),
            F.max("count").alias("repeats"),
        )
        .filter((repeats >= min_repeats) & (2 * repeats >= F.col("logins")))
    )


def _is_first_occurrence() -> Column:
    return ~F.col("seq").eqNullSafe(F.col("previous_seq"))
