"""Concurrent player metrics, computed with a sweep line over session boundaries.

Sessions are half-open intervals, `[start_ts, end_ts)`. No operator here self-joins sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    WIDE_DECIMAL,
    from_epoch_day,
    to_micros,
    micros_between,
    period_index,
    period_start,
    add_duration,
    to_seconds,
    utc_day,
)
from musterline.operators.directory import filter_affiliated_memberships
from musterline.operators.events import logins
from musterline.operators.skew import lookup_join
from musterline.operators.spans import explode_runs, sum_deltas, deltas_to_runs
from musterline.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_sum,
)
from musterline.sources.scratch import materialize


def member_sessions(sessions: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the sessions of outfit members, with `outfit_id` added."""
    members = filter_affiliated_memberships(memberships).select(
        "character_id", "outfit_id"
    )
    return lookup_join(materialize(sessions), members, "character_id")


def daily_peaks(sessions: DataFrame) -> DataFrame:
    """Return peak session concurrency per world and day, and when it was first reached."""
    last_day = period_index(add_duration("until", -MICROSECOND), DAY)
    return (
        _concurrency_intervals(sessions, "world_id")
        .withColumn("day", F.explode(F.sequence(period_index("at", DAY), last_day)))
        .groupBy("world_id", from_epoch_day(F.col("day")).alias("day"))
        .agg(_first_peak(F.greatest("at", period_start(F.col("day"), DAY))))
        .select("world_id", "day", *_peak_columns("peak_online", "peak_ts"))
    )


def outfit_peaks(sessions: DataFrame) -> DataFrame:
    """Return each outfit's peak concurrency in `member_sessions`, and when it was first reached."""
    return (
        _concurrency_intervals(sessions, "outfit_id")
        .groupBy("outfit_id")
        .agg(_first_peak(F.col("at")))
        .select("outfit_id", *_peak_columns("peak_online", "peak_ts"))
    )


def hourly_averages(sessions: DataFrame) -> DataFrame:
    """Compute time-weighted average concurrency and distinct characters per world and hour.

    Each session emits rows only for its first and last hour. The hours between are fully covered
    and contain no other session of that character, so they are counted with a running sum.
    """
    first_hour = period_index("start_ts", HOUR)
    last_hour = period_index(add_duration("end_ts", -MICROSECOND), HOUR)
    first_hour_micros = micros_between(
        "start_ts", F.least("end_ts", period_start(first_hour + 1, HOUR))
    )
    last_hour_micros = F.when(
        first_hour < last_hour, micros_between(period_start(last_hour, HOUR), "end_ts")
    )
    boundary_hours = explode_records(
        {
            "hour": first_hour,
            "played": first_hour_micros,
            "opens": (first_hour < last_hour).cast("int"),
            "closes": 0,
        },
        {"hour": last_hour, "played": last_hour_micros, "opens": 0, "closes": 1},
    )
    sums = [F.sum(name).alias(name) for name in ("played", "opens", "closes")]
    partial_hours = materialize(
        _filter_positive_duration(sessions)
        .select("world_id", "character_id", boundary_hours)
        .dropna(subset="played")
        .groupBy("world_id", "hour", "character_id")
        .agg(*sums)
        .withColumn("played", F.col("played") / to_micros(HOUR))
        .groupBy("world_id", "hour")
        .agg(*sums, F.count("*").alias("characters"))
    )
    boundaries = explode_records(
        {"step": F.col("hour") + 1, "change": F.col("opens")},
        {"step": F.col("hour"), "change": -F.col("closes")},
    )
    deltas = sum_deltas(partial_hours.select("world_id", boundaries), ["world_id"])
    full_hours = explode_runs(
        deltas_to_runs(deltas, ["world_id"]), "hour", "characters"
    )
    return (
        partial_hours.drop("opens", "closes")
        .unionByName(full_hours.withColumn("played", F.col("characters")))
        .groupBy("world_id", period_start(F.col("hour"), HOUR).alias("hour_start"))
        .agg(
            F.sum("played").alias("avg_online"), F.sum("characters").alias("characters")
        )
    )


def outfit_overlap_time(sessions: DataFrame) -> DataFrame:
    """Measure how much of each member's time in `member_sessions` overlaps with other members.

    Each outfit has two running totals: time with at least two members online, and time weighted by
    the number of other members online. A session's share is the total at its end minus the total
    at its start.
    """
    boundaries = materialize(
        _explode_session_boundaries(sessions, "outfit_id", "character_id")
    )
    timeline = Timeline.measure(
        boundaries, "outfit_id", ["at", "character_id", "change"]
    )
    concurrency = timeline.scan(
        boundaries, level=running_sum("change"), since=previous_non_null("at")
    )
    others_online = F.greatest(F.col("level") - F.col("change") - 1, F.lit(0))
    elapsed = F.zeroifnull(micros_between("since", "at"))
    increments = {
        "together": F.when(others_online > 0, elapsed).otherwise(0),
        "with_mates": (others_online.cast(WIDE_DECIMAL) * elapsed).cast(WIDE_DECIMAL),
    }
    running_totals = timeline.scan(
        concurrency.withColumns(increments),
        together_clock=running_sum("together"),
        mate_clock=running_sum("with_mates"),
    )

    def sum_over_sessions(total: Column) -> Column:
        return F.sum(
            F.when(F.col("change") < 0, total).otherwise(-total).cast(WIDE_DECIMAL)
        )

    play_micros = sum_over_sessions(F.unix_micros("at"))
    return running_totals.groupBy("character_id", "outfit_id").agg(
        to_seconds(play_micros).alias("play_seconds"),
        to_seconds(sum_over_sessions(F.col("together_clock"))).alias(
            "together_seconds"
        ),
        (sum_over_sessions(F.col("mate_clock")).cast("double") / play_micros).alias(
            "avg_mates"
        ),
    )


def daily_login_bursts(
    events: DataFrame,
    memberships: DataFrame,
    lookback: timedelta = timedelta(minutes=15),
    min_members: int = 3,
) -> DataFrame:
    """Return each outfit's daily peak of distinct members logging in within a sliding window.

    A login counts its member for the `lookback` duration. Logins are reduced to the first and last
    per character and time bucket of that size, and overlapping intervals are merged to avoid
    double counting.
    """
    bucket_window = Window.partitionBy("character_id").orderBy("first")
    starts_interval = F.coalesce(
        F.lag("leaves").over(bucket_window) <= F.col("first"), F.lit(True)
    )
    ends_interval = F.coalesce(
        F.lead("first").over(bucket_window) >= F.col("leaves"), F.lit(True)
    )
    boundaries = explode_records(
        {"at": F.col("first"), "change": F.col("rise"), "login": True},
        {"at": F.col("leaves"), "change": F.col("fall"), "login": False},
    )
    deltas = materialize(
        logins(events)
        .groupBy(
            "character_id",
            period_index("ingest_ts", lookback),
            period_index("ingest_ts", DAY),
        )
        .agg(
            F.min("ingest_ts").alias("first"),
            add_duration(F.max("ingest_ts"), lookback).alias("leaves"),
        )
        .withColumns(
            {"rise": starts_interval.cast("int"), "fall": -ends_interval.cast("int")}
        )
        .join(filter_affiliated_memberships(memberships), "character_id")
        .select("outfit_id", boundaries)
        .groupBy("outfit_id", "at")
        .agg(F.sum("change").alias("change"), F.max("login").alias("login"))
    )
    return (
        Timeline.measure(deltas, "outfit_id", ["at"])
        .scan(deltas, level=running_sum("change"))
        .filter(F.col("login") & (F.col("level") >= min_members))
        .groupBy("outfit_id", utc_day("at").alias("day"))
        .agg(_first_peak(F.col("at")))
        .select("outfit_id", "day", *_peak_columns("members", "rally_ts"))
    )


def _filter_positive_duration(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("start_ts") < F.col("end_ts"))


def _explode_session_boundaries(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    boundaries = explode_records(
        {"at": F.col("start_ts"), "change": 1}, {"at": F.col("end_ts"), "change": -1}
    )
    return _filter_positive_duration(sessions).select(*extra_cols, boundaries)


def _concurrency_intervals(sessions: DataFrame, key: str) -> DataFrame:
    """Return the intervals `[at, until)` per key during which `level` sessions are open."""
    deltas = materialize(
        _explode_session_boundaries(sessions, key)
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"))
    )
    return (
        Timeline.measure(deltas, key, ["at"])
        .scan(deltas, level=running_sum("change"), until=next_non_null("at"))
        .filter(F.col("level") > 0)
    )


def _first_peak(ts: Column) -> Column:
    return F.min(F.struct((-F.col("level")).alias("depth"), ts.alias("at"))).alias(
        "peak"
    )


def _peak_columns(level: str, ts_col: str) -> tuple[Column, Column]:
    return (-F.col("peak.depth")).alias(level), F.col("peak.at").alias(ts_col)
