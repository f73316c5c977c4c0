"""Sessionize player events and compute per-character playtime metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.times import (
    DAY,
    micros_between,
    period_index,
    seconds_between,
    to_seconds,
)
from musterline.operators.events import latest_ingest_ts, presence_changes
from musterline.operators.timeline import Timeline, next_non_null, previous_non_null

TIME_ORDER = ("ingest_ts", "seq")


def build_play_sessions(events: DataFrame) -> DataFrame:
    """Pair logins with logouts in order of `ingest_ts`, then `seq`.

    A login opens a session unless one is open, and the next logout closes it. A session that is
    still open has null in `logout_seq`, `end_ts` and `seconds`.
    """
    return sessionize_changes(presence_changes(events, "world_id"))


def sessionize_changes(changes: DataFrame) -> DataFrame:
    """Build sessions from `presence_changes`. Duplicates sort together and have no effect."""
    logout = F.when(~F.col("is_login"), F.struct("seq", "ingest_ts"))
    scanned = Timeline.measure_in_one_pass(changes, "character_id", TIME_ORDER).scan(
        changes.withColumn("logout", logout),
        was_online=previous_non_null("is_login"),
        closing=next_non_null("logout"),
    )
    return scanned.filter(
        F.col("is_login") & ~F.col("was_online").eqNullSafe(True)
    ).select(
        F.col("seq").alias("login_seq"),
        "character_id",
        "world_id",
        F.col("ingest_ts").alias("start_ts"),
        F.col("closing.seq").alias("logout_seq"),
        F.col("closing.ingest_ts").alias("end_ts"),
        seconds_between("ingest_ts", "closing.ingest_ts").alias("seconds"),
    )


def build_sessions_to_feed_end(events: DataFrame) -> DataFrame:
    """Return `character_id, world_id, start_ts, end_ts`, closing open sessions at feed end."""
    return build_play_sessions(events).select(
        "character_id",
        "world_id",
        "start_ts",
        F.coalesce("end_ts", latest_ingest_ts(events)).alias("end_ts"),
    )


def build_login_intervals(events: DataFrame) -> DataFrame:
    """Return the interval from each login to the character's next presence change (`until`).

    `logged_out` is true if that change is a logout. `seconds` is the interval's duration, measured
    to the end of the feed if there is no later change.
    """
    changes = presence_changes(events, "world_id")
    return (
        Timeline.measure(changes, "character_id", TIME_ORDER)
        .scan(
            changes,
            next_seq=next_non_null("seq"),
            until=next_non_null("ingest_ts"),
            relogin=next_non_null("is_login"),
        )
        .filter(F.col("is_login") & ~F.col("seq").eqNullSafe(F.col("next_seq")))
        .select(
            F.col("seq").alias("login_seq"),
            "character_id",
            "world_id",
            F.col("ingest_ts").alias("start_ts"),
            "until",
            F.col("relogin").eqNullSafe(False).alias("logged_out"),
            seconds_between(
                "ingest_ts", F.coalesce("until", latest_ingest_ts(events))
            ).alias("seconds"),
        )
    )


def character_playtime(sessions: DataFrame) -> DataFrame:
    """Aggregate session metrics per character. A day is active if a session starts on it."""
    duration_micros = micros_between("start_ts", "end_ts")
    daily_stats = sessions.groupBy(
        "character_id", period_index("start_ts", DAY).alias("day")
    ).agg(
        F.count("*").alias("sessions"),
        F.sum(duration_micros).alias("played"),
        F.max(duration_micros).alias("longest"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    day = F.col("day")
    window = Window.partitionBy("character_id").orderBy("day")
    is_streak_start = ~F.lag(day).over(window).eqNullSafe(day - 1)
    return (
        daily_stats.withColumn("streak_start", F.when(is_streak_start, day))
        .withColumn("streak", day - F.max("streak_start").over(window) + 1)
        .groupBy("character_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            to_seconds(F.sum("played")).alias("play_seconds"),
            to_seconds(F.max("longest")).alias("longest_seconds"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.count("*").alias("active_days"),
            F.max("streak").alias("longest_streak"),
        )
    )
