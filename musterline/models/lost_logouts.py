"""Estimate the times of missing logouts to correct historical online counts.

Session durations are modelled as log-logistic, with a log-space scale shared by all characters. A
character's typical duration is the geometric mean of their observed sessions, shrunk towards the
global mean when they have few. A logout is considered lost if the login is not followed by a logout
and stays open for longer than nearly all of that character's sessions would last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import seconds_between
from musterline.operators.instants import TimestampIndex, find_outages
from musterline.operators.skew import lookup_join
from musterline.operators.spans import count_covering_spans
from musterline.sources.scratch import materialize

# Weight of the global mean, expressed as a number of the character's own sessions.
_PRIOR_SESSIONS = 3
_MIN_SPREAD = 0.05


def estimate_logouts(
    login_intervals: DataFrame, service_log: DataFrame, loss_rate: float = 0.02
) -> DataFrame:
    """Return the login intervals with a lost logout, adding `usual_seconds` and `estimated_ts`.

    `login_intervals` comes from `build_login_intervals`. `loss_rate` is the fraction of logouts lost
    while the feed is up. An interval is flagged when the probability of a session lasting that long
    is below `loss_rate`. If the probability of a logout during the next outage exceeds `loss_rate`,
    the estimate falls in that outage (`in_outage`); otherwise it uses the typical duration.
    """
    completed_sessions = login_intervals.filter(
        F.col("logged_out") & (F.col("seconds") > 0)
    )
    duration_stats = materialize(
        completed_sessions.groupBy("character_id").agg(
            F.count("*").alias("sessions"),
            F.avg(F.log("seconds")).alias("mean"),
            F.var_samp(F.log("seconds")).alias("variance"),
        )
    )
    # Weight characters equally so that a stuck client cannot dominate the global statistics.
    global_mean, mean_variance = duration_stats.agg(
        F.avg("mean"), F.avg("variance")
    ).first()
    scale = max(math.sqrt(3 * (mean_variance or 0.0)) / math.pi, _MIN_SPREAD)
    n = F.zeroifnull("sessions")
    location = (n * F.zeroifnull("mean") + _PRIOR_SESSIONS * F.lit(global_mean)) / (
        n + _PRIOR_SESSIONS
    )
    usual_seconds = F.col("usual_seconds")

    def duration_cdf(seconds: Column) -> Column:
        return F.when(
            seconds > 0, 1 / (1 + F.pow(usual_seconds / seconds, 1 / scale))
        ).otherwise(0.0)

    lost_logouts = (
        lookup_join(
            login_intervals.filter(~F.col("logged_out")),
            duration_stats,
            "character_id",
            "left",
        )
        .withColumn("usual_seconds", F.exp(location))
        .filter(duration_cdf(F.col("seconds")) > 1 - loss_rate)
    )
    logout_probabilities = {
        name: duration_cdf(F.least(seconds_between("start_ts", boundary), "seconds"))
        for name, boundary in (("by_outage", "lost_at"), ("by_recovery", "back_at"))
    }
    lost_logouts = _with_next_outage(lost_logouts, service_log).withColumns(
        logout_probabilities
    )
    cdf_at_outage, cdf_at_recovery = map(F.col, logout_probabilities)
    in_outage = cdf_at_recovery - cdf_at_outage > loss_rate
    quantile = F.when(in_outage, (cdf_at_outage + cdf_at_recovery) / 2).otherwise(0.5)
    duration = usual_seconds * F.pow(quantile / (1 - quantile), scale)
    return lost_logouts.select(
        "login_seq",
        "character_id",
        "world_id",
        "start_ts",
        "until",
        "usual_seconds",
        F.timestamp_micros(F.unix_micros("start_ts") + F.floor(duration * 1e6)).alias(
            "estimated_ts"
        ),
        in_outage.alias("in_outage"),
    )


def corrected_online_counts(
    intervals: DataFrame, lost_logouts: DataFrame, scrapes: TimestampIndex
) -> DataFrame:
    """Return the raw `online` count, the overcount (`ghosts`) and their difference per scrape and world."""
    spans = intervals.select(
        "world_id", "start_ts", "until", F.lit("online").alias("kind")
    ).union(lost_logouts.select("world_id", "estimated_ts", "until", F.lit("ghosts")))
    indexed_spans = scrapes.spans(spans, "start_ts", "until")
    return (
        count_covering_spans(indexed_spans, ["world_id", "kind"], "tick", "count")
        .groupBy("world_id", "tick")
        .pivot("kind", ["online", "ghosts"])
        .sum("count")
        .fillna(0, ["ghosts"])
        .join(scrapes.rows, "tick")
        .select(
            "sample_ts",
            "world_id",
            "online",
            "ghosts",
            (F.col("online") - F.col("ghosts")).alias("online_repaired"),
        )
    )


def _with_next_outage(intervals: DataFrame, service_log: DataFrame) -> DataFrame:
    """Add `lost_at` and `back_at` of the first outage that has not ended by `start_ts`.

    An ongoing outage sorts last and is treated as lasting until the end of each login interval.
    """
    outages = find_outages(service_log)
    end_index = TimestampIndex(outages.select("back_at").dropna())
    ticks = end_index.rows.withColumnRenamed("sample_ts", "back_at")
    outages_by_tick = materialize(
        outages.join(ticks, "back_at", "left").fillna(end_index.count, ["tick"])
    )
    return end_index.place(intervals, "start_ts").join(outages_by_tick, "tick", "left")
