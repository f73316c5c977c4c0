"""Forecast each world's hourly population one week ahead.

The forecast is the last week's mean, plus a damped trend, plus a seasonal component: the average
deviation of that hour of the week from the weekly mean. The last seven days of the feed are held
out for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.times import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    MICROSECOND,
    floor_div,
    period_index,
    period_start,
    add_duration,
)
from musterline.operators.events import latest_ingest_ts
from musterline.operators.sessions import build_play_sessions
from musterline.operators.spans import explode_runs, sum_deltas, deltas_to_runs
from musterline.sources.scratch import materialize


def forecast_population(
    events: DataFrame, weeks: int = 3, damping: float = 0.25
) -> DataFrame:
    """Return `actual` and `predicted` open sessions per world at the start of each held-out hour.

    The model uses `weeks` weeks of history before the cutoff. Each hourly count in that history
    depends only on rows ingested by that hour.
    """
    cutoff = (period_index(latest_ingest_ts(events), DAY) + 1) * 24 - HOURS_PER_WEEK

    def ceil_to_hour(ts_column: str) -> Column:
        return F.coalesce(
            period_index(add_duration(ts_column, -MICROSECOND), HOUR) + 1,
            cutoff + HOURS_PER_WEEK,
        )

    session_deltas = explode_records(
        {"step": ceil_to_hour("start_ts"), "change": 1},
        {"step": ceil_to_hour("end_ts"), "change": -1},
    )
    hourly_deltas = materialize(
        build_play_sessions(events)
        .select("world_id", "start_ts", session_deltas)
        .groupBy("world_id", "step")
        .agg(
            F.sum("change").alias("change"),
            period_index(F.min("start_ts"), HOUR).alias("opened"),
        )
    )
    hourly_counts = explode_runs(
        deltas_to_runs(sum_deltas(hourly_deltas, ["world_id"]), ["world_id"]),
        "hour",
        "actual",
    )

    hour = F.col("hour")
    week = F.col("week")
    actual = F.col("actual")
    hours = F.sequence(
        F.greatest("opened", cutoff - weeks * HOURS_PER_WEEK),
        cutoff + HOURS_PER_WEEK - 1,
    )
    series = (
        hourly_deltas.groupBy("world_id")
        .agg(F.min("opened").alias("opened"))
        .filter(F.col("opened") < cutoff)
        .select("world_id", F.explode(hours).alias("hour"))
        .join(hourly_counts, ["world_id", "hour"], "left")
        .withColumns(
            {
                "actual": F.zeroifnull(actual),
                "week": floor_div(hour - cutoff, HOURS_PER_WEEK),
            }
        )
    )

    def weekly_mean(week_offset: int) -> Column:
        return F.avg(F.when(week == week_offset, actual)).over(
            Window.partitionBy("world_id")
        )

    level = weekly_mean(-1) + damping * F.zeroifnull(weekly_mean(-1) - weekly_mean(-2))
    deviation = F.when(
        week < 0, actual - F.avg(actual).over(Window.partitionBy("world_id", week))
    )
    seasonality = F.avg("deviation").over(
        Window.partitionBy("world_id", F.pmod(hour, HOURS_PER_WEEK))
    )
    return (
        series.withColumn("level", level)
        .withColumn("deviation", deviation)
        .withColumn(
            "predicted",
            F.greatest(F.col("level") + F.zeroifnull(seasonality), F.lit(0.0)),
        )
        .filter(week == 0)
        .select(
            "world_id",
            period_start(hour, HOUR).alias("hour_start"),
            "actual",
            "predicted",
        )
    )
