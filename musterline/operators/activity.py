"""Player activity metrics: active characters, cohort retention and hourly login anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.times import (
    DAY,
    HOUR,
    from_epoch_day,
    period_index,
    period_start,
    utc_week,
)
from musterline.operators.directory import NO_OUTFIT, resolve_profiles
from musterline.operators.events import latest_ingest_ts, logins
from musterline.operators.spans import count_covering_spans
from musterline.sources.scratch import materialize

_BASELINE_DAYS = 7


def rolling_active_characters(
    events: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new characters and distinct characters active in the last N days, per world and day.

    A login day keeps its character active for N days or until their next login day, whichever is
    sooner. Those spans never overlap, so counting them is an exact distinct count.
    """
    login_events = logins(events)
    latest_day = period_index(latest_ingest_ts(login_events), DAY)
    day = F.col("day")
    day_window = Window.partitionBy("world_id", "character_id").orderBy("day")
    is_new = F.col("previous_day").isNull()
    span_ends = {
        **{
            f"active_{n}d": F.least(day + n - 1, F.col("next_day") - 1, latest_day)
            for n in windows
        },
        "newcomers": F.when(is_new, day),
    }
    # `ever_seen` spans cover every day since the world's first login, so inactive days get a row too.
    spans = [
        {"measure": name, "last": end_day}
        for name, end_day in (
            span_ends | {"ever_seen": F.when(is_new, latest_day)}
        ).items()
    ]
    activity_spans = (
        login_events.select(
            "world_id", "character_id", period_index("ingest_ts", DAY).alias("day")
        )
        .distinct()
        .withColumns(
            {
                "previous_day": F.lag(day).over(day_window),
                "next_day": F.lead(day).over(day_window),
            }
        )
        .select("world_id", "day", explode_records(*spans))
    )
    return (
        count_covering_spans(
            activity_spans, ["world_id", "measure"], "day", "characters"
        )
        .groupBy("world_id", from_epoch_day(day).alias("day"))
        .pivot("measure", list(span_ends))
        .sum("characters")
        .fillna(0)
    )


def retention_cohorts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute weekly retention by first-login week and whether the character was in an outfit then."""
    login_events = logins(events)

    def weeks_since_cohort(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    characters = login_events.groupBy("character_id").agg(
        F.min("ingest_ts").alias("ingest_ts"),
        F.collect_set(utc_week("ingest_ts")).alias("weeks"),
    )
    cohort_keys = ["cohort_week", "in_outfit"]
    cohort_activity = (
        resolve_profiles(
            characters,
            profiles,
            ["outfit_id"],
            identity=(),
            keep_unfound=True,
            few_per_character=True,
        )
        .select(
            utc_week("ingest_ts").alias("cohort_week"),
            (F.coalesce("outfit_id", F.lit(NO_OUTFIT)) != NO_OUTFIT).alias("in_outfit"),
            F.explode("weeks").alias("week"),
        )
        .groupBy(*cohort_keys, weeks_since_cohort(F.col("week")).alias("week_no"))
        .count()
        .groupBy(*cohort_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_no", "count"))).alias(
                "by_week"
            )
        )
    )
    week_offsets = F.sequence(
        F.lit(0), weeks_since_cohort(utc_week(latest_ingest_ts(login_events)))
    )
    cohort_size = F.try_element_at("by_week", F.lit(0))
    active_count = F.zeroifnull(F.try_element_at("by_week", F.col("week_no")))
    return cohort_activity.withColumn("week_no", F.explode(week_offsets)).select(
        *cohort_keys,
        "week_no",
        cohort_size.alias("cohort_size"),
        active_count.alias("active"),
        (active_count / cohort_size).alias("retention"),
    )


def login_anomalies(events: DataFrame, factor: int = 2, margin: int = 10) -> DataFrame:
    """Compare each world's hourly logins with the median for that hour over the previous seven days.

    `verdict` is `surge` if logins exceed `factor * baseline + margin`, and `drop` in the reverse case.
    """
    counts = materialize(
        logins(events)
        .groupBy("world_id", period_index("ingest_ts", HOUR).alias("hour"))
        .agg(F.count_distinct("seq").alias("logins"))
    )
    first_hour, last_hour = (
        F.lit(hour).cast("bigint")
        for hour in counts.agg(F.min("hour"), F.max("hour")).first()
    )
    same_hour_window = Window.partitionBy(
        "world_id", F.pmod("hour", F.lit(24))
    ).orderBy("hour")
    previous_counts = F.collect_list("logins").over(
        same_hour_window.rowsBetween(-_BASELINE_DAYS, -1)
    )
    count = F.col("logins")
    baseline = F.col("baseline")
    verdict = (
        F.when(count > factor * baseline + margin, "surge")
        .when(baseline > factor * count + margin, "drop")
        .otherwise("normal")
    )
    return (
        counts.select("world_id")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .join(counts, ["world_id", "hour"], "left")
        .withColumn("logins", F.zeroifnull(count))
        .withColumn(
            "baseline", F.get(F.sort_array(previous_counts), _BASELINE_DAYS // 2)
        )
        .filter(F.col("hour") >= first_hour + 24 * _BASELINE_DAYS)
        .select(
            "world_id",
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            "logins",
            "baseline",
            verdict.alias("verdict"),
        )
    )
