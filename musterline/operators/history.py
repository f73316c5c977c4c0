"""Reconstruct and summarize gauge values at historical scrapes.

Events are first deduplicated to the latest per character and scrape interval. After that, no
character or series has more rows than there are scrapes, regardless of event volume. History is
run-length encoded as runs of scrapes with the same count, and expanded only when samples are needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, Gauge
from musterline.functions.times import (
    HOURS_PER_WEEK,
    MICROSECOND,
    floor_div,
    hour_of_week,
    add_duration,
    utc_day,
)
from musterline.operators.cache import OUTFIT_COLUMNS, outfit_rows
from musterline.operators.directory import filter_affiliated_memberships
from musterline.operators.events import presence_changes
from musterline.operators.gauges import get_outfit_labels, with_faction_world_labels
from musterline.operators.instants import TimestampIndex
from musterline.operators.refresh import get_first_lookups, refresh_schedule
from musterline.operators.sessions import TIME_ORDER
from musterline.operators.skew import lookup_join
from musterline.operators.spans import (
    count_covering_spans,
    explode_runs,
    sum_deltas,
    deltas_to_runs,
    spans_to_deltas,
)
from musterline.sources.scratch import materialize

_FACTION_WORLD_COLUMNS = ("faction_id", "world_id")
_MAX_RUN_LENGTH = 256


def changes_at_scrapes(events: DataFrame, scrapes: TimestampIndex) -> DataFrame:
    """Return the latest login or logout per character and scrape interval."""
    return (
        scrapes.place(presence_changes(events))
        .groupBy("character_id", "tick")
        .agg(F.max(F.struct(*TIME_ORDER, "is_login")).alias("change"))
        .select("character_id", "tick", "change.*")
    )


def lookups_at_scrapes(
    events: DataFrame, profiles: DataFrame, scrapes: TimestampIndex
) -> DataFrame:
    """Return the successful lookups from a cold cache, each with the first scrape at or after it.

    On a character's latest lookup before a scrape, `cached` holds their cache entry at that time.
    """
    character_window = Window.partitionBy("character_id").orderBy(*TIME_ORDER)
    cumulative_window = character_window.rowsBetween(Window.unboundedPreceding, 0)
    cache_entry = F.struct(
        F.last("outfit_id", ignorenulls=True)
        .over(cumulative_window)
        .alias("outfit_id"),
        *[
            F.first(name).over(cumulative_window).alias(name)
            for name in _FACTION_WORLD_COLUMNS
        ],
    )
    is_last_in_tick = ~F.lead("tick").over(character_window).eqNullSafe(F.col("tick"))
    lookups = scrapes.place(refresh_schedule(events, profiles, columns=OUTFIT_COLUMNS))
    return materialize(
        lookups.withColumn("cached", F.when(is_last_in_tick, cache_entry)).drop(
            "ingest_ts"
        )
    )


def build_cached_online_spans(
    changes: DataFrame, lookups: DataFrame, scrapes: TimestampIndex
) -> DataFrame:
    """Return the scrape spans, `tick` to `last`, during which a cached character is online.

    Each span includes the cached outfit, faction and world, so both gauges can reuse it.
    """
    updates = lookups.filter(F.isnotnull("cached")).select(
        "character_id", "tick", "cached.*", F.lit(True).alias("is_cached")
    )
    spans = _build_online_state_spans(scrapes, changes, updates).filter(
        "is_cached AND tick <= last"
    )
    return materialize(
        spans.select("tick", "last", "outfit_id", *_FACTION_WORLD_COLUMNS)
    )


def build_population_runs(
    events: DataFrame,
    profiles: DataFrame,
    factions: DataFrame,
    worlds: DataFrame,
    scrapes: TimestampIndex,
    changes: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the population gauge history, counting each character from their first lookup.

    Pass the result of `changes_at_scrapes` or `build_cached_online_spans` to avoid recomputation.
    """
    if spans is None:
        changes = changes_at_scrapes(events, scrapes) if changes is None else changes
        first_lookups = scrapes.place(
            get_first_lookups(events, profiles, _FACTION_WORLD_COLUMNS), name="known"
        )
        eligible_spans = (
            _build_online_spans(changes, scrapes)
            .join(
                with_faction_world_labels(first_lookups, factions, worlds),
                "character_id",
            )
            .withColumn("tick", F.greatest("tick", "known"))
        )
    else:
        eligible_spans = with_faction_world_labels(spans, factions, worlds)
    labels = POPULATION_GAUGE.labels
    return deltas_to_runs(spans_to_deltas(eligible_spans, labels, "tick"), labels)


def build_outfit_runs(
    events: DataFrame,
    profiles: DataFrame,
    factions: DataFrame,
    worlds: DataFrame,
    scrapes: TimestampIndex,
    changes: DataFrame | None = None,
    lookups: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the outfit gauge history, using only the cache state as of each scrape.

    Pass the result of `changes_at_scrapes`, `lookups_at_scrapes` or `build_cached_online_spans`
    to avoid recomputation.
    """
    changes = changes_at_scrapes(events, scrapes) if changes is None else changes
    lookups = (
        lookups_at_scrapes(events, profiles, scrapes) if lookups is None else lookups
    )
    spans = (
        build_cached_online_spans(changes, lookups, scrapes) if spans is None else spans
    )
    outfits = get_outfit_labels(
        outfit_rows(lookups, ["seq"], "tick"), factions, worlds, "tick"
    )
    labels = F.struct(*OUTFIT_GAUGE.labels).alias("labels")
    outfits = materialize(
        outfits.select("outfit_id", F.col("tick").alias("known"), labels)
    )
    # Labels can be long, so use each series' smallest outfit id as its key until the final join.
    series = outfits.groupBy("labels").agg(F.min("outfit_id").alias("series"))
    outfit_to_series = materialize(outfits.join(series, "labels").drop("labels"))
    member_spans = lookup_join(
        filter_affiliated_memberships(spans), outfit_to_series, "outfit_id"
    )
    eligible_spans = member_spans.withColumn("tick", F.greatest("tick", "known"))
    runs = deltas_to_runs(
        spans_to_deltas(eligible_spans, ["series"], "tick"), ["series"]
    )
    return runs.join(series, "series", "left").select(
        "labels.*", "first", "last", "level"
    )


def expand_gauge_runs(
    runs: DataFrame, gauge: Gauge, scrapes: TimestampIndex
) -> DataFrame:
    """Expand a gauge's runs into rows of `sample_ts`, labels and `online`, for counts above 0."""
    return (
        explode_runs(runs, "tick", "online")
        .join(scrapes.rows, "tick")
        .select("sample_ts", *gauge.labels, "online")
    )


def build_backfill_lines(
    runs_by_gauge: Mapping[Gauge, DataFrame], scrapes: TimestampIndex
) -> DataFrame:
    """Split runs into bounded chunks within a UTC `day`, for `sample_line` to render.

    Each chunk has one `series` and `online` count, and a sorted `times` array with an entry per line.
    """
    series_runs = [
        runs.select(gauge.series().alias("series"), "first", "last", "level")
        for gauge, runs in runs_by_gauge.items()
    ]

    def get_page_index(tick_column: str) -> Column:
        return floor_div(F.col(tick_column), _MAX_RUN_LENGTH)

    pages = scrapes.rows.groupBy(
        get_page_index("tick").alias("page"), utc_day("sample_ts").alias("day")
    ).agg(
        F.min("tick").alias("opens"),
        F.max("tick").alias("closes"),
        F.sort_array(F.collect_list("sample_ts")).alias("times"),
    )
    start = F.greatest("first", "opens")
    end = F.least("last", "closes")
    length = F.greatest(end - start + 1, F.lit(0)).cast("int")
    timestamps = F.slice("times", (start - F.col("opens") + 1).cast("int"), length)
    return (
        materialize(reduce(DataFrame.union, series_runs))
        .withColumn(
            "page",
            F.explode(F.sequence(get_page_index("first"), get_page_index("last"))),
        )
        .join(scrapes.as_lookup(pages), "page")
        .filter(start <= end)
        .select(
            "day", "series", F.col("level").alias("online"), timestamps.alias("times")
        )
    )


def summarize_daily(
    runs: DataFrame, gauge: Gauge, scrapes: TimestampIndex
) -> DataFrame:
    """Aggregate runs into the daily minimum, mean and maximum of each series.

    A scrape without a sample counts as 0. Runs are split at midnight, not expanded to samples.
    """
    days = scrapes.rows.select("tick", utc_day("sample_ts").alias("day"))
    day_bounds = days.groupBy("day").agg(
        F.min("tick").alias("opens"),
        F.max("tick").alias("closes"),
        F.count("*").alias("scrapes"),
    )
    total_scrapes = F.col("scrapes")
    covered_scrapes = F.least("last", "closes") - F.greatest("first", "opens") + 1
    return (
        runs.join(days.toDF("first", "first_day"), "first")
        .join(days.toDF("last", "last_day"), "last")
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .join(materialize(day_bounds), "day")
        .groupBy("day", *gauge.labels, "scrapes")
        .agg(
            F.sum(covered_scrapes).alias("scrapes_online"),
            F.when(F.sum(covered_scrapes) == total_scrapes, F.min("level"))
            .otherwise(0)
            .alias("min_online"),
            (F.sum(covered_scrapes * F.col("level")) / total_scrapes).alias(
                "avg_online"
            ),
            F.max("level").alias("max_online"),
        )
    )


def compute_series_churn(daily: DataFrame, gauge: Gauge) -> DataFrame:
    """Count the total, new and returning series per day in the output of `summarize_daily`."""
    day = F.col("day")
    days_since_last_seen = F.datediff(
        day, F.lag(day).over(Window.partitionBy(*gauge.labels).orderBy(day))
    )
    return (
        daily.withColumn("away", days_since_last_seen)
        .groupBy(day)
        .agg(
            F.count("*").alias("series"),
            F.count_if(F.col("away").isNull()).alias("new_series"),
            F.count_if(F.col("away") > 1).alias("returning_series"),
            F.sum("scrapes_online").alias("samples"),
        )
    )


def count_misattributed_members(
    events: DataFrame, profiles: DataFrame, scrapes: TimestampIndex
) -> DataFrame:
    """Count online characters per scrape whose cached outfit is `right`, `wrong` or `missing`.

    The cache starts empty and is compared with the directory as of each scrape.
    """
    lookups = refresh_schedule(events, profiles, columns=["outfit_id"])
    versions = profiles.withColumnsRenamed(
        {"valid_from": "ingest_ts", "version_id": "seq", "outfit_id": "actual"}
    )
    spans = _build_online_state_spans(
        scrapes,
        changes_at_scrapes(events, scrapes),
        _get_latest_per_tick(scrapes.place(lookups), "outfit_id"),
        _get_latest_per_tick(scrapes.place(versions), "actual"),
    )
    cached_outfit_id = F.col("outfit_id")
    match_status = (
        F.when(cached_outfit_id.isNull(), "missing")
        .when(cached_outfit_id == F.col("actual"), "right")
        .otherwise("wrong")
    )
    classified_spans = spans.withColumn("verdict", match_status)
    return (
        count_covering_spans(classified_spans, ["verdict"], "tick", "characters")
        .join(scrapes.rows, "tick")
        .select("sample_ts", "verdict", "characters")
    )


def faction_balance(population: DataFrame) -> DataFrame:
    """Compute each faction's daily share of its server and how often it was strictly the largest."""
    scrape_window = Window.partitionBy("day", "server", "sample_ts")
    rank_window = scrape_window.orderBy("online")
    factions_at_or_above = F.count("*").over(
        rank_window.rangeBetween(0, Window.unboundedFollowing)
    )
    shares = population.withColumn("day", utc_day("sample_ts")).withColumns(
        {
            "share": F.col("online") / F.sum("online").over(scrape_window),
            "leads": factions_at_or_above == 1,
            "counts_instant": F.row_number().over(rank_window) == 1,
        }
    )
    total_scrapes = F.sum("instants").over(Window.partitionBy("day", "server"))
    return (
        shares.groupBy("day", "server", "faction")
        .agg(
            F.count_if("counts_instant").alias("instants"),
            F.sum("share").alias("shares"),
            F.max("share").alias("max_share"),
            F.count_if("leads").alias("scrapes_led"),
        )
        .select(
            "day",
            "server",
            "faction",
            total_scrapes.alias("scrapes"),
            (F.col("shares") / total_scrapes).alias("avg_share"),
            "max_share",
            "scrapes_led",
        )
    )


def prime_time_profile(population: DataFrame, scrapes: TimestampIndex) -> DataFrame:
    """Compute each server's mean and peak population per weekday (1 is Monday) and hour."""
    slot = hour_of_week("sample_ts").alias("slot")
    scrapes_per_slot = scrapes.rows.groupBy(slot).agg(F.count("*").alias("scrapes"))
    online_stats = F.struct(
        F.sum("online").alias("total"), F.max("online").alias("peak")
    )
    slot_stats = F.try_element_at("week", F.col("slot"))
    return (
        population.groupBy("server", "sample_ts")
        .agg(F.sum("online").alias("online"))
        .groupBy("server", slot)
        .agg(online_stats.alias("seen"))
        .groupBy("server")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "seen"))).alias("week"))
        .withColumn(
            "slot",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_WEEK - 1))),
        )
        .select("server", "slot", slot_stats.alias("seen"))
        .join(scrapes_per_slot, "slot")
        .select(
            "server",
            (floor_div(F.col("slot"), 24) + 1).cast("int").alias("weekday"),
            (F.col("slot") % 24).cast("int").alias("hour_of_day"),
            "scrapes",
            (F.zeroifnull("seen.total") / F.col("scrapes")).alias("avg_online"),
            F.zeroifnull("seen.peak").alias("max_online"),
        )
    )


def restart_undercount(
    events: DataFrame, scrapes: TimestampIndex, starts: TimestampIndex
) -> DataFrame:
    """Compare each scrape's true online count with the count seen since the tracker last started."""

    def with_run_number(df: DataFrame, ts: str) -> DataFrame:
        """Add `run`, the number of tracker starts at or before `ts`."""
        shifted = df.withColumn("_just_after", add_duration(ts, MICROSECOND))
        return starts.place(shifted, "_just_after", "run").drop("_just_after")

    run_starts = starts.rows.select(
        (F.col("tick") + 1).alias("run"), F.col("sample_ts").alias("started_at")
    )
    samples = with_run_number(scrapes.rows, "sample_ts").join(run_starts, "run", "left")
    run_ends = materialize(samples.groupBy("run").agg(F.max("tick").alias("run_end")))

    last_seen_tick = F.least("last", F.coalesce("run_end", F.lit(-1)))
    views = explode_records(
        {"view": "online_true", "last": F.col("last")},
        {"view": "online_seen", "last": last_seen_tick},
    )
    spans = (
        with_run_number(
            _build_online_spans(changes_at_scrapes(events, scrapes), scrapes),
            "ingest_ts",
        )
        .join(run_ends, "run", "left")
        .select("tick", views)
    )
    counts = (
        count_covering_spans(spans, ["view"], "tick", "online")
        .groupBy("tick")
        .pivot("view", ["online_true", "online_seen"])
        .sum("online")
    )
    true_count = F.zeroifnull("online_true")
    seen_count = F.zeroifnull("online_seen")
    return samples.join(counts, "tick", "left").select(
        "sample_ts",
        "started_at",
        true_count.alias("online_true"),
        seen_count.alias("online_seen"),
        (true_count - seen_count).alias("missed"),
    )


def _build_online_spans(changes: DataFrame, scrapes: TimestampIndex) -> DataFrame:
    """Return each login with the scrape span, `tick` to `last`, in which it is the latest change."""
    return changes.withColumn("last", _span_end_tick(scrapes)).filter("is_login")


def _get_latest_per_tick(df: DataFrame, column: str) -> DataFrame:
    latest_value = F.max_by(column, F.when(F.isnotnull(column), F.struct(*TIME_ORDER)))
    return df.groupBy("character_id", "tick").agg(latest_value.alias(column))


def _build_online_state_spans(
    scrapes: TimestampIndex, changes: DataFrame, *updates: DataFrame
) -> DataFrame:
    """Return the scrape spans, `tick` to `last`, in which a character is online with constant state.

    Each DataFrame in `updates` has at most one row per `character_id` and `tick`; its other columns
    are forward-filled. When several inputs share a tick, all spans but the last are empty.
    """
    merged = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        updates,
        changes.select("character_id", "tick", "is_login"),
    )
    state_columns = merged.drop("character_id", "tick").columns
    cumulative_window = _character_window().rowsBetween(Window.unboundedPreceding, 0)
    return merged.select(
        "tick",
        _span_end_tick(scrapes).alias("last"),
        *[
            F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in state_columns
        ],
    ).filter("is_login")


def _character_window() -> WindowSpec:
    return Window.partitionBy("character_id").orderBy("tick")


def _span_end_tick(scrapes: TimestampIndex) -> Column:
    return F.coalesce(F.lead("tick").over(_character_window()) - 1, scrapes.last_tick)
