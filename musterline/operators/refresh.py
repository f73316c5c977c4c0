"""Determine which events trigger a directory lookup.

In `seq` order, an event triggers a lookup unless the character's membership was refreshed less than
one TTL earlier. A lookup that finds a profile refreshes the membership. There is no negative
caching: if no profile is found, the next event retries the lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.arrays import struct_array, explode_records
from musterline.functions.times import HOUR, to_micros
from musterline.operators.directory import (
    PROFILE_COLUMNS,
    get_first_known_times,
    resolve_profiles,
)
from musterline.operators.events import lookup_candidates
from musterline.operators.renewals import (
    MIN_EPOCH_MICROS,
    get_renewal_candidates,
    renewals,
)
from musterline.operators.skew import HeavyKeys, lookup_join
from musterline.operators.timeline import Timeline, previous_non_null
from musterline.sources.scratch import materialize

# How long a cached membership counts as fresh.
CACHE_TTL = timedelta(days=2)


def refresh_schedule(
    events: DataFrame,
    profiles: DataFrame,
    memberships: DataFrame | None = None,
    ttl: timedelta = CACHE_TTL,
    *,
    columns: Sequence[str] = PROFILE_COLUMNS,
    with_failures: bool = False,
) -> DataFrame:
    """Return `seq, ingest_ts, character_id` for each lookup, plus the matched profile's `columns`.

    The cache is initialized from `memberships`, or starts empty. Lookups that find no profile are
    dropped, or returned with null `columns` if `with_failures` is set.
    """
    ttl_micros = _ttl_micros(ttl)
    candidates = _to_epoch_micros(lookup_candidates(events))
    thresholds = _get_refresh_thresholds(profiles, memberships, ttl_micros)
    heavy_keys = HeavyKeys.find(candidates, "character_id")

    bounded_events = heavy_keys.within_limit(candidates)
    if heavy_keys:
        thresholds = materialize(thresholds)
        heavy_events = materialize(
            heavy_keys.join_beyond_limit(candidates, thresholds, "left")
        )
        renewable = heavy_events.filter(F.col("at") >= F.col("due_from")).select(
            candidates.columns
        )
        renewal_candidates = get_renewal_candidates(renewable, ttl_micros)
        bounded_events = bounded_events.unionByName(renewal_candidates)

    histories = _collect_event_histories(bounded_events).join(
        thresholds, "character_id", "left"
    )
    lookups = resolve_profiles(
        _extract_lookups(histories, ttl_micros, with_failures),
        profiles,
        columns,
        keep_unfound=with_failures,
        few_per_character=True,
    )
    if heavy_keys and with_failures:
        first_successes = renewal_candidates.groupBy("character_id").agg(
            F.min("seq").alias("first_found")
        )
        failures = heavy_keys.join_beyond_limit(
            heavy_events, first_successes, "left"
        ).filter(_is_failed_lookup(F.col("seq"), F.col("at"), F.col("first_found")))
        lookups = lookups.unionByName(
            _from_epoch_micros(failures).distinct(), allowMissingColumns=True
        )
    return lookups


def throttle_events(events: DataFrame, key: str, interval_micros: int) -> DataFrame:
    """Keep events with `at` at least `interval_micros` after the last kept, per `key` by `seq`."""
    column_mapping = {key: "character_id", "character_id": key}

    def swap_key_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*[column_mapping.get(name, name) for name in df.columns])

    events = swap_key_columns(events)
    heavy_keys = HeavyKeys.find(events, "character_id")
    bounded_events = heavy_keys.within_limit(events)
    if heavy_keys:
        bounded_events = bounded_events.unionByName(
            get_renewal_candidates(heavy_keys.beyond_limit(events), interval_micros)
        )
    throttled = renewals(F.col("history"), F.lit(MIN_EPOCH_MICROS), interval_micros)
    return swap_key_columns(
        _collect_event_histories(bounded_events).select(
            "character_id", F.inline(throttled)
        )
    )


def get_first_lookups(
    events: DataFrame, profiles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each character's first successful lookup, starting from an empty cache.

    This lookup sets the character's stored name, faction and world, and is independent of the TTL.
    """
    first_lookups = (
        lookup_join(
            lookup_candidates(events), get_first_known_times(profiles), "character_id"
        )
        .filter(F.col("ingest_ts") >= F.col("known_from"))
        .groupBy("character_id")
        .agg(F.min("seq").alias("seq"), F.min_by("ingest_ts", "seq").alias("ingest_ts"))
    )
    return resolve_profiles(first_lookups, profiles, columns, few_per_character=True)


def compare_ttls(
    events: DataFrame, profiles: DataFrame, ttl_hours: Sequence[int] = (6, 24, 48, 168)
) -> DataFrame:
    """Count `hits`, `found` and `failed` lookups, and `wrong_hits` for each cache TTL.

    A hit is wrong when the cached outfit differs from what the directory would have returned. All
    TTLs start from an empty cache and share the same passes over the events. Each character is
    resolved, folded and counted after one shuffle; only heavy keys are materialized and split.
    """
    ttl_micros_by_hours = {hours: _ttl_micros(hours * HOUR) for hours in ttl_hours}
    candidates = lookup_candidates(events)
    heavy_keys = HeavyKeys.find(candidates, "character_id")
    resolve_outfits = partial(
        resolve_profiles, columns=["outfit_id"], keep_unfound=True
    )

    resolved_events = resolve_outfits(
        heavy_keys.within_limit(candidates),
        heavy_keys.within_limit(profiles),
        few_per_character=True,
    )
    outcome_counts = _count_outcomes_per_character(
        _to_epoch_micros(resolved_events, "outfit_id"), ttl_micros_by_hours
    )
    if heavy_keys:
        resolved_events = resolve_outfits(
            materialize(heavy_keys.beyond_limit(candidates)),
            heavy_keys.beyond_limit(profiles),
        )
        heavy_events = materialize(_to_epoch_micros(resolved_events, "outfit_id"))
        outcome_counts = outcome_counts.unionByName(
            _count_outcomes_for_heavy_keys(heavy_events, ttl_micros_by_hours)
        )

    def sum_outcomes(hours: int) -> dict[str, Column | int]:
        event_count, found, failed, wrong_hits = (
            F.zeroifnull(F.sum(F.when(F.col("ttl_hours") == hours, F.col(name))))
            for name in ("events", "found", "failed", "wrong_hits")
        )
        return {
            "ttl_hours": hours,
            "hits": event_count - found - failed,
            "found": found,
            "failed": failed,
            "wrong_hits": wrong_hits,
        }

    return outcome_counts.agg(
        struct_array(*map(sum_outcomes, ttl_micros_by_hours)).alias("rows")
    ).select(F.inline("rows"))


def _count_outcomes_per_character(
    resolved_events: DataFrame, ttl_micros_by_hours: Mapping[int, int]
) -> DataFrame:
    """Count `events, found, failed, wrong_hits` per character and TTL."""
    history = F.col("history")
    first_success_seq = F.get("renewable", 0)["seq"]
    renewable = F.filter(history, lambda event: event["outfit_id"].isNotNull())
    failures = F.filter(
        history,
        lambda event: first_success_seq.isNull() | (event["seq"] < first_success_seq),
    )
    # Events with a null `seq` sort first, matching `Timeline` ordering.
    return (
        _collect_event_histories(
            resolved_events.withColumn(
                "seq", F.coalesce("seq", F.lit(MIN_EPOCH_MICROS))
            )
        )
        .withColumn("renewable", renewable)
        .withColumn("failed", F.size(failures))
        .select("*", _explode_ttls(ttl_micros_by_hours))
        .withColumn(
            "writes",
            renewals(F.col("renewable"), F.lit(MIN_EPOCH_MICROS), F.col("lifetime")),
        )
        .select(
            "ttl_hours",
            F.size(history).alias("events"),
            F.size("writes").alias("found"),
            "failed",
            _count_wrong_hits(history, F.col("writes")).alias("wrong_hits"),
        )
    )


def _count_wrong_hits(history: Column, cache_writes: Column) -> Column:
    """Count events whose outfit differs from the latest cache write at or before them."""

    def build_counts(write_count: Column, wrong_count: Column) -> Column:
        return F.struct(write_count.alias("written"), wrong_count.alias("wrong"))

    def update_counts(acc: Column, event: Column) -> Column:
        is_write = event["seq"] == F.get(cache_writes, acc["written"])["seq"]
        write_count = acc["written"] + F.when(is_write, 1).otherwise(0)
        is_wrong = (
            event["outfit_id"] != F.get(cache_writes, write_count - 1)["outfit_id"]
        )
        return build_counts(
            write_count, acc["wrong"] + F.when(is_wrong, 1).otherwise(0)
        )

    has_outfit_change = F.array_min(history["outfit_id"]) != F.array_max(
        history["outfit_id"]
    )
    counts = F.aggregate(history, build_counts(F.lit(0), F.lit(0)), update_counts)
    return F.when(has_outfit_change, counts["wrong"]).otherwise(0)


def _count_outcomes_for_heavy_keys(
    resolved_events: DataFrame, ttl_micros_by_hours: Mapping[int, int]
) -> DataFrame:
    """Return summed `_count_outcomes_per_character` metrics for keys too large for one task."""
    ttl_settings = _explode_ttls(ttl_micros_by_hours)
    renewable = resolved_events.filter(F.col("outfit_id").isNotNull())
    renewal_candidates = get_renewal_candidates(
        renewable.select("*", ttl_settings), F.col("lifetime")
    )
    successful_lookups = renewals(
        F.col("history"), F.lit(MIN_EPOCH_MICROS), F.col("lifetime")
    )
    cache_writes = materialize(
        _collect_event_histories(renewal_candidates.select(resolved_events.columns))
        .select("*", ttl_settings)
        .select("character_id", "ttl_hours", F.inline(successful_lookups))
    )

    # A cache write sorts before the event that triggered it, so that event is never a wrong hit.
    event_rank = max(ttl_micros_by_hours) + 1
    cached_cols = {hours: f"cached_{hours}" for hours in ttl_micros_by_hours}
    rank = F.col("ttl_hours")
    outfit = F.col("outfit_id")
    resolved_events = resolved_events.withColumn("ttl_hours", F.lit(event_rank))
    events_and_writes = resolved_events.unionByName(cache_writes).drop("at")
    scanned = Timeline.measure(
        resolved_events, "character_id", ["seq", "ttl_hours"]
    ).scan(
        events_and_writes.withColumns(
            {name: F.when(rank == hours, outfit) for hours, name in cached_cols.items()}
        ),
        **{name: previous_non_null(name) for name in cached_cols.values()},
    )

    def count_outcomes(hours: int) -> dict[str, Column | int]:
        is_event = rank == event_rank
        cached_outfit = F.col(cached_cols[hours])
        return {
            "ttl_hours": hours,
            "events": F.count_if(is_event),
            "found": F.count_if(rank == hours),
            "failed": F.count_if(is_event & cached_outfit.isNull()),
            "wrong_hits": F.count_if(is_event & (outfit != cached_outfit)),
        }

    return scanned.agg(
        struct_array(*map(count_outcomes, ttl_micros_by_hours)).alias("rows")
    ).select(F.inline("rows"))


def _explode_ttls(ttl_micros_by_hours: Mapping[int, int]) -> Column:
    return explode_records(
        *[
            {"ttl_hours": hours, "lifetime": micros}
            for hours, micros in ttl_micros_by_hours.items()
        ]
    )


def _ttl_micros(ttl: timedelta) -> int:
    if ttl <= timedelta(0):
        raise ValueError("the cache lifetime must be positive")
    return to_micros(ttl)


def _get_refresh_thresholds(
    profiles: DataFrame, memberships: DataFrame | None, ttl_micros: int
) -> DataFrame:
    """Return each character's cache expiry, first profile time and the later of the two."""
    thresholds = get_first_known_times(profiles).withColumn(
        "known_from", F.unix_micros("known_from")
    )
    if memberships is None:
        thresholds = thresholds.withColumn("stale_from", F.lit(MIN_EPOCH_MICROS))
    else:
        expiry = (F.unix_micros("updated") + ttl_micros).alias("stale_from")
        thresholds = thresholds.join(
            memberships.select("character_id", expiry), "character_id", "full"
        )
    due_from = F.when(
        F.col("known_from").isNotNull(), F.greatest("known_from", "stale_from")
    )
    return thresholds.withColumn("due_from", due_from)


def _extract_lookups(
    histories: DataFrame, ttl_micros: int, with_failures: bool
) -> DataFrame:
    """Extract lookups from event histories already joined to `_get_refresh_thresholds`."""
    lookups = renewals(F.col("history"), F.col("due_from"), ttl_micros)
    if with_failures:
        histories = histories.withColumn("found", lookups)
        first_success_seq = F.get("found", 0)["seq"]
        failures = F.filter(
            "history",
            lambda event: _is_failed_lookup(
                event["seq"], event["at"], first_success_seq
            ),
        )
        lookups = F.concat(failures, "found")
    # With a plain column here, Spark would infer a non-empty filter that re-evaluates the fold.
    return _from_epoch_micros(histories.select("character_id", F.inline(lookups)))


def _is_failed_lookup(
    seq: Column, ingest_micros: Column, first_success_seq: Column
) -> Column:
    """Check for a cache miss before the first success. Later lookups always find a profile."""
    is_stale = ingest_micros >= F.coalesce("stale_from", F.lit(MIN_EPOCH_MICROS))
    return is_stale & (first_success_seq.isNull() | (seq < first_success_seq))


def _collect_event_histories(events: DataFrame) -> DataFrame:
    """Collect each character's events in `seq` order. Events of heavy keys must be pruned first."""
    event = F.struct(
        "seq", *[name for name in events.columns if name not in ("character_id", "seq")]
    )
    # Partial aggregation does not shrink `collect_list` data, so shuffle the raw rows instead.
    return (
        events.repartition("character_id")
        .groupBy("character_id")
        .agg(F.sort_array(F.collect_list(event)).alias("history"))
    )


def _to_epoch_micros(events: DataFrame, *extra_cols: str) -> DataFrame:
    return events.select(
        "character_id", "seq", F.unix_micros("ingest_ts").alias("at"), *extra_cols
    )


def _from_epoch_micros(events: DataFrame) -> DataFrame:
    return events.select(
        "seq", F.timestamp_micros("at").alias("ingest_ts"), "character_id"
    )
