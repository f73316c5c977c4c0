"""Compute renewals of a cache entry with a fixed TTL that cache hits do not extend.

In `seq` order, an event renews the entry if it occurs at least one TTL (`lifetime`) after the last
renewal. Each decision depends on the previous one, so this requires a fold over a character's
events rather than a window function. Timestamps are microseconds in the `at` column and need not
increase with `seq`.

Dropping cache hits never changes the renewals. `get_renewal_candidates` uses this to prune a skewed
character's history in parallel until it is small enough to fold like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.folds import fold_in_chunks
from musterline.functions.times import floor_div
from musterline.operators.skew import get_group_row_limit
from musterline.sources.scratch import materialize

MIN_EPOCH_MICROS = -(2**63)

_CELLS_PER_RANGE = 1024


def renewals(history: Column, initial_expiry: Column, lifetime: Column | int) -> Column:
    """Return the renewal events in a `seq`-ordered array, given the entry's `initial_expiry`."""
    return _accumulate_renewals(
        history, "at", initial_expiry, lifetime, lambda event, expiry: event
    )


def get_renewal_candidates(events: DataFrame, lifetime: Column | int) -> DataFrame:
    """Prune events to a small candidate set per character that yields exactly the same renewals.

    Every event must be able to renew an empty entry. Each pass aggregates events into short time
    buckets (cells), derives time bounds for each renewal from the cells alone, and keeps the events
    within those bounds. Each range is split into the same number of cells for the next pass, so a
    task sees a fixed number of cells per TTL of a character's history, regardless of event count.
    Each pass resolves at least one more renewal, so the loop ends with few events or only renewals.

    If `lifetime` is a column, a character has one entry per value, all handled in the same passes.
    """
    row_limit = get_group_row_limit(events.sparkSession)
    num_cells = min(_CELLS_PER_RANGE, row_limit)
    columns = events.columns
    event_ts = F.col("at")
    ttl = F.col("span")
    events = events.withColumn("span", F.lit(lifetime).cast("bigint"))
    dedup_keys = [name for name in events.columns if name != "seq"]
    join_condition = (
        (F.col("character_id") == F.col("owner"))
        & (ttl == F.col("owner_span"))
        & (floor_div(event_ts, ttl) == F.col("period"))
        & event_ts.between(F.col("earliest"), F.col("latest"))
    )
    max_width = F.greatest(floor_div(ttl, num_cells), F.lit(1))
    width = F.least(
        floor_div(F.col("latest") - F.col("earliest"), num_cells) + 1, max_width
    )

    events, previous_total = (
        events.withColumn("cell", event_ts - F.pmod(event_ts, max_width)),
        None,
    )
    while True:
        events = materialize(
            events.join(materialize(_compute_renewal_bounds(events)), join_condition)
            .groupBy(
                *dedup_keys,
                (event_ts - F.pmod(event_ts - F.col("earliest"), width)).alias("cell"),
            )
            .agg(F.min("seq").alias("seq"))
        )
        event_counts = events.groupBy("character_id").count()
        total, max_count = event_counts.agg(F.sum("count"), F.max("count")).first()
        if total in (None, previous_total) or max_count <= row_limit:
            return events.select(columns)
        previous_total = total


def _compute_renewal_bounds(events: DataFrame) -> DataFrame:
    """Compute lower and upper time bounds for each renewal by folding over the cells twice.

    A cell in which the entry expires may contain an event exactly at expiry, or no event that renews
    it first. These two assumptions give the earliest and latest possible sequences of renewals.
    """
    entry_keys = ["owner", "owner_span"]
    lifetime = F.col("owner_span")
    cell_stats = F.struct(
        F.min("seq").alias("seq"),
        F.min_by("at", "seq").alias("at"),
        F.min("at").alias("start"),
        F.max("at").alias("end"),
    )
    cells = (
        events.withColumnsRenamed({"character_id": "owner", "span": "owner_span"})
        .groupBy(*entry_keys, F.col("cell").alias("cell_start"))
        .agg(cell_stats.alias("cell"))
        .groupBy(*entry_keys)
        .agg(
            F.sort_array(F.collect_list("cell")).alias("cells"),
            F.max("cell.end").alias("end"),
        )
    )

    def build_renewal(cell: Column, expiry: Column) -> Column:
        return F.struct(F.greatest(expiry, cell["at"]).alias("at"))

    def get_renewal_times(time_field: str) -> Column:
        return _accumulate_renewals(
            F.col("cells"), time_field, F.lit(MIN_EPOCH_MICROS), lifetime, build_renewal
        )["at"]

    def build_bounds(earliest: Column, index: Column) -> Column:
        latest = F.least(F.get("late", index), F.get("early", index + 1) - 1, "end")
        return F.struct(earliest.alias("earliest"), latest.alias("latest"))

    periods = F.sequence(
        floor_div(F.col("earliest"), lifetime), floor_div(F.col("latest"), lifetime)
    )
    return (
        cells.select(
            *entry_keys,
            "end",
            get_renewal_times("end").alias("early"),
            get_renewal_times("start").alias("late"),
        )
        .select(*entry_keys, F.inline(F.transform("early", build_bounds)))
        .withColumn("period", F.explode(periods))
    )


def _accumulate_renewals(
    values: Column,
    time_field: str,
    initial_expiry: Column,
    lifetime: Column | int,
    build_renewal: Callable[[Column, Column], Column],
) -> Column:
    """Collect `build_renewal(value, expiry)` for each value with `time_field` at or after expiry.

    Each renewal moves the expiry to its `at` plus `lifetime`.
    """

    def build_state(expiry: Column, collected: Column) -> Column:
        return F.struct(expiry.cast("bigint").alias("due"), collected.alias("found"))

    def update_state(acc: Column, value: Column) -> Column:
        renewal = build_renewal(value, acc["due"])
        new_state = build_state(
            renewal["at"] + lifetime, F.concat(acc["found"], F.array(renewal))
        )
        return F.when(value[time_field] >= acc["due"], new_state).otherwise(acc)

    empty_renewals = F.transform(
        F.slice(values, 1, 0), lambda value: build_renewal(value, initial_expiry)
    )
    return fold_in_chunks(
        values, build_state(initial_expiry, empty_renewals), update_state
    )
