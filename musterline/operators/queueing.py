"""Parallel simulation of a queue that deduplicates characters and flushes a batch when full.

Whether a sighting (a lookup candidate) is enqueued depends on the last batch boundary, and thus on
all earlier sightings. Most are enqueued regardless of that boundary, because a full batch of other
characters has been seen since their character last appeared. These only need to be counted. Only
the remaining, "contested" sightings are evaluated sequentially.

There can still be many contested sightings. However, the queue always holds the most recently seen
characters, so its length is the only unknown at any point. The sightings are split into blocks, and
each block computes its enqueue count for every possible initial queue length. A prefix scan over
these small lookup tables then gives each block its actual initial state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.folds import fold_in_chunks
from musterline.functions.times import floor_div
from musterline.operators.skew import get_group_row_limit
from musterline.sources.scratch import materialize

_MAX_BLOCKS_PER_TASK = 1024
# Length, in batches, of the lookback segment searched for a full batch of distinct characters.
_BATCHES_PER_SEGMENT = 3


def queue_up(sightings: DataFrame, size: int, blocks: int) -> tuple[DataFrame, bool]:
    """Return the enqueued sightings with a zero-based `rank`, and whether the result is final.

    `sightings` are ordered by `place` and split into at most `blocks` runs of bounded length,
    identified by `block`. They must have `character_id`, `ingest_ts`, `known_from` and
    `may_be_answered`; other columns pass through.

    If a character is enqueued before `known_from` and their batch is flushed at or after it, the
    lookup succeeds and they are not enqueued again; `may_be_answered` must be true for their later
    sightings. This is detected only if the contested sightings fit in one block. Otherwise the
    result is not final: it is correct up to the first later sighting of such a character, which
    the caller must remove.
    """
    if blocks == 1:
        decisions = _judged(sightings.withColumn("gap", F.lit(0)), size, blocks)
        return decisions.filter("joins").select(*sightings.columns, "rank"), True

    anchored = materialize(_with_anchor(sightings.repartition(blocks, "block"), size))
    is_contested = F.col("anchor") == F.col("place")
    row_limit = get_group_row_limit(anchored.sparkSession)
    contested = anchored.filter(is_contested).select(
        "block", "place", "character_id", "ingest_ts", "known_from", "gap"
    )
    merge_factor = blocks
    if contested.count() > row_limit:
        merge_factor = max(
            1,
            row_limit
            // contested.groupBy("block").count().agg(F.max("count")).first()[0],
        )
    contested = contested.withColumn("block", floor_div(F.col("block"), merge_factor))
    decisions = _judged(contested, size, -(-blocks // merge_factor))
    rank_offset = F.when(is_contested, 0).otherwise(
        F.col("joins").cast("int") + F.col("gap")
    )
    enqueued = (
        anchored.join(
            decisions.selectExpr("place AS anchor", "rank", "joins"), "anchor", "left"
        )
        .filter(~is_contested | F.col("joins"))
        .select(*sightings.columns, (F.col("rank") + rank_offset).alias("rank"))
    )
    return enqueued, merge_factor >= blocks


def _with_anchor(sightings: DataFrame, size: int) -> DataFrame:
    """Add `anchor` (the latest contested `place`) and `gap` (rows since the previous anchor).

    A flush is guaranteed after `size` sightings flagged `is_new`. A sighting is contested if fewer
    than that separate it from another sighting of its character or from a block boundary, or if it
    can affect whether a lookup succeeds for a character enqueued before their `known_from`.
    """
    character_id = F.col("character_id")
    ts = F.col("ingest_ts")
    known_from = F.col("known_from")
    seen_count = F.col("seen")
    row_number = F.col("no")
    is_contested = F.col("is_contested")
    character_window = Window.partitionBy("block", character_id).orderBy("place")
    block_window = Window.partitionBy("block").orderBy("place")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    seen_window = Window.partitionBy("block").orderBy(seen_count)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    new_count = F.count_if("is_new")
    future_known_from = F.when(ts < known_from, known_from)
    contested_condition = (
        (row_number == 1)
        | (seen_count - F.lag(seen_count, 1, 0).over(character_window) < size)
        | (
            F.coalesce(F.lead(seen_count).over(character_window), "end") - seen_count
            < size
        )
        | (future_known_from <= F.max(ts).over(seen_window.rangeBetween(0, size)))
        | (F.min(future_known_from).over(seen_window.rangeBetween(-size, 0)) <= ts)
        | F.col("may_be_answered")
    )
    return (
        _with_is_new_flag(sightings, size)
        .withColumns(
            {"seen": new_count.over(running_window), "end": new_count.over(full_window)}
        )
        .withColumn("is_contested", contested_condition)
        .select(
            *sightings.columns,
            F.max(F.when(is_contested, F.col("place")))
            .over(running_window)
            .alias("anchor"),
            (
                row_number
                - 1
                - F.zeroifnull(
                    F.max(F.when(is_contested, row_number)).over(preceding_window)
                )
            ).alias("gap"),
        )
    )


def _with_is_new_flag(sightings: DataFrame, size: int) -> DataFrame:
    """Add the per-block row number `no`, and `is_new` if no duplicate from the block can be queued.

    A character's first sighting is new. So is one after an absence of a full segment containing
    `size` other characters that were absent as long, since those are distinct and fill a batch.
    Without this second case, a block of recurring characters would run out of new sightings.
    """
    character_window = Window.partitionBy("block", "character_id").orderBy("place")
    block_window = Window.partitionBy("block").orderBy("place")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    repeat_distance = F.col("away")
    eligible_count = F.col("rested")
    segment_length = _BATCHES_PER_SEGMENT * size
    batch_flushed = (
        eligible_count - F.lag(eligible_count, segment_length + 1, 0).over(block_window)
        > size
    )
    return (
        sightings.withColumn("no", F.row_number().over(block_window))
        .withColumn("away", F.col("no") - F.lag("no").over(character_window))
        .withColumn(
            "is_rested",
            (repeat_distance.isNull() | (repeat_distance > segment_length))
            & ~F.col("may_be_answered"),
        )
        .withColumn("rested", F.count_if("is_rested").over(running_window))
        .withColumn(
            "is_new", F.col("is_rested") & (repeat_distance.isNull() | batch_flushed)
        )
    )


def _judged(sightings: DataFrame, size: int, blocks: int) -> DataFrame:
    """Add `joins` (whether the sighting is enqueued) and `rank` (the number enqueued before it).

    `gap` is the number of uncontested sightings enqueued immediately before each row.
    """
    other_cols = [name for name in sightings.columns if name != "place"]
    # Runs are small but compute-heavy, so repartition to stop Spark packing many into one task.
    runs = (
        sightings.repartition(blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", *other_cols))).alias("run"))
    )
    if blocks > 1:
        runs = _with_starts(materialize(runs), size, blocks)
    else:
        runs = runs.withColumns(
            {"offset": F.lit(0).cast("bigint"), "waiting": _empty_id_array()}
        )
    decisions = _compute_enqueue_decisions(
        F.col("run"), F.col("offset"), F.col("waiting"), size
    ).alias("verdict")
    return runs.select(F.inline(F.arrays_zip("run", decisions))).select(
        "run.*", "verdict.*"
    )


def _compute_enqueue_decisions(
    run: Column, offset: Column, waiting: Column, size: int
) -> Column:
    empty_decisions = F.array().cast("array<struct<rank: bigint, joins: boolean>>")

    def apply_sighting(state: Column, sighting: Column) -> Column:
        character_id = sighting["character_id"]
        ts = sighting["ingest_ts"]
        gap = sighting["gap"]
        decisions = state["found"]
        resolved_ids = state["answered"]
        # Even an empty slice reads the entire source array, so avoid slicing `run` here.
        empty_sightings = F.slice(state["unknown"], 1, 0)
        rank = state["count"] + gap
        is_same_batch = state["count"] % size + gap < size
        ids = F.when(is_same_batch, state["ids"]).otherwise(_empty_id_array())
        unknown = F.when(is_same_batch, state["unknown"]).otherwise(empty_sightings)
        next_unknown = F.when(
            ts < sighting["known_from"], _array_append(unknown, sighting)
        ).otherwise(unknown)
        newly_resolved_ids = F.filter(unknown, lambda x: x["known_from"] <= ts)[
            "character_id"
        ]

        def build_next_state(is_enqueued: bool, **queue_fields: Column) -> Column:
            decision = _struct(rank=rank, joins=F.lit(is_enqueued))
            return _struct(
                count=rank + int(is_enqueued),
                found=_array_append(decisions, decision),
                **queue_fields,
            )

        skipped_state = build_next_state(
            False, ids=ids, unknown=unknown, answered=resolved_ids
        )
        enqueued_state = build_next_state(
            True,
            ids=_array_append(ids, character_id),
            unknown=next_unknown,
            answered=resolved_ids,
        )
        flushed_state = build_next_state(
            True,
            ids=_empty_id_array(),
            unknown=empty_sightings,
            answered=F.concat(resolved_ids, newly_resolved_ids),
        )
        return (
            F.when(
                F.array_contains(ids, character_id)
                | F.array_contains(resolved_ids, character_id),
                skipped_state,
            )
            .when((rank + 1) % size > 0, enqueued_state)
            .otherwise(flushed_state)
        )

    initial_queue = {
        "ids": waiting,
        "unknown": F.slice(run, 1, 0),
        "answered": _empty_id_array(),
    }
    return fold_in_chunks(
        run,
        _struct(count=offset, found=empty_decisions, **initial_queue),
        apply_sighting,
    )


def _count_enqueued(run: Column, recent_ids: Column, size: int) -> Column:
    """Return a run's enqueue count for each possible number of `recent_ids` initially queued.

    Queues that flush at the same sighting are identical from then on. The run is therefore
    processed in chunks of doubling length, evaluating each distinct queue state once per chunk.
    """

    def apply_sighting(state: Column, sighting: Column) -> Column:
        character_id = sighting["character_id"]
        gap = sighting["gap"]
        count = state["count"] + gap
        ids = F.when(state["count"] % size + gap < size, state["ids"]).otherwise(
            _empty_id_array()
        )
        next_ids = F.when(
            (count + 1) % size > 0, _array_append(ids, character_id)
        ).otherwise(_empty_id_array())
        enqueued_state = _struct(ids=next_ids, count=count + 1)
        return F.when(
            F.array_contains(ids, character_id), _struct(ids=ids, count=count)
        ).otherwise(enqueued_state)

    def init_scenario(queue_length: Column) -> Column:
        waiting = F.slice(recent_ids, 1, queue_length)
        queue = _struct(ids=waiting, count=F.size(waiting).cast("bigint"))
        return _struct(queue=queue, joined=F.lit(0).cast("bigint"))

    def simulate_chunk(chunk: Column, start_state: Column) -> Column:
        def build_outcome(end_state: Column) -> Column:
            queue = _struct(ids=end_state["ids"], count=end_state["count"] % size)
            return _struct(
                queue=queue, joined=end_state["count"] - start_state["count"]
            )

        return F.aggregate(chunk, start_state, apply_sighting, build_outcome)

    def apply_outcome(scenario: Column, outcomes: Column) -> Column:
        outcome = outcomes[scenario["queue"]]
        return _struct(
            queue=outcome["queue"], joined=scenario["joined"] + outcome["joined"]
        )

    def advance_scenarios(scenarios: Column, chunk_length: Column) -> Column:
        chunk = F.slice(run, chunk_length, chunk_length)
        start_states = F.array_distinct(scenarios["queue"])
        outcomes = F.map_from_arrays(
            start_states,
            F.transform(start_states, lambda state: simulate_chunk(chunk, state)),
        )
        # Wrap the outcomes in an array so they are evaluated once rather than per scenario.
        return F.transform(
            F.array(outcomes),
            lambda outcome_map: F.transform(
                scenarios, lambda scenario: apply_outcome(scenario, outcome_map)
            ),
        )[0]

    exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(run))).cast("int"))
    chunk_lengths = F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
    scenarios = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), init_scenario)
    return F.aggregate(chunk_lengths, scenarios, advance_scenarios)["joined"]


def _with_starts(runs: DataFrame, size: int, blocks: int) -> DataFrame:
    """Add each block's initial state: `offset` (prior enqueue count) and `waiting` (queued ids)."""

    def merge_recent_ids(earlier: Column, later: Column) -> Column:
        return F.slice(F.array_distinct(F.concat(later, earlier)), 1, size)

    def compose_counts(earlier: Column, later: Column) -> Column:
        return F.transform(
            earlier,
            lambda n, queue_length: n + later[((queue_length + n) % size).cast("int")],
        )

    trailing_ids = runs.select(
        "block", merge_recent_ids(_empty_id_array(), F.reverse("run.character_id"))
    )
    recent_ids = _exclusive_prefix_scan(
        trailing_ids, blocks, _empty_id_array(), merge_recent_ids
    ).toDF("block", "recent")
    runs = runs.join(materialize(recent_ids), "block")

    counts_by_length = _count_enqueued(F.col("run"), F.col("recent"), size)
    zero_counts = F.array_repeat(F.lit(0).cast("bigint"), size)
    prefix_counts = _exclusive_prefix_scan(
        runs.select("block", counts_by_length), blocks, zero_counts, compose_counts
    )
    offset = F.col("before")[0]
    return runs.join(prefix_counts, "block").withColumns(
        {"offset": offset, "waiting": F.slice("recent", 1, (offset % size).cast("int"))}
    )


def _exclusive_prefix_scan(
    values: DataFrame,
    blocks: int,
    zero: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return `block, before`, where `before` tree-aggregates all earlier block values in order."""
    fan_in = max(2, min(_MAX_BLOCKS_PER_TASK, get_group_row_limit(values.sparkSession)))
    groups = (
        values.toDF("block", "value")
        .groupBy(floor_div(F.col("block"), fan_in).alias("group"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "value"))).alias("members"))
    )
    if blocks <= fan_in:
        groups = groups.withColumn("before", zero)
    else:
        groups = materialize(groups)
        totals = groups.select("group", F.aggregate("members.value", zero, combine))
        group_prefixes = _exclusive_prefix_scan(
            totals, -(-blocks // fan_in), zero, combine
        )
        groups = groups.join(group_prefixes.toDF("group", "before"), "group")
    prefixes = F.aggregate(
        F.slice("members.value", 1, F.size("members") - 1),
        F.array("before"),
        lambda acc, value: _array_append(acc, combine(F.element_at(acc, -1), value)),
    )
    return groups.select(F.inline(F.arrays_zip("members.block", prefixes))).toDF(
        "block", "before"
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _empty_id_array() -> Column:
    return F.array().cast("array<bigint>")


def _array_append(values: Column, value: Column) -> Column:
    return F.concat(values, F.array(value))
