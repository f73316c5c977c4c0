"""Schedule batched lookups: enqueue stale ids, dispatch full batches and reset the TTL on success.

A batch is dispatched when its last id arrives, and that timestamp becomes the refresh time of every
id in it that exists in the directory by then. Each character's next due time therefore depends on
all the others. A refreshed entry cannot expire again within one cache TTL, however, so the feed is
processed one TTL period at a time, with the work inside each period running in parallel.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.times import floor_div, period_index
from musterline.operators.directory import get_first_known_times
from musterline.operators.events import lookup_candidates
from musterline.operators.lookups import BATCH_SIZE, assign_batches, is_fresh
from musterline.operators.queueing import queue_up
from musterline.operators.refresh import CACHE_TTL
from musterline.operators.sessions import TIME_ORDER
from musterline.operators.skew import HeavyKeys, get_group_row_limit
from musterline.operators.timeline import assign_row_numbers
from musterline.sources.scratch import materialize, read_materialized, release

_CANDIDATE_COLUMNS = ("place", "character_id", *TIME_ORDER, "known_from")


def schedule_batched_lookups(
    events: DataFrame,
    profiles: DataFrame,
    memberships: DataFrame,
    size: int = BATCH_SIZE,
    ttl: timedelta = CACHE_TTL,
) -> DataFrame:
    """Return `batch_no, pos, character_id, due_seq, due_ts, called_at` for every enqueued id.

    Events are processed in order of `ingest_ts`, then `seq`. A character is enqueued when their
    membership is stale or missing, unless already pending. One missing from the directory is
    re-enqueued at their first event after the batch is dispatched. There is no flush timeout: ids
    still pending at the end have a null `called_at`.
    """
    sightings = lookup_candidates(events)
    heavy_keys = HeavyKeys.find(sightings, "character_id")
    initial_state = get_first_known_times(profiles).join(
        memberships.drop("outfit_id"), "character_id", "full"
    )
    stale = _filter_stale_candidates(
        sightings, initial_state, heavy_keys, ttl
    ).withColumn("period", period_index("ingest_ts", ttl))
    numbered, _ = assign_row_numbers(stale, TIME_ORDER, "place")
    row_number = F.col("place")
    rows_per_block = get_group_row_limit(events.sparkSession)
    period_bounds = (
        numbered.groupBy("period").agg(F.min(row_number), F.max(row_number)).collect()
    )

    period_queues: list[DataFrame] = []
    for period, first_row, last_row in sorted(period_bounds) or [(0, 0, 0)]:
        # The table is sorted by time, so filtering on `period` enables data skipping. A timestamp
        # filter would not, because Spark's default Parquet timestamp type has no statistics.
        candidates = numbered.filter(numbered.period == period).select(
            *_CANDIDATE_COLUMNS
        )
        if period_queues:
            refreshed = _filter_answered(period_queues[-1]).selectExpr(
                "character_id", "called_at AS updated"
            )
            pending = (
                period_queues[-1]
                .filter(F.col("called_at").isNull())
                .select(*_CANDIDATE_COLUMNS)
            )
            candidates = _filter_stale_candidates(
                candidates, refreshed, heavy_keys, ttl
            ).unionByName(pending)
        block = floor_div(F.greatest(row_number - first_row, F.lit(0)), rows_per_block)
        candidates = _truncate_at_first_known(candidates).withColumn("block", block)
        period_queues.append(
            _resolve_queue(
                candidates,
                size,
                (last_row - first_row) // rows_per_block + 1,
                heavy_keys,
            )
        )

    dispatched = read_materialized(period_queues).filter(F.col("called_at").isNotNull())
    batched, _ = assign_batches(
        dispatched.union(period_queues[-1].filter("called_at IS NULL")), size, ["place"]
    )
    return batched.selectExpr(
        "batch_no",
        "pos",
        "character_id",
        "seq AS due_seq",
        "ingest_ts AS due_ts",
        "called_at",
    )


def _filter_stale_candidates(
    sightings: DataFrame,
    refresh_times: DataFrame,
    heavy_keys: HeavyKeys,
    ttl: timedelta,
) -> DataFrame:
    joined = heavy_keys.join(sightings, refresh_times, "left")
    return joined.filter(~is_fresh(F.col("ingest_ts"), ttl)).drop("updated")


def _truncate_at_first_known(candidates: DataFrame) -> DataFrame:
    """Keep each character's distinct events through the first at which they are in the directory.

    That event is flagged `may_be_answered` if an earlier one exists, whose lookup may have succeeded.
    """
    # An event for an unknown character gets its own group and is also added to that character's
    # group of known events.
    group_keys = F.when(_is_known(), F.array(F.lit(None))).otherwise(
        F.array(F.lit(None), "seq")
    )
    eligible_row_number = F.when(
        _is_known() | F.isnotnull("unless_known"), F.col("place")
    )
    return (
        candidates.withColumn("unless_known", F.explode(group_keys))
        .groupBy("character_id", "known_from", "unless_known")
        .agg(
            F.min(eligible_row_number).alias("place"),
            *[F.min_by(name, eligible_row_number).alias(name) for name in TIME_ORDER],
            F.bool_or(eligible_row_number.isNull()).alias("may_be_answered"),
        )
        .filter(F.isnotnull("place"))
        .select(*_CANDIDATE_COLUMNS, "may_be_answered")
    )


def _resolve_queue(
    candidates: DataFrame, size: int, num_blocks: int, heavy_keys: HeavyKeys
) -> DataFrame:
    """Enqueue the candidates of one TTL period and add `called_at`.

    The few characters that appear in the directory while pending must not be re-enqueued. Unless
    the queue is final, they can only be identified after it is built. Each pass is correct up to the
    first character the previous pass misclassified, so passes repeat until that set converges.
    """
    is_known = _is_known()
    batch_window = Window.partitionBy(floor_div(F.col("rank"), size))
    called_at = F.when(
        F.count("*").over(batch_window) == size, F.max("ingest_ts").over(batch_window)
    )

    def build_queue(sightings: DataFrame) -> tuple[DataFrame, bool]:
        enqueued, is_final = queue_up(sightings, size, num_blocks)
        return (
            materialize(
                enqueued.select(*_CANDIDATE_COLUMNS, called_at.alias("called_at"))
            ),
            is_final,
        )

    def get_newly_known_ids(queue: DataFrame) -> DataFrame:
        return (
            _filter_answered(queue).filter(~is_known).select("character_id").distinct()
        )

    queue, is_final = build_queue(candidates)
    has_converged = is_final or get_newly_known_ids(queue).isEmpty()
    while not has_converged:
        previous_queue = queue
        previous_ids = get_newly_known_ids(queue)
        flagged = heavy_keys.join(
            candidates, previous_ids.withColumn("answered", F.lit(True)), "left"
        )
        queue, _ = build_queue(
            flagged.filter(F.isnull("answered") | ~is_known).select(candidates.columns)
        )
        id_counts = (
            previous_ids.union(get_newly_known_ids(queue))
            .groupBy("character_id")
            .count()
        )
        has_converged = id_counts.filter("count = 1").isEmpty()
        release(previous_queue)
    return queue


def _is_known() -> Column:
    return F.coalesce(F.col("known_from") <= F.col("ingest_ts"), F.lit(False))


def _filter_answered(queue: DataFrame) -> DataFrame:
    return queue.filter(F.col("known_from") <= F.col("called_at"))
