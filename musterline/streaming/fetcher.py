"""External fetcher integration: request lookups for due ids and track the call outcomes.

The fetcher reads `lookup_requests`. For each request it writes a row to `lookup_calls` and, if the
directory responded, a response. Both use the request's `batch_no` as their id.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import HOUR, floor_div, to_micros
from musterline.jobs.cache import (
    LOOKUP_REQUESTS,
    insert_characters,
    insert_outfits,
    raise_on_fatal_calls,
)
from musterline.operators.cache import membership_rows, filter_newer_memberships
from musterline.operators.directory import version_order
from musterline.operators.events import lookup_candidates
from musterline.operators.lookups import (
    BATCH_SIZE,
    assign_batches_by_rank,
    call_outcome,
    is_fresh,
    build_lookup_requests,
)
from musterline.operators.queueing import queue_up
from musterline.operators.refresh import CACHE_TTL, throttle_events
from musterline.operators.skew import get_group_row_limit, lookup_join
from musterline.operators.timeline import (
    Timeline,
    previous_non_null,
    assign_row_numbers,
)
from musterline.sources.schemas import (
    BIGINT,
    CHARACTER_OUTFIT,
    INT,
    PROFILES,
    STRING,
    TIMESTAMP,
    table,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import (
    Append,
    InsertIfAbsent,
    KeyFilter,
    CommitMarker,
    Store,
    Upsert,
    Write,
)
from musterline.streaming.cache import WAITING_IDS, next_batch_no, build_queue_writes

CALL_LOG = table(
    "call_log",
    "call_id",
    call_id=BIGINT,
    called_at=TIMESTAMP,
    outcome=STRING,
    error_text=STRING,
)
# Every response and failure per character, so that any event can be evaluated as of its own time.
FETCH_HISTORY = table(
    "fetch_history", "character_id ts kind", character_id=BIGINT, ts=TIMESTAMP, kind=INT
)
# When a character was last due, in microseconds. Each failed call starts a new timer (`clock`).
RETRY_TIMERS = table(
    "retry_clocks",
    "character_id clock",
    character_id=BIGINT,
    clock=BIGINT,
    due_at=BIGINT,
)

# Tie-break order for equal timestamps: a response applies before events, and a failure after them.
_ANSWER, _EVENT, _FAILURE = range(3)


@dataclass(frozen=True)
class FetcherConfig:
    """External fetcher settings: the number of ids per request and the retry interval.

    `calls` is the path of the fetcher's call records; set it from a store's first run or not at all.
    A fatal call is logged like a dropped one, unless `strict` is set, which stops the tracker.
    """

    batch_size: int = BATCH_SIZE
    retry_after: timedelta = HOUR
    calls: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.retry_after <= timedelta(0):
            raise ValueError(
                "the batch size and the time until a retry must be positive"
            )


def build_fetcher_writes(
    store: Store,
    events: DataFrame,
    new_profiles: DataFrame,
    calls: DataFrame,
    key_filter: KeyFilter,
    config: FetcherConfig,
    ttl: timedelta = CACHE_TTL,
) -> list[Write | CommitMarker]:
    """Build the writes that merge `new_profiles` into the cache, log `calls` and request due ids.

    An event is due for a lookup unless its character has a response within the preceding `ttl`, or
    was due within `retry_after` and has had no failed call since. Both are evaluated as of the
    event's own time, so the requests do not depend on micro-batch boundaries. `key_filter` holds
    the character ids of `events` and `new_profiles`.
    """
    if config.strict:
        raise_on_fatal_calls(calls)
    order = version_order(new_profiles)
    stored_memberships = materialize(store.read(CHARACTER_OUTFIT, key_filter))
    failed_calls = calls.filter(F.isnotnull("error_text"))
    new_history = materialize(
        new_profiles.select("character_id", "valid_from", F.lit(_ANSWER))
        .union(stored_memberships.select("character_id", "updated", F.lit(_ANSWER)))
        .union(
            failed_calls.select(
                F.explode("character_ids"), "called_at", F.lit(_FAILURE)
            )
        )
        .toDF(*FETCH_HISTORY.key)
        .dropna()
        .distinct()
    )
    stale_candidates = _find_stale_candidates(
        events, new_history.union(store.read(FETCH_HISTORY, key_filter)), ttl
    )
    due_candidates = materialize(
        _filter_due_candidates(
            stale_candidates,
            store.read(RETRY_TIMERS, key_filter),
            to_micros(config.retry_after),
        )
    )
    newer_memberships = filter_newer_memberships(
        stored_memberships, membership_rows(new_profiles, order, "valid_from")
    )
    return [
        insert_characters(new_profiles, order, key_filter),
        insert_outfits(new_profiles, order),
        Upsert(CHARACTER_OUTFIT, materialize(newer_memberships)),
        InsertIfAbsent(
            CALL_LOG,
            calls.withColumn("outcome", call_outcome()).dropDuplicates(["call_id"]),
        ),
        InsertIfAbsent(FETCH_HISTORY, new_history, key_filter),
        Upsert(
            RETRY_TIMERS,
            due_candidates.groupBy(*RETRY_TIMERS.key).agg(F.max("at").alias("due_at")),
        ),
        *_build_request_writes(store, due_candidates, config.batch_size),
    ]


def compute_request_yields(store: Store) -> DataFrame:
    """Return each request's current `outcome` and its `requested` and `returned` id counts."""
    response_counts = (
        store.read(PROFILES)
        .groupBy(F.col("response_id").alias("batch_no"))
        .agg(F.count_distinct("character_id").alias("returned"))
    )
    inferred_outcome = F.when(F.isnotnull("returned"), "ok").otherwise("open")
    return (
        store.read(LOOKUP_REQUESTS)
        .join(
            store.read(CALL_LOG).withColumnRenamed("call_id", "batch_no"),
            "batch_no",
            "left",
        )
        .join(response_counts, "batch_no", "left")
        .select(
            "batch_no",
            "called_at",
            F.coalesce("outcome", inferred_outcome).alias("outcome"),
            "error_text",
            F.col("id_count").alias("requested"),
            F.zeroifnull("returned").alias("returned"),
        )
    )


def _find_stale_candidates(
    events: DataFrame, history: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return `character_id, seq, at, clock` for lookup candidates with no response within `ttl`."""
    kind, ts = F.col("kind"), F.col("ts")
    merged = (
        lookup_candidates(events)
        .select(
            "character_id",
            F.col("ingest_ts").alias("ts"),
            F.lit(_EVENT).alias("kind"),
            "seq",
        )
        .union(history.withColumn("seq", F.lit(0)))
        .withColumns(
            {
                "updated": F.when(kind == _ANSWER, ts),
                "failed_at": F.when(kind == _FAILURE, ts),
            }
        )
    )
    return (
        Timeline.measure(merged, "character_id", ["ts", "kind", "seq"])
        .scan(
            merged,
            updated=previous_non_null("updated"),
            failed_at=previous_non_null("failed_at"),
        )
        .filter((kind == _EVENT) & ~is_fresh(ts, ttl))
        .select(
            "character_id",
            "seq",
            F.unix_micros(ts).alias("at"),
            F.xxhash64("character_id", "failed_at").alias("clock"),
        )
    )


def _filter_due_candidates(
    stale_candidates: DataFrame, retry_timers: DataFrame, retry_after_micros: int
) -> DataFrame:
    expired = (
        lookup_join(
            materialize(stale_candidates),
            retry_timers.select("clock", "due_at"),
            "clock",
            "left",
        )
        .filter(
            F.isnull("due_at") | (F.col("at") >= F.col("due_at") + retry_after_micros)
        )
        .drop("due_at")
    )
    return throttle_events(materialize(expired), "clock", retry_after_micros)


def _build_request_writes(
    store: Store, due_candidates: DataFrame, size: int
) -> list[Write | CommitMarker]:
    """Build the writes that enqueue due characters not already queued and request full batches."""
    candidates = store.read(WAITING_IDS).union(
        due_candidates.select("character_id", "seq")
    )
    candidates, row_count = assign_row_numbers(candidates, ["due_seq"], "place")
    block_rows = get_group_row_limit(store.spark)
    null_ts = F.lit(None).cast("timestamp")
    block = floor_div(F.col("place"), block_rows)
    candidates = candidates.withColumns(
        {"block": block, "ingest_ts": null_ts, "known_from": null_ts}
    )
    candidates = candidates.withColumn("may_be_answered", F.lit(False))
    queue_entries, _ = queue_up(candidates, size, row_count // block_rows + 1)
    enqueued = materialize(queue_entries)

    first_batch_no = next_batch_no(store, LOOKUP_REQUESTS)
    queue, full_batch_count = assign_batches_by_rank(
        enqueued, enqueued.count(), size, first_batch_no
    )
    return [
        Append(LOOKUP_REQUESTS, build_lookup_requests(queue.filter("is_full"))),
        *build_queue_writes(queue, LOOKUP_REQUESTS, first_batch_no + full_batch_count),
    ]
