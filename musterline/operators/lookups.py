"""Build lookup requests for an external fetcher and analyze its directory call results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import WIDE_DECIMAL, floor_div, add_duration, to_seconds
from musterline.operators.directory import get_first_known_times, resolve_profiles
from musterline.operators.events import lookup_candidates
from musterline.operators.refresh import CACHE_TTL
from musterline.operators.skew import HeavyKeys, lookup_join
from musterline.operators.timeline import assign_row_numbers

# Number of ids per directory call, and the message suffix of the only non-fatal error.
BATCH_SIZE = 40
CONNECTION_RESET = "connection reset by peer"

CALL_ORDER = ("called_at", "call_id", "place")


def is_fresh(as_of: Column, ttl: timedelta = CACHE_TTL) -> Column:
    """Check if a membership was `updated` less than `ttl` before `as_of`. Null counts as stale."""
    return F.coalesce(F.col("updated") > add_duration(as_of, -ttl), F.lit(False))


def filter_fresh_memberships(
    memberships: DataFrame, as_of: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the memberships that are still fresh at `as_of` and need no lookup."""
    return memberships.filter(is_fresh(F.lit(as_of), ttl))


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the first lookup candidate per character, by `seq`."""
    return candidates.groupBy("character_id").agg(
        F.min("seq").alias("seq"), F.min_by("ingest_ts", "seq").alias("ingest_ts")
    )


def cache_hits(
    events: DataFrame, memberships: DataFrame, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the candidates with a fresh membership at `ingest_ts` in a static cache snapshot."""
    return (
        _join_membership_timestamps(events, memberships)
        .filter(is_fresh(F.col("ingest_ts"), ttl))
        .drop("updated")
    )


def cache_misses(
    events: DataFrame, memberships: DataFrame, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the candidates that need a lookup: the complement of `cache_hits`."""
    return (
        _join_membership_timestamps(events, memberships)
        .filter(~is_fresh(F.col("ingest_ts"), ttl))
        .drop("updated")
    )


def get_cache_status(
    events: DataFrame,
    memberships: DataFrame,
    as_of: datetime,
    ttl: timedelta = CACHE_TTL,
) -> DataFrame:
    """Classify each character in the feed as fresh, stale or unknown at `as_of`."""
    status = F.when(is_fresh(F.lit(as_of), ttl), "fresh").otherwise("stale")
    return (
        lookup_candidates(events)
        .distinct()
        .groupBy("character_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("ingest_ts", "seq").alias("first_ts"),
            F.count("*").alias("events"),
        )
        .join(
            memberships.select("character_id", status.alias("status")),
            "character_id",
            "left",
        )
        .fillna({"status": "unknown"})
    )


def assign_batches(
    queue: DataFrame,
    size: int = BATCH_SIZE,
    order_by: Sequence[str] = ("seq",),
    first_batch: int = 0,
) -> tuple[DataFrame, int]:
    """Split a queue into batches of `size` and return the rows and the number of full batches.

    Adds `batch_no`, `pos` (the position within the batch) and the batch's `is_full` flag.
    """
    return assign_batches_by_rank(
        *assign_row_numbers(queue, order_by, "rank"), size, first_batch
    )


def assign_batches_by_rank(
    queue: DataFrame, row_count: int, size: int, first_batch: int
) -> tuple[DataFrame, int]:
    """Assign batches like `assign_batches`, for `row_count` rows that already have a `rank`."""
    if size < 1:
        raise ValueError("a batch holds at least one id")
    rank = F.col("rank")
    batches = queue.withColumns(
        {
            "batch_no": floor_div(rank, size) + first_batch,
            "pos": (rank % size).cast("int"),
            "is_full": rank < row_count - row_count % size,
        }
    )
    return batches.drop("rank"), row_count // size


def build_lookup_requests(batches: DataFrame) -> DataFrame:
    """Return one row per batch, with the ordered, comma-separated ids the directory expects."""
    ids = F.sort_array(F.collect_list(F.struct("pos", "character_id")))["character_id"]
    return batches.groupBy("batch_no").agg(
        F.array_join(ids.cast("array<string>"), ",").alias("character_ids"),
        F.count("*").cast("int").alias("id_count"),
        F.bool_and("is_full").alias("is_full"),
    )


def compare_batch_sizes(
    queue: DataFrame, sizes: Sequence[int] = (10, BATCH_SIZE, 160)
) -> DataFrame:
    """Compare the number of `calls` and the queue wait times for each batch size.

    A batch is sent at its latest `ingest_ts`. Ids in a partial batch count as `left_waiting`.
    """
    numbered, _ = assign_row_numbers(queue, ["seq"], "place")
    size = F.col("batch_size")
    id_count = F.col("ids")
    ingest_micros = F.unix_micros("ingest_ts")
    batches = (
        numbered.withColumn("batch_size", F.explode(F.lit(list(sizes))))
        .groupBy(size, F.col("place") - F.col("place") % size)
        .agg(
            F.count("*").alias("ids"),
            (
                F.max(ingest_micros).cast(WIDE_DECIMAL) * size
                - F.sum(ingest_micros.cast(WIDE_DECIMAL))
            ).alias("waited"),
            (F.max(ingest_micros) - F.min(ingest_micros)).alias("longest"),
        )
    )

    def seconds_if_sent(micros_col: str) -> Column:
        return F.when(id_count == size, to_seconds(F.col(micros_col)))

    return batches.groupBy(size).agg(
        F.count_if(id_count == size).alias("calls"),
        F.sum(id_count % size).alias("left_waiting"),
        (F.avg(seconds_if_sent("waited")) / size).alias("avg_wait_seconds"),
        F.max(seconds_if_sent("longest")).alias("max_wait_seconds"),
    )


def call_outcome() -> Column:
    """Classify a call as `ok`, `dropped` (a reset connection) or `fatal` (any other error)."""
    error = F.col("error_text")
    return (
        F.when(error.isNull(), "ok")
        .when(error.endswith(CONNECTION_RESET), "dropped")
        .otherwise("fatal")
    )


def get_failed_calls(calls: DataFrame) -> DataFrame:
    """Return the distinct failed calls with their `outcome`."""
    return (
        calls.filter(F.col("error_text").isNotNull())
        .select("call_id", "called_at", call_outcome().alias("outcome"), "error_text")
        .distinct()
    )


def drop_failed_batches(calls: DataFrame) -> DataFrame:
    """Keep only successful calls. Ids from failed calls still need a lookup."""
    return calls.filter(F.col("error_text").isNull())


def explode_answered_ids(calls: DataFrame) -> DataFrame:
    """Explode successful calls into one row per id, with its list position as `place`."""
    return (
        drop_failed_batches(calls)
        .select(
            "call_id",
            "called_at",
            F.posexplode("character_ids").alias("place", "character_id"),
        )
        .filter(F.col("character_id").isNotNull())
    )


def get_fetched_profiles(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles fetched by successful calls. `CALL_ORDER` defines their order."""
    return resolve_profiles(
        explode_answered_ids(calls), profiles, at="called_at", identity=CALL_ORDER[1:]
    )


def lookup_yield(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the distinct ids `requested` and the profiles `returned` for each call."""
    is_returned = F.col("error_text").isNull() & (
        F.col("known_from") <= F.col("called_at")
    )
    return (
        HeavyKeys.find(_explode_requested_ids(calls), "character_id")
        .join(
            _explode_requested_ids(calls.dropDuplicates(["call_id"])),
            get_first_known_times(profiles),
            "left",
        )
        .groupBy("call_id", call_outcome().alias("outcome"))
        .agg(
            F.count("character_id").alias("requested"),
            F.count_if(is_returned).alias("returned"),
        )
    )


def get_retry_candidates(calls: DataFrame) -> DataFrame:
    """Return characters whose latest call failed, counting failures since the last success."""
    call_sort_key = F.struct("called_at", "call_id")
    last_successes = (
        _explode_requested_ids(drop_failed_batches(calls))
        .groupBy("character_id")
        .agg(F.max(call_sort_key).alias("last_answer"))
    )
    failures = _explode_requested_ids(
        calls.filter(F.col("error_text").isNotNull()).dropDuplicates(["call_id"])
    ).filter(F.col("character_id").isNotNull())
    return (
        lookup_join(failures, last_successes, "character_id", "left")
        .filter(F.col("last_answer").isNull() | (call_sort_key > F.col("last_answer")))
        .groupBy("character_id")
        .agg(
            F.count("*").alias("failed_calls"),
            F.min("called_at").alias("due_since"),
            F.max(call_sort_key)["call_id"].alias("last_call_id"),
            F.max_by(call_outcome() == "dropped", call_sort_key).alias("was_reset"),
        )
    )


def _join_membership_timestamps(events: DataFrame, memberships: DataFrame) -> DataFrame:
    update_times = memberships.select("character_id", "updated")
    return lookup_join(lookup_candidates(events), update_times, "character_id", "left")


def _explode_requested_ids(calls: DataFrame) -> DataFrame:
    """Return one row per call and distinct id. A call without ids yields one row with a null id."""
    ids = F.array_distinct(F.array_compact("character_ids"))
    return calls.select(
        "call_id", "called_at", "error_text", F.explode_outer(ids).alias("character_id")
    )
