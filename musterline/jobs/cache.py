"""Jobs that refresh the character, outfit and membership cache."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.jobs.ingest import ingest_responses
from musterline.operators.cache import character_rows, membership_rows, outfit_rows
from musterline.operators.directory import resolve_profiles, version_order
from musterline.operators.lookup_loop import schedule_batched_lookups
from musterline.operators.lookups import (
    BATCH_SIZE,
    CALL_ORDER,
    cache_misses,
    assign_batches,
    deduplicate_candidates,
    get_failed_calls,
    get_fetched_profiles,
    build_lookup_requests,
)
from musterline.operators.refresh import CACHE_TTL, refresh_schedule
from musterline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    INT,
    OUTFIT_NAMES,
    STRING,
    TIMESTAMP,
    table,
)
from musterline.sources.scratch import materialize, scratch_scope
from musterline.sources.store import (
    InsertIfAbsent,
    KeyFilter,
    Overwrite,
    Store,
    Upsert,
    Write,
)

FAILED_CALLS = table(
    "failed_calls",
    "call_id",
    call_id=BIGINT,
    called_at=TIMESTAMP,
    outcome=STRING,
    error_text=STRING,
)
LOOKUP_REQUESTS = table(
    "lookup_requests",
    "batch_no",
    batch_no=BIGINT,
    character_ids=STRING,
    id_count=INT,
    is_full=BOOLEAN,
)
LOOKUP_LOG = table(
    "lookup_log",
    "batch_no pos",
    batch_no=BIGINT,
    pos=INT,
    character_id=BIGINT,
    due_seq=BIGINT,
    due_ts=TIMESTAMP,
    called_at=TIMESTAMP,
    outcome=STRING,
    outfit_id=BIGINT,
)


class FatalLookupError(RuntimeError):
    """A directory call failed for a reason other than a connection reset."""


def raise_on_fatal_calls(calls: DataFrame) -> None:
    """Raise `FatalLookupError` if any call has a fatal outcome."""
    if (
        fatal := get_failed_calls(calls)
        .filter(F.col("outcome") == "fatal")
        .orderBy("call_id")
        .first()
    ):
        raise FatalLookupError(f"call {fatal.call_id} failed: {fatal.error_text!r}")


def insert_characters(
    profiles: DataFrame, order_by: Sequence[str], among: KeyFilter | None = None
) -> Write:
    """Build a write that inserts new characters. Later renames and transfers are ignored."""
    return InsertIfAbsent(CHARACTER_NAMES, character_rows(profiles, order_by), among)


def insert_outfits(profiles: DataFrame, order_by: Sequence[str]) -> Write:
    """Build a write that inserts new outfits, taking all attributes from the first member seen."""
    return InsertIfAbsent(OUTFIT_NAMES, outfit_rows(profiles, order_by))


def upsert_memberships(
    profiles: DataFrame, order_by: Sequence[str], ts_col: str
) -> Write:
    """Upsert each character's outfit and refresh time, even if the outfit is unchanged or absent."""
    return Upsert(CHARACTER_OUTFIT, membership_rows(profiles, order_by, ts_col))


def build_profile_writes(
    profiles: DataFrame,
    order_by: Sequence[str] = ("seq",),
    ts_col: str = "ingest_ts",
    among: KeyFilter | None = None,
) -> list[Write]:
    """Return the writes that merge fetched profiles into the cache.

    `order_by` defines the fetch order, and `ts_col` holds the fetch time.
    """
    return [
        insert_characters(profiles, order_by, among),
        insert_outfits(profiles, order_by),
        upsert_memberships(profiles, order_by, ts_col),
    ]


def build_refresh_writes(
    memberships: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    ttl: timedelta = CACHE_TTL,
) -> list[Write]:
    """Return the writes that refresh characters missing or stale in `memberships` at an event."""
    return build_profile_writes(
        materialize(refresh_schedule(events, profiles, memberships, ttl))
    )


@scratch_scope()
def refresh_cache(
    store: Store, events: DataFrame, profiles: DataFrame, ttl: timedelta = CACHE_TTL
) -> None:
    """Refresh the cache from typed events, with each directory lookup as of its triggering event."""
    store.commit(
        build_refresh_writes(store.read(CHARACTER_OUTFIT), events, profiles, ttl)
    )


@scratch_scope()
def store_responses(store: Store, responses: DataFrame) -> None:
    """Merge raw responses into the cache in valid-time order, and quarantine voided responses."""
    profiles, quarantine_writes = ingest_responses(responses)
    store.commit(
        [
            *build_profile_writes(profiles, version_order(profiles), "valid_from"),
            *quarantine_writes,
        ]
    )


@scratch_scope()
def plan_requests(
    store: Store, events: DataFrame, size: int = BATCH_SIZE, ttl: timedelta = CACHE_TTL
) -> None:
    """Overwrite `lookup_requests` with batches of the uncached or stale characters in `events`."""
    candidates = deduplicate_candidates(
        cache_misses(events, store.read(CHARACTER_OUTFIT), ttl)
    )
    batches, _ = assign_batches(candidates, size)
    store.commit([Overwrite(LOOKUP_REQUESTS, build_lookup_requests(batches))])


@scratch_scope()
def apply_calls(
    store: Store, calls: DataFrame, profiles: DataFrame, strict: bool = False
) -> None:
    """Merge the results of fetcher calls into the cache, and record failures in `failed_calls`.

    With `strict`, a fatal call raises and nothing is written.
    """
    if strict:
        raise_on_fatal_calls(calls)
    failures = get_failed_calls(calls)
    fetched = materialize(get_fetched_profiles(calls, profiles))
    store.commit(
        [
            *build_profile_writes(fetched, CALL_ORDER, "called_at"),
            InsertIfAbsent(FAILED_CALLS, failures),
        ]
    )


@scratch_scope()
def refresh_in_batches(
    store: Store,
    events: DataFrame,
    profiles: DataFrame,
    size: int = BATCH_SIZE,
    ttl: timedelta = CACHE_TTL,
) -> None:
    """Refresh the cache using full batches only, and record the run in `lookup_log`.

    The log has one row per queued id, with an `outcome` of `found`, `unknown` or `waiting`.
    """
    queued = schedule_batched_lookups(
        events, profiles, store.read(CHARACTER_OUTFIT), size, ttl
    )
    lookup_results = materialize(
        resolve_profiles(
            queued,
            profiles,
            at="called_at",
            identity=LOOKUP_LOG.key,
            keep_unfound=True,
            few_per_character=True,
        )
    )
    is_found = F.col("outfit_id").isNotNull()
    outcome = (
        F.when(is_found, "found")
        .when(F.col("called_at").isNull(), "waiting")
        .otherwise("unknown")
    )
    store.commit(
        [
            *build_profile_writes(
                lookup_results.filter(is_found), LOOKUP_LOG.key, "called_at"
            ),
            Overwrite(LOOKUP_LOG, lookup_results.withColumn("outcome", outcome)),
        ]
    )
