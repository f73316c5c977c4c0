"""Streaming profile cache maintenance: lookup scheduling, request batching and result upserts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterline.operators.cache import membership_rows, filter_newer_memberships
from musterline.operators.directory import get_latest_by_key, version_order
from musterline.operators.events import lookup_candidates
from musterline.operators.lookups import (
    BATCH_SIZE,
    cache_misses,
    assign_batches,
    deduplicate_candidates,
)
from musterline.operators.refresh import CACHE_TTL, refresh_schedule
from musterline.sources.files import files_digest
from musterline.sources.schemas import (
    BIGINT,
    CHARACTER_OUTFIT,
    INT,
    TIMESTAMP,
    Table,
    table,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import (
    Append,
    InsertIfAbsent,
    KeyFilter,
    CommitMarker,
    Overwrite,
    Store,
    Upsert,
    Write,
)
from musterline.streaming.runner import start

LOOKUPS = table(
    "lookups",
    "seq",
    seq=BIGINT,
    ingest_ts=TIMESTAMP,
    character_id=BIGINT,
    version_id=BIGINT,
)
REQUESTED_IDS = table(
    "requested_ids",
    "character_id",
    character_id=BIGINT,
    due_seq=BIGINT,
    batch_no=BIGINT,
    pos=INT,
)
WAITING_IDS = table("waiting_ids", "character_id", character_id=BIGINT, due_seq=BIGINT)


def start_lookups_stream(
    events: DataFrame,
    profiles: DataFrame,
    store: Store,
    ttl: timedelta = CACHE_TTL,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert events that trigger a lookup into `lookups` and upsert the resulting memberships.

    Events must arrive in `seq` order. The store's membership table is the job's only state.
    """
    columns = ["version_id", "outfit_id"]
    directory_df = profiles.select(
        "character_id", *version_order(profiles), "outfit_id"
    )
    read_versions = _build_keyed_reader(store, "directory_by_character", directory_df)

    def build_writes(batch_df: DataFrame) -> list[Write]:
        keys = KeyFilter(batch_df, "character_id")
        memberships = store.read(CHARACTER_OUTFIT, keys)
        versions = materialize(read_versions(keys))
        lookups = materialize(
            refresh_schedule(
                batch_df,
                versions,
                memberships,
                ttl,
                columns=columns,
                with_failures=True,
            )
        )
        matched_df = lookups.filter(F.col("version_id").isNotNull())
        return [
            InsertIfAbsent(LOOKUPS, lookups),
            Upsert(CHARACTER_OUTFIT, membership_rows(matched_df)),
        ]

    return start(
        "lookups",
        lookup_candidates(events),
        store,
        build_writes,
        every=trigger_interval,
    )


def start_requests_stream(
    events: DataFrame,
    memberships: DataFrame,
    store: Store,
    size: int = BATCH_SIZE,
    ttl: timedelta = CACHE_TTL,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enqueue cache misses once per character and append each full batch to `requested_ids`.

    Events must arrive in `seq` order. A partial batch stays in `waiting_ids` with no flush timeout.
    """
    update_times = memberships.select("character_id", "updated")
    read_update_times = _build_keyed_reader(store, "ages_by_character", update_times)

    def build_writes(batch_df: DataFrame) -> list[Write | CommitMarker]:
        keys = KeyFilter(batch_df, "character_id")
        pending_df = store.read(WAITING_IDS)
        queued_df = pending_df.union(
            store.read(REQUESTED_IDS, keys).select(pending_df.columns)
        )
        misses_df = deduplicate_candidates(
            cache_misses(batch_df, read_update_times(keys), ttl)
        )
        new_df = misses_df.join(queued_df, "character_id", "left_anti").select(
            "character_id", "seq"
        )
        first_batch = next_batch_no(store, REQUESTED_IDS)
        queue_df, num_full = assign_batches(
            pending_df.union(new_df), size, ["due_seq"], first_batch
        )
        appends = (
            [Append(REQUESTED_IDS, queue_df.filter("is_full"))] if num_full else []
        )
        return [
            *appends,
            *build_queue_writes(queue_df, REQUESTED_IDS, first_batch + num_full),
        ]

    return start(
        "requests",
        lookup_candidates(events),
        store,
        build_writes,
        every=trigger_interval,
    )


def start_memberships_stream(
    versions: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert memberships from each character's latest profile version, in any arrival order."""
    latest_df = get_latest_by_key(versions, "character_id", ["outfit_id", "valid_from"])

    def build_writes(batch_df: DataFrame) -> list[Write]:
        incoming_df = materialize(batch_df).withColumnRenamed("valid_from", "updated")
        stored_df = store.read(CHARACTER_OUTFIT, KeyFilter(incoming_df, "character_id"))
        return [
            Upsert(CHARACTER_OUTFIT, filter_newer_memberships(stored_df, incoming_df))
        ]

    return start("memberships", latest_df, store, build_writes, every=trigger_interval)


def next_batch_no(store: Store, requests_table: Table) -> int:
    """Return the next batch number for `requests_table`."""
    if marker := store.mark(requests_table.name):
        return marker["next_batch"]
    return store.read(requests_table).agg(F.max("batch_no") + 1).first()[0] or 0


def build_queue_writes(
    queue_df: DataFrame, requests_table: Table, next_batch: int
) -> list[Write | CommitMarker]:
    """Return writes that persist the partial batch and its number for the next micro-batch."""
    pending_df = queue_df.filter(~F.col("is_full"))
    return [
        Overwrite(WAITING_IDS, pending_df),
        CommitMarker(requests_table.name, {"next_batch": next_batch}),
    ]


def _build_keyed_reader(
    store: Store, name: str, df: DataFrame
) -> Callable[[KeyFilter], DataFrame]:
    """Return a function that looks up rows of a static input by character without a full scan.

    The store caches a sorted copy, which is rebuilt unless the plan and input files are unchanged.
    """
    cache_table = Table(name, tuple(df.columns), df.schema, "character_id")
    files = df.inputFiles()
    fingerprint = {"files": files_digest(store.spark, files), "plan": df.semanticHash()}
    if not files or store.mark(name) != fingerprint:
        store.commit([Overwrite(cache_table, df), CommitMarker(name, fingerprint)])
    return partial(store.read, cache_table)
