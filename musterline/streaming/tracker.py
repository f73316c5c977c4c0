"""The live tracker: raw frames and responses in, presence, cache and gauges out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterline.jobs.cache import build_profile_writes
from musterline.jobs.ingest import ingest_responses
from musterline.jobs.state import initialize_state
from musterline.operators.events import Subscription, filter_by_subscription
from musterline.operators.frames import (
    EVENT,
    HEARTBEAT,
    accepted_events,
    classify_frames,
    rejected_frames,
)
from musterline.operators.gauges import DOCUMENT_ORDER, render_document_lines
from musterline.operators.presence import filter_newer_presence, compute_presence
from musterline.operators.refresh import CACHE_TTL, refresh_schedule
from musterline.sources.schemas import (
    CHARACTER_OUTFIT,
    LIST_TABLES,
    LOOKUP_CALLS,
    ONLINE_PLAYERS,
    PRESENCE,
    PROFILE_RESPONSES,
    PROFILES,
    REJECTED_FRAMES,
    Table,
)
from musterline.sources.scratch import materialize
from musterline.sources.store import (
    InsertIfAbsent,
    KeyFilter,
    CommitMarker,
    Overwrite,
    Store,
    Upsert,
    Write,
)
from musterline.sources.tables import (
    empty_table,
    read_feed_frames,
    read_profile_responses,
    stream_table,
)
from musterline.sources.text import Publisher
from musterline.streaming.counts import (
    ONLINE_COUNTS,
    compute_updated_counts,
    compute_gauges_from_counts,
    build_online_set_write,
)
from musterline.streaming.fetcher import FetcherConfig, build_fetcher_writes
from musterline.streaming.runner import has_checkpoint, start

_JOB = "tracker"


def start_tracker(
    spark: SparkSession,
    *,
    frames: str,
    responses: str,
    state: str,
    output: str,
    fmt: str = "parquet",
    ttl: timedelta = CACHE_TTL,
    subscription: Subscription = Subscription(),
    fetcher: FetcherConfig | None = None,
    forget_presence: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Follow landed `frames` and `responses`, keep `state` current and publish under `output`.

    Frames should land in `seq` order. Each micro-batch commits presence, the cache and both
    quarantines as one version of the store, and then publishes that version's gauges.

    By default the responses are a copy of the directory, which a due event consults as of its own
    time. With a `fetcher` they are answers: due ids are appended to `lookup_requests` in full
    batches, and a response enters the cache when it lands. A failed call makes its ids due again.

    The first start empties presence and keeps the cache. A later one resumes with everything,
    unless `forget_presence` is set because frames were lost in between.
    """
    # One query reads all sources, so a single checkpoint covers them and each file is parsed once.
    landed = classify_frames(
        read_feed_frames(
            spark, frames, streaming=True, fmt=fmt, files_per_batch=files_per_batch
        )
    ).unionByName(
        read_profile_responses(spark, responses, streaming=True, fmt=fmt),
        allowMissingColumns=True,
    )
    if fetcher and fetcher.calls:
        calls = stream_table(spark, fetcher.calls, LOOKUP_CALLS, fmt)
        landed = landed.unionByName(calls, allowMissingColumns=True)
    store = Store(spark, state)
    publisher = Publisher(spark, output)

    def publish() -> None:
        publisher.publish(
            render_document_lines(compute_gauges_from_counts(store)), DOCUMENT_ORDER
        )

    initialize_state(store, tables=LIST_TABLES)
    held = [table for table in (PRESENCE, ONLINE_PLAYERS) if store.holds(table)]
    if held and (forget_presence or not has_checkpoint(_JOB, store)):
        store.commit(
            Overwrite(table, empty_table(spark, table))
            for table in [*held, ONLINE_COUNTS]
        )
        publish()

    def writes(batch: DataFrame) -> list[Write | CommitMarker]:
        return _build_batch_writes(
            store, materialize(batch), subscription, fetcher, ttl
        )

    return start(_JOB, landed, store, writes, publish=publish, every=every)


def _build_batch_writes(
    store: Store,
    batch: DataFrame,
    subscription: Subscription,
    fetcher: FetcherConfig | None,
    ttl: timedelta,
) -> list[Write | CommitMarker]:
    """Return what a micro-batch changes. Only its own characters' rows of the state are read."""

    def landed(table: Table) -> DataFrame:
        if table.key[0] not in batch.columns:
            return empty_table(store.spark, table)
        return batch.filter(F.isnotnull(table.key[0])).select(table.schema.names)

    is_rejected = ~F.col("outcome").isin(EVENT, HEARTBEAT)
    responses, rejected = batch.agg(
        F.count("response_id"), F.count_if(is_rejected)
    ).first()
    archive = (
        [InsertIfAbsent(REJECTED_FRAMES, rejected_frames(batch))] if rejected else []
    )
    new_profiles = empty_table(store.spark, PROFILES)
    if responses:
        new_profiles, quarantine = ingest_responses(landed(PROFILE_RESPONSES))
        archive += [InsertIfAbsent(PROFILES, new_profiles), *quarantine]

    events = filter_by_subscription(accepted_events(batch), subscription)
    if fetcher:
        characters = events.select("character_id").union(
            new_profiles.select("character_id")
        )
        touched = KeyFilter(characters, "character_id")
        calls = landed(LOOKUP_CALLS)
        cache = build_fetcher_writes(
            store, events, new_profiles, calls, touched, fetcher, ttl
        )
    else:
        touched = KeyFilter(events, "character_id")
        directory = new_profiles.unionByName(store.read(PROFILES, touched))
        memberships = store.read(CHARACTER_OUTFIT, touched)
        found = materialize(refresh_schedule(events, directory, memberships, ttl))
        cache = [] if found.isEmpty() else build_profile_writes(found, among=touched)

    changed = materialize(
        filter_newer_presence(store.read(PRESENCE, touched), compute_presence(events))
    )
    return [
        Upsert(PRESENCE, changed),
        build_online_set_write(changed),
        Overwrite(
            ONLINE_COUNTS, compute_updated_counts(store, touched, changed, cache)
        ),
        *cache,
        *archive,
    ]
