"""Batch tracker jobs: presence updates, restart replay and full rebuilds from the raw archives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.jobs.cache import build_profile_writes, build_refresh_writes
from musterline.jobs.ingest import sift_frames, ingest_responses
from musterline.jobs.state import initialize_state
from musterline.operators.gauges import render_metrics_document
from musterline.operators.instants import get_latest_start_time
from musterline.operators.presence import (
    apply_presence,
    get_online_ids,
    compute_presence,
    diff_presence,
    compute_presence_for_all,
    compute_presence_since_start,
)
from musterline.operators.refresh import CACHE_TTL, refresh_schedule
from musterline.sources.schemas import (
    CHARACTER_OUTFIT,
    LIST_TABLES,
    ONLINE_PLAYERS,
    PRESENCE,
)
from musterline.sources.scratch import materialize, scratch_scope
from musterline.sources.store import Overwrite, Store, Write
from musterline.sources.tables import (
    TableSource,
    read_feed_frames,
    read_profile_responses,
)
from musterline.sources.text import Publisher


def build_presence_writes(presence: DataFrame) -> list[Write]:
    """Return the writes that overwrite the stored presence with a `compute_presence` result.

    Both writes read `presence`, so pass it through `materialize` first.
    """
    return [
        Overwrite(PRESENCE, presence),
        Overwrite(ONLINE_PLAYERS, get_online_ids(presence)),
    ]


@scratch_scope()
def track_online(store: Store, events: DataFrame) -> None:
    """Rebuild presence from `events` alone, overwriting the result of any previous run."""
    store.commit(build_presence_writes(materialize(compute_presence(events))))


def merge_presence(store: Store, events: DataFrame) -> DataFrame:
    """Apply logins and logouts to the stored online set, and return the `diff_presence` result.

    The update is idempotent: reapplying the same events leaves the set unchanged.
    """
    online = store.read(ONLINE_PLAYERS)
    presence = materialize(compute_presence(events))
    store.commit([Overwrite(ONLINE_PLAYERS, apply_presence(online, presence))])
    return diff_presence(online, presence)


def publish_gauges(state: TableSource, publisher: Publisher) -> DataFrame:
    """Atomically publish both gauges from the same state, and return the metrics document."""
    document = render_metrics_document(state)
    publisher.publish(document)
    return document


def replay_with_restart(
    store: Store,
    events: DataFrame,
    profiles: DataFrame,
    service_log: DataFrame,
    ttl: timedelta = CACHE_TTL,
) -> tuple[Store, DataFrame]:
    """Save the state as of the latest logged start, then resume from it as a restarted tracker.

    A restart resets presence but keeps the cache, so earlier restarts do not affect the result.
    Returns the reopened store, whose previous version is the pre-restart state, and the
    `character_id` of every character with an event.
    """
    started_at = get_latest_start_time(service_log)
    seq = F.col("seq")
    resume_seq = (
        events.filter(F.col("ingest_ts") >= started_at).agg(F.min(seq)).first()[0]
    )
    # A simple comparison is pushed down to the scan, which can then skip files with no matches.
    is_after_restart = (
        started_at.isNull()
        if resume_seq is None
        else seq.isNotNull() & (seq >= resume_seq)
    )
    all_characters = materialize(compute_presence_for_all(events, ~is_after_restart))

    def commit_batch(
        target: Store, batch_events: DataFrame, presence: DataFrame
    ) -> None:
        cache_writes = build_refresh_writes(
            target.read(CHARACTER_OUTFIT), batch_events, profiles, ttl
        )
        target.commit([*build_presence_writes(presence), *cache_writes])

    events_before = events.filter(~is_after_restart)
    events_after = events.filter(is_after_restart)
    with scratch_scope():
        commit_batch(store, events_before, all_characters.filter("has_presence"))
        reopened = Store(store.spark, store.path)
        commit_batch(
            reopened,
            events_after,
            materialize(compute_presence_since_start(events_after, started_at)),
        )
    return reopened, all_characters.select("character_id")


def rebuild(
    spark: SparkSession,
    *,
    frames: str,
    responses: str,
    state: str,
    output: str,
    fmt: str = "parquet",
    ttl: timedelta = CACHE_TTL,
) -> DataFrame:
    """Rebuild presence and the cache at `state` using only the raw archives.

    Existing faction and world dimensions are kept, and quarantine tables are appended to. The
    metrics document is published under `output` and returned.
    """
    raw_frames = read_feed_frames(spark, frames, fmt=fmt)
    raw_responses = read_profile_responses(spark, responses, fmt=fmt)
    store = Store(spark, state)
    publisher = Publisher(spark, output)
    initialize_state(store, tables=LIST_TABLES)
    with scratch_scope():
        events, frame_quarantine_writes = sift_frames(raw_frames)
        profiles, response_quarantine_writes = ingest_responses(raw_responses)
        cache_writes = build_profile_writes(
            materialize(refresh_schedule(events, profiles, ttl=ttl))
        )
        store.commit(
            [
                *build_presence_writes(materialize(compute_presence(events))),
                *[Overwrite(write.table, write.rows) for write in cache_writes],
                *frame_quarantine_writes,
                *response_quarantine_writes,
            ]
        )
    return publish_gauges(store, publisher)
