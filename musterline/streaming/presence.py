"""Streaming presence tracking. Tolerates out-of-order and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from musterline.jobs.state import initialize_state
from musterline.operators.presence import compute_presence
from musterline.sources.schemas import (
    BIGINT,
    CHARACTER_NAMES,
    LIST_TABLES,
    ONLINE_PLAYERS,
    PRESENCE,
    STRING,
    table,
)
from musterline.sources.scratch import materialize, scratch_scope
from musterline.sources.store import KeyFilter, Overwrite, Store, Upsert, Write
from musterline.streaming.counts import (
    ONLINE_COUNTS,
    compute_updated_counts,
    get_online_counts,
    compute_population_gauge,
    build_online_set_write,
)
from musterline.streaming.runner import start

POPULATION = table(
    "population", "faction server", faction=STRING, server=STRING, online=BIGINT
)


def start_presence_stream(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the `presence` table up to date, including offline characters.

    The state is one row per character and has no watermark: eviction would end long sessions.
    """
    return start(
        "presence",
        compute_presence(events),
        store,
        lambda presence_updates: [Upsert(PRESENCE, presence_updates)],
        every=every,
    )


def start_population_stream(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the store's online set and overwrite the `population` gauge in each micro-batch.

    The gauge is initialized from the stored state at startup, before any event arrives.
    """

    def build_count_writes(counts: DataFrame) -> list[Write]:
        counts = materialize(counts)
        gauge = compute_population_gauge(store, counts)
        return [Overwrite(ONLINE_COUNTS, counts), Overwrite(POPULATION, gauge)]

    def build_writes(presence_updates: DataFrame) -> list[Write]:
        presence_updates = materialize(presence_updates)
        counts = compute_updated_counts(
            store, KeyFilter(presence_updates, "character_id"), presence_updates
        )
        return [build_online_set_write(presence_updates), *build_count_writes(counts)]

    initialize_state(store, tables=(ONLINE_PLAYERS, CHARACTER_NAMES))
    if not store.is_as_new_as(
        POPULATION, ONLINE_PLAYERS, CHARACTER_NAMES, *LIST_TABLES
    ):
        with scratch_scope():
            store.commit(build_count_writes(get_online_counts(store)))
    return start(
        "population", compute_presence(events), store, build_writes, every=every
    )
