"""Streaming jobs must match their reference SQL regardless of batching, restarts or replays."""

from __future__ import annotations

import random

import pytest

from musterline.operators.gauges import compute_gauge_counts
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    FACTION_NAMES,
    FEED_FRAMES,
    ONLINE_PLAYERS,
    PLAYER_EVENTS,
    PRESENCE,
    PROFILE_VERSIONS,
    WORLD_NAMES,
)
from musterline.sources.store import Store
from musterline.sources.tables import stream_table
from musterline.streaming.monitoring import FRAME_HEALTH, start_frame_health_stream
from musterline.streaming.presence import start_presence_stream
from tests.support import (
    at,
    write_landing_file,
    rows,
    script,
    version,
    write_input_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def by_seq(row):
    return row[0]


def by_time(row):
    return row[1], row[0]


# Job name -> (source table, sort key for the required input order, or None if any order works).
STREAMS = {
    "track_feed_stream": (FEED_FRAMES, by_seq),
    "track_with_fetcher": (FEED_FRAMES, by_seq),
    "stream_frame_health": (FEED_FRAMES, None),
    "stream_presence": (PLAYER_EVENTS, None),
    "stream_population_gauge": (PLAYER_EVENTS, None),
    "stream_login_rate": (PLAYER_EVENTS, None),
    "stream_refresh_schedule": (PLAYER_EVENTS, by_seq),
    "stream_lookup_batches": (PLAYER_EVENTS, by_seq),
    "stream_drop_resends": (PLAYER_EVENTS, by_seq),
    "stream_sessions": (PLAYER_EVENTS, by_time),
    "stream_idle_alerts": (PLAYER_EVENTS, by_time),
    "stream_membership_upserts": (PROFILE_VERSIONS, None),
}


def test_late_arriving_login_does_not_overwrite_logout(spark, tmp_path):
    write_landing_file(tmp_path, PLAYER_EVENTS, script("-1 +2", first_seq=5))
    landing_dir = write_landing_file(tmp_path, PLAYER_EVENTS, script("+1", first_seq=4))
    store = Store(spark, str(tmp_path / "state"))
    events = stream_table(spark, landing_dir, PLAYER_EVENTS, files_per_batch=1)
    start_presence_stream(events, store).awaitTermination()
    assert store.version == 2
    assert rows(store.read(PRESENCE), "character_id", "online") == [
        (1, False),
        (2, True),
    ]


def test_running_stream_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "player_events.parquet"
    landing_dir.mkdir()
    store = Store(spark, str(tmp_path / "state"))
    query = start_presence_stream(
        stream_table(spark, str(landing_dir), PLAYER_EVENTS), store, "100 milliseconds"
    )
    try:
        write_landing_file(tmp_path, PLAYER_EVENTS, script("+1"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(PRESENCE), "character_id", "online") == [(1, True)]


def test_heartbeat_triggers_idle_alert_for_inactive_character(spark, tmp_path):
    def collect_alerts():
        result = QUERIES["stream_idle_alerts"](
            spark, str(tmp_path), state=str(tmp_path / "state")
        )
        return rows(result, "character_id", "alert_ts")

    write_landing_file(tmp_path, PLAYER_EVENTS, script("+1@0 +2@0 ?0@12"))
    assert collect_alerts() == []
    write_landing_file(tmp_path, PLAYER_EVENTS, script("-2@12 ?0@12.01", first_seq=10))
    assert collect_alerts() == [(1, at(12))]


def test_frames_are_counted_and_deduplicated_regardless_of_lateness(spark, tmp_path):
    for records in (
        [(1, at(0))],
        [(2, at(9_000))],
        [(3, at(18_000))],
        [(1, at(0)), (4, at(0))],
    ):
        landing_dir = write_landing_file(
            tmp_path, FEED_FRAMES, [(*record, "{}") for record in records] * 2
        )
    store = Store(spark, str(tmp_path / "state"))
    frames = stream_table(spark, landing_dir, FEED_FRAMES, files_per_batch=1)
    start_frame_health_stream(frames, store).awaitTermination()
    assert rows(store.read(FRAME_HEALTH), "last_seq", "frames") == [
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_population_gauge_works_without_events_and_reflects_state_repair(
    spark, tmp_path
):
    (tmp_path / "player_events.parquet").mkdir()
    tables = {
        ONLINE_PLAYERS: [(1,), (2,)],
        CHARACTER_NAMES: [(1, "Ada", 1, 1)],
        PROFILE_VERSIONS: [version(1, 2, at(0))],
        FACTION_NAMES: [(1, "One", "A")],
        WORLD_NAMES: [(1, "W")],
    }
    data_dir = write_input_tables(tmp_path, tables)

    def run_query(name):
        return rows(QUERIES[name](spark, data_dir, state=str(tmp_path / "state")))

    assert run_query("stream_population_gauge") == [("A", "W", 1)]
    assert run_query("repair_state_store") == [
        ("character_names", 2, "missing", True, "Ada", None, 1, 1)
    ]
    assert run_query("repair_state_store") == []
    assert run_query("stream_population_gauge") == [("A", "W", 2)]
