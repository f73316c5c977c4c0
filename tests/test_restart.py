"""Tests for tracker restarts: persisted state, recovered state and the number of feed scans."""

from __future__ import annotations

import pytest

from musterline.operators.events import LOGOUT
from musterline.plans.tracker import restart_tracker
from musterline.sources.schemas import (
    CHARACTER_OUTFIT,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    SERVICE_LOG,
)
from tests.support import (
    at,
    write_skewed_feed,
    make_event,
    measured,
    rows,
    version,
    write_input_tables,
)

# Synthetic rows with nulls and invalid event names. The event with seq 9 arrives out of order.
EVENTS = [
    make_event(1, at(0), 1),
    make_event(2, at(1), 1, name=None),
    make_event(3, at(1), 2, name=""),
    make_event(4, at(2), 0),
    make_event(5, at(2), None),
    make_event(None, at(2), 3),
    make_event(6, at(3), 4, LOGOUT),
    make_event(7, at(5), 4),
    make_event(8, at(6), 5, name=None),
    make_event(9, at(4), 6),
]
EARLY_SAVED_STATE = [(1, True, 1, at(0)), (3, None, None, None)]


@pytest.mark.parametrize(
    ("starts", "saved", "online"),
    [
        ([], [], {1, 4, 6}),
        ([1, 5], [*EARLY_SAVED_STATE, (4, False, 6, at(3))], {4}),
        ([7], [*EARLY_SAVED_STATE, (4, True, 7, at(5)), (6, True, 9, at(4))], set()),
    ],
    ids=["never", "amid the feed", "after the feed"],
)
def test_restart_lists_all_seen_characters_but_persists_only_presence_changes(
    spark, tmp_path, starts, saved, online
):
    tables = {
        PLAYER_EVENTS: EVENTS + EVENTS[::3],
        PROFILE_VERSIONS: [version(1, 2, at(0), outfit_id=20)],
        CHARACTER_OUTFIT: [(5, 50, None), (99, 50, at(0))],
        SERVICE_LOG: [(hour, at(hour), "start", None) for hour in starts],
    }
    result = restart_tracker(
        spark, write_input_tables(tmp_path, tables), str(tmp_path / "state")
    )
    memberships = {2: (20, at(1)), 5: (50, None)}
    assert rows(result) == [
        (char_id, char_id in online, *memberships.get(char_id, (None, None)))
        for char_id in range(1, 7)
    ]
    pre_restart_dir = min((tmp_path / "state/tables/presence").iterdir())
    assert rows(spark.read.parquet(str(pre_restart_dir))) == saved


def test_runs_before_and_after_restart_scan_only_their_own_events(spark, tmp_path):
    event_count = write_skewed_feed(spark, tmp_path, events=80_000)
    tables = {
        PROFILE_VERSIONS: [version(char_id, char_id, at(0)) for char_id in range(200)],
        SERVICE_LOG: [(1, at(seconds=event_count // 2), "start", None)],
    }
    data_dir = write_input_tables(tmp_path, tables)
    with measured(spark) as metrics:
        restart_tracker(spark, data_dir).toArrow()
    # Expected scans: the full feed once, each half for sampling and aggregation, and the second
    # half for its start and for presence.
    assert metrics["read"] < 4.2 * event_count
