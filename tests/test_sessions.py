"""Tests for sessions and concurrency, using hand-computed cases and dense boundary-case data."""

from __future__ import annotations

import random

import pytest

from musterline.operators import concurrency
from musterline.operators.events import LOGIN, LOGOUT
from musterline.operators.feed_quality import scripted_clients
from musterline.operators.sessions import (
    build_play_sessions,
    build_sessions_to_feed_end,
)
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import CHARACTER_OUTFIT, PLAYER_EVENTS
from tests.support import (
    assert_matches_sql,
    at,
    write_skewed_feed,
    make_event,
    frame,
    measured,
    rows,
    script,
    write_input_tables,
)


def feed(spark, event_script):
    return frame(spark, PLAYER_EVENTS, script(event_script))


def create_single_outfit_df(spark):
    return frame(
        spark, CHARACTER_OUTFIT, [(char_id, 100, None) for char_id in range(1, 5)]
    )


def test_sessions_ignore_repeated_logins_and_unmatched_logouts(spark):
    sessions = build_play_sessions(
        feed(spark, "-1@0 +1@1 +1@2 ?1@2 -1@3 -1@4 +1@5 -1@5 +1@6")
    )
    assert rows(sessions, "login_seq", "logout_seq", "seconds") == [
        (2, 5, 7200.0),
        (7, 8, 0.0),
        (9, None, None),
    ]


def test_daily_peaks_treat_adjacent_sessions_as_disjoint_and_include_midnight(spark):
    sessions = build_sessions_to_feed_end(
        feed(spark, "+1@1 +2@2 -1@2 -2@24 +3@47 +4@47.5 -3@49 -4@72")
    )
    assert rows(concurrency.daily_peaks(sessions), "peak_ts", "peak_online") == [
        (at(1), 1),
        (at(47.5), 2),
        (at(48), 2),
    ]


def test_hourly_averages_count_long_session_in_hours_without_events(spark):
    sessions = build_sessions_to_feed_end(feed(spark, "+1@0.5 -1@2.25 +1@2.5 ?0@3"))
    assert rows(concurrency.hourly_averages(sessions)) == [
        (1, at(0), 0.5, 1),
        (1, at(1), 1.0, 1),
        (1, at(2), 0.75, 1),
    ]


def test_outfit_overlap_time(spark):
    sessions = build_sessions_to_feed_end(
        feed(spark, "+1@0 +2@1 +3@2 -2@3 -3@3 -1@4 +4@4 -4@5")
    )
    result = concurrency.outfit_overlap_time(
        concurrency.member_sessions(sessions, create_single_outfit_df(spark))
    )
    assert rows(result, "character_id", "together_seconds", "avg_mates") == [
        (1, 7200.0, 0.75),
        (2, 7200.0, 1.5),
        (3, 3600.0, 2.0),
        (4, 0.0, 0.0),
    ]


def test_outfit_mate_time_ignores_duplicate_and_invalid_rows(spark, tmp_path):
    # Synthetic rows with nulls and invalid event names. The last one sets the feed's end time.
    invalid_events = [
        make_event(20, at(1), None),
        make_event(21, at(1), 1, name=None),
        make_event(22, at(4), 0, name=""),
    ]
    events = script("+1@0 +2@1 -2@3 +3@0 +4@0 +5@0 +6@2 -6@2") + invalid_events
    outfits = {1: 100, 2: 100, 3: None, 4: 0, 6: 100, None: 100}
    memberships = [(char_id, outfit_id, None) for char_id, outfit_id in outfits.items()]
    data_dir = write_input_tables(
        tmp_path, {PLAYER_EVENTS: events * 2, CHARACTER_OUTFIT: memberships}
    )
    assert rows(QUERIES["outfit_mate_time"](spark, data_dir)) == [
        (1, 100, 14400.0, 7200.0, 0.5),
        (2, 100, 7200.0, 7200.0, 1.0),
    ]


def test_outfit_mate_time_samples_feed_once(spark, tmp_path):
    event_count = write_skewed_feed(spark, tmp_path)
    memberships = [(char_id, 100, None) for char_id in (2, 3)]
    data_dir = write_input_tables(tmp_path, {CHARACTER_OUTFIT: memberships})
    with measured(spark) as metrics:
        result = QUERIES["outfit_mate_time"](spark, data_dir).toArrow()
    assert_matches_sql(result, "outfit_mate_time", data_dir)
    # Expected scans: four of the feed and three of the sessions, which have 40% as many rows.
    assert metrics["read"] < 5.5 * event_count


def test_login_burst_window_spans_midnight_and_excludes_15_minute_boundary(spark):
    events = feed(spark, "+1@5 +2@5.1 +2@5.2 +3@5.25 +1@23.9 +2@23.9 +3@23.95 +1@24.05")
    assert rows(
        concurrency.daily_login_bursts(events, create_single_outfit_df(spark)),
        "rally_ts",
        "members",
    ) == [
        (at(23.95), 3),
        (at(24.05), 3),
    ]


def test_scripted_clients_flags_only_regular_login_intervals(spark):
    regular_logins = " ".join(f"+1@{24 * day + day % 2 / 600}" for day in range(7))
    irregular_logins = " ".join(f"+2@{24 * day + day**2 / 7}" for day in range(7))
    assert rows(
        scripted_clients(feed(spark, f"{regular_logins} {irregular_logins}"))
    ) == [(1, 7, 1440, 6)]


@pytest.fixture(scope="module")
def crowded_nights(tmp_path_factory) -> str:
    rng = random.Random(9)
    events = [
        make_event(
            seq,
            at(
                days=rng.randrange(12),
                minutes=rng.randrange(-60, 61, 5),
                microseconds=rng.choice([0, 0, 1, -1]),
            ),
            rng.randrange(1, 13),
            rng.choice([LOGIN, LOGIN, LOGOUT]),
            world_id=rng.randrange(2),
        )
        for seq in range(1100)
    ]
    memberships = [(char_id, 100 + char_id % 2, None) for char_id in range(1, 12)]
    tables = {PLAYER_EVENTS: events + events[::9], CHARACTER_OUTFIT: memberships}
    return write_input_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize(
    "name",
    [
        "outfit_rallies",
        "outfit_peak_online",
        "outfit_mate_time",
        "daily_peak_online",
        "hourly_average_online",
    ],
)
def test_query_matches_sql_on_dense_events_around_midnight(spark, crowded_nights, name):
    result = QUERIES[name](spark, crowded_nights).toArrow()
    assert len(result) > 1
    assert_matches_sql(result, name, crowded_nights)
