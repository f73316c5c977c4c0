"""Test reports on small boundary-case inputs against hand-computed results."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from musterline.operators.events import LOGOUT
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    FACTION_NAMES,
    FEED_FRAMES,
    LOOKUP_CALLS,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    SERVICE_LOG,
    WORLD_NAMES,
)
from tests.support import at, make_event, rows, script, version, write_input_tables

MON, TUE, WED = (date(2025, 3, day) for day in (3, 4, 5))
LOOKUP_TABLES = {
    FACTION_NAMES: [(1, "One", "A"), (2, "Two", "B")],
    WORLD_NAMES: [(1, "W")],
}
CONNECTION_RESET_ERROR = "read: connection reset by peer"


def make_log_rows(**hours_by_kind) -> list[tuple]:
    entries = [
        (at(hour), kind) for kind, hours in hours_by_kind.items() for hour in hours
    ]
    return [(i, *entry, None) for i, entry in enumerate(entries)]


def format_epoch_seconds(hours: float = 0, **offsets: float) -> str:
    return str(int(at(hours, **offsets).timestamp()))


def make_member_version(
    version_id: int, char_id: int, hour: float, outfit_id: int, **overrides
) -> tuple:
    return version(
        version_id,
        char_id,
        at(hour),
        outfit_id=outfit_id,
        outfit_alias=f"O{outfit_id}",
        **overrides,
    )


# Character 1 logs in and out exactly at scrape times. Character 2 is online from the start, but has
# no profile until hour 1 and is not looked up until hour 2.5. Character 3 changes outfit at hour 2,
# but its cache entry is not refreshed until hour 48.
HISTORY_INPUTS = {
    PLAYER_EVENTS: script("+2@0 +3@0 +1@1 ?2@2.5 -1@3 ?3@47.9 ?3@48"),
    PROFILE_VERSIONS: [
        make_member_version(1, 1, 0, 7),
        make_member_version(2, 2, 1, 0, faction_id=2),
        make_member_version(3, 3, 0, 7, faction_id=2),
        make_member_version(4, 3, 2, 8),
    ],
    SERVICE_LOG: make_log_rows(scrape=[-1, 1, 1, 2, 3, 47.95, 48], start=[1, 3]),
}
# Events for characters whose membership is exactly 48 hours old, newer, undated or missing.
CACHE_AGE_INPUTS = {
    PLAYER_EVENTS: script("?1@0 ?2@0 ?3@0 ?4@0 ?2@1") * 2,
    CHARACTER_OUTFIT: [
        (1, 0, at(-48)),
        (2, None, at(-48, microseconds=1)),
        (3, 5, None),
    ],
}
# The tie at hour 1 resolves to the later version, so outfit 9 never takes effect.
OUTFIT_CHANGE_INPUTS = {
    PROFILE_VERSIONS: [
        make_member_version(i, 1, hour, outfit_id)
        for i, (hour, outfit_id) in enumerate(
            [(0, 7), (1, 9), (1, 7), (2, 0), (3, 7), (4, 0)]
        )
    ]
}
LOOKUP_CALL_INPUTS = {
    LOOKUP_CALLS: [
        (1, at(0), [1, 1, None, 2], None),
        (2, at(1), [1, 2, 3], CONNECTION_RESET_ERROR),
        (3, at(1), [2], None),
        (4, at(2), [3], f"{CONNECTION_RESET_ERROR} "),
        (5, at(2), [], ""),
    ],
    PROFILE_VERSIONS: [version(1, 1, at(0)), version(2, 2, at(microseconds=1))],
}
STATE_INPUTS = {
    ONLINE_PLAYERS: [(char_id,) for char_id in range(1, 6)],
    CHARACTER_NAMES: [
        (1, "Ada", 1, 1),
        (2, "ada", 2, 1),
        (3, None, 4, 0),
        (4, "Bo", 1, None),
    ],
    CHARACTER_OUTFIT: [(1, 7, None), (2, 7, None), (3, 0, None), (4, 99, None)],
    OUTFIT_NAMES: [
        (*outfit_fields, 2, 1)
        for outfit_fields in ((0, "", "n"), (7, None, "n"), (8, "", "n"), (9, "", "N"))
    ],
    PROFILE_VERSIONS: [
        make_member_version(1, 1, 0, 7),
        make_member_version(2, 2, 0, 8, faction_id=2),
        make_member_version(3, 3, 0, 0, faction_id=4),
        make_member_version(4, 3, 1, 0, faction_id=4, world_id=0, name=""),
    ],
}

CASES = {
    "population_gauge_history": (
        HISTORY_INPUTS,
        [(at(hour), faction, "W", 1) for hour in (1, 2) for faction in "AB"]
        + [(at(hour), "B", "W", 2) for hour in (3, 47.95, 48)],
    ),
    "outfit_gauge_history": (
        HISTORY_INPUTS,
        [
            (at(hour), "O7", "", "B", "W", n)
            for hour, n in ((1, 2), (2, 2), (3, 1), (47.95, 1))
        ]
        + [(at(48), "O8", "", "A", "W", 1)],
    ),
    "outfit_gauge_daily": (
        HISTORY_INPUTS,
        [
            (MON, "O7", "", "B", "W", 3, 3, 1, 5 / 3, 2),
            (TUE, "O7", "", "B", "W", 1, 1, 1, 1.0, 1),
            (WED, "O8", "", "A", "W", 1, 1, 1, 1.0, 1),
        ],
    ),
    "faction_balance": (
        HISTORY_INPUTS,
        [(MON, "W", "A", 3, 1 / 3, 0.5, 0), (MON, "W", "B", 3, 2 / 3, 1.0, 1)]
        + [(day, "W", "B", 1, 1.0, 1.0, 1) for day in (TUE, WED)],
    ),
    "prime_time_profile": (
        HISTORY_INPUTS,
        [("W", *slot, 1, 2.0, 2) for slot in ((1, 1), (1, 2), (1, 3), (2, 23), (3, 0))]
        + [("W", 7, 23, 1, 0.0, 0)],
    ),
    "restart_undercount": (
        HISTORY_INPUTS,
        [(at(-1), None, 0, 0, 0), (at(1), at(1), 3, 1, 2), (at(2), at(1), 3, 1, 2)]
        + [(at(hour), at(3), 2, 0, 2) for hour in (3, 47.95, 48)],
    ),
    "feed_gaps": (
        {
            FEED_FRAMES: [
                (-i, at(seconds=second), None)
                for i, second in enumerate([-15, 0, 14.999999, 45, 45])
            ],
            SERVICE_LOG: make_log_rows(connect=[0.01], stop=[0]),
        },
        [
            (at(seconds=-15), at(0), 15.0, True),
            (at(seconds=14.999999), at(seconds=45), 30.000001, False),
        ],
    ),
    "feed_delay": (
        {
            # World 1 has 101 delays from -1 to 99, so the quantiles are the 51st and 100th values.
            PLAYER_EVENTS: [
                make_event(
                    delay,
                    at(1, seconds=0.9),
                    1,
                    event_time=format_epoch_seconds(1, seconds=-delay),
                )
                for delay in (*range(-1, 100), 99)
            ]
            + [
                make_event(
                    200 + delay,
                    at(seconds=delay),
                    1,
                    event_time=format_epoch_seconds(),
                    world_id=2,
                )
                for delay in (3, 60)
            ]
            + [
                make_event(300, at(24), 1, event_time=f"{format_epoch_seconds()}000"),
                make_event(301, at(24), 0),
            ]
        },
        [
            (MON, 1, 101, 0, 1, 39, 49, 98, 99),
            (MON, 2, 2, 0, 0, 0, 3, 60, 60),
            (TUE, 1, 1, 1, 0, 0, None, None, None),
        ],
    ),
    "outage_impact": (
        {
            PLAYER_EVENTS: script("+1@0 +2@1 +3@3 -2@5 +4@7 +5@7 -5@8"),
            SERVICE_LOG: make_log_rows(disconnect=[3, 3.5], connect=[4], stop=[8]),
        },
        [(at(3), at(4), 3600.0, 2, 1), (at(8), None, None, 1, 1)],
    ),
    "ghost_players": (
        {PLAYER_EVENTS: script("+1@0 +2@0 +3@0 -3@0 ?1@1 ?2@1.001 ?0@25")},
        [(1, at(0), at(1), 86_400.0)],
    ),
    "presence_anomalies": (
        {PLAYER_EVENTS: script("-1@0 +1@1 ?1@2 +1@24 -1@25 -1@26") * 2},
        [(MON, 1, 1, 1, 0, 1), (TUE, 1, 1, 2, 1, 1)],
    ),
    "presence_by_event_time": (
        {
            PLAYER_EVENTS: [
                make_event(1, at(2), 1, LOGOUT, event_time="junk"),
                make_event(2, at(3), 1, event_time=format_epoch_seconds(1)),
                make_event(3, at(3, seconds=0.9), 2),
                make_event(4, at(4), 2, LOGOUT, event_time=format_epoch_seconds(3)),
            ]
        },
        [(1, True, False, 1), (2, False, False, 0)],
    ),
    "retention_cohorts": (
        {
            PLAYER_EVENTS: script("+1@0 +2@1 +3@167.9 +3@168 +1@336"),
            PROFILE_VERSIONS: [
                make_member_version(1, 1, 0, 7),
                make_member_version(2, 2, 1.1, 7),
            ],
        },
        [(MON, True, week, 1, active, active) for week, active in enumerate([1, 0, 1])]
        + [
            (MON, False, week, 2, active, active / 2)
            for week, active in enumerate([2, 1, 0])
        ],
    ),
    "rolling_active_characters": (
        {PLAYER_EVENTS: script("+1@0 +1@23.9 +2@168")},
        [(1, MON, 1, 1, 1, 1), (1, date(2025, 3, 10), 1, 1, 2, 1)]
        + [(1, date(2025, 3, day), 0, 1, 1, 0) for day in range(4, 10)],
    ),
    "login_anomalies": (
        {
            PLAYER_EVENTS: script(
                "+1@0 " + "+1@2 +1@26 +1@50 +1@74 +1@169 " * 11 + "+1@171 " * 10
            )
        },
        [
            (1, at(168), 0, 0, "normal"),
            (1, at(169), 11, 0, "surge"),
            (1, at(170), 0, 11, "drop"),
            (1, at(171), 10, 0, "normal"),
        ],
    ),
    "character_playtime": (
        {PLAYER_EVENTS: script("+1@23 -1@25 +1@48 -1@48 +1@72 +1@72.5 ?0@73")},
        [(1, 3, 10_800.0, 7_200.0, at(23), at(72), 3, 2)],
    ),
    "top_outfits_by_playtime": (
        {
            PLAYER_EVENTS: script("+1@0 +2@0 +3@0 -1@2 -3@9 +4@167 -4@169"),
            PROFILE_VERSIONS: [
                make_member_version(1, 1, 0, 8),
                make_member_version(2, 2, 0, 9),
                make_member_version(4, 4, 0, 7),
            ],
        },
        [(MON, 1, 1, 7, 7_200.0, 1), (MON, 1, 2, 8, 7_200.0, 1)],
    ),
    "outfit_turnout": (
        {
            PLAYER_EVENTS: script("+1@0 +2@0.001 ?0@168"),
            PROFILE_VERSIONS: [
                make_member_version(1, 1, 0, 7, member_count=9),
                make_member_version(2, 2, 0, 7, member_count=4),
                make_member_version(3, 3, 0, 8, member_count=0),
            ],
        },
        [(7, "O7", "", 4, 2, 1, 0.25), (8, "O8", "", 0, 1, 0, None)],
    ),
    "membership_history": (
        OUTFIT_CHANGE_INPUTS,
        [(1, at(0), at(2), 7, 2), (1, at(2), at(3), 0, 1), (1, at(3), at(4), 7, 1)]
        + [(1, at(4), None, 0, 1)],
    ),
    "outfit_transfers": (
        OUTFIT_CHANGE_INPUTS,
        [(7, 0, 2, 1, at(4)), (0, 7, 1, 1, at(3))],
    ),
    "cache_hits_and_misses": (
        CACHE_AGE_INPUTS,
        [
            (1, 1, at(0), 1, "stale"),
            (2, 2, at(0), 2, "fresh"),
            (3, 3, at(0), 1, "stale"),
        ]
        + [(4, 4, at(0), 1, "unknown")],
    ),
    "cache_hits": (CACHE_AGE_INPUTS, [(2, 2, at(0))]),
    "cache_misses": (
        CACHE_AGE_INPUTS,
        [(1, 1, at(0)), (3, 3, at(0)), (4, 4, at(0)), (2, 5, at(1))],
    ),
    "plan_lookup_requests": (CACHE_AGE_INPUTS, [(0, "1,3,4,2", 4, False)]),
    "lookup_yield": (
        LOOKUP_CALL_INPUTS,
        [(1, "ok", 2, 1), (2, "dropped", 3, 0), (3, "ok", 1, 1), (4, "fatal", 1, 0)]
        + [(5, "fatal", 0, 0)],
    ),
    "lookup_retry_list": (
        LOOKUP_CALL_INPUTS,
        [(1, 1, at(1), 2, True), (3, 2, at(1), 4, False)],
    ),
    "cache_drift": (
        STATE_INPUTS,
        [(2, "name", "ada", "Ada"), (2, "outfit_id", "7", "8"), (3, "name", None, "")],
    ),
    "gauge_coverage": (
        STATE_INPUTS,
        [
            ("online_players", reason, 1)
            for reason in ("no_profile", "unlisted_faction", "unlisted_world")
        ]
        + [
            ("outfit_members_online", reason, 1)
            for reason in ("no_membership", "no_outfit")
        ]
        + [
            ("outfit_members_online", "unknown_outfit", 1),
            ("outfit_members_online", "counted", 2),
        ]
        + [("online_players", "counted", 2)],
    ),
    "outfit_label_collisions": (
        STATE_INPUTS,
        [(outfit_id, "", "n", "B", "W", 2, 7) for outfit_id in (7, 8)],
    ),
    "outfit_home_audit": (STATE_INPUTS, [(7, 2, 1, 1, 1, True)]),
    "repair_state_store": (
        STATE_INPUTS,
        [
            ("character_names", 3, "incomplete", True, "Ada", None, 4, 1),
            ("character_names", 4, "incomplete", False, "Bo", None, 1, None),
            ("character_names", 5, "missing", False, None, None, None, None),
            ("outfit_names", 7, "incomplete", True, "", "O7", 1, 1),
            ("outfit_names", 99, "missing", False, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_query(name):
        return rows(
            QUERIES[name](
                spark,
                write_input_tables(base_dir / name, LOOKUP_TABLES | CASES[name][0]),
            )
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows_for_boundary_cases(results, name):
    assert Counter(results[name].result()) == Counter(CASES[name][1])
