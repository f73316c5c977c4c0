"""Tests for ID batching, call outcomes, and the feedback loop between lookups and the cache."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from musterline.jobs import cache
from musterline.operators.lookups import (
    assign_batches,
    deduplicate_candidates,
    build_lookup_requests,
)
from musterline.operators.refresh import CACHE_TTL
from musterline.plans.cache import batched_cache_refresh
from musterline.sources.schemas import (
    CACHE_TABLES,
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LOOKUP_CALLS,
    OUTFIT_NAMES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
)
from musterline.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    at,
    frame,
    run_duckdb_query,
    rows,
    script,
    version,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

CALLS = [
    (1, at(0), [1], None),
    (2, at(1), [2], "read tcp: connection reset by peer"),
    (3, at(2), [2], "HTTP status 500"),
    (4, at(48), [1, None, 1, 9], None),
]
VERSIONS = [
    version(1, 1, at(0), name="Ada", outfit_id=100),
    version(2, 1, at(48), name="Ava", outfit_id=200, world_id=7),
    version(3, 2, at(0)),
]


def apply_calls(spark, store, **options):
    calls_df = frame(spark, LOOKUP_CALLS, CALLS)
    profiles_df = frame(spark, PROFILE_VERSIONS, VERSIONS)
    cache.apply_calls(store, calls_df, profiles_df, **options)


def test_only_last_batch_is_partial(spark):
    events = script(" ".join(f"+{char_id} -{char_id}" for char_id in range(85, 0, -1)))
    batches_df, num_full_batches = assign_batches(
        deduplicate_candidates(frame(spark, PLAYER_EVENTS, events))
    )
    requests = rows(
        build_lookup_requests(batches_df),
        "batch_no",
        "id_count",
        "is_full",
        "character_ids",
    )
    assert num_full_batches == 2
    assert [row[:3] for row in requests] == [
        (0, 40, True),
        (1, 40, True),
        (2, 5, False),
    ]
    assert requests[-1][3] == "5,4,3,2,1"


def test_names_are_insert_only_and_memberships_are_upserted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        apply_calls(spark, store)
        assert rows(store.read(CHARACTER_NAMES)) == [(1, "Ada", 1, 1)]
        assert rows(store.read(CHARACTER_OUTFIT)) == [(1, 200, at(48))]
        assert rows(store.read(OUTFIT_NAMES), "id", "world_id") == [(100, 1), (200, 7)]
        failures = rows(store.read(cache.FAILED_CALLS), "call_id", "outcome")
        assert failures == [(2, "dropped"), (3, "fatal")]


def test_strict_mode_raises_on_fatal_call_before_writing(spark, tmp_path):
    with pytest.raises(cache.FatalLookupError, match="call 3"):
        apply_calls(spark, Store(spark, str(tmp_path)), strict=True)
    assert list(tmp_path.iterdir()) == []


def reference_lookup_loop(tables, size):
    """Simulate the lookup loop sequentially and return its log and the three cache tables."""
    names, memberships, outfits = (
        {row[0]: row for row in tables[table]} for table in CACHE_TABLES
    )
    log, queue = [], []
    events = {
        (ts, seq, char_id) for seq, ts, char_id, *_ in tables[PLAYER_EVENTS] if char_id
    }
    versions = defaultdict(list)
    for row in sorted(tables[PROFILE_VERSIONS], key=lambda row: (row[2], row[0])):
        versions[row[1]].append(row)
    for ts, seq, char_id in sorted(events):
        updated_at = memberships.get(char_id, [None])[-1]
        is_queued = any(char_id == queued_id for queued_id, _ in queue)
        if is_queued or (updated_at and updated_at > ts - CACHE_TTL):
            continue
        queue.append((char_id, seq))
        if len(queue) < size:
            continue
        for queued_id, due_seq in queue:
            valid_versions = [row for row in versions[queued_id] if row[2] <= ts]
            log.append(
                (
                    *divmod(len(log), size),
                    queued_id,
                    due_seq,
                    "found" if valid_versions else "unknown",
                )
            )
            if valid_versions:
                name, faction, world, outfit, *labels = valid_versions[-1][3:9]
                names.setdefault(queued_id, (queued_id, name, faction, world))
                outfits.setdefault(outfit, (outfit, *labels, faction, world))
                memberships[queued_id] = (queued_id, outfit, ts)
        queue = []
    for queued_id, due_seq in queue:
        log.append((*divmod(len(log), size), queued_id, due_seq, "waiting"))
    return log, [sorted(table.values()) for table in (names, memberships, outfits)]


def assert_matches_reference(store, tables, size):
    expected_log, expected_cache = reference_lookup_loop(tables, size)
    columns = ("batch_no", "pos", "character_id", "due_seq", "outcome")
    assert rows(store.read(cache.LOOKUP_LOG), *columns) == expected_log
    assert [rows(store.read(table)) for table in CACHE_TABLES] == expected_cache


def test_lookup_loop_matches_reference_on_recorded_tables(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    batched_cache_refresh(spark, str(data_dir), state=str(tmp_path))
    tables = {
        table: rows(run_duckdb_query(data_dir, f"FROM {table.name}"))
        for table in INPUT_TABLES
    }
    store = Store(spark, str(tmp_path))
    assert_matches_reference(store, tables, size=40)
    assert (
        store.read(cache.LOOKUP_LOG).filter("called_at IS NOT NULL").count() == 180 * 40
    )
    assert store.read(CHARACTER_OUTFIT).count() == 1_636


def run_lookup_loop(spark, state_dir, tables, size) -> Store:
    input_dfs = {
        table: frame(spark, table, records) for table, records in tables.items()
    }
    store = Store(spark, str(state_dir), input_dfs)
    cache.refresh_in_batches(
        store, input_dfs[PLAYER_EVENTS], input_dfs[PROFILE_VERSIONS], size
    )
    return store


def test_unresolved_id_is_requeued_on_next_event(spark, tmp_path):
    tables = {
        PLAYER_EVENTS: script("?1@1 ?1@3 ?1@5"),
        PROFILE_VERSIONS: [version(1, 1, at(2))],
    }
    store = run_lookup_loop(spark, tmp_path, tables, size=1)
    log = rows(store.read(cache.LOOKUP_LOG), "called_at", "outcome")
    assert log == [(at(1), "unknown"), (at(3), "found")]
    assert rows(store.read(CHARACTER_OUTFIT)) == [(1, 0, at(3))]


def test_lookup_loop_matches_reference_on_edge_case_tables(splitting, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    assert_matches_reference(
        run_lookup_loop(splitting, tmp_path, tables, size=7), tables, size=7
    )


def test_lookup_loop_handles_late_arriving_profiles_across_many_blocks(
    splitting, tmp_path
):
    rng = random.Random(1)
    feed = " ".join(
        f"?{rng.choice([99, rng.randint(1, 25)])}@{i / 20}" for i in range(400)
    )
    versions = [
        version(char_id, char_id, at(rng.uniform(0, 20))) for char_id in range(1, 20)
    ]
    tables = defaultdict(
        list, {PLAYER_EVENTS: script(feed), PROFILE_VERSIONS: versions}
    )
    store = run_lookup_loop(splitting, tmp_path, tables, size=6)
    assert_matches_reference(store, tables, size=6)
    found = rows(
        store.read(cache.LOOKUP_LOG).filter("outcome = 'found'"),
        "character_id",
        "due_ts",
    )
    assert any(due_ts < versions[char_id - 1][2] for char_id, due_ts in found)
