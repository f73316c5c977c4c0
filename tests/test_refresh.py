"""Test cache TTL handling against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from time import perf_counter
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from musterline.operators.lookups import filter_fresh_memberships
from musterline.operators.refresh import (
    CACHE_TTL,
    compare_ttls,
    refresh_schedule,
    throttle_events,
)
from musterline.operators.renewals import get_renewal_candidates
from musterline.operators.skew import DEFAULT_GROUP_ROWS, split_limit
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import CHARACTER_OUTFIT, PLAYER_EVENTS, PROFILE_VERSIONS
from musterline.sources.scratch import materialize
from tests.support import (
    TINY_GROUP,
    at,
    write_skewed_feed,
    make_event,
    frame,
    measured,
    rows,
    script,
    version,
    write_input_tables,
)


def collect_schedule(spark, events, versions, memberships=(), ttl=CACHE_TTL):
    schedule_df = refresh_schedule(
        frame(spark, PLAYER_EVENTS, events),
        frame(spark, PROFILE_VERSIONS, versions),
        frame(spark, CHARACTER_OUTFIT, memberships),
        ttl,
        columns=["version_id"],
        with_failures=True,
    )
    return rows(schedule_df, "seq", "version_id")


def reference_schedule(events, versions, memberships):
    refreshed_at = {
        char_id: updated_at for char_id, _, updated_at in memberships if updated_at
    }
    for seq, ts, char_id, *_ in sorted(set(events)):
        if char_id in refreshed_at and refreshed_at[char_id] > ts - CACHE_TTL:
            continue
        valid_versions = [
            (row[2], row[0]) for row in versions if row[1] == char_id and row[2] <= ts
        ]
        if valid_versions:
            refreshed_at[char_id] = ts
        yield seq, max(valid_versions)[1] if valid_versions else None


def reference_renewals(timestamps, ttl):
    expires_at = min(timestamps)
    for seq, ts in enumerate(timestamps):
        if ts >= expires_at:
            expires_at = ts + ttl
            yield seq


def test_cache_hits_do_not_extend_ttl(spark):
    events = script("+1@0 -1@24 ?1@48 +1@72 -1@100 +1@145 -1@148")
    assert collect_schedule(spark, events, [version(9, 1, at(0))]) == [
        (1, 9),
        (3, 9),
        (5, 9),
        (7, 9),
    ]


def test_unknown_character_is_retried_on_every_event(spark):
    events = script("+1@0 -1@1 +1@2 -1@3")
    assert collect_schedule(spark, events, [version(9, 1, at(2))]) == [
        (1, None),
        (2, None),
        (3, 9),
    ]


def test_ttl_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        collect_schedule(spark, [], [], ttl=timedelta(0))


def test_membership_is_stale_at_exactly_two_days(spark):
    memberships = [
        (1, 0, at(-48)),
        (2, 0, at(-48, microseconds=1)),
        (3, 0, None),
        (4, None, at(5)),
    ]
    fresh_df = filter_fresh_memberships(
        frame(spark, CHARACTER_OUTFIT, memberships), at(0)
    )
    assert rows(fresh_df, "character_id") == [(2,), (4,)]


characters = st.sampled_from([1, 1, 1, 2, 3])
timestamp_strategy = st.builds(
    lambda half_days, offset_micros: at(12 * half_days, microseconds=offset_micros),
    st.integers(-2, 24),
    st.integers(-1, 1),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    sightings=st.lists(
        st.tuples(timestamp_strategy, characters), min_size=30, max_size=60
    ),
    changes=st.lists(st.tuples(characters, timestamp_strategy), min_size=1, max_size=6),
    stored=st.dictionaries(characters, st.none() | timestamp_strategy),
)
def test_schedule_matches_reference_with_out_of_order_timestamps(
    spark, tiny_groups, sightings, changes, stored
):
    events = [make_event(seq, *sighting) for seq, sighting in enumerate(sightings)]
    versions = [version(i, *change) for i, change in enumerate(changes)]
    memberships = [(char_id, 0, updated_at) for char_id, updated_at in stored.items()]
    inputs = (events + events[::7], versions, memberships)
    assert collect_schedule(spark, *inputs) == list(reference_schedule(*inputs))


@pytest.mark.usefixtures("tiny_groups")
def test_schedule_matches_reference_when_skewed_keys_exceed_split_limit(spark):
    rng = random.Random(5)
    character_ids = range(1, 2 * split_limit(spark))
    events = [
        make_event(seq, at(seq / 20), rng.choice(character_ids))
        for seq in range(30 * len(character_ids))
    ]
    versions = [
        version(char_id, char_id, at(char_id % 50))
        for char_id in character_ids
        if char_id % 9
    ]
    inputs = (
        events,
        versions,
        [(char_id, 0, at(-char_id % 70)) for char_id in character_ids[::2]],
    )
    assert collect_schedule(spark, *inputs) == list(reference_schedule(*inputs))


def thinned(spark, timestamps, ttl):
    events_df = spark.createDataFrame(
        enumerate(timestamps), "seq long, at long"
    ).selectExpr("1L AS character_id", "*")
    return {seq for (seq,) in rows(get_renewal_candidates(events_df, ttl), "seq")}


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize(
    ("pauses", "jitter"), [([7], 0), ([0, 1, 30], 400), ([3] * 200 + [2500, 9000], 5)]
)
def test_pruning_skewed_key_preserves_all_renewals(spark, pauses, jitter):
    rng = random.Random(jitter)
    current_ts = -9000
    timestamps = []
    for _ in range(4000):
        current_ts += rng.choice(pauses)
        timestamps.append(current_ts + rng.randint(-jitter, jitter))
    renewals = set(reference_renewals(timestamps, 5000))
    candidates = thinned(spark, timestamps, 5000)
    assert renewals <= candidates
    assert len(candidates) <= max(TINY_GROUP, len(renewals))


def test_pruning_keeps_candidates_within_group_row_limit(spark):
    timestamps = range(0, 3_000_000, 11)
    candidates = thinned(spark, timestamps, 100_000)
    assert set(reference_renewals(timestamps, 100_000)) <= candidates
    assert len(candidates) <= DEFAULT_GROUP_ROWS < len(timestamps)


def test_history_spanning_many_ttls_needs_few_passes(spark):
    events_df = spark.range(2_000_000).selectExpr(
        "1L AS character_id", "id AS seq", "id * 1000 + pmod(hash(id), 1000) AS at"
    )
    with patch(
        "musterline.operators.renewals.materialize", wraps=materialize
    ) as materialize_spy:
        assert (
            get_renewal_candidates(events_df, lifetime=4_000_000).count()
            <= DEFAULT_GROUP_ROWS
        )
    assert materialize_spy.call_count <= 6


def test_throttle_runtime_grows_slowly_with_renewal_count(spark):
    events_df = spark.range(80_000).selectExpr(
        "1L AS character_id", "id AS seq", "id AS at"
    )

    def measure_runtime(lifetime):
        start_time = perf_counter()
        throttled_rows = rows(
            throttle_events(events_df, "character_id", lifetime), "seq"
        )
        assert throttled_rows == [(seq,) for seq in range(0, 80_000, lifetime)]
        return perf_counter() - start_time

    baseline_seconds = measure_runtime(lifetime=1_000)
    assert measure_runtime(lifetime=2) < 3 * baseline_seconds + 10


def collect_ttl_comparison(spark, events, versions):
    events_df = frame(spark, PLAYER_EVENTS, events)
    profiles_df = frame(spark, PROFILE_VERSIONS, versions)
    return rows(compare_ttls(events_df, profiles_df, ttl_hours=(6, 48)))


def reference_ttl_comparison(events, versions, ttl_hours):
    cache, counts = {}, Counter()
    for _, ts, char_id, *_ in sorted(set(events)):
        valid_versions = [
            (row[2], row[0], row[6])
            for row in versions
            if row[1] == char_id and row[2] <= ts
        ]
        outfit = max(valid_versions)[2] if valid_versions else None
        if char_id in cache and cache[char_id][0] > ts - timedelta(hours=ttl_hours):
            counts.update(hits=1, wrong_hits=outfit not in (None, cache[char_id][1]))
        elif valid_versions:
            cache[char_id] = ts, outfit
            counts.update(found=1)
        else:
            counts.update(failed=1)
    return (
        ttl_hours,
        counts["hits"],
        counts["found"],
        counts["failed"],
        counts["wrong_hits"],
    )


@pytest.mark.parametrize("heavy_characters", [0, 2, 70])
def test_ttl_comparison_matches_reference_with_and_without_skew(
    splitting, heavy_characters
):
    rng = random.Random(3)
    character_ids = range(1, 100)
    feed = [
        char_id
        for char_id in character_ids
        for _ in range(40 if char_id <= heavy_characters else 6)
    ]
    rng.shuffle(feed)
    events = [
        make_event(i, at(i // 20 + rng.randrange(9)), char_id)
        for i, char_id in enumerate(feed)
    ]
    versions = [
        version(
            i, rng.choice(character_ids), at(rng.randrange(-9, 40)), outfit_id=i % 3
        )
        for i in range(300)
    ]
    assert collect_ttl_comparison(
        splitting, events + events[::7], versions + versions[::5]
    ) == [
        reference_ttl_comparison(events, versions, ttl_hours) for ttl_hours in (6, 48)
    ]


@pytest.mark.parametrize("copies", [1, TINY_GROUP])
def test_ttl_comparison_handles_nulls_and_duplicate_sequence_numbers(splitting, copies):
    # Synthetic malformed rows.
    malformed_events = [
        make_event(None, at(-1), 3),
        make_event(None, at(0), 3),
        make_event(9, None, 3),
    ]
    events = [
        make_event(1, at(-1), 1),
        make_event(2, at(-1), 1),
        make_event(2, at(0), 1, name=None),
        make_event(3, at(2), 1, name=""),
        make_event(4, at(3), 1),
        make_event(5, at(5), 1),
        make_event(5, at(7), 1),
        make_event(6, at(8), None),
        make_event(7, at(8), 0),
        make_event(8, at(8), 2),
    ]
    changes = [
        (1, 0, 10),
        (1, 1, 20),
        (1, 3, None),
        (1, 4, 30),
        (None, 0, 40),
        (3, 0, 50),
    ]
    versions = [
        version(i, char_id, at(hour), outfit_id=outfit)
        for i, (char_id, hour, outfit) in enumerate(changes)
    ]
    assert collect_ttl_comparison(
        splitting, events * copies + malformed_events, versions
    ) == [
        (6, 6, 3, 2, 1),
        (48, 7, 2, 2, 3),
    ]


def test_ttl_comparison_shuffles_non_skewed_keys_once(spark, tmp_path):
    num_events = write_skewed_feed(spark, tmp_path)
    versions = [version(char_id, char_id, at(0)) for char_id in range(200)]
    data_dir = write_input_tables(tmp_path, {PROFILE_VERSIONS: versions})
    with measured(spark) as metrics:
        QUERIES["cache_ttl_comparison"](spark, data_dir).toArrow()
    # One scan each for sampling, non-skewed and skewed rows; later steps use only the skewed 20%.
    assert metrics["read"] < 5.5 * num_events
    assert metrics["shuffled"] < 1.6 * num_events
    assert metrics["written"] < 0.5 * num_events
