"""Test the lookup queue against a sequential reference implementation and check its cost."""

from __future__ import annotations

import random

import pytest

from musterline.operators import lookup_loop, queueing
from musterline.operators.refresh import CACHE_TTL
from musterline.operators.skew import GROUP_ROWS_SETTING
from musterline.sources.schemas import CHARACTER_OUTFIT, PLAYER_EVENTS, PROFILE_VERSIONS
from tests.support import at, make_event, frame, measured, rows, version

pytestmark = pytest.mark.usefixtures("side_by_side")

NUM_SIGHTINGS = 3_000


def create_spark_session(spark, block_rows: int):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, block_rows)
    return session


@pytest.fixture
def plain_timestamps(spark):
    """Return a session that writes Spark's default INT96 timestamps and one file per partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def generate_feed(seed: int, late_fraction: float) -> tuple[list[int], dict[int, int]]:
    """Return one character ID per second and, for IDs with a profile, its first known second."""
    rng = random.Random(seed)
    feed = []
    first_known_times = {}
    for second in range(NUM_SIGHTINGS):
        if feed and rng.random() < 0.2:
            feed.append(rng.choice(feed[-rng.choice([3, 12, 1_000]) :]))
            continue
        feed.append(second + 1)
        if rng.random() < 0.6:
            delay = rng.randrange(1, 12) if rng.random() < late_fraction else 0
            first_known_times[second + 1] = second + delay
    return feed, first_known_times


def assert_matches_reference(
    session, feed: list[int], first_known_times: dict[int, int], size: int
) -> None:
    expected, queue, resolved_ids = [], [], set()
    for second, char_id in enumerate(feed):
        if char_id not in queue and char_id not in resolved_ids:
            expected.append((*divmod(len(expected), size), char_id, second))
            queue.append(char_id)
        if len(queue) == size:
            resolved_ids |= {
                queued_id
                for queued_id in queue
                if first_known_times.get(queued_id, NUM_SIGHTINGS) <= second
            }
            queue = []
    events = [
        make_event(second, at(seconds=second), char_id)
        for second, char_id in enumerate(feed)
    ]
    versions = [
        version(char_id, char_id, at(seconds=second))
        for char_id, second in first_known_times.items()
    ]
    queued_df = lookup_loop.schedule_batched_lookups(
        frame(session, PLAYER_EVENTS, events),
        frame(session, PROFILE_VERSIONS, versions),
        frame(session, CHARACTER_OUTFIT, []),
        size,
    )
    assert rows(queued_df, "batch_no", "pos", "character_id", "due_seq") == expected


@pytest.mark.parametrize(
    ("size", "block_rows"), [(1, 700), (2, 1_400), (5, 200), (40, 900)]
)
def test_batches_match_reference_when_counting_guaranteed_enqueues(
    spark, size, block_rows
):
    assert_matches_reference(
        create_spark_session(spark, block_rows), *generate_feed(size, 0.03), size
    )


@pytest.mark.parametrize(("size", "crowd", "block_rows"), [(2, 6, 500), (5, 18, 200)])
def test_batches_match_reference_with_recurring_ids(spark, size, crowd, block_rows):
    rng = random.Random(size)
    feed = [rng.randrange(crowd) + second // 300 + 1 for second in range(NUM_SIGHTINGS)]
    first_known_times = {
        char_id: rng.randrange(NUM_SIGHTINGS) for char_id in range(1, crowd, 4)
    }
    assert_matches_reference(
        create_spark_session(spark, block_rows), feed, first_known_times, size
    )


def test_recurring_ids_avoid_row_by_row_evaluation(spark, monkeypatch):
    session = create_spark_session(spark, 1_000)
    original_fn = queueing._judged
    row_counts = []

    def record_row_count(events_df, size, blocks):
        if events_df.sparkSession is session:
            row_counts.append(events_df.count())
        return original_fn(events_df, size, blocks)

    monkeypatch.setattr(queueing, "_judged", record_row_count)
    assert_matches_reference(
        session, [second % 150 + 1 for second in range(NUM_SIGHTINGS)], {}, size=40
    )
    assert 0 < sum(row_counts) < NUM_SIGHTINGS / 10


def test_multi_block_period_is_queued_in_one_pass(spark, monkeypatch):
    session = create_spark_session(spark, 2_000)
    blocks_per_pass = []

    def record_pass(events_df, size, blocks):
        if events_df.sparkSession is session:
            blocks_per_pass.append(blocks)
        return queueing.queue_up(events_df, size, blocks)

    monkeypatch.setattr(lookup_loop, "queue_up", record_pass)
    assert_matches_reference(session, *generate_feed(0, 0.3), size=6)
    assert blocks_per_pass == [2]


def test_iterations_avoid_full_feed_scans(plain_timestamps):
    session = plain_timestamps
    character_ids = range(1, 41)
    events = [
        make_event(i, at() + i // 2_000 * CACHE_TTL, i % 40 + 1) for i in range(16_000)
    ]
    input_dfs = (
        frame(session, PLAYER_EVENTS, events),
        frame(
            session,
            PROFILE_VERSIONS,
            [version(char_id, char_id, at()) for char_id in character_ids],
        ),
        frame(session, CHARACTER_OUTFIT, []),
    )
    with measured(session) as metrics:
        queued = rows(
            lookup_loop.schedule_batched_lookups(*input_dfs), "batch_no", "character_id"
        )
    assert queued == [
        (batch_no, char_id) for batch_no in range(8) for char_id in character_ids
    ]
    assert metrics["read"] < 7 * len(events)
