"""Tests for the live tracker's requests to an external fetcher. Calls and errors are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from musterline.cli import main
from musterline.functions.times import HOUR
from musterline.jobs.cache import LOOKUP_REQUESTS
from musterline.operators import queueing
from musterline.operators.skew import GROUP_ROWS_SETTING
from musterline.sources.schemas import FEED_FRAMES, LOOKUP_CALLS, PROFILE_RESPONSES
from musterline.sources.store import Store
from musterline.streaming.fetcher import FetcherConfig, compute_request_yields
from musterline.streaming.tracker import start_tracker
from tests.support import at, frames, write_landing_file, rows

pytestmark = pytest.mark.usefixtures("side_by_side")

CONNECTION_RESET_ERROR = "read tcp: connection reset by peer"


def make_response(response_id: int, hour: float, *character_ids: int) -> tuple:
    profiles = [
        {"character_id": str(char_id), "faction_id": "1", "world_id": "1"}
        for char_id in character_ids
    ]
    return response_id, at(hour), json.dumps({"character_list": profiles})


def collect_requests(
    spark, base_dir, feed=(), responses=(), calls=(), **fetcher_options
) -> list[str]:
    start_tracker(
        spark,
        frames=write_landing_file(base_dir, FEED_FRAMES, feed),
        responses=write_landing_file(base_dir, PROFILE_RESPONSES, responses),
        state=str(base_dir / "state"),
        output=str(base_dir / "output"),
        fetcher=FetcherConfig(
            calls=write_landing_file(base_dir, LOOKUP_CALLS, calls), **fetcher_options
        ),
    ).awaitTermination()
    requests = rows(Store(spark, str(base_dir / "state")).read(LOOKUP_REQUESTS))
    assert [row[0] for row in requests] == list(range(len(requests)))
    return [row[1] for row in requests]


def test_retries_unanswered_id_and_ignores_future_responses(spark, tmp_path):
    feed = frames("?7@0 ?7@0.5 ?7@2 ?7@100 ?7@102")
    assert (
        collect_requests(
            spark, tmp_path, feed, [make_response(2, 101, 7)], batch_size=1
        )
        == ["7"] * 3
    )


def test_failed_call_allows_immediate_retry_and_yield_is_reported_per_request(
    spark, tmp_path, capsys
):
    def run_tracker(*inputs, **fetcher_options):
        return collect_requests(
            spark, tmp_path, *inputs, batch_size=2, **fetcher_options
        )

    assert run_tracker(frames("?1@0 ?2@0 ?3@0 ?4@0 ?5@0 ?6@0")) == ["1,2", "3,4", "5,6"]
    calls = [
        (0, at(0), [1, 2], CONNECTION_RESET_ERROR),
        (1, at(0), [3, 4], None),
        (2, at(0), [5, 6], "HTTP 500"),
    ]
    feed = list(frames("?1@0.1 ?3@0.1 ?4@0.1 ?5@0.1 ?1@0.2 ?2@0.2", first_seq=10))
    with pytest.raises(StreamingQueryException, match="call 2 failed: 'HTTP 500'"):
        run_tracker(feed, [make_response(1, 0, 3)], calls, strict=True)
    assert run_tracker()[3:] == ["1,5"]
    assert rows(
        compute_request_yields(Store(spark, str(tmp_path / "state"))).drop("called_at")
    ) == [
        (0, "dropped", CONNECTION_RESET_ERROR, 2, 0),
        (1, "ok", None, 2, 1),
        (2, "fatal", "HTTP 500", 2, 0),
        (3, "open", None, 2, 0),
    ]
    main(["yields", f"--state={tmp_path / 'state'}"])
    assert "HTTP 500" in capsys.readouterr().out


def reference_requests(events, responses, failures, size):
    requests, queue, due_at = [], [], {}
    for char_id, hour in events:
        is_fresh = any(
            char_id in ids and hour - 48 < responded_at <= hour
            for responded_at, ids in responses
        )
        last_due_at = due_at.get(char_id, -99)
        has_failed = any(
            char_id in ids and last_due_at <= failed_at < hour
            for failed_at, ids in failures
        )
        if is_fresh or (hour < last_due_at + 8 and not has_failed):
            continue
        due_at[char_id] = hour
        queue += [] if char_id in queue else [char_id]
        if len(queue) == size:
            requests.append(",".join(map(str, queue)))
            queue = []
    return requests


@pytest.mark.parametrize("cuts", [1, 3])
def test_requests_are_unaffected_by_micro_batching_crashes_and_redelivery(
    splitting, tmp_path, crashing, cuts
):
    rng = random.Random(4)
    events = [(rng.choice([1, 1, 1, *range(2, 9)]), i // 2) for i in range(240)]
    responses = [(hour, rng.sample(range(2, 9), 3)) for hour in (5, 30, 90)]
    failures = [(hour, rng.sample(range(1, 9), 4)) for hour in range(3, 120, 12)]
    feed = list(frames(" ".join(f"?{char_id}@{hour}" for char_id, hour in events)))
    write_landing_file(
        tmp_path,
        PROFILE_RESPONSES,
        [make_response(hour, hour, *ids) for hour, ids in responses],
    )
    write_landing_file(
        tmp_path,
        LOOKUP_CALLS,
        [(hour, at(hour), ids, CONNECTION_RESET_ERROR) for hour, ids in failures],
    )

    def run_tracker(*inputs):
        return collect_requests(
            splitting, tmp_path, *inputs, batch_size=4, retry_after=8 * HOUR
        )

    for i in range(cuts - 1):
        with crashing(tmp_path / "state", after_commit=i == 0):
            run_tracker(feed[: 240 * (i + 1) // cuts])
    assert run_tracker(feed) == reference_requests(events, responses, failures, size=4)


def test_long_queue_with_few_duplicates_avoids_enumerating_start_lengths(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_with_starts = queueing._with_starts
    session.conf.set(GROUP_ROWS_SETTING, 700)

    def guarded_with_starts(runs, size, blocks):
        assert runs.sparkSession.conf.get(GROUP_ROWS_SETTING, None) != "700"
        return original_with_starts(runs, size, blocks)

    monkeypatch.setattr(queueing, "_with_starts", guarded_with_starts)
    events = [(i % 900 + 2 if i % 200 > 3 else 1, 8 * i) for i in range(2_000)]
    feed = frames(" ".join(f"?{char_id}@{hour}" for char_id, hour in events))
    assert collect_requests(session, tmp_path, feed) == reference_requests(
        events, [], [], size=40
    )
