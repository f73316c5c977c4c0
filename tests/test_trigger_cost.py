"""The cost of a small micro-batch must stay roughly constant as the state and profile data grow."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    FACTION_NAMES,
    FEED_FRAMES,
    OUTFIT_NAMES,
    PLAYER_EVENTS,
    PROFILE_RESPONSES,
    PROFILE_VERSIONS,
    WORLD_NAMES,
)
from tests.support import (
    at,
    frames,
    write_landing_file,
    measured,
    script,
    version,
    write_input_tables,
)

STREAMS = (
    "track_feed_stream",
    "track_with_fetcher",
    "stream_population_gauge",
    "stream_refresh_schedule",
    "stream_lookup_batches",
)
CHARACTER_COUNTS = (4_000, 40_000)


def make_character_list_json(characters: range) -> str:
    records = [
        {"character_id": str(char_id), "faction_id": "1", "world_id": "1"}
        for char_id in characters
    ]
    return json.dumps({"character_list": records})


def prepare(spark, folder, name: str, characters: int):
    """Build state by streaming a login for every character, then stage a single logout event."""
    char_ids = range(1, characters + 1)
    source, make_feed = (
        (FEED_FRAMES, frames) if name.startswith("track") else (PLAYER_EVENTS, script)
    )
    write_landing_file(
        folder, source, make_feed(" ".join(f"+{char_id}@0" for char_id in char_ids))
    )
    tables = {
        CHARACTER_NAMES: [(char_id, "Ada", 1, 1) for char_id in char_ids],
        CHARACTER_OUTFIT: [
            (char_id, char_id % 5, at(-48 * (char_id % 2))) for char_id in char_ids
        ],
        OUTFIT_NAMES: [(outfit_id, "", str(outfit_id), 1, 1) for outfit_id in char_ids],
        PROFILE_VERSIONS: [
            version(char_id, char_id * 7_919 % characters + 1, at(0))
            for char_id in char_ids
        ],
        PROFILE_RESPONSES: [
            (i, at(0), make_character_list_json(char_ids[i::100])) for i in range(100)
        ],
        FACTION_NAMES: [(1, "One", "A")],
        WORLD_NAMES: [(1, "W")],
    }
    QUERIES[name](
        spark, write_input_tables(folder, tables), state=str(folder / "state")
    )
    write_landing_file(
        folder, source, make_feed(f"-{characters // 2}@50", first_seq=10**6)
    )
    return folder


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(prepare, spark, tmp_path_factory.mktemp("stream"), *case)
            for case in product(STREAMS, CHARACTER_COUNTS)
        }


@pytest.mark.parametrize("name", STREAMS)
def test_trigger_cost_less_than_doubles_with_10x_state(spark, prepared, name):
    def measure_resumed_run(folder):
        with measured(spark) as metrics:
            QUERIES[name](spark, str(folder), state=str(folder / "state"))
        return metrics

    small, large = (
        measure_resumed_run(prepared[name, count].result())
        for count in CHARACTER_COUNTS
    )
    for metric in ("read", "shuffled", "written"):
        assert 0 < large[metric] < 2 * small[metric]


def test_skewed_character_adds_one_feed_scan_to_refresh_schedule(spark, tmp_path):
    event_count = 240_000
    spark.range(event_count).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS ingest_ts",
        "if(id % 3 = 0, 1, id % 50 + 2) AS character_id",
        *["'' AS event_name", "'' AS event_time", "1 AS world_id"],
    ).write.parquet(str(tmp_path / "player_events.parquet"))
    versions = [version(char_id, char_id, at(days=-30_000)) for char_id in range(60)]
    data_dir = write_input_tables(tmp_path, {PROFILE_VERSIONS: versions})
    with measured(spark) as metrics:
        QUERIES["refresh_schedule"](spark, data_dir).toArrow()
    # Expected scans: three of the feed (sampling, non-skewed rows, skewed rows), then three of
    # the materialized skewed rows, which make up a third of the feed.
    assert metrics["read"] < 4.1 * event_count
