"""End-to-end CLI tests for the tracker, from raw input to published metrics."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from musterline.cli import main
from musterline.jobs.cache import LOOKUP_REQUESTS
from musterline.plans.history import export_gauge_backfill
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    FEED_FRAMES,
    ONLINE_PLAYERS,
    PROFILE_DEFECTS,
    PROFILE_RESPONSES,
    REJECTED_FRAMES,
    VOIDED_RESPONSES,
)
from musterline.sources.store import Store
from musterline.streaming.fetcher import FetcherConfig
from musterline.streaming.tracker import start_tracker
from tests.awkward import generate_edge_case_tables
from tests.support import (
    MONDAY,
    assert_matches_sql,
    at,
    frames,
    write_landing_file,
    read_published_output,
    rows,
    write_input_tables,
)

# Synthetic characters: ID, faction, world, and the outfit's ID, alias, name and leader.
CHARACTERS = [
    (1, 1, 10, (100, "RED", "Red Wing", 1)),
    (2, 1, 10, (100, "RED", "Red Wing", 1)),
    (3, 2, 13, None),
    (4, 2, 13, (100, "RED", "Red Wing", 1)),
    (5, 1, "", (100, "RED", "Red Wing", 1)),
    (6, 3, 17, (200, "NOL", "No Leader", "")),
    (7, 4, 10, (300, "HID", "Hidden", 7)),
    (8, 1, 10, (300, "HID", "Hidden", 7)),
    (10, 1, 10, (101, "RED", "Red Wing", 10)),
    (11, 3, 1, (400, "AT", 'The "A" Team', 11)),
]
EVENTS = "+1 +1 +2 +2 +3 +4 +5 +6 +7 +8 +9 +10 -11 +11 -1 ?1 +0"
EXPECTED_METRICS_TEXT = r"""# HELP outfit_members_online Number of members currently online from an outfit.
# TYPE outfit_members_online gauge
outfit_members_online{alias="AT",name="The \"A\" Team",faction="TR",server="Connery"} 1
outfit_members_online{alias="RED",name="Red Wing",faction="VS",server="Miller"} 4
# HELP online_players Number of players online.
# TYPE online_players gauge
online_players{faction="NC",server="Cobalt"} 2
online_players{faction="TR",server="Connery"} 1
online_players{faction="TR",server="Emerald"} 1
online_players{faction="VS",server="Miller"} 3
"""


def record(character_id, faction_id, world_id, outfit):
    result = {
        "character_id": str(character_id),
        "faction_id": str(faction_id),
        "world_id": str(world_id),
    }
    if outfit:
        result["outfit"] = dict(
            zip(
                ("outfit_id", "alias", "name", "leader_character_id"), map(str, outfit)
            ),
            **dict.fromkeys(("member_count", "outfit_id_merged", "time_created"), "1"),
        )
    return result


@pytest.fixture
def locations(spark, tmp_path):
    # The malformed frame and response are synthetic test data.
    body = json.dumps(
        {"character_list": [record(*character) for character in CHARACTERS]}
    )
    return [
        f"--frames={write_landing_file(tmp_path, FEED_FRAMES, [*frames(EVENTS), (99, MONDAY, '{bad')])}",
        f"--responses={write_landing_file(tmp_path, PROFILE_RESPONSES, [(1, MONDAY, body), (2, MONDAY, '<p>')])}",
        f"--state={tmp_path / 'state'}",
        f"--output={tmp_path / 'output'}",
    ]


def read_online_players(spark, tmp_path):
    return [
        character_id
        for (character_id,) in rows(
            Store(spark, str(tmp_path / "state")).read(ONLINE_PLAYERS)
        )
    ]


@pytest.mark.parametrize("command", ["rebuild", "track"])
def test_publishes_metrics_from_raw_input(spark, tmp_path, locations, command):
    main([command, *locations])
    store = Store(spark, str(tmp_path / "state"))
    assert read_published_output(tmp_path / "output") == EXPECTED_METRICS_TEXT
    assert read_online_players(spark, tmp_path) == list(range(2, 12))
    assert rows(store.read(REJECTED_FRAMES)) == [(99, "{bad", "bad_json")]
    assert rows(store.read(VOIDED_RESPONSES)) == [(2, MONDAY, "<p>", "bad_json")]
    defects = rows(store.read(PROFILE_DEFECTS), "pos", "defect")
    assert defects == [(-1, "bad_json"), (4, "missing_world"), (5, "missing_leader")]


def test_presence_resets_only_on_first_start_or_with_forget_presence_flag(
    spark, tmp_path, locations
):
    seed_dir = tmp_path / "saved"
    write_landing_file(seed_dir, ONLINE_PLAYERS, [(77,)])
    write_landing_file(seed_dir, CHARACTER_NAMES, [(77, "Old", 1, 10)])
    main(["setup", locations[2], f"--from={seed_dir}"])
    assert read_online_players(spark, tmp_path) == [77]

    main(["track", *locations])
    write_landing_file(
        tmp_path, FEED_FRAMES, [*frames("-2 +1", first_seq=100), *frames("+1 +1 +2")]
    )
    main(["track", *locations])
    assert read_online_players(spark, tmp_path) == [1, *range(3, 12)]

    write_landing_file(tmp_path, FEED_FRAMES, frames("+77 +5", first_seq=200))
    main(["track", *locations, "--forget-presence", "--characters", "77"])
    assert read_online_players(spark, tmp_path) == [77]
    assert read_published_output(tmp_path / "output").endswith(
        'online_players{faction="VS",server="Miller"} 1\n'
    )


def test_due_ids_are_sent_to_fetcher_and_counted_after_response(spark, tmp_path):
    def run_tracker_and_get_requests(events, first_seq, answered=(), hour=0):
        body = json.dumps(
            {
                "character_list": [
                    record(*CHARACTERS[character_id - 1]) for character_id in answered
                ]
            }
        )
        start_tracker(
            spark,
            frames=write_landing_file(tmp_path, FEED_FRAMES, frames(events, first_seq)),
            responses=write_landing_file(
                tmp_path, PROFILE_RESPONSES, [(first_seq, at(hour), body)]
            ),
            state=str(tmp_path / "state"),
            output=str(tmp_path / "output"),
            fetcher=FetcherConfig(batch_size=2),
        ).awaitTermination()
        requests_df = Store(spark, str(tmp_path / "state")).read(LOOKUP_REQUESTS)
        return [ids for _, ids in rows(requests_df, "batch_no", "character_ids")]

    assert run_tracker_and_get_requests("+1@0 +1@0 +9@0 +2@0", 10) == ["1,9"]
    assert "Miller" not in read_published_output(tmp_path / "output")
    # ID 1 gets a response, ID 2 is still queued, and unknown ID 9 is not yet due for a retry.
    assert run_tracker_and_get_requests("?9@0.5 ?1@3 ?2@3", 20, answered=[1]) == ["1,9"]
    assert read_published_output(tmp_path / "output").endswith('server="Miller"} 1\n')
    assert run_tracker_and_get_requests("?9@4 ?1@47 +3@47 ?1@48", 30) == [
        "1,9",
        "2,9",
        "3,1",
    ]


def test_table_command_prints_stored_table(tmp_path, locations, capsys):
    main(["setup", locations[2]])
    main(["table", "world_names", locations[2]])
    assert "Miller" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        main(["table", "nothing", locations[2]])


def test_scrape_of_empty_state_outputs_only_headers(spark, tmp_path, locations):
    main(["setup", locations[2]])
    main(["scrape", *locations[2:]])
    headers = [
        line for line in EXPECTED_METRICS_TEXT.splitlines() if line.startswith("#")
    ]
    assert read_published_output(tmp_path / "output").splitlines() == headers


@pytest.mark.parametrize("command", ["rebuild", "track"])
def test_missing_path_fails_before_writing_state(tmp_path, locations, command):
    for omitted_option in locations:
        with pytest.raises(SystemExit, match="2"):
            main(
                [command, *[option for option in locations if option != omitted_option]]
            )
    for invalid_option in (
        f"--frames={tmp_path / 'no'}",
        f"--responses={tmp_path / 'no'}",
        "--output=",
    ):
        with pytest.raises(SystemExit, match="1"):
            main([command, *locations, invalid_option])
    assert not (tmp_path / "state").exists()


def test_lists_queries_and_saves_query_result(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "ghost_players" in capsys.readouterr().out
    data_dir = data_root / "sf0.001"
    result_path = str(tmp_path / "result")
    main(["query", "ghost_players", f"--data={data_dir}", f"--save={result_path}"])
    assert_matches_sql(spark.read.parquet(result_path), "ghost_players", data_dir)


def test_backfill_is_versioned_partitioned_by_day_and_time_ordered_per_series(
    spark, tmp_path
):
    data_dir = write_input_tables(tmp_path / "data", generate_edge_case_tables(seed=5))
    output_dir = tmp_path / "output"
    expected = defaultdict(list)
    actual = defaultdict(list)
    export_gauge_backfill(spark, data_dir, str(output_dir))
    for ts, line in rows(export_gauge_backfill(spark, data_dir, str(output_dir))):
        expected[f"day={ts.date()}", line.rpartition("} ")[0]].append(line)
    for part_file in sorted(output_dir.glob("0000000002/day=*/part-*")):
        for line in part_file.read_bytes().decode().split("\n")[:-1]:
            actual[part_file.parent.name, line.rpartition("} ")[0]].append(line)
    assert expected
    assert actual == expected
