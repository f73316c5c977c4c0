"""Test decoding of feed frames and profile responses. All malformed inputs here are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from musterline.operators import responses
from musterline.operators.frames import classify_frames, decode_events, rejected_frames
from musterline.sources.schemas import FEED_FRAMES, PROFILE_RESPONSES
from tests.awkward import generate_edge_case_tables
from tests.support import MONDAY, frame, run_duckdb_query, rows


def make_payload(**overrides) -> str:
    return json.dumps({"payload": {"character_id": "7", "world_id": "1"} | overrides})


FRAME_OUTCOMES = {
    make_payload(): "event",
    make_payload(character_id="+07", event_name=None, timestamp="junk"): "event",
    make_payload(character_id=str(-(2**63)), extra={"character_id": 1}): "event",
    f" \t{make_payload()}\r\n": "event",
    make_payload(character_id="-0"): "no_character",
    '{"type":"heartbeat"}': "no_character",
    '{"payload":null}': "no_character",
    make_payload().replace("payload", "Payload"): "no_character",
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "{bad": "bad_json",
    "[1]": "bad_json",
    '{"a":NaN}': "bad_json",
    '{"a":1,}': "bad_json",
    '{"payload":"x"}': "bad_json",
    json.dumps({"payload": '{"character_id":"7","world_id":"1"}'}): "bad_json",
    make_payload().replace('"', "'"): "bad_json",
    make_payload(character_id=7): "bad_json",
    make_payload(character_id="x", timestamp=1): "bad_json",
    '{"payload":{}}': "bad_character_id",
    make_payload().replace("character_id", "Character_ID"): "bad_character_id",
    make_payload(character_id=" 7"): "bad_character_id",
    make_payload(character_id="7\n"): "bad_character_id",
    make_payload(character_id="٧", world_id="x"): "bad_character_id",
    make_payload(character_id=str(2**63)): "bad_character_id",
    make_payload(world_id=None): "bad_world_id",
    make_payload(character_id="0", world_id="1.0"): "bad_world_id",
}


def create_frames_df(spark, texts):
    return frame(
        spark, FEED_FRAMES, [(seq, MONDAY, text) for seq, text in enumerate(texts)]
    )


def test_frames_are_classified_by_first_matching_outcome(spark):
    outcomes = rows(
        classify_frames(create_frames_df(spark, FRAME_OUTCOMES)), "seq", "outcome"
    )
    assert (
        dict(zip(FRAME_OUTCOMES, (outcome for _, outcome in outcomes)))
        == FRAME_OUTCOMES
    )


def test_frame_decoding_ignores_json_whitespace(spark):
    values = ["7", "0", "", "x", "-7", "9" * 19, 'a"b', "\\", "é", 7, None]
    fields = ("character_id", "event_name", "timestamp", "world_id")
    messages = [
        {
            "payload": dict.fromkeys(fields, "1") | {field: value},
            "service": "event",
            "type": "message",
        }
        for field in fields
        for value in values
    ]
    compact_df = create_frames_df(
        spark, [json.dumps(message, separators=(",", ":")) for message in messages]
    )
    indented_df = create_frames_df(
        spark, [json.dumps(message, indent=2) for message in messages]
    )
    assert rows(classify_frames(compact_df).drop("frame")) == rows(
        classify_frames(indented_df).drop("frame")
    )


def test_decode_events_preserves_large_ids_and_unescapes_strings(spark):
    text = make_payload(
        character_id=str(2**53 + 1), event_name='L"ö\n ', timestamp=" 1"
    )
    events_df = decode_events(create_frames_df(spark, [text]))
    assert rows(events_df) == [(0, MONDAY, 2**53 + 1, 'L"ö\n ', " 1", 1)]


def test_rejected_frames_are_deduplicated_and_keep_raw_text(spark):
    frames_df = create_frames_df(spark, [" {bad ", make_payload()])
    rejected_df = rejected_frames(classify_frames(frames_df.union(frames_df)))
    assert rows(rejected_df) == [(0, " {bad ", "bad_json")]


OUTFIT = {
    "outfit_id": "100",
    "outfit_id_merged": "101",
    "alias": "RED",
    "name": "Red Wing",
    "leader_character_id": "2",
    "member_count": "4",
    "time_created": "1353427200",
    "time_created_date": "ignored",
}
RECORD = {
    "character_id": "1",
    "faction_id": "3",
    "world_id": "10",
    "name": {"first": "Ada"},
    "outfit": OUTFIT,
}


def decode_records(spark, *records):
    body = json.dumps({"character_list": records, "returned": 99})
    return responses.decode_responses(
        frame(spark, PROFILE_RESPONSES, [(5, MONDAY, body)] * 2)
    )


@pytest.mark.parametrize(
    ("change", "profile", "defects"),
    [
        ({}, ("Ada", 10, 100, "RED"), []),
        ({"world_id": None}, ("", 0, 100, "RED"), ["missing_world"]),
        ({"outfit": None}, ("Ada", 10, 0, ""), []),
        (
            {"outfit": OUTFIT | {"leader_character_id": "", "member_count": "x"}},
            ("Ada", 10, 0, "RED"),
            ["missing_leader"],
        ),
    ],
)
def test_incomplete_records_are_kept(spark, change, profile, defects):
    result = decode_records(spark, RECORD | change)
    columns = ("name", "world_id", "outfit_id", "outfit_alias")
    assert rows(responses.extract_profiles(result), *columns) == [profile]
    assert rows(responses.extract_profile_defects(result)) == [
        (5, 0, name, False) for name in defects
    ]


@pytest.mark.parametrize(
    ("change", "pos", "defect"),
    [
        (
            {"character_id": "x", "outfit": OUTFIT | {"member_count": None}},
            1,
            "bad_member_count",
        ),
        ({"faction_id": "", "world_id": "x"}, 1, "bad_faction_id"),
        ({"world_id": None, "name": "Ada"}, -1, "bad_json"),
        ({"outfit": {"alias": 1}}, -1, "bad_json"),
    ],
)
def test_one_invalid_record_rejects_entire_response(spark, change, pos, defect):
    result = decode_records(spark, RECORD, RECORD | change)
    assert rows(responses.extract_profiles(result)) == []
    assert rows(responses.extract_profile_defects(result)) == [(5, pos, defect, True)]


def test_out_of_range_creation_timestamp_is_null(spark):
    result = decode_records(
        spark, RECORD, RECORD | {"outfit": OUTFIT | {"time_created": str(2**62)}}
    )
    assert rows(responses.extract_outfits(result), "time_created", "created_at") == [
        (1353427200, datetime(2012, 11, 20, 16, tzinfo=UTC)),
        (2**62, None),
    ]


def reference_pruned_responses(raw_responses):
    for response_id, body in {row[0]: row[2] for row in raw_responses}.items():
        try:
            records = json.loads(body)["character_list"]
        except (KeyError, TypeError, ValueError):
            continue
        for pos, record in enumerate(records if isinstance(records, list) else []):
            if not isinstance(record, dict):
                continue
            pruned = {
                key: record[key] for key in record.keys() - set(responses.PRUNED_FIELDS)
            }
            name_keys = None
            if isinstance(pruned.get("name"), dict):
                pruned["name"].pop("first_lower", None)
                name_keys = ",".join(sorted(pruned["name"]))
            yield (response_id, pos), (pruned, ",".join(sorted(pruned)), name_keys)


@pytest.mark.parametrize("source", ["recorded", "awkward"])
def test_pruning_removes_only_excluded_fields(spark, data_root, source):
    if source == "recorded":
        raw_responses = rows(
            run_duckdb_query(data_root / "sf0.01", "FROM profile_responses")
        )
    else:
        raw_responses = generate_edge_case_tables(seed=2)[PROFILE_RESPONSES]
    pruned = rows(
        responses.prune_profiles(frame(spark, PROFILE_RESPONSES, raw_responses))
    )
    expected = dict(reference_pruned_responses(raw_responses))
    assert len(pruned) == len(expected)
    assert {row[:2]: (json.loads(row[2]), *row[3:]) for row in pruned} == expected


def test_pruning_supports_deeply_nested_paths(spark):
    record = {"a": {"b": {"c": 1, "d": None}, "c": 2}, "c": 3}
    responses_df = frame(
        spark,
        PROFILE_RESPONSES,
        [(1, MONDAY, json.dumps({"character_list": [record]}))],
    )
    ((text,),) = rows(
        responses.prune_profiles(responses_df, ["a.b.c", "c.d"]), "record"
    )
    assert json.loads(text) == {"a": {"b": {"d": None}, "c": 2}, "c": 3}


def test_pruning_preserves_numeric_literals_and_rejects_invalid_json(spark):
    valid_record = (
        f'{{"a":[1e400,9007199254740993e0,{"7" * 42},-0.0,1.50],"b\\"1":"2, 3"}}'
    )
    records = [valid_record, '{"a":01}', '{"a":1.}', "{1:2}", '{"a":-}', '{"a":1 2}']
    raw_responses = [
        (i, MONDAY, f'{{"character_list":[{text}]}}') for i, text in enumerate(records)
    ]
    pruned_df = responses.prune_profiles(frame(spark, PROFILE_RESPONSES, raw_responses))
    assert rows(pruned_df, "record") == [(valid_record,)]
