"""Test that the backfill shuffles constant-value intervals and expands them only at write time."""

from __future__ import annotations

from musterline.plans.history import export_gauge_backfill
from musterline.sources.schemas import (
    FACTION_NAMES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    SERVICE_LOG,
    WORLD_NAMES,
)
from tests.support import (
    assert_matches_sql,
    at,
    measured,
    rows,
    script,
    version,
    write_input_tables,
)


def test_long_intervals_are_written_in_order_without_shuffling_samples(spark, tmp_path):
    character_ids = range(1, 61)
    tables = {
        PLAYER_EVENTS: script(
            " ".join(f"+{i}@0 -{i}@{i} +{i}@70" for i in character_ids)
        ),
        PROFILE_VERSIONS: [
            version(i, i, at(0), outfit_id=i, outfit_name=str(i % 50))
            for i in character_ids
        ],
        SERVICE_LOG: [(i, at(i / 2), "scrape", None) for i in range(1_000)],
        FACTION_NAMES: [(1, "One", "A")],
        WORLD_NAMES: [(1, "W")],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    output_dir = tmp_path / "output"
    with measured(spark) as metrics:
        samples = export_gauge_backfill(spark, data_dir, str(output_dir)).toArrow()
    assert_matches_sql(samples, "export_gauge_backfill", data_dir)

    keyed_lines = [
        (f"day={ts.date()}", line.split("} ")[0], ts, line)
        for ts, line in rows(samples)
    ]
    part_files = sorted(output_dir.glob("*/day=*/part-*"))
    actual = [
        (path.parent.name, line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert actual == [(day, line) for day, *_, line in sorted(keyed_lines)]
    assert metrics["shuffled"] < len(samples) / 2


def test_both_gauges_share_one_pass_over_player_events(spark, tmp_path):
    character_ids, hours = range(1, 201), range(60)
    events = script(
        " ".join(f"{'+-'[hour % 2]}{i}@{hour}" for hour in hours for i in character_ids)
    )
    tables = {
        PLAYER_EVENTS: events,
        PROFILE_VERSIONS: [
            version(i, i, at(i % 5), outfit_id=i % 2) for i in character_ids
        ],
        SERVICE_LOG: [(hour, at(hour), "scrape", None) for hour in hours],
        FACTION_NAMES: [(1, "One", "A")],
        WORLD_NAMES: [(1, "W")],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    with measured(spark) as metrics:
        samples = export_gauge_backfill(spark, data_dir).toArrow()
    assert_matches_sql(samples, "export_gauge_backfill", data_dir)
    assert metrics["shuffled"] < 3.5 * len(events)
