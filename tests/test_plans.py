"""Test that query plans scan only the required data and run expensive operations once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterline.operators.frames import decode_events
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import FEED_FRAMES
from musterline.sources.tables import FolderSource
from tests.support import rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("presence", "seq ingest_ts character_id event_name"),
        ("presence_by_event_time", "seq ingest_ts character_id event_name event_time"),
        ("character_playtime", "seq ingest_ts character_id event_name"),
        ("resolve_profiles", "seq ingest_ts character_id"),
    ],
)
def test_feed_is_pruned_and_shuffled_once(spark, data_root, capsys, name, columns):
    plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(seq:.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert "Not(EqualTo(character_id,0))" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_filter_on_decoded_events_does_not_reparse_json(spark, data_root, capsys):
    events_df = decode_events(
        FolderSource(spark, str(data_root / "sf0.001")).read(FEED_FRAMES)
    )
    plan = get_query_plan(events_df.filter("world_id = 2 AND event_name <> ''"), capsys)
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("name", ["outfit_rows", "refresh_schedule"])
def test_history_is_aggregated_once(spark, data_root, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001")), capsys)
    assert plan.count("aggregate(history") == 1


def test_ranking_applies_partial_limit_before_shuffle(spark, data_root, capsys):
    plan = get_query_plan(
        QUERIES["top_outfits_by_playtime"](spark, str(data_root / "sf0.001")), capsys
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.usefixtures("scalable_plans")
def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(3)
    for result_df in (
        numbers_df.join(numbers_df),
        numbers_df.select(F.rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            rows(result_df)
