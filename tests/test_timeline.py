"""Splitting skewed keys must bound the work per task without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from musterline.operators.skew import HeavyKeys, lookup_join, split_limit
from musterline.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    max_before,
    assign_row_numbers,
    running_sum,
)
from tests.support import rows

SCANS = {
    "earlier": previous_non_null("value"),
    "later": next_non_null("value"),
    "highest": max_before("value"),
    "total": running_sum("position"),
}


def reference_scans(records):
    for key, position, _ in records:
        key_rows = sorted(record[1:] for record in records if record[0] == key)
        preceding = [
            value for pos, value in key_rows if pos < position and value is not None
        ]
        following = [
            value for pos, value in key_rows if pos > position and value is not None
        ]
        total = sum(pos for pos, _ in key_rows if pos <= position)
        nearest = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        yield key, position, *nearest, max(preceding, default=None), total


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("slicing", ["whole", "measured", "banded"])
def test_scans_match_reference_across_slice_boundaries(spark, slicing):
    rng = random.Random(4)
    records = [
        (
            rng.choice([1, 1, 1, -2, rng.randrange(40)]),
            position,
            rng.choice([None] * 9 + [value]),
        )
        for position, value in zip(range(-200, 200), rng.sample(range(1000), 400))
    ]
    df = spark.createDataFrame(records, "key long, position long, value long")
    timeline = {
        "whole": Timeline(["key"], ["position"]),
        "measured": Timeline.measure(df, "key", ["position"]),
        "banded": Timeline.banded(df, ["key"], "position"),
    }[slicing]
    result = rows(timeline.scan(df, **SCANS), "key", "position", *SCANS)
    assert result == sorted(reference_scans(records))


@pytest.mark.parametrize(
    ("instant", "seq"),
    [
        ("id", "id"),
        ("if(key = 0, 5, id)", "id"),
        ("if(key = 0, 5, id)", "if(key = 0, 5, id)"),
    ],
    ids=["one key", "one instant", "one row copied"],
)
@pytest.mark.parametrize("measure", [Timeline.measure, Timeline.measure_in_one_pass])
def test_slice_size_is_bounded_under_skew(spark, measure, instant, seq):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", f"{instant} AS instant", f"{seq} AS seq"
    )
    sliced_df = measure(df, "key", ["instant", "seq"]).slicer(df)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < row_count / 50
    )


@pytest.mark.usefixtures("tiny_groups")
def test_high_slice_count_does_not_bloat_query_plan(spark, monkeypatch, capsys):
    monkeypatch.setattr("musterline.operators.timeline.split_limit", lambda _: 20_000)
    df = spark.range(200_000).selectExpr("id % 2 AS key", "id AS position")
    timeline = Timeline.measure(df, "key", ["position"])
    scanned_df = timeline.scan(df, earlier=previous_non_null("position"))
    assert scanned_df.filter("earlier = position - 2").count() == 200_000 - 2
    assert scanned_df.select("_slice").distinct().count() > 19_000
    scanned_df.explain()
    assert len(capsys.readouterr().out) < 50_000


@pytest.mark.usefixtures("tiny_groups")
def test_heavy_keys_collects_most_frequent_keys_up_to_split_limit(spark):
    heavy_keys = HeavyKeys.find(
        spark.range(40_000).selectExpr("least(id % 1000, 700) AS key"), "key"
    )
    assert len(heavy_keys.values) == split_limit(spark)
    assert 700 in heavy_keys.values
    assert not heavy_keys.complete


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_on_skewed_keys(spark, how):
    keys = [1] * 30 + [2] * 30 + [None] * 30 + [3, 4]
    fact_df = spark.createDataFrame(enumerate(keys), "no long, key long")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (3, "c"), (5, "e")], "key long, label string"
    )
    assert rows(lookup_join(fact_df, lookup_df, "key", how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("offsets_as_table", [False, True])
def test_row_numbers_are_consecutive_across_partitions(
    spark, monkeypatch, offsets_as_table
):
    if offsets_as_table:
        monkeypatch.setattr("musterline.operators.timeline._LONGEST_LITERAL", 0)
    row_count = 500_000
    df = spark.range(row_count).selectExpr(
        f"id * 7919 % {row_count} AS place", "md5(string(id)) AS filler"
    )
    result, reported_count = assign_row_numbers(df, ["place"], "number", start=1)
    assert len(result.inputFiles()) > 1
    assert reported_count == result.filter("number = place + 1").count() == row_count
