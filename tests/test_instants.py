"""Tests for TimestampIndex lookups over unevenly spaced timestamps."""

from __future__ import annotations

from bisect import bisect_left

import pytest

from musterline.operators import instants
from tests.support import rows

# One outlier at the Unix epoch, a sub-millisecond burst, then evenly spaced timestamps.
BURST_START_MICROS = 1_741_000_000_000_000
TIMESTAMPS_MICROS = [
    0,
    *range(BURST_START_MICROS, BURST_START_MICROS + 600, 2),
    *range(BURST_START_MICROS + 10**9, BURST_START_MICROS + 212 * 10**9, 10**9),
]


def create_timestamps_df(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "micros long")
    return df.selectExpr("micros", "timestamp_micros(micros) AS ingest_ts")


@pytest.mark.usefixtures("tiny_groups", "scalable_plans")
@pytest.mark.parametrize(
    ("fan_out", "broadcast", "joins"), [(128, 10**6, 1), (8, 100, 4)]
)
def test_timestamp_lookup_joins_one_node_per_level(
    spark, monkeypatch, capsys, fan_out, broadcast, joins
):
    monkeypatch.setattr(instants, "FAN_OUT", fan_out)
    monkeypatch.setattr(instants, "_BROADCAST_INSTANTS", broadcast)
    probes = [ts + offset for ts in TIMESTAMPS_MICROS for offset in (-1, 0, 1)]
    index = instants.TimestampIndex(
        create_timestamps_df(spark, TIMESTAMPS_MICROS).drop("micros")
    )
    result_df = index.place(create_timestamps_df(spark, [*probes, None]))
    result_df.explain("formatted")
    # Nodes are matched by an equi-join on node number, so no join needs a residual condition.
    conditions = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join condition" in line
    ]
    assert conditions.count("Join condition: None") == len(conditions) >= joins
    expected = sorted(
        (probe, bisect_left(TIMESTAMPS_MICROS, probe)) for probe in probes
    )
    assert rows(result_df, "micros", "tick") == [*expected, (None, None)]
