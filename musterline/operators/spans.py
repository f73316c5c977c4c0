"""Count the spans covering each step of an integer axis, such as scrapes, hours or days.

Uses a sweep line: each span emits +1 at its first step and -1 after its last, and a running sum of
these deltas gives the count. The cost is the number of spans plus the size of the result, never
their product. Once deltas are summed, a key has at most one row per step, regardless of span count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records


def spans_to_deltas(spans: DataFrame, keys: Sequence[str], start_col: str) -> DataFrame:
    """Return the net `change` per key and `step` for spans from `start_col` to column `last`.

    Both bounds are inclusive. Empty spans are ignored.
    """
    start, end = F.col(start_col), F.col("last")
    deltas = explode_records(
        {"step": start, "change": 1}, {"step": end + 1, "change": -1}
    )
    return sum_deltas(spans.filter(start <= end).select(*keys, deltas), keys)


def sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum deltas per key and step, dropping zero totals."""
    return (
        deltas.groupBy(*keys, "step")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def deltas_to_runs(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert net deltas to runs from step `first` to `last` with a constant, positive `level`."""
    window = Window.partitionBy(*keys).orderBy("step")
    return deltas.select(
        *keys,
        F.col("step").alias("first"),
        (F.lead("step").over(window) - 1).alias("last"),
        F.sum("change")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("level"),
    ).filter(F.col("level") > 0)


def explode_runs(runs: DataFrame, step_col: str, level: str) -> DataFrame:
    """Explode runs to one row per step, with output columns named by `step_col` and `level`."""
    return (
        runs.withColumn(step_col, F.explode(F.sequence("first", "last")))
        .withColumnRenamed("level", level)
        .drop("first", "last")
    )


def count_covering_spans(
    spans: DataFrame, keys: Sequence[str], step_col: str, count_col: str
) -> DataFrame:
    """Count spans from `step_col` to `last` per key and covered step, as `count_col`."""
    return explode_runs(
        deltas_to_runs(spans_to_deltas(spans, keys, step_col), keys),
        step_col,
        count_col,
    )
