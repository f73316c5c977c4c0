"""Tests for the shared join, sampling, repartitioning and array search helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from musterline.llm.columns import sorted_contains
from musterline.llm.frames import join_lookup, bounded_sample, repartition_if_small
from tests.llm.support import table
from tests.support import measured, rows


def test_binary_search_across_array_lengths(spark):
    cases = [
        (list(range(0, 2 * n, 2)), value)
        for n in range(18)
        for value in range(-1, 2 * n + 1)
    ]
    arrays_df = table(
        spark, "ordered array<int>, value int", [*cases, (None, 1), ([1], None)]
    )
    result = rows(
        arrays_df.withColumn("found", sorted_contains(F.col("ordered"), F.col("value")))
    )
    assert all(
        found == (value in (sorted_values or []))
        for sorted_values, value, found in result
    )


def test_broadcasts_only_hot_keys_of_large_lookup_table(spark, strained, capsys):
    names = ["hot"] * 30 + [None] * 20 + ["rare", "unknown"]
    lookup_rows = [("hot", 30), (None, 20), ("rare", 1), ("unused", 0)]
    for session, expected_shuffle_joins in ((spark, 0), (strained, 1)):
        lookup_df = table(session, "key string, rows long", lookup_rows)
        joined_df = join_lookup(
            table(session, "name string", zip(names)), F.col("name"), lookup_df, "entry"
        )
        joined_df.explain()
        plan = capsys.readouterr().out
        assert (plan.count("ShuffledHashJoin"), plan.count("LeftAnti")) == (
            expected_shuffle_joins,
        ) * 2
        assert rows(joined_df.groupBy("name", "entry.rows").count()) == [
            ("hot", 30, 30),
            ("rare", 1, 1),
            ("unknown", None, 1),
            (None, 20, 20),
        ]


def test_sparse_lookup_shuffles_few_unmatched_rows(strained):
    lookup_df = strained.range(0, 100_000, 100).selectExpr("id AS key", "1 AS rows")
    joined_df = join_lookup(
        strained.range(100_000), F.col("id"), lookup_df, "entry", sparse=True
    )
    with measured(strained) as metrics:
        result = rows(joined_df.select("id", "entry.key"))
    assert result == [(i, None if i % 100 else i) for i in range(100_000)]
    assert metrics["shuffled"] < 5_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(bounded_sample(spark.range(5_000, numPartitions=n), F.col("id"), 100))
        for n in (1, 7)
    )
    assert first == second
    assert len(first) == 100


def test_repartitions_only_small_tables_with_few_files(spark, tmp_path):
    def create_parquet_df(n_rows, n_files):
        path = str(tmp_path / f"{n_rows}-{n_files}")
        spark.range(n_rows, numPartitions=n_files).select(
            F.xxhash64("id")
        ).write.parquet(path)
        return spark.read.parquet(path)

    # At eight bytes per row, this input is large enough for two tasks.
    partition_sizes_df = (
        repartition_if_small(create_parquet_df(300_000, 1))
        .groupBy(F.spark_partition_id())
        .count()
    )
    n_tasks = min(2, spark.sparkContext.defaultParallelism)
    assert rows(partition_sizes_df, "count") == [(300_000 // n_tasks,)] * n_tasks
    for df in (
        create_parquet_df(0, 1),
        create_parquet_df(1_000, 1),
        create_parquet_df(300_000, 2),
        create_parquet_df(4_500_000, 2),
    ):
        assert repartition_if_small(df) is df
