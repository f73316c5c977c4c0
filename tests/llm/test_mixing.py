"""Test source mixing targets against a brute-force reference, and resampling to those targets."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from musterline.llm.mixing import mix_sources
from musterline.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    read_input_rows,
    table,
    with_extra_columns,
    words,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(records) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets, remaining_budget = {}, sum(sizes.values())
    while weights:
        targets |= {
            name: Fraction(remaining_budget * w, sum(weights.values()))
            for name, w in weights.items()
        }
        capped_sources = [name for name in weights if targets[name] > 3 * sizes[name]]
        if not capped_sources:
            break
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]
    return {name: (sizes[name], pytest.approx(float(targets[name]))) for name in sizes}


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_redistributes_excess_from_capped_targets(sessions, route):
    session = sessions[route]
    # The last two sources sort differently by code point than by UTF-16 code unit.
    lengths = {"B": 2, "a": 400, "": 1, None: 30, "\uff5e": 100, "😀": 300}
    corpus = [(*row, "odd") for row in EDGE_CASE_ROWS] + [(0, None, "wordless")]
    corpus += [
        (i, generate_text(i, n), name) for name, n in lengths.items() for i in range(20)
    ]
    mixed = mix_sources(
        with_extra_columns(
            table(session, DOCUMENTS_SCHEMA, corpus), "size", "rate", "_plan"
        ),
        (5, 2, 1),
        keep_unused=True,
    ).toArrow()
    targets = {
        name: tuple(rest)
        for name, *rest in rows(mixed, "source", "source_size", "target")
    }
    assert targets == reference_targets(corpus)
    assert set(rows(mixed, "rate", "_plan")) == {("extra", "extra")}
    assert set(rows(mixed, "doc_id", "text", "source")) == set(corpus)

    output_rows = rows(mixed, "doc_id", "text", "source", "copy")
    copy_counts = Counter(row[:3] for row in output_rows if row[3] is not None)
    for row, input_count in Counter(corpus).items():
        size, target = targets[row[2]]
        rate = target / size if size else 0
        assert copy_counts[row] / input_count in (math.floor(rate), math.ceil(rate))


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    corpus_df = spark.range(30_000).selectExpr(
        "id doc_id", "'w' text", "string(id % 3) source"
    )

    def sample_copies(df, seed):
        mixed_df = mix_sources(df, {"0": 9, "1": 1}, size=F.lit(2), draws=1, seed=seed)
        return rows(mixed_df, "source", "copy", "doc_id")

    baseline = sample_copies(corpus_df, seed=0)
    expected = {("0", 0): 10_000, ("0", 1): 10_000, ("0", 2): 7_000, ("1", 0): 3_000}
    assert Counter(row[:2] for row in baseline) == pytest.approx(expected, abs=150)
    assert (
        baseline
        == sample_copies(corpus_df.repartition(5), seed=0)
        != sample_copies(corpus_df, seed=1)
    )


def test_handles_empty_input_and_non_positive_weights(spark):
    assert mix_sources(table(spark, DOCUMENTS_SCHEMA, []), (1,)).isEmpty()
    assert mix_sources(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a", None)]), {None: 0}
    ).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        mix_sources(table(spark, DOCUMENTS_SCHEMA, []), (1, -1))


def test_query_reports_duplicate_rows_and_ids_separately(spark, tmp_path):
    small_source = [(1, "one two", "a")] * 2 + [
        (None, "three four", "a"),
        (None, "five six", "a"),
    ]
    corpus = [*small_source, (2, None, "a"), (3, generate_text(3, 100), "b")]
    corpus_df = table(spark, DOCUMENTS_SCHEMA, corpus).selectExpr(
        "*", "'en' AS lang", "0L AS n_chars"
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = source_mix(spark, str(tmp_path)).filter("source = 'a'")
    assert Counter(
        rows(result, "doc_id", "size", "source_size", "target", "taken")
    ) == {
        (1, 2, 8, 24.0, 6): 2,
        (None, 2, 8, 24.0, 6): 2,
        (2, 0, 8, 24.0, 0): 1,
    }


def test_query_meets_every_target_within_tolerance(spark, data_dir):
    corpus = read_input_rows(data_dir, "documents", "doc_id", "text", "source")
    targets = reference_targets(corpus)
    result = rows(source_mix(spark, data_dir))
    sampled_by_source = Counter()
    expected = [
        (doc_id, len(words(text)), *targets[source])
        for doc_id, text, source in sorted(corpus)
    ]
    assert [row[:4] for row in result] == expected
    for _, size, _, target, sampled_size, copies, source in result:
        assert sampled_size == copies * size <= 3 * size
        sampled_by_source[source, target] += sampled_size
    for (_, target), sampled_size in sampled_by_source.items():
        assert sampled_size == pytest.approx(target, rel=0.06)
