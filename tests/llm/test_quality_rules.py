"""Test text counts against a brute-force reference, and cascade ordering and short-circuiting."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterline.llm.quality_rules import (
    RuleEstimate,
    apply_cascade,
    estimate_rules,
    order_rules,
    standard_rules,
    text_counts,
)
from musterline.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    build_shingles,
    with_extra_columns,
    words,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

LINES = [generate_text(seed, 12) for seed in range(10)]
# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "word_length": " ".join(word * 4 for word in generate_text(1, 60).split()),
    "symbols": generate_text(1, 60).replace(" ", "# ", 7),
    "few_letters": f"{generate_text(1, 60)} {' '.join(map(str, range(1000, 1020)))}",
    "shouting": generate_text(1, 60).upper(),
    "repeated_lines": "\n".join([generate_text(1, 60), *["x" * 140] * 2]),
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
    "placeholder": f"{generate_text(1, 60)} Lorem Ipsum",
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    shingles = build_shingles(tokens, 3)
    counts = Counter(shingles)
    repeated = {
        pos + i
        for pos, shingle in enumerate(shingles)
        if counts[shingle] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_counts_match_reference_on_edge_cases(spark):
    texts = ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "a\vb\fc<>"]
    texts += ["x\n\n \nx\r\nx\n\n"]
    texts += [text for _, text in EDGE_CASE_ROWS] + ["to be or " * 50_000]
    counts_df = create_documents_df(spark, enumerate(texts)).withColumns(
        text_counts(F.col("text"))
    )
    assert [row[2:] for row in rows(counts_df)] == [
        reference_counts(text) for text in texts
    ]


def test_each_rule_rejects_only_its_target_text(spark):
    documents_df = create_documents_df(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(1, 50)])
    )
    rules = standard_rules(F.col("text"))
    violations = F.array_compact(
        F.array(*[F.when(rule, name) for name, rule in rules.items()])
    )
    result = rows(apply_cascade(documents_df).withColumn("broken", violations))
    expected = [(name, False, [name]) for name in LOW_QUALITY_TEXTS]
    assert [row[2:] for row in result] == [*expected, (None, True, [])]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    estimates = [
        RuleEstimate("idle", 1, frozenset()),
        RuleEstimate("thorough", 100, frozenset(range(20))),
        RuleEstimate("echo", 6, frozenset(range(10))),
        RuleEstimate("sharp", 5, frozenset(range(10))),
    ]
    assert order_rules(estimates) == ["sharp", "thorough", "idle", "echo"]


def test_cost_and_selectivity_are_measured(spark):
    documents_df = create_documents_df(
        spark, [(i, generate_text(i, 2_000)) for i in range(30)]
    )
    is_even = F.col("doc_id") % 2 == 0
    rules = {
        "slow": (text_counts(F.col("text"))["n_repeat_words"] >= 0) & is_even,
        "fast": is_even,
    }
    slow, fast = estimate_rules(documents_df, rules)
    assert len(slow.rejected) == len(fast.rejected) == 15
    assert slow.nanoseconds > 3 * fast.nanoseconds
    assert set(rows(apply_cascade(documents_df, rules), "rejected_by")) == {
        ("fast",),
        (None,),
    }


def test_cascade_short_circuits_after_first_rejection(spark):
    is_even = F.col("doc_id") % 2 == 0
    rules = {"even": is_even, "trap": F.assert_true(~is_even).isNotNull()}
    verdicts_df = apply_cascade(spark.range(4).toDF("doc_id"), rules, sample_rows=0)
    assert rows(verdicts_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_cascade_preserves_edge_case_rows_and_extra_columns(spark):
    input_df = with_extra_columns(create_documents_df(spark, EDGE_CASE_ROWS), "n_words")
    result = rows(apply_cascade(with_extra_columns(input_df, "kept", "rejected_by")))
    assert [row[:-1] for row in result] == [
        (*row, len(words(row[1])) >= 50) for row in rows(input_df)
    ]
    assert apply_cascade(create_documents_df(spark, [])).isEmpty()


def test_quality_rule_verdicts_match_reference_counts_and_labels(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(read_input_rows(data_dir, "labels", "doc_id", "quality"))
    result = rows(quality_rule_verdicts(spark, data_dir))
    assert [row[:6] for row in result] == [
        (doc_id, *reference_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    label_matches = []
    for doc_id, n_words, *_, n_repeat_words, base_failed, kept in result:
        assert base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert not (base_failed and kept)
        if doc_id in labels and not base_failed:
            label_matches.append(kept == labels[doc_id])
    assert sum(label_matches) >= 0.98 * len(label_matches)
