"""Heuristic text quality filters, run as a cascade that short-circuits on the first failure.

Each rule's cost and selectivity are profiled on a sample. Rules then run in descending order of
rejections per unit cost, so low-quality documents rarely reach the expensive ones. Thresholds
follow Rae et al., "Scaling Language Models" (2021), where the paper specifies them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.columns import (
    bind,
    null_to_empty,
    shingle_hashes,
    trim_whitespace,
    words,
)
from musterline.llm.frames import bounded_sample

MIN_WORDS = 50
PHRASE_WORDS = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

_BULLETS = "-*•‣◦"


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's median runtime per document and the indices of the sample rows it rejects."""

    rule: str
    nanoseconds: float
    rejected: frozenset[int]


def text_counts(text: Column, tokens: Column | None = None) -> dict[str, Column]:
    """Return basic text statistics as count columns. All are 0 for null or empty text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by any repeated trigram. Pass a
    precomputed `words` column as `tokens` to avoid tokenizing the text for each count.
    """
    tokens = words(text) if tokens is None else tokens
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": bind(_non_blank_lines(text), _surplus),
        "n_repeat_words": bind(
            shingle_hashes(tokens, PHRASE_WORDS), _count_repeated_phrase_words
        ),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def base_rules(counts: Mapping[str, Column]) -> dict[str, Column]:
    """Return the two rules that apply to any corpus, as predicates that are true on failure."""
    return {
        "too_short": counts["n_words"] < MIN_WORDS,
        "repeated_phrases": 2 * counts["n_repeat_words"] > counts["n_words"],
    }


def standard_rules(
    text: Column, counts: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    """Return the rules for prose. Pass `counts` to reuse precomputed `text_counts` columns."""
    counts = counts or text_counts(text)
    n_words = counts["n_words"]
    padded_text = F.concat(F.lit(" "), text)

    def contains_any(*substrings: str) -> Column:
        return F.greatest(*[text.contains(substring) for substring in substrings])

    def line_match_ratio(pattern: str) -> Column:
        return F.try_divide(
            _count_matches(text, f"(?md){pattern}"), F.size(_non_blank_lines(text))
        )

    def duplicate_char_ratio(lines: Column) -> Column:
        deduplicated_length = F.length(F.array_join(F.array_distinct(lines), ""))
        return 1 - F.try_divide(deduplicated_length, F.length(F.array_join(lines, "")))

    return base_rules(counts) | {
        "word_length": ~counts["word_chars"].between(3 * n_words, 10 * n_words),
        "symbols": counts["n_symbols"] > 0.1 * n_words,
        "few_letters": _count_matches(padded_text, r"\s(?![a-z])[^\s\p{L}]++(?!\S)")
        > 0.2 * n_words,
        "shouting": _count_matches(text, r"\p{Lu}\p{Lu}+") > 0.4 * n_words,
        "repeated_lines": bind(_non_blank_lines(text), duplicate_char_ratio) > 0.2,
        "bullet_lines": contains_any(*_BULLETS)
        & (line_match_ratio(rf"^\h*+[{_BULLETS}]\h") > 0.9),
        "cut_off_lines": contains_any("...", "…")
        & (line_match_ratio(r"(?:\.\.\.|…)\r?$") > 0.3),
        "placeholder": contains_any("psum", "PSUM") & text.rlike("(?i)lorem ipsum"),
    }


def apply_cascade(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    *,
    id_column: str = "doc_id",
    sample_rows: int = 1_000,
) -> DataFrame:
    """Add a `kept` flag and a `rejected_by` column naming the first rule each document fails.

    `rules` are predicates on the columns of `documents` and default to `standard_rules` on `text`.
    A null result does not reject. The sample only determines rule order, so it never affects
    `kept`, but `rejected_by` can vary between runs for documents that fail multiple rules.

    Null and empty text fails the standard rules as too short. Rows are evaluated independently,
    other columns pass through, and existing `kept` and `rejected_by` columns are overwritten.
    """
    rules = standard_rules(F.col("text")) if rules is None else rules
    sample = bounded_sample(documents, F.col(id_column), sample_rows)
    rule_order = order_rules(estimate_rules(sample, rules))
    # coalesce short-circuits, so rules after the first failure are not evaluated.
    first_failure = F.coalesce(
        *[F.when(rules[name], name) for name in rule_order], F.lit(None)
    )
    evaluated = documents.withColumn("rejected_by", first_failure.cast("string"))
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def estimate_rules(
    sample: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile every rule on every row of a small sample, measuring runtime on the executors."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def profile_rule(rule: Column) -> Column:
        return bind(nano_time(), lambda start: F.struct(rule, nano_time() - start))

    rows = sample.select(*[profile_rule(rule) for rule in rules.values()]).collect()
    return [
        RuleEstimate(
            name,
            nanoseconds=median([max(row[rule_index][1], 1) for row in rows] or [1]),
            rejected=frozenset(
                row_index for row_index, row in enumerate(rows) if row[rule_index][0]
            ),
        )
        for rule_index, name in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Greedily order rules by rejections per unit cost, counting only rows not yet rejected.

    A rule that overlaps with an earlier one therefore runs later. Ties are broken by lowest cost,
    then by input order.
    """
    remaining = sorted(estimates, key=lambda estimate: estimate.nanoseconds)
    rule_order, rejected_rows = [], set()
    while remaining:
        best = max(
            remaining,
            key=lambda estimate: len(estimate.rejected - rejected_rows)
            / estimate.nanoseconds,
        )
        remaining.remove(best)
        rule_order.append(best.rule)
        rejected_rows |= best.rejected
    return rule_order


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: trim_whitespace(line) != ""
    )


def _surplus(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_phrase_words(phrases: Column) -> Column:
    """Count the words covered by repeated phrases, sorting to make duplicates adjacent."""

    def count_covered_words(sorted_phrases: Column) -> Column:
        duplicates = F.filter(
            sorted_phrases,
            lambda entry, index: (
                entry["phrase"] == F.get(sorted_phrases, index - 1)["phrase"]
            )
            | (entry["phrase"] == F.get(sorted_phrases, index + 1)["phrase"]),
        )
        positions = F.transform(
            duplicates["start"],
            lambda start: F.sequence(start, start + PHRASE_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    indexed_phrases = F.transform(
        phrases,
        lambda phrase, index: F.struct(phrase.alias("phrase"), index.alias("start")),
    )
    return F.when(
        _surplus(phrases) > 0, bind(F.sort_array(indexed_phrases), count_covered_words)
    ).otherwise(0)
