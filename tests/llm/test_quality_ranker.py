"""Tests for quality ranking on held-out data and quantile-based rejection."""

from __future__ import annotations

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterline.llm.quality_ranker import fit_ranker, fit_to_preferences, score_quality
from musterline.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    table,
    with_extra_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS_SCHEMA = "doc_id long, quality int"
PREFERENCES_SCHEMA = "winner long, loser long"


def generate_noisy_text(seed: int, n_noisy_words: int) -> str:
    """Generate synthetic text with noise symbols appended to the first ``n_noisy_words`` words."""
    return generate_text(seed, 100).replace(" ", "$$ ", n_noisy_words)


@pytest.fixture(scope="module")
def ranker(spark):
    corpus = [
        (i, generate_noisy_text(i, 50 * (i % 4 == 0))) for i in range(200)
    ] + EDGE_CASE_ROWS
    labels = [(i, int(i % 4 > 0)) for i in range(200)]
    labels += [(906, 1), (906, 1), (907, 0), (907, 1), (904, None), (None, 0), (999, 0)]
    corpus_df = with_extra_columns(
        create_documents_df(spark, corpus), "id", "label", "quality"
    )
    return fit_ranker(corpus_df, table(spark, LABELS_SCHEMA, labels), max_examples=150)


def test_ranking_generalizes_to_unseen_noise_levels(spark, ranker):
    noisy_df = create_documents_df(
        spark, [(i, generate_noisy_text(500, 4 * i)) for i in range(20)]
    )
    result = rows(
        score_quality(noisy_df, ranker, reject_share=0.25),
        "doc_id",
        "score",
        "accepted",
    )
    scores = [score for _, score, _ in result]
    assert scores == sorted(set(scores), reverse=True)
    assert [accepted for *_, accepted in result] == [True] * 15 + [False] * 5
    assert scores[14] >= 0.3 > scores[15]


@pytest.mark.parametrize("poor", [0, 20, 45])
def test_rejection_rate_adapts_to_corpus_quality(spark, ranker, poor):
    corpus_df = create_documents_df(
        spark, [(i, generate_noisy_text(600 + i, 50 * (i < poor))) for i in range(50)]
    )
    rejected_df = score_quality(corpus_df, ranker).filter("NOT accepted")
    assert rows(rejected_df, "doc_id") == [(i,) for i in range(poor)]


def test_tied_documents_get_same_acceptance_decision(spark, ranker):
    duplicates_df = create_documents_df(spark, [(i, "same text") for i in range(10)])
    assert (
        rows(score_quality(duplicates_df, ranker, reject_share=0.3), "accepted")
        == [(True,)] * 10
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, ranker):
    edge_case_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "strength"
    )
    result = score_quality(
        with_extra_columns(edge_case_df, "score", "accepted"), ranker
    ).toArrow()
    assert rows(result, *edge_case_df.columns) == rows(edge_case_df)
    scores = dict(rows(result, "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[901] == scores[902]
    assert score_quality(create_documents_df(spark, []), ranker).isEmpty()


def test_materialized_projection_without_text_has_same_scores(spark, ranker):
    edge_case_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "_strength"
    )
    projected_df = score_quality(edge_case_df, ranker, only=["doc_id", "_strength"])
    assert projected_df.columns == ["doc_id", "_strength", "score", "accepted"]
    assert "EvalPython" not in projected_df._jdf.queryExecution().sparkPlan().toString()
    assert rows(projected_df) == rows(
        score_quality(edge_case_df, ranker), *projected_df.columns
    )
    assert score_quality(create_documents_df(spark, []), ranker, only=[]).isEmpty()


@pytest.mark.parametrize("labels", [[], [(906, 0)]])
def test_accepts_all_documents_when_labels_yield_no_preferences(spark, labels):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result = score_quality(
        edge_case_df, fit_ranker(edge_case_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert set(rows(result, "accepted")) == {(True,)}


@pytest.mark.parametrize("likes_junk", [False, True])
def test_pairwise_preferences_determine_ranking(spark, likes_junk):
    corpus_df = create_documents_df(
        spark, [(i, generate_noisy_text(i, i)) for i in range(80)] + EDGE_CASE_ROWS
    )
    pairs = [(i, i + step) for step in (10, 25, 40) for i in range(80 - step)]
    pairs += [(0, 10), (10, 0), (5, 5), (None, 3), (3, 999), (906, 907)]
    preferences_df = table(
        spark,
        PREFERENCES_SCHEMA,
        [pair[::-1] if likes_junk else pair for pair in pairs],
    )
    ranker = fit_to_preferences(
        with_extra_columns(corpus_df, "id", "winner"), preferences_df, max_pairs=150
    )
    held_out_df = create_documents_df(
        spark, [(i, generate_noisy_text(700 + i, 60 * (i < 10))) for i in range(20)]
    )
    accepted_df = score_quality(held_out_df, ranker, reject_share=0.5).filter(
        "accepted"
    )
    assert rows(accepted_df, "doc_id") == [
        (i,) for i in range(20) if (i < 10) == likes_junk
    ]
    assert set(rows(score_quality(held_out_df, ranker), "accepted")) == {(True,)}


@pytest.mark.parametrize("pairs", [[], [(906, 906), (906, 999), (None, 906)]])
def test_accepts_all_documents_when_no_preference_pairs_are_valid(spark, pairs):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result = score_quality(
        edge_case_df,
        fit_to_preferences(edge_case_df, table(spark, PREFERENCES_SCHEMA, pairs)),
    )
    assert set(rows(result, "accepted")) == {(True,)}


def test_query_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = dict(read_input_rows(data_dir, "labels", "doc_id", "quality"))
    result = rows(quality_scores(spark, data_dir))
    assert len(result) == len(read_input_rows(data_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in result:
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.3)
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)

    flipped = [quality ^ is_held_out(doc_id) for doc_id, quality in labels.items()]
    flipped_table = pa.table(
        {"doc_id": list(labels), "quality": flipped, "toxic": flipped}
    )
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    assert rows(quality_scores(spark, str(tmp_path))) == result
