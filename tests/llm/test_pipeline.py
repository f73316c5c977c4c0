"""Test that each pipeline stage removes exactly the expected content from a synthetic corpus."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from musterline.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from musterline.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    read_input_rows,
    with_extra_columns,
)
from tests.support import to_arrow_table, frame, rows

pytestmark = pytest.mark.usefixtures("side_by_side")

ITEM = generate_text(1_000, 30)
FOOTER = "follow us for more"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)}
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).replace(" ", "### ")
    for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[40], 201: CLEAN_DOCS[41].replace(" ", "  ", 3)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 70)} {ITEM} {generate_text(301, 20)}"}


def write_tables(output_dir, documents, labels, benchmark) -> str:
    for table, records in (
        (DOCUMENTS, documents),
        (LABELS, labels),
        (BENCHMARK, benchmark),
    ):
        pq.write_table(
            to_arrow_table(table, records), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def made_up(tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS
        | {doc_id: f"{CLEAN_DOCS[doc_id]}\n{FOOTER}" for doc_id in range(30)}
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        [
            (doc_id, text, "en", f"site{doc_id % 2}", len(text))
            for doc_id, text in texts.items()
        ],
        [
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        [(1, ITEM)],
    )


def test_each_stage_produces_expected_output(spark, made_up):
    docs = spark.read.parquet(f"{made_up}/documents.parquet")
    docs = with_extra_columns(docs, "score", "accepted", "lines_dropped", "document")
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, made_up))
        stage_outputs[name] = dict(rows(docs, "doc_id", "text"))
    assert (
        stage_outputs["quality_classifier"].keys()
        == (CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).keys()
    )
    assert (
        stage_outputs["line_dedup"] == CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    assert stage_outputs["simhash_near_dedup"] == CLEAN_DOCS | CONTAMINATED_DOCS
    assert stage_outputs["benchmark_decontamination"] == CLEAN_DOCS
    assert set(rows(docs, *columns[5:])) == {("extra",) * 5}
    assert all(len(text) == n_chars for text, n_chars in rows(docs, "text", "n_chars"))
    assert rows(docs.groupBy("source").count()) == [("site0", 43), ("site1", 17)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, made_up, name, stage):
    edge_case_df = frame(
        spark,
        DOCUMENTS,
        [(*row, None, None, None) for row in [*EDGE_CASE_ROWS, (None, None)]],
    )
    result = rows(stage(spark, edge_case_df, made_up), "doc_id", "text")
    assert set(EDGE_CASE_ROWS[5:]) <= set(result) <= {*EDGE_CASE_ROWS, (None, None)}
    assert result.count(EDGE_CASE_ROWS[5]) == (1 if name == "simhash_near_dedup" else 2)


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()


def test_run_deletes_intermediate_outputs(spark, made_up, monkeypatch):
    input_paths = []

    def record_input_path(spark, docs, sf_dir):
        input_paths.append(Path(urlsplit(docs.inputFiles()[0]).path))
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_input_path) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, made_up).count() == len(
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_pipeline_resumes_from_failed_stage(spark, made_up, tmp_path, monkeypatch):
    calls = []

    def keep_low_ids(spark, docs, sf_dir):
        calls.append("low")
        return docs.filter("doc_id < 4")

    def keep_odd_ids(spark, docs, sf_dir):
        calls.append("odd")
        text = (
            F.raise_error("made-up crash") if calls.count("odd") == 1 else F.col("text")
        )
        return docs.filter("doc_id % 2 = 1").withColumn("text", text.cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("low", keep_low_ids), ("odd", keep_odd_ids)]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up crash"):
        corpus_pipeline.run_pipeline(spark, made_up, str(tmp_path))
    assert not (tmp_path / "odd").exists()
    for _ in range(2):
        results = corpus_pipeline.run_pipeline(spark, made_up, str(tmp_path))
        assert rows(results["odd"], "doc_id") == [(1,), (3,)]
    assert calls == ["low", "odd", "odd"]


def test_removes_low_quality_duplicate_and_contaminated_docs_from_recorded_corpus(
    spark, data_dir
):
    texts = dict(rows(corpus_pipeline.run(spark, data_dir), "doc_id", "text"))
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_input_rows(data_dir, "labels", "doc_id", "quality")
        if not quality
    }
    benchmark_items = [
        item for (item,) in read_input_rows(data_dir, "benchmark", "text")
    ]
    assert len(set(texts.values())) == len(texts) > 450
    assert len(low_quality_ids & texts.keys()) <= 1
    assert not any(item in text for item in benchmark_items for text in texts.values())


def test_near_deduplication_does_not_broadcast_exploded_rows(watched, made_up):
    session, exploded_broadcasts = watched
    docs = session.read.parquet(f"{made_up}/documents.parquet")
    deduplicated_df = materialize(
        corpus_pipeline.remove_near_duplicates(session, docs, made_up)
    )
    assert rows(deduplicated_df, "doc_id") == sorted(
        zip(CLEAN_DOCS | LOW_QUALITY_DOCS | CONTAMINATED_DOCS)
    )
    assert exploded_broadcasts == []
