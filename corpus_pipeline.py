"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
labels and benchmark. Unused columns pass through regardless of their names. Each stage documents
how it handles null and empty texts, null ids and duplicate rows.

    spark-submit corpus_pipeline.py --data /data/tables --output /data/corpus
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm.boilerplate import drop_boilerplate
from musterline.llm.decontamination import drop_contaminated
from musterline.llm.mixing import mix_sources
from musterline.llm.quality_ranker import score_quality
from musterline.llm.queries import SOURCE_WEIGHTS, train_quality_ranker, read_documents
from musterline.llm.simhash import drop_near_duplicates
from musterline.llm.tables import BENCHMARK
from musterline.plans.common import load
from musterline.session import build_session
from musterline.sources.files import Location
from musterline.sources.scratch import materialize, scratch_scope, replace_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranker rejects.

    Null text is scored as an empty string, and identical texts get the same result.
    """
    scored = score_quality(
        _wrap_in_struct(docs, "text"), train_quality_ranker(spark, sf_dir)
    )
    return scored.filter("accepted").select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, and recompute `n_chars`.

    All rows are kept, even with null text or no remaining lines. Null sources form their own group.
    """
    cleaned = drop_boilerplate(_wrap_in_struct(docs, "text", "source"), site="source")
    document = F.col("document").withField("text", F.col("text"))
    updated_document = document.withField("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(updated_document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of near-duplicates.

    Identical rows count as duplicates, and all texts without words form one group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, *load(spark, sf_dir, BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per copy.

    Adds or overwrites `size, source_size, target, copy`. A text without words has size 0.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet.

    Each result is deleted once the next is written, so the shared directory holds at most two.
    """
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        docs = (
            replace_materialized(docs, result) if stage_index else materialize(result)
        )
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Run all stages, write each result to `output/<stage name>`, and return the results by name.

    A stage's directory appears only once its write completes, and completed stages are skipped.
    An interrupted job therefore resumes where it stopped, and changed inputs need a new `output`.
    """
    docs = read_documents(spark, sf_dir)
    root, results = Location(spark, output), {}
    for name, stage in STAGES:
        stage_dir = root / name
        if not stage_dir.exists():
            temp_dir = root / f"_draft-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(temp_dir.uri)
            temp_dir.rename(stage_dir)
        docs = results[name] = spark.read.parquet(stage_dir.uri)
    return results


def main() -> None:
    parser = ArgumentParser(
        description="Build a training mix, or resume a stopped build."
    )
    parser.add_argument(
        "--data", required=True, help="the documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's result"
    )
    options = parser.parse_args()
    for name, result in run_pipeline(
        build_session(), options.data, options.output
    ).items():
        print(f"{name}: {result.count():,} rows")


def _wrap_in_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest each row in a `document` struct so operator outputs cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), *input_cols)


if __name__ == "__main__":
    main()
