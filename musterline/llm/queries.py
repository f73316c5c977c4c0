"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm.boilerplate import drop_boilerplate
from musterline.llm.columns import trim_whitespace, words
from musterline.llm.decontamination import find_contamination
from musterline.llm.frames import repartition_if_small
from musterline.llm.licenses import scan_licenses
from musterline.llm.mixing import mix_sources
from musterline.llm.pseudonyms import pseudonymize
from musterline.llm.quality_ranker import Ranker, fit_ranker, score_quality
from musterline.llm.quality_rules import (
    apply_cascade,
    base_rules,
    standard_rules,
    text_counts,
)
from musterline.llm.simhash import near_duplicate_groups
from musterline.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from musterline.llm.urls import ALLOW, BLOCK, Rule, classify_urls, url_host, url_path
from musterline.llm.warc import read_archives, write_archives
from musterline.operators.skew import lookup_join
from musterline.plans.common import load, resolve_output_folder

# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_SETTING = "spark.musterline.pseudonymSecret"
# Insecure default that lets the query run without configuration. Anyone can reverse its pseudonyms.
PUBLIC_PSEUDONYM_KEY = "musterline"

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_FOLDS = 5
# Matches scripts, styles, comments and inline tags.
_IGNORED_MARKUP_PATTERN = (
    r"<(?is:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    r"|/?(?:[abiu]|code|em|small|span|strong|su[bp])(?=[\s>])[^<>]*+>)"
)
_CONSECUTIVE_TAGS_PATTERN = r"<[/!A-Za-z][^<>]*+>(?:<[/!A-Za-z][^<>]*+>)*+"


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text with the count and types of PII replaced.

    `key` defaults to the `spark.musterline.pseudonymSecret` config, then to `PUBLIC_PSEUDONYM_KEY`.
    """
    documents = read_documents(spark, data_dir)
    key = (
        spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_PSEUDONYM_KEY)
        if key is None
        else key
    )
    return pseudonymize(documents, key).select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether any base rule fails, and whether all rules pass."""
    documents = read_documents(spark, data_dir)
    text = F.col("text")
    with_counts = documents.withColumn("words", words(text))
    with_counts = with_counts.withColumns(text_counts(text, F.col("words")))
    counts = {name: F.col(name) for name in text_counts(text)}
    base_failed = F.greatest(*base_rules(counts).values())
    return apply_cascade(with_counts, standard_rules(text, counts)).select(
        "doc_id", *counts, base_failed.alias("base_failed"), "kept"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    documents = read_documents(spark, data_dir)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(documents).withColumn("fingerprint", hex_fingerprint)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `output` and read back their metadata."""
    (pages,) = load(spark, data_dir, PAGES)
    output_dir = resolve_output_folder(spark, output)
    write_archives(pages, output_dir)
    return read_archives(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to `SOURCE_WEIGHTS` and return the word count sampled per document.

    The output has one row per input row, including rows with null ids and exact duplicates.
    """
    documents = read_documents(spark, data_dir)
    # Duplicate rows get the same number of copies, and each has one row where `copy` is 0 or null.
    input_row_count = F.count_if(F.zeroifnull("copy") == 0)
    return (
        mix_sources(documents, SOURCE_WEIGHTS, keep_unused=True)
        .groupBy(
            "doc_id", F.xxhash64("text"), "size", "source_size", "target", "source"
        )
        .agg(
            input_row_count.alias("rows"),
            (F.count("copy") / input_row_count).cast("long").alias("copies"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text without the boilerplate lines common on its host.

    HTML character references such as `&copy;` are not decoded.
    """
    (pages,) = load(spark, data_dir, PAGES)
    host = url_host(F.col("url"))
    text = _extract_visible_lines(F.col("html"))
    return drop_boilerplate(
        pages.select("page_id", host.alias("host"), text.alias("text"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document quotes or names."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the model from `train_quality_ranker` and flag the holdout set."""
    documents = read_documents(spark, data_dir)
    return score_quality(
        documents, train_quality_ranker(spark, data_dir), only=["doc_id"]
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    The last number in a page's URL path is its `doc_id`, the join key for the labels. A page is
    marked bad if that document is labelled low-quality or toxic.
    """
    pages, labels = load(spark, data_dir, PAGES, LABELS)
    raw_doc_id = F.regexp_extract(url_path(F.col("url")), r"(?<!\d)(\d++)\D*+\z", 1)
    page_doc_ids = pages.select("url", raw_doc_id.try_cast("bigint").alias("doc_id"))
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_flags = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    labelled_urls = lookup_join(page_doc_ids, doc_flags, "doc_id")
    return classify_urls(pages, labelled_urls, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document, with their positions."""
    return find_contamination(
        read_documents(spark, data_dir), *load(spark, data_dir, BENCHMARK)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs to use the available cores."""
    return repartition_if_small(*load(spark, data_dir, DOCUMENTS))


def train_quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Fit the quality ranker on the labelled documents, holding out 20% for testing."""
    documents, labels = load(spark, data_dir, DOCUMENTS, LABELS)
    return fit_ranker(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def _extract_visible_lines(html: Column) -> Column:
    """Split HTML into lines at block-level tags, stripping markup, scripts, styles and comments."""
    visible_text = F.regexp_replace(
        F.regexp_replace(html, _IGNORED_MARKUP_PATTERN, ""),
        _CONSECUTIVE_TAGS_PATTERN,
        "\n",
    )
    return F.array_join(
        F.filter(F.split(visible_text, "\n"), lambda line: trim_whitespace(line) != ""),
        "\n",
    )
