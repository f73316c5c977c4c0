"""License text and notice detection: MinHash LSH over windows, then an exact containment check.

A text matches a template if one passage contains most of the template's five-word shingles. Texts
are split into ten-word windows that overlap by four words, so every shingle falls entirely within
a window. As sets of word trigrams, that window and shingle have a Jaccard similarity of at least
3/8, or 1/8 for a three-word template. The MinHash bands are derived from this worst case.

The template band index is broadcast, and only passages with a band collision are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.arrays import constant_array
from musterline.llm.columns import (
    normalized_words,
    shingle_hashes,
    shingle_set,
    slice_array,
)
from musterline.llm.frames import join_index_in_chunks
from musterline.llm.license_templates import TEMPLATES, LicenseTemplate
from musterline.operators.skew import lookup_join
from musterline.sources.scratch import materialize

SHINGLE_WORDS = 5
WINDOW_WORDS = 10

_FEATURE_WORDS = 3
_WINDOW_FEATURES = WINDOW_WORDS - _FEATURE_WORDS + 1
_STRIDE = WINDOW_WORDS - SHINGLE_WORDS + 1
# Hashes are limited to 31 bits so that multiplying two of them cannot overflow.
_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1


def required_band_count(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the band count that caps false negatives at `miss_probability` for this similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log(1 - similarity**rows_per_band)
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return the id and `license, category, containment, near_word` for each id and license found.

    `containment` is the largest fraction of a template's shingles found in a single passage; a
    template shorter than five words is one shingle. `near_word` is the zero-based word offset of
    the first window that produced such a passage. The false negative rate is at most
    `miss_probability`.

    Null and empty texts never match and produce no rows. Rows that share an id, including null, are
    scanned separately and aggregated in the result. No other column is read.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    template_table = _build_template_table(documents.sparkSession, templates)
    bands = _build_lsh_bands(miss_probability)
    start, margin = F.col("start"), F.col("reach")

    windows = (
        documents.select(
            F.col(id_column).alias("id"), normalized_words(F.col(text)).alias("words")
        )
        .withColumn("features", shingle_hashes(F.col("words"), _FEATURE_WORDS))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("features"), F.lit(_STRIDE)))
        )
    )
    passage = slice_array(F.col("words"), start - margin, start + WINDOW_WORDS + margin)
    candidates = join_index_in_chunks(
        _compute_band_keys(windows, bands, start),
        _build_band_index(template_table, bands, min_containment),
        lambda hits: hits.select(
            "id", "template", start, passage.alias("passage")
        ).distinct(),
    )

    shared_shingles = F.array_intersect(
        "shingles", shingle_set(F.col("passage"), F.col("shingle_words"))
    )
    best_match = F.max(F.struct("containment", (-start).alias("earliest")))
    return (
        lookup_join(candidates, template_table, "template")
        .withColumn("containment", F.size(shared_shingles) / F.size("shingles"))
        .groupBy("id", "license", "category")
        .agg(
            best_match["containment"].alias("containment"),
            (-best_match["earliest"]).alias("near_word"),
        )
        .filter(F.col("containment") >= min_containment)
        .withColumnRenamed("id", id_column)
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    records = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    schema = "struct<template: bigint, license: string, category: string, text: string>"
    words = normalized_words(F.col("text"))
    template_table = materialize(
        spark.range(1, numPartitions=1)
        .select(F.inline(constant_array(records, schema)))
        .withColumn("shingle_words", F.least(F.size(words), F.lit(SHINGLE_WORDS)))
        .withColumn("shingles", shingle_set(words, F.col("shingle_words")))
        # Extend the passage beyond the template length to allow for inserted words.
        .withColumn("reach", 2 * F.size(words))
    )
    if too_short := template_table.filter(
        F.col("shingle_words") < _FEATURE_WORDS
    ).first():
        raise ValueError(
            f"the template {too_short.text!r} has under {_FEATURE_WORDS} words"
        )
    return template_table.drop("text")


def _build_lsh_bands(miss_probability: float) -> Column:
    """Return all LSH bands, each with its `rows` count and odd multipliers that permute the hashes.

    Templates with a full-length shingle use two-row bands. Shorter templates would need hundreds of
    those, so they use one-row bands, in which both multipliers are equal.
    """
    rng = random.Random(0)
    bands = []
    for rows_per_band, n_shared in ((2, SHINGLE_WORDS - _FEATURE_WORDS + 1), (1, 1)):
        for _ in range(
            required_band_count(
                n_shared / _WINDOW_FEATURES, rows_per_band, miss_probability
            )
        ):
            multipliers = [
                rng.getrandbits(_HASH_BITS) | 1 for _ in range(rows_per_band)
            ]
            bands.append(
                {
                    "rows": rows_per_band,
                    "first": multipliers[0],
                    "second": multipliers[-1],
                }
            )
    return constant_array(bands, "struct<rows: int, first: bigint, second: bigint>")


def _compute_band_keys(df: DataFrame, bands: Column, start: Column) -> DataFrame:
    """Return one row per band, with the MinHash `key` of the `features` window at `start`."""
    # Short windows are padded with their first feature; empty windows produce no bands.
    positions = [start + i for i in range(_WINDOW_FEATURES)]
    features = [F.get("features", pos).bitwiseAND(_HASH_MASK) for pos in positions]
    feature_columns = {
        f"member_{i}": F.coalesce(feature, features[0], F.lit(-1))
        for i, feature in enumerate(features)
    }
    first_minhash, second_minhash = (
        F.least(
            *[
                (F.col(name) * F.col(multiplier)).bitwiseAND(_HASH_MASK)
                for name in feature_columns
            ]
        )
        for multiplier in ("first", "second")
    )
    return (
        df.withColumns(feature_columns).select(
            "*", F.inline(F.when(F.least(*feature_columns) >= 0, bands))
        )
        # A nullable key would be computed twice, the first time for the join's null check.
        .withColumn(
            "key",
            F.zeroifnull(
                F.shiftleft(first_minhash, _HASH_BITS).bitwiseOR(second_minhash)
            ),
        )
    )


def _build_band_index(
    template_table: DataFrame, bands: Column, min_containment: float
) -> DataFrame:
    """Return `key, template, reach`, indexing one more shingle than a match can be missing."""
    max_missing = F.ceil(F.size("shingles") * (1 - min_containment)).cast("int")
    prefix_shingles = template_table.withColumn(
        "piece", F.explode(F.slice("shingles", 1, max_missing + 1))
    ).withColumn("features", shingle_hashes(F.split("piece", " "), _FEATURE_WORDS))
    return (
        _compute_band_keys(prefix_shingles, bands, F.lit(0))
        .filter(
            F.col("rows")
            == F.when(F.col("shingle_words") == SHINGLE_WORDS, 2).otherwise(1)
        )
        .select("key", "template", "reach")
        .distinct()
    )
