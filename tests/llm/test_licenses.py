"""Test license scanning against a brute-force shingle containment reference."""

from __future__ import annotations

import pytest

from musterline.llm.frames import INDEX_ROWS_SETTING
from musterline.llm.license_templates import TEMPLATES, LicenseTemplate
from musterline.llm.licenses import required_band_count, scan_licenses
from musterline.llm.queries import license_matches
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    tokenize,
    generate_text,
    read_input_rows,
    build_shingles,
    with_extra_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")


def reference_license_matches(records, templates=TEMPLATES):
    max_containment = {}
    for doc_id, text in records:
        doc_shingles = {
            shingle
            for length in (3, 4, 5)
            for shingle in build_shingles(tokenize(text), length)
        }
        for template in templates:
            tokens = tokenize(template.text)
            template_shingles = set(build_shingles(tokens, min(5, len(tokens))))
            key = (doc_id, template.license)
            max_containment[key] = max(
                max_containment.get(key, 0),
                len(template_shingles & doc_shingles) / len(template_shingles),
            )
    return sorted(
        (*key, containment)
        for key, containment in max_containment.items()
        if containment >= 0.8
    )


@pytest.mark.parametrize(
    ("similarity", "band_rows"), [(3 / 8, 2), (1 / 8, 1), (0.8, 5)]
)
def test_band_count_is_minimal_for_target_false_negative_rate(similarity, band_rows):
    n_bands = required_band_count(similarity, band_rows, 1e-4)
    band_miss_probability = 1 - similarity**band_rows
    assert (
        band_miss_probability**n_bands <= 1e-4 < band_miss_probability ** (n_bands - 1)
    )


def test_each_template_matches_only_its_own_license_at_every_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(7)]
    reformatted = [
        (template.text.upper().replace(" ", " * "), offset)
        for template, offset in cases
    ]
    corpus = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)}\n{text} {generate_text(-doc_id, doc_id % 9)}",
        )
        for doc_id, (text, offset) in enumerate(reformatted)
    ]
    result = rows(scan_licenses(create_documents_df(spark, corpus)))
    expected = [
        (doc_id, template.license, template.category, 1.0)
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert [row[:4] for row in result] == expected
    assert all(abs(row[4] - offset) < 10 for row, (_, offset) in zip(result, cases))


def test_edited_copies_match_reference_containment(spark):
    tokens = generate_text(5, 104).split()
    templates = [LicenseTemplate("Made-Up", "test", " ".join(tokens))]
    variants = [tokens[start:] for start in (19, 20, 21)] + [
        tokens[:84],
        tokens[:83],
        tokens[::-1],
    ]
    variants += [
        [*tokens[:pos], "some new words", *tokens[pos + 1 :]]
        for pos in range(0, 104, 9)
    ]
    corpus = [
        (i, f"{generate_text(i + 9, 30)} {' '.join(variant)}")
        for i, variant in enumerate(variants)
    ]
    session = spark.newSession()
    session.conf.set(INDEX_ROWS_SETTING, 500)
    result = scan_licenses(create_documents_df(session, corpus), templates)
    expected = reference_license_matches(corpus, templates)
    assert (1, "Made-Up", 0.8) in expected
    assert rows(result, "doc_id", "license", "containment") == expected


def test_handles_edge_case_inputs(spark):
    notice = "All rights reserved"
    corpus = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} {notice}"),
        (2, notice),
        (2, notice),
        (None, notice),
    ]
    result = scan_licenses(
        with_extra_columns(
            create_documents_df(spark, corpus), "words", "key", "license"
        )
    )
    assert rows(result, "doc_id", "license") == [
        (doc_id, "All-Rights-Reserved") for doc_id in (1, 2, None)
    ]
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="under 3 words"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("Short", "test", "two words")],
        )


def test_query_matches_reference_on_recorded_corpus(spark, data_dir):
    expected = reference_license_matches(
        read_input_rows(data_dir, "documents", "doc_id", "text")
    )
    assert len({row[1] for row in expected}) == 5
    assert (
        rows(license_matches(spark, data_dir), "doc_id", "license", "containment")
        == expected
    )
