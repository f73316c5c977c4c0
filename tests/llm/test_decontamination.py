"""Test window fingerprints, candidate retrieval and leak detection against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from musterline.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_contamination,
    window_fingerprints,
)
from musterline.llm.frames import INDEX_ROWS_SETTING
from musterline.llm.queries import benchmark_leaks
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    tokenize,
    generate_text,
    read_input_rows,
    build_shingles,
    table,
    with_extra_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_features(tokens) -> list[int]:
    return [xxhash.xxh64(token.encode(), 42).intdigest() for token in tokens]


def reference_simhash(features) -> int:
    hashes = np.array(features, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_leaks(corpus, benchmark) -> dict[tuple[int, int], float]:
    """Compare each item with every item-length passage of documents sharing at least two shingles."""
    item_tokens = {item_id: tokenize(text) for item_id, text in benchmark}
    item_shingles = {
        item_id: set(build_shingles(tokens, 3))
        for item_id, tokens in item_tokens.items()
    }
    shingle_counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def weighted_dice(target_shingles, passage):
        passage_shingles = set(build_shingles(passage, 3))
        shared_weight, total_weight = (
            sum(1 / shingle_counts[s] for s in shingles)
            for shingles in (target_shingles & passage_shingles, target_shingles)
        )
        return (
            2
            * shared_weight
            / (total_weight + shared_weight + len(passage_shingles - target_shingles))
        )

    max_similarity = {}
    for doc_id, text in corpus:
        tokens = tokenize(text)
        doc_shingles = set(build_shingles(tokens, 3))
        for item_id in (
            item_id
            for item_id in item_tokens
            if len(item_shingles[item_id] & doc_shingles) > 1
        ):
            n = len(item_tokens[item_id])
            passages = (tokens[max(end - n, 0) : end] for end in range(len(tokens) + n))
            max_similarity[doc_id, item_id] = max(
                weighted_dice(item_shingles[item_id], passage) for passage in passages
            )
    return {
        pair: similarity
        for pair, similarity in max_similarity.items()
        if similarity >= 0.8
    }


def collect_similarities(result) -> dict[tuple[int, int], float]:
    return {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity, *_ in rows(result)
    }


def test_window_fingerprints_match_reference_simhash(spark):
    tokens = generate_text(1, 60).split()
    tokens_df = table(spark, "words array<string>", [(tokens,), ([],)])
    result = rows(
        window_fingerprints(tokens_df, WINDOW_SIZES), "size", "start", "fingerprint"
    )
    assert [
        (size, start, fingerprint % 2**64) for size, start, fingerprint in result
    ] == [
        (size, start, reference_simhash(window))
        for size in WINDOW_SIZES
        for start, window in enumerate(build_shingles(reference_features(tokens), size))
    ]


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_retrieves_exactly_the_windows_within_hamming_radius(spark, radius):
    def compute_fingerprints(tokens):
        return [
            reference_simhash(window)
            for window in build_shingles(reference_features(tokens), 47)
        ]

    item = generate_text(2, 50).split()
    variants = [
        [*item[:9], *generate_text(i, 1 + i % 4).split(), *item[10 + i % 4 :]]
        for i in range(300)
    ]
    pairs_per_variant = [
        product(compute_fingerprints(variant), compute_fingerprints(item))
        for variant in variants
    ]
    distances = [
        min((doc_hash ^ item_hash).bit_count() for doc_hash, item_hash in pairs)
        for pairs in pairs_per_variant
    ]
    assert {radius, radius + 1} <= set(distances)
    result = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, variants))),
        table(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))]),
        radius=radius,
    )
    assert rows(result, "doc_id") == [
        (doc_id,) for doc_id, distance in enumerate(distances) if distance <= radius
    ]


def test_detects_items_regardless_of_length_and_formatting(spark):
    benchmark = [(n, generate_text(n, n)) for n in (3, 6, 7, 14, 30, 47, 48, 300)]
    reformatted = {n: text.upper().replace(" ", ",\n") for n, text in benchmark}
    corpus = [
        (n, f"{generate_text(1_000 + n, n % 6)} {text}")
        for n, text in reformatted.items()
    ]
    session = spark.newSession()
    session.conf.set(INDEX_ROWS_SETTING, 3_000)
    result = find_contamination(
        create_documents_df(session, corpus),
        table(session, BENCHMARK_SCHEMA, benchmark),
    )
    assert rows(result) == [(n, n, 1.0, n % 6, n) for n, _ in benchmark]


def test_detects_edited_items_but_not_reordered_words_or_common_phrases(spark):
    common_phrase = generate_text(7, 40)
    benchmark = [(i, generate_text(i, 20 + i % 40)) for i in range(100, 200)]
    corpus = []
    for item_id, text in benchmark:
        tokens = text.split()
        tokens[item_id % len(tokens)] = "changed"
        corpus.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(item_id + 500, 9),
                        *tokens,
                        generate_text(item_id + 700, 9),
                    ]
                ),
            )
        )
        corpus.append((-item_id, " ".join(sorted(tokens))))
    benchmark += [
        (i, f"{common_phrase} {generate_text(i + 300, 4)}") for i in range(20)
    ]
    corpus += [(1, f"{common_phrase} {generate_text(999, 4)}")]
    result = collect_similarities(
        find_contamination(
            create_documents_df(spark, corpus),
            table(spark, BENCHMARK_SCHEMA, benchmark),
        )
    )
    expected = reference_leaks(corpus, benchmark)
    assert len(expected) == 100
    assert result == pytest.approx(expected)


def test_detects_items_meeting_similarity_threshold_after_up_to_three_edits(spark):
    # The benchmark items and their corrupted copies are synthetic.
    benchmark = [(n, generate_text(n, n)) for n in range(15, 61)]
    corpus = []
    for doc_id, ((_, text), n_edits, _) in enumerate(
        product(benchmark, (1, 2, 3), range(4))
    ):
        rng, tokens = random.Random(doc_id), text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + 1] = rng.choice(
                [[], ["changed"], ["added", tokens[pos]]]
            )
        padding = [
            generate_text(seed + doc_id, rng.randrange(40)) for seed in (1_000, 2_000)
        ]
        corpus.append((doc_id, " ".join([padding[0], *tokens, padding[1]])))
    expected = reference_leaks(corpus, benchmark)
    assert len(corpus) / 2 < len(expected) < len(corpus)
    result = find_contamination(
        create_documents_df(spark, corpus), table(spark, BENCHMARK_SCHEMA, benchmark)
    )
    assert collect_similarities(result) == pytest.approx(expected)


def test_detects_partial_item_with_sufficient_shingle_weight(spark):
    common_phrase = generate_text(7, 30)
    item = generate_text(8, 50).split()
    benchmark = [
        (i, f"{common_phrase} {generate_text(i + 300, 10)}") for i in range(20)
    ]
    benchmark.append((20, " ".join(item)))
    excerpts = [
        excerpt
        for n in range(30, 40)
        for excerpt in (item[:n], item[-n:], item[5 : 5 + n])
    ]
    corpus = list(
        enumerate([generate_text(300, 10), common_phrase, *map(" ".join, excerpts)])
    )
    expected = reference_leaks(corpus, benchmark)
    assert len(expected) == 1 + 3 * 6
    result = find_contamination(
        create_documents_df(spark, corpus), table(spark, BENCHMARK_SCHEMA, benchmark)
    )
    assert collect_similarities(result) == pytest.approx(expected)


def test_retrieves_single_intact_window_at_any_position_and_offset(spark):
    item = generate_text(5, 70).split()
    # Synthetic copies, corrupted on both sides of one intact 47-word window.
    variants = [
        [
            *["lead"] * offset,
            *item[:pos],
            "changed",
            *item[pos + 1 : pos + 48],
            "too",
            *item[pos + 49 :],
        ]
        for offset, pos in product(range(2), range(20))
    ]
    result = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, variants))),
        table(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))]),
        radius=0,
    )
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in range(len(variants))]


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_filters_edge_case_rows_by_their_own_text(sessions, route):
    session = sessions[route]
    item = generate_text(3, 20)
    benchmark = [
        (1, item),
        (1, item),
        (None, generate_text(4, 20)),
        (2, None),
        (3, ""),
        (4, "x É"),
    ]
    contaminated_rows = [
        (1, f"{LONG_TEXT} {item}"),
        (907, item),
        (None, item),
        *[(2, generate_text(4, 20))] * 2,
    ]
    corpus_df = with_extra_columns(
        create_documents_df(session, EDGE_CASE_ROWS + contaminated_rows),
        "words",
        "_leak",
    )
    clean_rows = rows(
        drop_contaminated(
            corpus_df,
            with_extra_columns(table(session, BENCHMARK_SCHEMA, benchmark), "size"),
        )
    )
    assert Counter(clean_rows) == Counter(
        (*row, "extra", "extra", "extra") for row in EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 9))]),
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c")]),
            table(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )


def test_query_matches_reference_on_recorded_corpus(spark, data_dir):
    expected = reference_leaks(
        read_input_rows(data_dir, "documents", "doc_id", "text"),
        read_input_rows(data_dir, "benchmark", "item_id", "text"),
    )
    assert len(expected) > 10
    assert collect_similarities(benchmark_leaks(spark, data_dir)) == pytest.approx(
        expected
    )
