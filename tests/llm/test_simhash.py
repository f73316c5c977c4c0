"""Test SimHash fingerprints, neighbours and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from musterline.llm.queries import simhash_components
from musterline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_neighbours,
)
from musterline.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    build_shingles,
    table,
    with_extra_columns,
    words,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = build_shingles(tokens, min(3, len(tokens))) if tokens else []
    digests = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    hashes = np.array(digests, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(records) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    components = {bits: {bits} for _, bits in fingerprints}
    for left, right in combinations(list(components), 2):
        if hamming_distance(left, right) <= 3:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)

    def get_component_id(bits):
        return min(
            {doc_id for doc_id, other in fingerprints if other in components[bits]}
            - {None},
            default=None,
        )

    return [(doc_id, bits, get_component_id(bits)) for doc_id, bits in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 1_024), (3, 16), (4, 256), (1, 256)]
)
def test_finds_all_pairs_within_max_distance(strained, max_distance, bucket_rows):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(positions, rng.randrange(5)))
        )
        for centre, positions in zip(centres, [range(64), range(56, 64), range(26, 38)])
        for _ in range(120)
    }
    neighbours_df = find_neighbours(
        table(strained, "fingerprint long", zip(fingerprints)),
        max_distance,
        bucket_rows,
    )
    pairs = {
        frozenset((left, right))
        for left, neighbours in rows(neighbours_df)
        for right in neighbours
    }
    expected = {
        frozenset(p)
        for p in combinations(fingerprints, 2)
        if hamming_distance(*p) <= max_distance
    }
    assert pairs == expected


@pytest.fixture(scope="module")
def corpus():
    """Return edge cases, many exact duplicates and a near-duplicate chain with dissimilar ends."""
    tokens = generate_text(1, 900).split()
    chain = [(i, " ".join(tokens[i : i + 800])) for i in range(60)]
    duplicates = [(i, "Two Words" if i % 2 else "two\twords") for i in range(100, 140)]
    return [
        *EDGE_CASE_ROWS,
        *chain,
        *duplicates,
        (None, "two words"),
        (100, "two\twords"),
    ]


def test_edge_case_components_match_reference_across_tasks(
    strained, corpus, monkeypatch
):
    monkeypatch.setattr("musterline.llm.simhash._LINKS_AT_ONCE", 5)
    expected = [
        (doc_id, to_signed_int64(bits), root)
        for doc_id, bits, root in reference_components(corpus)
    ]
    assert any(
        a[2] == b[2] == 0 and hamming_distance(a[1], b[1]) > 3
        for a, b in combinations(expected, 2)
    )
    result = near_duplicate_groups(
        with_extra_columns(create_documents_df(strained, corpus), "fingerprint", "row")
    )
    assert sorted(rows(result), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_deduplication_keeps_one_row_per_component(sessions, route, corpus):
    session = sessions[route]
    input_df = with_extra_columns(
        create_documents_df(session, corpus), "fingerprint", "_surplus"
    )
    canonical_rows = {
        row
        for row, (doc_id, _, root) in zip(corpus, reference_components(corpus))
        if doc_id == root
    }
    expected = [(*row, "extra", "extra", "extra") for row in canonical_rows]
    assert sorted(rows(drop_near_duplicates(input_df)), key=str) == sorted(
        expected, key=str
    )


def test_component_search_does_not_broadcast_probes(watched):
    session, broadcast_explodes = watched
    duplicates = [(i, generate_text(i // 2, 40)) for i in range(8)]
    groups_df = near_duplicate_groups(create_documents_df(session, duplicates))
    assert rows(groups_df, "doc_id", "component_id") == [
        (i, i - i % 2) for i in range(8)
    ]
    assert broadcast_explodes == []


def test_oversized_bucket_search_does_not_broadcast_probes(watched):
    session, broadcast_explodes = watched
    fingerprints = [0, *[1 << bit for bit in range(0, 32, 4)]]
    fingerprints_df = materialize(table(session, "fingerprint long", zip(fingerprints)))
    result = rows(materialize(find_neighbours(fingerprints_df, bucket_rows=5)))
    pairs = {
        frozenset((left, right)) for left, neighbours in result for right in neighbours
    }
    assert pairs == set(map(frozenset, combinations(fingerprints, 2)))
    assert broadcast_explodes == []


def test_many_near_duplicates_do_not_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    session.conf.set("spark.sql.maxBroadcastTableSize", "20k")
    near_duplicates = [(i, f"{generate_text(i // 4, 150)} edit{i}") for i in range(600)]
    expected = [
        (doc_id, to_signed_int64(bits), root)
        for doc_id, bits, root in reference_components(near_duplicates)
    ]
    assert (
        rows(near_duplicate_groups(create_documents_df(session, near_duplicates)))
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_simhash_components_match_reference_on_recorded_corpus(spark, data_dir):
    expected = reference_components(
        read_input_rows(data_dir, "documents", "doc_id", "text")
    )
    result = rows(simhash_components(spark, data_dir))
    assert result == sorted(
        (doc_id, f"{bits:016x}", root) for doc_id, bits, root in expected
    )
