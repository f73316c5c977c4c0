"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Two fingerprints within Hamming distance d differ by at most d / 2 bits in one of their halves. Each
half is the key of a hash table. A fingerprint probes the small Hamming ball around each of its
halves, and the candidates are verified on all 64 bits. Fingerprints are deduplicated first, so
exact duplicates add no search cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.arrays import constant_array
from musterline.llm.columns import null_to_empty, row_key
from musterline.llm.frames import join_lookup, unique_column_name
from musterline.operators.graphs import connected_components
from musterline.operators.skew import lookup_join
from musterline.sources.scratch import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 1_024

_MAX_SUPPORTED_DISTANCE = 7
_LINKS_AT_ONCE = 1_000_000


def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the row's connected component, including its own. Null texts and texts without
    words have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A null id
    is never the `component_id` of a component with a non-null id. No other column is read.
    """
    fingerprints = _compute_fingerprints(documents, id_column, text, shingle_words)
    grouped = join_lookup(
        fingerprints,
        F.col("fingerprint"),
        _find_duplicate_groups(fingerprints, max_distance),
        "group",
    )
    return grouped.select(
        F.col("row.id").alias(id_column),
        "fingerprint",
        F.coalesce("group.first.id", "row.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `near_duplicate_groups`.

    Exactly one row per group is kept, even with null ids or duplicate rows. All columns pass
    through unchanged.
    """
    fingerprints = _compute_fingerprints(documents, id_column, text, shingle_words)
    duplicate_keys = materialize(
        join_lookup(
            fingerprints,
            F.col("fingerprint"),
            _find_duplicate_groups(fingerprints, max_distance),
            "group",
        )
        .filter(F.col("group").isNotNull())
        .groupBy(F.col("row").alias("key"))
        .agg(
            F.count("*").alias("rows"),
            F.max(F.col("row") == F.col("group.first")).alias("first"),
        )
        .filter(~F.col("first") | (F.col("rows") > 1))
    )
    join_key = row_key(F.col(id_column), F.col(text))
    duplicate_column = unique_column_name(documents, "surplus")
    flagged = join_lookup(
        documents, join_key, duplicate_keys, duplicate_column, sparse=True
    )
    deduplicated = flagged.filter(F.col(duplicate_column).isNull())
    if not duplicate_keys.filter("first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(F.col(duplicate_column)["first"]).dropDuplicates(
                [duplicate_column]
            )
        )
    return deduplicated.drop(duplicate_column)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 of more than half the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def find_neighbours(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `fingerprint, near` rows covering exactly the pairs within `max_distance`.

    The input `fingerprint` values must be distinct. A bucket with more than `bucket_rows` entries
    is never collected into an array. Instead, it is indexed recursively on the two halves of its
    free bits (those not fixed by its key). The recursion terminates because a bucket with n free
    bits holds at most 2^n fingerprints.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE or bucket_rows < 2:
        raise ValueError(
            f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, bucket_rows at least 2"
        )
    fingerprint_col = F.col("fingerprint")
    neighbours = F.filter(
        "members",
        lambda candidate: _hamming_distance(fingerprint_col, candidate).between(
            1, max_distance
        ),
    )

    entries = fingerprints.select(fingerprint_col, F.lit(0).alias("free"))
    probes = entries.withColumn("target", fingerprint_col)
    matches = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _split_free_bits(entries, width).withColumn(
            "key", _bucket_key(fingerprint_col, width)
        )
        probes = _expand_hamming_balls(
            _split_free_bits(probes, width), width, max_distance
        )
        oversized_buckets = materialize(
            entries.groupBy("key").count().filter(F.col("count") > bucket_rows)
        )
        is_last_level = 2**width <= bucket_rows or oversized_buckets.isEmpty()

        small_bucket_entries = (
            entries
            if is_last_level
            else lookup_join(entries, oversized_buckets, "key", "left_anti")
        )
        buckets = small_bucket_entries.groupBy("key").agg(
            F.collect_list(fingerprint_col).alias("members")
        )
        # Force a sort-merge join. Spark estimates the size of the probes from the source
        # fingerprints, so it would broadcast them at dozens of times the broadcast threshold.
        candidates = lookup_join(probes.hint("merge"), materialize(buckets), "key")
        matches.append(candidates.select(fingerprint_col, neighbours.alias("near")))
        if is_last_level:
            break
        entries = materialize(
            lookup_join(entries, oversized_buckets, "key", "left_semi")
        )
        probes = materialize(lookup_join(probes, oversized_buckets, "key", "left_semi"))
    return reduce(DataFrame.union, matches)


def _compute_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    return materialize(
        documents.select(
            row_key(F.col(id_column), F.col(text_column)).alias("row"),
            fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )


def _find_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to its row count and the group's lowest row key."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("rows"), F.min("row").alias("row")
        )
    )
    pairs = find_neighbours(distinct_fingerprints, max_distance).select(
        "fingerprint", F.explode("near")
    )
    # Sparsify map-side to avoid shuffling the raw pairs. A second pass over fewer, larger
    # partitions eliminates most of the connected components iterations.
    edges = materialize(_sparsify_edges(pairs))
    edges = _sparsify_edges(edges.coalesce(edges.count() // _LINKS_AT_ONCE + 1))
    roots = connected_components(edges).toDF("fingerprint", "root")
    # Force sort-merge joins: each side can have one row per fingerprint and uses far more memory
    # than its file size suggests.
    members = materialize(
        distinct_fingerprints.join(
            roots.hint("merge"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = members.groupBy("root").agg(
        F.min("row").alias("first"), F.sum("rows").alias("total")
    )
    return lookup_join(
        members.hint("merge"), groups.filter("total > 1"), "root"
    ).select(F.col("fingerprint").alias("key"), "rows", "first")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*[words[start:] for start in range(min(shingle_words, len(words)))])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _shift_left(bits: Column, shift: Column) -> Column:
    return F.call_function("shiftleft", bits.cast("bigint"), shift)


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Halve the free bits at offset `free`, emitting a row per half as the `segment` to match."""
    half, free_offset = F.col("half"), F.col("free")
    return df.withColumn("half", F.explode(F.lit([0, 1]))).withColumns(
        {
            "segment": free_offset + half * width,
            "free": free_offset + (1 - half) * width,
        }
    )


def _bucket_key(bits: Column, width: int) -> Column:
    return F.xxhash64(
        "free", bits.bitwiseOR(_shift_left(F.lit(2**width - 1), F.col("free")))
    )


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each probe's `target` to every point of its Hamming ball within `segment`."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    fingerprint_col = F.col("fingerprint")
    target = F.col("target")
    flip_mask = F.col("flips")
    new_target = target.bitwiseXOR(_shift_left(flip_mask, F.col("segment")))
    # With a remaining distance of r, either the first half differs by at most r // 2 bits or the
    # second by at most (r - 1) // 2.
    within_radius = 2 * F.bit_count(flip_mask) + F.col(
        "half"
    ) <= max_distance - _hamming_distance(fingerprint_col, target)
    # Bit flips are symmetric, so only one fingerprint of each pair needs to probe.
    should_probe = (target != fingerprint_col) | (new_target <= fingerprint_col)
    return (
        probes.withColumn("flips", F.explode(constant_array(flip_masks)))
        .filter(within_radius & should_probe)
        .select(
            fingerprint_col,
            "free",
            new_target.alias("target"),
            _bucket_key(new_target, width).alias("key"),
        )
    )


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce edges in bounded chunks to fewer `high, low` edges with the same connectivity."""

    def sparsify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(np.stack(batch.columns))
            buffered_rows += len(batch)
            if buffered_rows >= _LINKS_AT_ONCE:
                yield _to_star_edges(np.hstack(buffer))
                buffer, buffered_rows = [], 0
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    return edges.mapInArrow(sparsify_partition, "high long, low long")


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = nodes != nodes[parents]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parents][is_non_root]}
    )
