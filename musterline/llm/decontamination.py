"""Benchmark contamination detection: sliding-window index lookup followed by exact verification.

A matching passage can be missing only a bounded share of an item's shingle weight. The indexed
shingles of each item exceed that bound, and every document shingle is looked up, so there are no
false negatives.

Alternatively, the search can be limited to a SimHash radius. Items are then fingerprinted over all
windows close to their own length, and documents over all windows of those sizes. A fingerprint has
four 16-bit blocks, and two fingerprints within Hamming distance r differ by at most r // 4 bits in
at least one block. Items are indexed under every block value within that distance, so every window
within the radius is found.

In both modes the index is broadcast, and only the words around each index hit are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import constant_array
from musterline.llm.columns import (
    bind,
    normalized_words,
    row_key,
    shingle_set,
    sorted_contains,
    slice_array,
)
from musterline.llm.frames import join_lookup, join_index_in_chunks, unique_column_name
from musterline.operators.skew import lookup_join
from musterline.sources.scratch import materialize

# Each item uses the largest size at least two words shorter than the item, so that one window
# excludes both its first and last word. Sizes are odd to avoid ties in the SimHash majority vote.
WINDOW_SIZES = (1, 3, 7, 11, 15, 19, 23, 31, 39, 47)

_WINDOW_MARGIN_WORDS = 2
_BLOCKS, _BLOCK_BITS = 4, 16
_VOTES_PER_STEP = 4
# The upper bound sums weights in a different order than the similarity and must not round below it.
_FLOAT_TOLERANCE = 1e-9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    **settings: float,
) -> DataFrame:
    """Return the id and `item_id, similarity, first_word, n_words` for each id and matched item.

    `benchmark` has columns `item_id, text`, and `settings` are passed to
    `find_contaminated_passages`. The most similar passage is reported, with ties going to the
    earliest. Documents or items that share an id, including null, are searched separately and
    aggregated in the result. No other column is read.
    """
    passages = find_contaminated_passages(
        documents, benchmark, F.col(id_column), F.col(text), **settings
    )
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliest"), "n_words")
    )
    return passages.groupBy(F.col("document").alias(id_column), "item_id").agg(
        best_match["similarity"].alias("similarity"),
        (-best_match["earliest"]).alias("first_word"),
        best_match["n_words"].alias("n_words"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    **settings: float,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns.

    Each row is evaluated on its own text, even when ids are duplicated or null.
    """
    key = row_key(F.col(id_column), F.col(text))
    match_column = unique_column_name(documents, "leak")
    passages = find_contaminated_passages(
        documents, benchmark, key, F.col(text), **settings
    )
    matched_keys = passages.select(
        F.col("document").alias("key"), F.lit(1).alias("rows")
    ).distinct()
    return (
        join_lookup(documents, key, matched_keys, match_column, sparse=True)
        .filter(F.isnull(match_column))
        .drop(match_column)
    )


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    key: Column,
    text: Column,
    *,
    radius: int | None = None,
    shingle_words: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return `document, item_id, similarity, first_word, n_words` for each matching passage.

    Words are lowercased runs of letters and digits, indexed from 0. A passage is a span with the
    same word count as the item, or fewer at either end of the text. `similarity` is the weighted
    Dice coefficient of their shingles. A shingle shared by k items has weight 1 / k, which
    down-weights benchmark boilerplate; a shingle absent from the item has weight 1.

    All passages that share a shingle with an item and reach `min_similarity` are returned. If
    `radius` is set, only passages around a window within that Hamming distance of an item window
    are compared. This finds all verbatim copies but may miss edited ones.

    Null and empty texts never match, nor do items shorter than three words or one shingle.
    """
    if not 0 <= (radius or 0) < _BLOCK_BITS or shingle_words < 1:
        raise ValueError(
            f"radius must be 0 to {_BLOCK_BITS - 1}, and shingle_words at least 1"
        )
    items = _prepare_benchmark_items(benchmark, shingle_words)
    weighted_items = _weighted_shingles(items, shingle_words)
    tokenized = documents.select(
        key.alias("document"), normalized_words(text).alias("words")
    )
    if radius is None:
        candidates = _find_shingle_candidates(
            tokenized, weighted_items, shingle_words, min_similarity
        )
    else:
        candidates = lookup_join(
            _find_simhash_candidates(tokenized, items, radius), weighted_items, "item"
        )

    passage_shingles = F.sort_array(shingle_set(F.col("passage"), shingle_words))
    similarity = bind(
        passage_shingles, lambda shingles: _dice_similarity(F.col("weighted"), shingles)
    )
    return candidates.select(
        "document",
        "item_id",
        similarity.alias("similarity"),
        "first_word",
        F.size("passage").alias("n_words"),
    ).filter(F.col("similarity") >= min_similarity)


def _find_shingle_candidates(
    tokenized: DataFrame,
    weighted_items: DataFrame,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return each candidate `passage` with its `document`, `first_word` and weighted item.

    For an item of n words, the passages starting at n consecutive positions form one span (the
    `stretch` column). Each span is extracted once for all its shingle hits, and is exploded into
    passages only if it contains enough of the item's weight.
    """
    start = F.col("start")
    words = F.col("words")
    n_words = F.col("item_words")
    probes = (
        tokenized.withColumn("start", F.explode(F.sequence(F.lit(0), F.size(words))))
        .filter(start + shingle_words <= F.size(words))
        .withColumn("key", _shingle_key(words, start, shingle_words))
    )
    span_start = F.col("begin")
    passage_start = F.col("first")
    span_start_bounds = [
        pos - F.pmod(pos, n_words) for pos in (start + shingle_words - n_words, start)
    ]
    span = slice_array(words, span_start, span_start + 2 * n_words - 1)
    spans = join_index_in_chunks(
        probes,
        _build_shingle_index(weighted_items, shingle_words, min_similarity),
        lambda hits: hits.withColumn(
            "begin", F.explode(F.sequence(*span_start_bounds, n_words))
        )
        .select("document", "item", "begin", span.alias("stretch"))
        .distinct(),
    )

    span_shingles = F.sort_array(shingle_set(F.col("stretch"), shingle_words))
    shared_weight = bind(
        span_shingles,
        lambda shingles: _total_weight(_shared_shingles(F.col("weighted"), shingles)),
    )
    offset = passage_start - F.greatest(span_start, F.lit(0))
    return (
        lookup_join(spans, weighted_items, "item")
        .filter(
            _may_match(shared_weight, _total_weight(F.col("weighted")), min_similarity)
        )
        .withColumn(
            "first", F.explode(F.sequence(span_start, span_start + n_words - 1))
        )
        .withColumn("first_word", F.greatest(passage_start, F.lit(0)))
        .withColumn("passage", slice_array(F.col("stretch"), offset, offset + n_words))
    )


def _build_shingle_index(
    weighted_items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Index each item's shingles, skipping the most common as long as those alone cannot match.

    Lower-weight shingles are treated as more common, with ties going to the shorter shingle.
    """
    most_common_first = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    total_weight = _total_weight(F.col("weighted")).alias("whole")
    key = _shingle_key(F.split("shingle", " "), F.lit(0), shingle_words)
    return (
        weighted_items.select("item", "item_words", "weighted", total_weight)
        .select("item", "item_words", "whole", F.inline("weighted"))
        .withColumn("so_far", F.sum("weight").over(most_common_first))
        .filter(_may_match(F.col("so_far"), F.col("whole"), min_similarity))
        .select(key.alias("key"), "item", "item_words")
    )


def _shingle_key(words: Column, start: Column, shingle_words: int) -> Column:
    return F.xxhash64(
        *[F.get(words, start + offset) for offset in range(shingle_words)]
    )


def _may_match(
    shared_weight: Column, total_weight: Column, min_similarity: float
) -> Column:
    """Check whether `shared_weight` is enough to match if the passage has no extra shingles."""
    return shared_weight * (2 - min_similarity) >= total_weight * (
        min_similarity - _FLOAT_TOLERANCE
    )


def _find_simhash_candidates(
    tokenized: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return `document, item, first_word, passage` for windows within Hamming distance `radius`."""
    sizes = sorted(row.size for row in items.select("size").distinct().collect())
    sizes = sizes or WINDOW_SIZES[:1]
    passage_start = F.col("start") - F.col("offset")
    within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius
    )
    return join_index_in_chunks(
        _explode_blocks(window_fingerprints(tokenized, sizes)),
        _build_block_index(items, sizes, radius),
        lambda hits: hits.filter(within_radius)
        .select(
            "document",
            "item",
            F.greatest(passage_start, F.lit(0)).alias("first_word"),
            slice_array(
                F.col("words"), passage_start, passage_start + F.col("item_words")
            ).alias("passage"),
        )
        .distinct(),
    )


def window_fingerprints(tokenized: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per window of `words`, with its `start`, `size` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in the majority of the word hashes.

    The 64 counters are bit-sliced: plane k holds bit k of each counter, so a few bitwise operations
    add a word to all of them. Larger windows reuse the counts of smaller ones.
    """
    start, words = F.col("start"), F.col("words")
    windows = tokenized.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    windows = windows.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size(words)))
    )
    planes: list[Column] = []
    for prev_size, size in pairwise(
        sorted({0, *sizes, *range(max(sizes), 0, -_VOTES_PER_STEP)})
    ):
        votes = [
            F.zeroifnull(F.get("hashes", start + offset))
            for offset in range(prev_size, size)
        ]
        plane_columns = {
            f"plane_{k}": bits for k, bits in enumerate(_add_votes(planes, votes, size))
        }
        windows, planes = windows.withColumns(plane_columns), [
            F.col(name) for name in plane_columns
        ]
        if size in sizes:
            windows = windows.withColumn(
                f"print_{size}", _threshold_mask(planes, size // 2 + 1)
            )

    fingerprints = F.posexplode(F.array(*[f"print_{size}" for size in sizes]))
    size = F.get(F.lit(list(sizes)), F.col("rank"))
    return (
        windows.select(
            *tokenized.columns, start, fingerprints.alias("rank", "fingerprint")
        )
        .select(*tokenized.columns, start, size.alias("size"), "fingerprint")
        .filter(start + F.col("size") <= F.size("words"))
    )


def _add_votes(
    planes: list[Column], votes: list[Column], max_count: int
) -> list[Column]:
    """Add votes to bit-sliced counters with full and half adders; no sum may exceed `max_count`."""
    result = []
    for k in range(max_count.bit_length()):
        bits, *pending = planes[k : k + 1] + votes
        votes = []
        while pending:
            addend = pending.pop()
            carry = bits.bitwiseAND(addend)
            bits = bits.bitwiseXOR(addend)
            if pending:
                carry_in = pending.pop()
                carry = carry.bitwiseOR(bits.bitwiseAND(carry_in))
                bits = bits.bitwiseXOR(carry_in)
            votes.append(carry)
        result.append(bits)
    return result


def _threshold_mask(planes: list[Column], threshold: int) -> Column:
    """Return a mask of bits whose count reaches `threshold`, comparing from the lowest plane up."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask = planes[lowest_set_bit]
    for k in range(lowest_set_bit + 1, len(planes)):
        mask = (mask.bitwiseAND if threshold >> k & 1 else mask.bitwiseOR)(planes[k])
    return mask


def _explode_blocks(windows: DataFrame) -> DataFrame:
    """Return one row per block, with a `key` packing the window size, block number and bits."""
    shift = F.col("block") * _BLOCK_BITS
    bits = F.call_function("shiftright", F.col("fingerprint"), shift).bitwiseAND(
        2**_BLOCK_BITS - 1
    )
    table_id = F.col("size") * _BLOCKS + F.col("block")
    return windows.withColumn(
        "block", F.explode(F.lit(list(range(_BLOCKS))))
    ).withColumn("key", F.shiftleft(table_id, _BLOCK_BITS).bitwiseOR(bits))


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    n_words = F.size("words")
    eligible_sizes = F.filter(
        F.lit(list(WINDOW_SIZES)), lambda size: size + _WINDOW_MARGIN_WORDS <= n_words
    )
    return materialize(
        benchmark.select("item_id", normalized_words(F.col("text")).alias("words"))
        .filter(n_words >= max(shingle_words, WINDOW_SIZES[0] + _WINDOW_MARGIN_WORDS))
        .distinct()
        .withColumns(
            {
                "item": F.xxhash64("item_id", "words"),
                "size": F.array_max(eligible_sizes),
            }
        )
    )


def _build_block_index(
    items: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """Index every window of each item, so a local edit leaves other windows within the radius."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
    start, size = F.col("start"), F.col("size")
    windows = window_fingerprints(items.withColumnRenamed("size", "own_size"), sizes)
    return (
        _explode_blocks(windows.filter(size == F.col("own_size")))
        .withColumn("flips", F.explode(constant_array(flip_masks)))
        .select(
            F.col("key").bitwiseXOR(F.col("flips")).alias("key"),
            "item",
            F.col("fingerprint").alias("item_print"),
            start.alias("offset"),
            F.size("words").alias("item_words"),
        )
    )


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return `item, item_id, item_words` and `weighted`, an array of `shingle, weight` structs."""
    shingle = F.explode(shingle_set(F.col("words"), shingle_words)).alias("shingle")
    n_words = F.size("words").alias("item_words")
    shingles = materialize(
        items.select("item", "item_id", n_words, shingle).withColumn(
            "hashed", F.xxhash64("shingle")
        )
    )
    weights = shingles.groupBy("hashed").agg((1 / F.count("*")).alias("weight"))
    return materialize(
        lookup_join(shingles, weights, "hashed")
        .groupBy("item", "item_id", "item_words")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weighted"
            )
        )
    )


def _total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda acc, x: acc + x["weight"])


def _shared_shingles(item_shingles: Column, passage_shingles: Column) -> Column:
    return F.filter(
        item_shingles, lambda x: sorted_contains(passage_shingles, x["shingle"])
    )


def _dice_similarity(item_shingles: Column, passage_shingles: Column) -> Column:
    def compute_dice(shared: Column) -> Column:
        n_extra = F.size(passage_shingles) - F.size(shared)
        return (
            2
            * _total_weight(shared)
            / (_total_weight(item_shingles) + _total_weight(shared) + n_extra)
        )

    return bind(_shared_shingles(item_shingles, passage_shingles), compute_dice)
