"""Size-aware join and sampling helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.operators.skew import get_group_row_limit
from musterline.sources.scratch import materialize

INDEX_ROWS_SETTING = "spark.musterline.indexRows"
DEFAULT_INDEX_ROWS = 2_000_000

_MAX_HOT_KEYS = 8_192
_MAX_HOT_BYTES = 64 << 20
# The Bloom filter consists of 64-bit words; each key sets three bits in a single word.
_MAX_FILTER_WORDS = 4_000_000
_KEYS_PER_WORD = 4
_SATURATION_KEYS_PER_WORD = 32
_SAMPLE_SLOTS = 1 << 40
_MAX_REPARTITION_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across cores if it is small and has few files; otherwise return it as is.

    Spark cannot split a Parquet row group, so a single task would otherwise process all its texts.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if size_bytes > _MAX_REPARTITION_BYTES or n_partitions <= len(df.inputFiles()):
        return df
    return df.repartition(n_partitions)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_column: str,
    sparse: bool = False,
) -> DataFrame:
    """Left join `lookup` on `key`, adding the match as the struct `output_column` (null if none).

    `lookup` has one row per value of its `key` column, which is compared null-safely, and its
    `rows` column gives the expected row count for that key. It is broadcast if its measured size is
    within the session's `spark.sql.autoBroadcastJoinThreshold`. Otherwise a bounded set of the
    hottest keys is broadcast, and only the remaining rows are shuffled. If `sparse` is set, meaning
    most rows have no match, a bounded-size Bloom filter also keeps those out of the shuffle.
    """
    spark = df.sparkSession
    lookup = materialize(lookup)
    entries = lookup.select(F.struct("*").alias(output_column))
    # The key may be a digest of the full text, which the join would recompute for each reference.
    key_column = unique_column_name(df, "key")
    df = df.withColumn(key_column, key)
    entry = F.col(output_column)
    join_condition = F.col(key_column).eqNullSafe(entry["key"])

    entry_bytes = F.octet_length(F.to_json(entry))
    n_keys, total_bytes, max_entry_bytes, max_rows_per_key = entries.agg(
        F.count("*"), F.sum(entry_bytes), F.max(entry_bytes), F.max(entry["rows"])
    ).first()
    if not n_keys or total_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return df.join(F.broadcast(entries), join_condition, "left").drop(key_column)

    parts = []
    if sparse and n_keys <= _MAX_FILTER_WORDS * _SATURATION_KEYS_PER_WORD:
        df, unmatched = _split_by_bloom_filter(df, F.col(key_column), lookup, n_keys)
        parts.append(unmatched.withColumn(output_column, F.lit(None)))
    if max_rows_per_key > get_group_row_limit(spark):
        hot_entries = F.broadcast(
            entries.filter(entry["rows"] > get_group_row_limit(spark))
            .orderBy(entry["rows"].desc(), entry["key"])
            .limit(min(_MAX_HOT_KEYS, _MAX_HOT_BYTES // max_entry_bytes))
        )
        parts.append(df.join(hot_entries, join_condition))
        df = df.join(hot_entries, join_condition, "left_anti")
    # A hash join avoids sorting `df`, which may contain full texts.
    shuffled = df.join(entries.hint("shuffle_hash"), join_condition, "left")
    return reduce(DataFrame.union, parts, shuffled).drop(key_column)


def join_index_in_chunks(
    probes: DataFrame, index: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join `probes` to a narrow `index` on `key`, apply `transform` and materialize the result.

    The probes are many times the size of the corpus and must never be shuffled. An index with more
    rows than `spark.musterline.indexRows` is therefore broadcast in chunks, with one scan of the
    probes per chunk. The same result row may then be produced by several chunks.
    """
    rows_per_chunk = int(
        probes.sparkSession.conf.get(INDEX_ROWS_SETTING, str(DEFAULT_INDEX_ROWS))
    )
    index = materialize(index)
    n_chunks = max(1, math.ceil(index.count() / rows_per_chunk))
    chunk_id = F.pmod(F.xxhash64(*index.columns), F.lit(n_chunks))
    chunk_results = [
        materialize(
            transform(probes.join(F.broadcast(index.filter(chunk_id == i)), "key"))
        )
        for i in range(n_chunks)
    ]
    return reduce(DataFrame.union, chunk_results)


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Return a deterministic sample of up to `size` rows, selected by a hash of `key`."""
    slot = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_SLOTS))
    # Downsample first to keep the final sort small regardless of the partition count.
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    return df.filter(slot < fraction * _SAMPLE_SLOTS).orderBy(slot).limit(size)


def _split_by_bloom_filter(
    df: DataFrame, key: Column, lookup: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite misses for the `n_keys` keys of `lookup`."""
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        positions = [
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ]
        return F.pmod(hashed, F.lit(n_words)), reduce(
            lambda left, right: left.bitwiseOR(right), bits
        )

    index_column = unique_column_name(df, "word_no")
    word_column = unique_column_name(df, "word")
    word_index, mask = get_index_and_mask(F.col("key"))
    bloom = lookup.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(mask).alias(word_column)
    )
    word_index, mask = get_index_and_mask(key)
    joined = df.join(F.broadcast(bloom), word_index == F.col(index_column), "left")
    might_contain = F.zeroifnull(word_column).bitwiseAND(mask) == mask
    return joined.filter(might_contain).drop(index_column, word_column), joined.filter(
        ~might_contain
    ).drop(index_column, word_column)
