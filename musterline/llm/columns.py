"""Text and array column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`.

    Spark re-evaluates every expression referenced in a lambda for each element, which makes
    scanning a computed array quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_whitespace(line: Column) -> Column:
    """Trim ASCII whitespace from both ends. Pass a materialized column or use `bind`."""
    # Trimming scans the whole line, so check the first and last bytes before doing it.
    line_bytes = line.cast("binary")
    is_padded = (
        F.least(F.substring(line_bytes, 1, 1), F.substring(line_bytes, -1, 1)) <= b" "
    )
    return F.when(is_padded, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


def words(text: Column) -> Column:
    """Tokenize on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def normalized_words(text: Column) -> Column:
    """Return lowercase alphanumeric tokens, which are insensitive to formatting changes."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(_ALPHANUMERIC_PATTERN), 0
    )


def shingle_hashes(tokens: Column, length: int) -> Column:
    """Hash each shingle of `length` tokens, preserving order and duplicates."""

    def hash_shingles(bound: Column) -> Column:
        first_tokens = F.slice(
            bound, 1, F.greatest(F.size(bound) - length + 1, F.lit(0))
        )
        return F.transform(
            first_tokens,
            lambda token, pos: F.xxhash64(
                token, *[bound[pos + i] for i in range(1, length)]
            ),
        )

    return bind(tokens, hash_shingles)


def shingle_set(tokens: Column, length: Column | int) -> Column:
    """Return the distinct shingles of `length` tokens as space-separated strings."""

    def build_shingles(bound: Column) -> Column:
        first_tokens = F.slice(
            bound, 1, F.greatest(F.size(bound) - length + 1, F.lit(0))
        )
        return F.transform(
            first_tokens,
            lambda _, pos: F.array_join(F.slice(bound, pos + 1, length), " "),
        )

    return F.array_distinct(bind(tokens, build_shingles))


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice `[start, end)`, clamped to the array bounds."""
    clamped_start = F.greatest(start, F.lit(0))
    return F.slice(values, clamped_start + 1, end - clamped_start)


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Return whether a sorted array contains `value`, using binary search.

    Pass materialized columns or use `bind`.
    """

    def search_step(low: Column, bit: Column) -> Column:
        probe = low + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, probe - 1) < value, probe).otherwise(low)

    highest_bit = F.log2(F.greatest(F.size(sorted_values), F.lit(1)) + 0.5).cast("int")
    lower_bound = F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
    return F.coalesce(F.get(sorted_values, lower_bound) == value, F.lit(False))


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a composite document key that handles duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text"),
    )
