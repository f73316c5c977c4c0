"""Strict JSON parsing.

`from_json` accepts single quotes and coerces numbers to strings, which would hide malformed data.
These helpers use VARIANT values, which preserve the JSON type. JSON null is treated as missing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NON_NUMERIC_PREFIX = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+'


def extract_fields(
    value: Column | str, names: Iterable[str], path: str = "$"
) -> Column:
    """Return the named fields at `path` as a struct, or null if the value is not an object."""
    fields = ", ".join(f"`{name}`: variant" for name in names)
    return F.try_variant_get(value, path, f"struct<{fields}>")


def is_object(value: Column | str, path: str = "$") -> Column:
    return extract_fields(value, [], path).isNotNull()


def is_present(value: Column | str, path: str) -> Column:
    return F.try_variant_get(value, path, "string").isNotNull()


def any_non_string(values: Iterable[Column]) -> Column:
    """Return whether any value is present but is not a JSON string."""
    type_mismatches = [
        ~F.schema_of_variant(value).isin("STRING", "VOID") for value in values
    ]
    return F.coalesce(reduce(or_, type_mismatches), F.lit(False))


def text(value: Column) -> Column:
    return value.try_cast("string")


def try_parse_bigint(value: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("bigint"))


def quote_numbers(json: Column, marker: str) -> Column:
    """Convert each number in a JSON document to a string prefixed with `marker`.

    VARIANT would round numbers that fit neither 38 digits nor a double. Invalid JSON stays invalid.
    """
    number_pattern = rf"\G({_NON_NUMERIC_PREFIX})({_JSON_NUMBER})(?!\s*:)"
    return F.regexp_replace(json, number_pattern, f'$1"{marker}$2"')


def unquote_numbers(json: Column, marker: str) -> Column:
    """Undo `quote_numbers`. `marker` must be alphanumeric and not occur in any other string."""
    return F.regexp_replace(json, f'"{marker}([^"]*)"', "$1")


def pushdown_barrier(*columns: str) -> Column:
    """Select the columns through a generator to block predicate pushdown.

    A pushed-down filter inlines each expression it references and would re-parse the JSON for
    every one of them.
    """
    return F.inline(F.array(F.struct(*columns)))
