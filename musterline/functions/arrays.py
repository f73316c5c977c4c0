"""Helpers for building array columns and exploding them into rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Return `values` as a constant array column, built in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def struct_array(*rows: Mapping[str, Column | int | str]) -> Column:
    """Build an array of structs from mappings of field names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.array(*structs)


def explode_records(*rows: Mapping[str, Column | int | str]) -> Column:
    """Explode each input row into the given `rows`, with one column per field."""
    return F.inline(struct_array(*rows))
