"""Initialize, repair and inspect the tracker's state tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.operators.repair import find_character_repairs, find_outfit_repairs
from musterline.sources.schemas import (
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LIST_TABLES,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    STATE_TABLES,
    SchemaError,
    Table,
)
from musterline.sources.scratch import materialize
from musterline.sources.seeds import seed_dimensions
from musterline.sources.store import Overwrite, Store, Upsert
from musterline.sources.tables import TableSource

_UNION_COLUMNS = (
    "name",
    "alias",
    "tag",
    "faction_id",
    "world_id",
    "outfit_id",
    "updated",
)


def initialize_state(
    store: Store,
    saved_tables: Mapping[Table, DataFrame] | None = None,
    tables: Sequence[Table] = STATE_TABLES,
) -> None:
    """Create any `tables` missing from the store, loading them from `saved_tables` if available.

    The faction and world dimensions default to the built-in seed data; other tables start empty.
    Existing tables are left unchanged, so initialization is idempotent.
    """
    missing = [table for table in tables if not store.holds(table)]
    if not missing:
        return
    initial_data = {
        table: df for table, df in (saved_tables or {}).items() if table in missing
    }
    validate_tables(initial_data)
    if any(table in missing and table not in initial_data for table in LIST_TABLES):
        initial_data = seed_dimensions(store.spark) | initial_data
    store.commit(
        Overwrite(
            table, initial_data[table] if table in initial_data else store.read(table)
        )
        for table in missing
    )


def repair_names(store: Store, profiles: DataFrame) -> DataFrame:
    """Backfill missing and incomplete characters and outfits from the directory in one commit.

    Other data is left unchanged, even if stale. Returns every defect found, repaired or not.
    """
    online = store.read(ONLINE_PLAYERS)
    memberships = store.read(CHARACTER_OUTFIT)
    characters = find_character_repairs(
        store.read(CHARACTER_NAMES), online, memberships, profiles
    )
    outfits = find_outfit_repairs(store.read(OUTFIT_NAMES), memberships, profiles)
    repairs = {
        CHARACTER_NAMES: materialize(characters),
        OUTFIT_NAMES: materialize(outfits),
    }
    store.commit(Upsert(table, df.filter("repaired")) for table, df in repairs.items())
    characters, outfits = (
        df.withColumn("table_name", F.lit(table.name)) for table, df in repairs.items()
    )
    return characters.unionByName(outfits, allowMissingColumns=True).select(
        "table_name",
        "id",
        "defect",
        "repaired",
        "name",
        "alias",
        "faction_id",
        "world_id",
    )


def validate_tables(tables: Mapping[Table, DataFrame]) -> None:
    """Raise if any state table has a schema mismatch, a null key or a duplicate key."""
    invalid_keys = []
    for table, df in tables.items():
        table.check(df.schema)
        invalid_keys.append(
            df.groupBy(
                F.lit(table.name).alias("table"), F.col(table.key[0]).alias("key")
            )
            .count()
            .filter(F.col("key").isNull() | (F.col("count") > 1))
        )
    if invalid_keys and (
        row := reduce(DataFrame.union, invalid_keys).orderBy("table", "key").first()
    ):
        reason = (
            "a null key" if row.key is None else f"the key {row.key} more than once"
        )
        raise SchemaError(f"{row.table} holds {reason}")


def union_state_tables(
    state: TableSource, tables: Sequence[Table] = STATE_TABLES
) -> DataFrame:
    """Union state tables by column name, adding `table_name` and renaming each key to `id`."""
    dfs = [
        state.read(table)
        .withColumnRenamed(table.key[0], "id")
        .withColumn("table_name", F.lit(table.name))
        for table in tables
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.select(
        "table_name",
        "id",
        *[name for name in _UNION_COLUMNS if name in combined.columns],
    )
