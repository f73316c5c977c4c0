"""Online counts, updated incrementally from each micro-batch to avoid a full recomputation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions.arrays import explode_records
from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, Gauge
from musterline.operators.gauges import get_outfit_labels, with_faction_world_labels
from musterline.sources.schemas import (
    BIGINT,
    CHARACTER_NAMES,
    CHARACTER_OUTFIT,
    LIST_TABLES,
    ONLINE_PLAYERS,
    OUTFIT_NAMES,
    table,
)
from musterline.sources.store import KeyFilter, CommitMarker, Store, Upsert, Write
from musterline.sources.tables import empty_table

# Online counts by outfit and by the character's own faction and world, each null if unknown. Both
# gauges are derived from this table, which has roughly one row per line of the published document.
ONLINE_COUNTS = table(
    "online_counts",
    "outfit_id faction_id world_id",
    outfit_id=BIGINT,
    faction_id=BIGINT,
    world_id=BIGINT,
    online=BIGINT,
)


def build_online_set_write(presence_df: DataFrame) -> Write:
    """Return the upsert that applies `compute_presence` output to `online_players`."""
    return Upsert(ONLINE_PLAYERS, presence_df, removed=~F.col("online"))


def compute_updated_counts(
    store: Store,
    keys: KeyFilter,
    presence_df: DataFrame,
    cache_writes: Iterable[Write | CommitMarker] = (),
) -> DataFrame:
    """Return `online_counts` with a micro-batch's changes applied.

    `presence_df` is the output of `compute_presence`, and `cache_writes` contains the batch's other
    writes. `keys` must cover every character in either.
    """
    rows_by_table = {
        write.table: write.rows for write in cache_writes if isinstance(write, Write)
    }
    memberships, names = (
        (
            rows_by_table[target]
            if target in rows_by_table
            else empty_table(store.spark, target)
        )
        for target in (CHARACTER_OUTFIT, CHARACTER_NAMES)
    )
    outfit = F.col("outfit_id")
    faction_world = F.struct("faction_id", "world_id")
    state_dfs = {
        "was_online": store.read(ONLINE_PLAYERS, keys).select("character_id", F.lit(1)),
        "old_outfit": store.read(CHARACTER_OUTFIT, keys).select("character_id", outfit),
        "old_home": store.read(CHARACTER_NAMES, keys).select("id", faction_world),
        "is_online": presence_df.select("character_id", F.col("online").cast("int")),
        "new_outfit": memberships.select("character_id", outfit),
        "new_home": names.select("id", faction_world),
    }
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [df.toDF("character_id", name) for name, df in state_dfs.items()],
    )
    # Emit two deltas per character: retract the old state and add the new one.
    delta_records = explode_records(
        {
            "outfit": F.col("old_outfit"),
            "home": F.col("old_home"),
            "online": -F.col("was_online"),
        },
        {
            "outfit": F.coalesce("new_outfit", "old_outfit"),
            "home": F.coalesce("old_home", "new_home"),
            "online": F.coalesce("is_online", "was_online"),
        },
    )
    deltas_df = (
        unioned_df.groupBy("character_id")
        .agg(*[F.max(name).alias(name) for name in state_dfs])
        .select(delta_records)
        .select("outfit", "home.*", "online")
    )
    return _sum_online_counts(
        get_online_counts(store).union(deltas_df), ONLINE_COUNTS.key
    ).filter("online > 0")


def get_online_counts(store: Store) -> DataFrame:
    """Return the stored counts, or recompute them if another job changed their source tables."""
    if store.is_as_new_as(
        ONLINE_COUNTS, ONLINE_PLAYERS, CHARACTER_OUTFIT, CHARACTER_NAMES
    ):
        return store.read(ONLINE_COUNTS)
    names = store.read(CHARACTER_NAMES).withColumnRenamed("id", "character_id")
    return (
        store.read(ONLINE_PLAYERS)
        .join(store.read(CHARACTER_OUTFIT), "character_id", "left")
        .join(names, "character_id", "left")
        .groupBy(*ONLINE_COUNTS.key)
        .agg(F.count("*").alias("online"))
    )


def compute_population_gauge(store: Store, counts: DataFrame) -> DataFrame:
    return _sum_online_counts(
        with_faction_world_labels(counts, *map(store.read, LIST_TABLES)),
        POPULATION_GAUGE.labels,
    )


def compute_gauges_from_counts(store: Store) -> dict[Gauge, DataFrame]:
    """Return the same result as `compute_gauge_counts` without scanning the character tables."""
    counts = get_online_counts(store)
    outfit_keys = KeyFilter(counts, "outfit_id")
    outfits = store.read(OUTFIT_NAMES, outfit_keys if outfit_keys.are_few else None)
    labels = get_outfit_labels(outfits, *map(store.read, LIST_TABLES))
    return {
        OUTFIT_GAUGE: _sum_online_counts(
            counts.join(labels, "outfit_id"), OUTFIT_GAUGE.labels
        ),
        POPULATION_GAUGE: compute_population_gauge(store, counts),
    }


def _sum_online_counts(counts: DataFrame, group_columns: Iterable[str]) -> DataFrame:
    return counts.groupBy(*group_columns).agg(F.sum("online").alias("online"))
