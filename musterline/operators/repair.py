"""Find missing or incomplete cached names and look up their replacements in the directory.

Cached names are first-write-wins, so later writes never correct a bad row. Until it is replaced,
its character is excluded from the gauges, or its outfit has no labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.operators.directory import get_latest_by_key, version_order

_NO_ID = _NO_WORLD = 0


def find_character_repairs(
    characters: DataFrame,
    online: DataFrame,
    memberships: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Run `find_repairs` on characters, requiring those that are online or have a membership."""
    required_ids = online.union(memberships.select("character_id"))
    return find_repairs(
        characters, required_ids, profiles.withColumnRenamed("character_id", "id")
    )


def find_outfit_repairs(
    outfits: DataFrame, memberships: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run `find_repairs` on outfits, requiring those referenced by a membership."""
    outfit_cols = {
        "id": F.col("outfit_id"),
        "alias": F.col("outfit_alias"),
        "name": F.col("outfit_name"),
    }
    return find_repairs(
        outfits, memberships.select("outfit_id"), profiles.withColumns(outfit_cols)
    )


def find_repairs(
    stored: DataFrame, required_ids: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per defective nonzero id, with `defect`, `repaired` and the `stored` columns.

    An id is `missing` if it is in `required_ids` but not stored, and `incomplete` if its row has a
    null or no world. Values come from the latest of its `versions` that has a world, falling back
    to the stored row if there is none.
    """
    value_cols = [name for name in stored.columns if name != "id"]
    is_incomplete = F.greatest(*map(F.isnull, value_cols)) | (
        F.col("world_id") == _NO_WORLD
    )
    missing = required_ids.toDF("id").distinct().join(stored, "id", "left_anti")
    defects = (
        stored.filter(is_incomplete)
        .withColumn("defect", F.lit("incomplete"))
        .unionByName(
            missing.withColumn("defect", F.lit("missing")), allowMissingColumns=True
        )
        .filter(F.col("id") != _NO_ID)
    )
    valid_versions = versions.filter(F.col("world_id") != _NO_WORLD).select(
        "id", *version_order(versions), F.struct(*value_cols).alias("source")
    )
    return defects.join(
        get_latest_by_key(valid_versions, "id", ["source"]), "id", "left"
    ).select(
        "id",
        "defect",
        F.isnotnull("source").alias("repaired"),
        *[
            F.coalesce("source", F.struct(*value_cols))[name].alias(name)
            for name in value_cols
        ],
    )
