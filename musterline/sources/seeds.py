"""Default seed data for a store's faction and world dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterline.functions.arrays import explode_records
from musterline.sources.schemas import FACTION_NAMES, WORLD_NAMES, Table

# The game's factions (id, name, tag) and servers (id, name), as used in gauge labels.
FACTIONS = [
    (1, "Vanu Sovereignty", "VS"),
    (2, "New Conglomerate", "NC"),
    (3, "Terran Republic", "TR"),
]
WORLDS = [
    (1, "Connery"),
    (10, "Miller"),
    (13, "Cobalt"),
    (17, "Emerald"),
    (25, "Briggs"),
]


def seed_dimensions(spark: SparkSession) -> dict[Table, DataFrame]:
    """Return the default faction and world tables."""
    return {
        table: spark.range(1, numPartitions=1)
        .select(explode_records(*[dict(zip(table.schema.names, row)) for row in rows]))
        .to(table.schema)
        for table, rows in ((FACTION_NAMES, FACTIONS), (WORLD_NAMES, WORLDS))
    }
