"""Shared helpers for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from musterline.sources.schemas import Table
from musterline.sources.scratch import new_scratch_path
from musterline.sources.store import Store
from musterline.sources.tables import FolderSource

# Default reference time for computing the age of stored cache entries.
DEFAULT_AS_OF = datetime(2025, 3, 3, tzinfo=UTC)


def load(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from `data_dir`."""
    return [FolderSource(spark, data_dir).read(table) for table in tables]


def open_store(
    spark: SparkSession, data_dir: str, state: str | None, *seed_tables: Table
) -> Store:
    """Open the store at `state`, or a new one in the shared scratch folder.

    `seed_tables` are initialized from `data_dir`, which is never written to.
    """
    path = new_scratch_path(spark, "state") if state is None else state
    return Store(spark, path, FolderSource(spark, data_dir).read_all(*seed_tables))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return new_scratch_path(spark, "output") if output is None else output
