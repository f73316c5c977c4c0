"""Materialization of intermediate DataFrames in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from musterline.sources.files import Location

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)
_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`.

    Only a local session may fall back on a temporary folder, which goes when the program ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="musterline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/musterline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, avoids recomputation across consumers, and
    gives the planner accurate size statistics for choosing broadcast joins. The files are deleted
    when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    location = Location(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(location.uri)
    location.remove_at_exit()
    if (scope_locations := _scope.get()) is not None:
        scope_locations.append(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location.uri)
    _locations[materialized_df] = location
    return materialized_df


def read_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read multiple `materialize` results with the same schema in a single scan."""
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*[_locations[df].uri for df in dfs])


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    _locations.pop(df).remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` for the next loop iteration, then release `previous_df`."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all files that `materialize` wrote inside the block."""
    scope_locations: list[Location] = []
    token = _scope.set(scope_locations)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in scope_locations:
            location.remove()
