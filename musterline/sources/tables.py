"""Batch and streaming readers for landing tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.sources.files import Location
from musterline.sources.schemas import FEED_FRAMES, PROFILE_RESPONSES, Table

# Reader options per file format. Text formats fail fast on records that do not match the schema.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # Empty fields and this marker are null, as in database exports; "" stays an empty string.
        "nullValue": r"\N",
    },
}
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class TableSource(Protocol):
    """Interface for reading tables, implemented by `FolderSource` and `Store`."""

    def read(self, table: Table) -> DataFrame: ...


def read_table(
    spark: SparkSession, path: str, table: Table, fmt: str = "parquet"
) -> DataFrame:
    """Read a landing table, failing fast on a missing path or a schema mismatch."""
    _validate_source(spark, path, table, fmt)
    return spark.read.load(path, format=fmt, schema=table.schema, **FORMATS[fmt])


def stream_table(
    spark: SparkSession,
    path: str,
    table: Table,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files arriving at `path`, oldest first. `files_per_batch` caps each micro-batch."""
    location = _validate_source(spark, path, table, fmt)
    if location.is_file():
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        folder, slash, name = location.uri.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    options = FORMATS[fmt] | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.load(path, format=fmt, schema=table.schema, **options)


def read_feed_frames(
    spark: SparkSession, path: str, streaming: bool = False, **options: str | int | None
) -> DataFrame:
    """Read feed frames from the landing path."""
    return (stream_table if streaming else read_table)(
        spark, path, FEED_FRAMES, **options
    )


def read_profile_responses(
    spark: SparkSession, path: str, streaming: bool = False, **options: str | int | None
) -> DataFrame:
    """Read profile lookup responses from the landing path."""
    return (stream_table if streaming else read_table)(
        spark, path, PROFILE_RESPONSES, **options
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame for `table` that the optimizer prunes from joins and unions."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    ]
    return spark.range(0).select(columns).limit(0)


@dataclass(frozen=True)
class FolderSource:
    """Reads each table from `NAME.FORMAT` under `path`, either a single file or a directory."""

    spark: SparkSession
    path: str
    fmt: str = "parquet"

    def path_of(self, table: Table) -> str:
        return f"{self.path}/{table.name}.{self.fmt}"

    def holds(self, table: Table) -> bool:
        return Location(self.spark, self.path_of(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.path_of(table), table, self.fmt)

    def read_all(self, *tables: Table) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def stream(self, table: Table) -> DataFrame:
        return stream_table(self.spark, self.path_of(table), table, self.fmt)


def _validate_source(
    spark: SparkSession, path: str, table: Table, fmt: str
) -> Location:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {', '.join(FORMATS)}")
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no {table.name} at {path}")
    if fmt in _SELF_DESCRIBING_FORMATS:
        try:
            table.check(spark.read.load(path, format=fmt).schema)
        except AnalysisException as error:
            # An empty landing directory has no schema to validate yet.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return location
