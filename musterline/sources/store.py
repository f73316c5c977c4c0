"""Keyed Parquet tables with atomic multi-table commits.

Plain Parquet has no `MERGE`, so a commit writes new directories and then publishes a versioned
manifest listing the directories of every table. A failure before the manifest is published leaves
the previous version current. A store supports one writer at a time and any number of readers.

Files are sorted and use small pages, so point lookups can avoid a full scan.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterline.sources.files import Location
from musterline.sources.schemas import BIGINT, Table
from musterline.sources.scratch import materialize
from musterline.sources.tables import empty_table

# Number of writes to a table between compactions.
COMPACTION_INTERVAL = 8
# Directories are retained for this many commits so that in-flight reads can finish.
RETAINED_VERSIONS = 5

_PAGE_ROWS = 1_000
_MAX_PUSHDOWN_KEYS = 200
# Parquet prunes pages per value for IN lists up to this size; longer lists use only min/max.
_KEYS_PER_LIST = 10
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Write:
    """A pending write to a table. Rows must be unique by key."""

    table: Table
    rows: DataFrame


class Overwrite(Write):
    """Replace the entire contents of the table."""


class Append(Write):
    """Append rows. The caller must guarantee that their keys are new."""


@dataclass(frozen=True)
class InsertIfAbsent(Write):
    """Insert only rows whose key is not already in the table (first write wins).

    `among` is an optional precomputed filter that avoids recomputing the values of the first key
    column. It must cover all of those values and may be a superset.
    """

    among: KeyFilter | None = None


@dataclass(frozen=True)
class Upsert(Write):
    """Insert rows, replacing existing rows with the same key (last write wins).

    Rows matching the `removed` condition delete their key from the table instead.
    """

    removed: Column | None = None


@dataclass(frozen=True)
class CommitMarker:
    """A small metadata value recorded atomically with a commit's writes."""

    name: str
    value: dict


@dataclass(frozen=True)
class KeyFilter:
    """Filters a large table to the keys found in one column of a batch.

    Small sets of integer keys are pushed down as IN predicates, so only matching pages are read.
    Otherwise the keys are materialized on first use, so the planner can decide whether to broadcast
    them, and only their min/max range is pushed down.
    """

    rows: DataFrame
    column: str

    @property
    def are_few(self) -> bool:
        return self._listed is not None

    def pick(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Filter `df` to rows matching the keys. `column` overrides the column to match on."""
        column = column or self.column
        if self.are_few:
            in_lists = (
                ", ".join(map(str, keys))
                for keys in batched(self._listed, _KEYS_PER_LIST)
            )
            return df.filter(
                " OR ".join(f"`{column}` IN ({keys})" for keys in in_lists) or "false"
            )
        keys_df, min_key, max_key = self._measured
        in_range_df = df.filter(F.col(column).between(min_key, max_key))
        return in_range_df.join(keys_df.toDF(column), column, "left_semi").select(
            df.columns
        )

    @cached_property
    def _listed(self) -> list[int] | None:
        if self.rows.schema[self.column].dataType != BIGINT:
            return None
        rows = self.rows.select(self.column).dropna().take(_MAX_PUSHDOWN_KEYS + 1)
        return (
            sorted({key for (key,) in rows})
            if len(rows) <= _MAX_PUSHDOWN_KEYS
            else None
        )

    @cached_property
    def _measured(self) -> tuple[DataFrame, object, object]:
        keys_df = materialize(self.rows.select(self.column).distinct())
        return keys_df, *keys_df.agg(F.min(self.column), F.max(self.column)).first()


@dataclass(frozen=True)
class _ManifestEntry:
    """Table metadata, including base (`rows`) and delta (`updates`) directories, oldest first."""

    key: list[str]
    schema: dict
    rows: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    appends: int = 0
    upserts: int = 0
    version: int = 0


class Store:
    """A snapshot of the store at `path`, as of opening or this instance's last commit.

    `initial` provides seed data for tables that are not in the store yet; others start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.uri
        self._initial = dict(initial or {})
        for table, df in self._initial.items():
            table.check(df.schema)
        self.version = (self._root / "manifests").last_number()
        self._entries: dict[str, _ManifestEntry] = {}
        self._marks: dict[str, dict] = {}
        if self.version:
            manifest = json.loads(
                (self._root / _manifest_name(self.version)).read_text()
            )
            self._entries = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
            self._marks = manifest["marks"]
        self._made: set[str] = set()
        self._in_use: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def tables(self) -> dict[str, Table]:
        """Return the tables in the store, keyed by name."""
        return {
            name: Table(name, tuple(entry.key), StructType.fromJson(entry.schema))
            for name, entry in self._entries.items()
        }

    def holds(self, table: Table) -> bool:
        return table.name in self._entries

    def is_as_new_as(self, table: Table, *others: Table) -> bool:
        """Return whether `table` exists and none of `others` was written more recently."""
        other_versions = [self._entry(other).version for other in others]
        return self.holds(table) and self._entry(table).version >= max(other_versions)

    def mark(self, name: str) -> dict | None:
        """Return the latest value of the commit marker `name`, or None if it was never set."""
        return self._marks.get(name)

    def read(self, table: Table, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read a table at this version, optionally applying `key_filter` to its sort column."""
        entry = self._entry(table)
        if not self.holds(table):
            initial_df = self._initial.get(table)
            if initial_df is None:
                return empty_table(self.spark, table)
            df = initial_df.to(table.schema)
        elif key_filter and entry.updates:
            layers_df = self._layers(
                table, [entry.rows, *[[folder] for folder in entry.updates]]
            )
            return _drop_tombstones(
                _get_latest_per_key(
                    key_filter.pick(layers_df, table.sort_column), table
                )
            )
        else:
            df = self._scan(table.schema, entry.rows)
        if entry.updates:
            updates_df = self._layers(table, [[folder] for folder in entry.updates])
            return _apply_updates(df, _get_latest_per_key(updates_df, table), table)
        return key_filter.pick(df, table.sort_column) if key_filter else df

    def commit(
        self,
        writes: Iterable[Write | CommitMarker],
        markers: Mapping[str, dict] | None = None,
    ) -> None:
        """Atomically commit the writes (at most one per table) and markers as the next version."""
        changes = list(writes)
        writes = [change for change in changes if isinstance(change, Write)]
        inline_markers = {
            change.name: change.value
            for change in changes
            if isinstance(change, CommitMarker)
        }
        if len({write.table.name for write in writes}) < len(writes):
            raise ValueError("a commit takes one write per table")
        for write in writes:
            write.table.check(write.rows.schema)
        previous_entries = [self._entry(write.table) for write in writes]
        with ThreadPoolExecutor() as pool:
            futures = {}
            for write, entry in zip(writes, previous_entries):
                save = inheritable_thread_target(self.spark)(self._save)
                futures[write.table.name] = pool.submit(
                    copy_context().run, save, write, entry
                )
        entries = self._entries | {
            name: replace(future.result(), version=self.version + 1)
            for name, future in futures.items()
        }
        markers = self._marks | inline_markers | dict(markers or {})

        tables = {name: asdict(entry) for name, entry in entries.items()}
        staged_manifest = self._root / f"manifests/draft-{uuid.uuid4().hex}"
        staged_manifest.create_text(json.dumps({"tables": tables, "marks": markers}))
        staged_manifest.rename(self._root / _manifest_name(self.version + 1))
        self.version, self._entries, self._marks = self.version + 1, entries, markers
        self._remove_superseded()

    def superseded(self) -> list[str]:
        """List older directories not referenced by this version, e.g. those left by earlier runs.

        Directories of later versions are excluded because a write may still be in progress.
        """
        folders = {
            f"tables/{name}/{folder}"
            for name in (self._root / "tables").names()
            for folder in (self._root / f"tables/{name}").names()
            if (version := folder.partition("-")[0]).isdecimal()
            and int(version) <= self.version
        }
        return [f"{self.path}/{folder}" for folder in sorted(folders - self._folders())]

    def _folders(self) -> set[str]:
        return {
            name
            for entry in self._entries.values()
            for name in entry.rows + entry.updates
        }

    def _entry(self, table: Table) -> _ManifestEntry:
        """Return the table's manifest entry after validating its recorded schema."""
        entry = self._entries.get(
            table.name, _ManifestEntry(list(table.key), table.schema.jsonValue())
        )
        table.check(StructType.fromJson(entry.schema))
        return entry

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _layers(self, table: Table, layers: list[list[str]]) -> DataFrame:
        """Union directory groups, oldest first, with a `_layer` index and the tombstone column."""
        schema = StructType([*table.schema]).add(_TOMBSTONE_COLUMN, "boolean")
        scans = [
            self._scan(schema, folders).withColumn("_layer", F.lit(layer))
            for layer, folders in enumerate(layers)
        ]
        return reduce(DataFrame.union, scans)

    def _save(self, write: Write, entry: _ManifestEntry) -> _ManifestEntry:
        """Write one new data directory and return the table's updated manifest entry."""
        table = write.table
        df = write.rows.to(write.table.schema)
        if isinstance(write, Overwrite):
            return _ManifestEntry(entry.key, entry.schema, [self._write(table, df)])
        if isinstance(write, Upsert):
            return self._save_update(write, entry)
        if isinstance(write, InsertIfAbsent):
            stored_df = self.read(table)
            if self.holds(table):
                stored_df = (write.among or KeyFilter(df, table.key[0])).pick(
                    stored_df, table.key[0]
                )
            df = df.join(stored_df, list(table.key), "left_anti")
        if not self.holds(table):
            return self._save(Overwrite(table, df.unionByName(self.read(table))), entry)
        if entry.updates:
            # Write as an upsert so that the new row supersedes any earlier tombstone for its key.
            return self._save_update(Upsert(table, df), entry)
        num_retained = len(entry.rows) - _count_folders_to_compact(entry.appends + 1)
        if entry.rows[num_retained:]:
            to_compact_df = self._scan(table.schema, entry.rows[num_retained:])
            df = df.unionByName(to_compact_df).repartitionByRange(
                table.sort_column, *table.key
            )
        folders = [*entry.rows[:num_retained], self._write(table, df)]
        return replace(entry, rows=folders, appends=entry.appends + 1)

    def _save_update(self, write: Upsert, entry: _ManifestEntry) -> _ManifestEntry:
        """Write a delta layer. Compaction only rewrites the base if deltas reach half its size."""
        table = write.table
        is_deleted = F.lit(False if write.removed is None else write.removed)
        df = write.rows.withColumn(_TOMBSTONE_COLUMN, is_deleted).select(
            *[F.col(col.name).cast(col.dataType) for col in table.schema],
            _TOMBSTONE_COLUMN,
        )
        if not self.holds(table):
            return self._save(
                Overwrite(table, _apply_updates(self.read(table), df, table)), entry
            )
        num_retained = len(entry.updates) - _count_folders_to_compact(entry.upserts + 1)
        if to_compact := entry.updates[num_retained:]:
            if 2 * self._bytes(entry.updates) >= self._bytes(entry.rows):
                merged_df = _apply_updates(
                    self.read(table), df, table
                ).repartitionByRange(*table.key)
                return self._save(Overwrite(table, merged_df), entry)
            layers_df = self._layers(table, [[folder] for folder in to_compact])
            df = _get_latest_per_key(
                layers_df.union(df.withColumn("_layer", F.lit(len(to_compact)))), table
            )
        folders = [*entry.updates[:num_retained], self._write(table, df)]
        return replace(entry, updates=folders, upserts=entry.upserts + 1)

    def _bytes(self, folders: list[str]) -> int:
        return sum((self._root / folder).size() for folder in folders)

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"tables/{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.sortWithinPartitions(table.sort_column).write
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            f"{self.path}/{folder}"
        )
        self._made.add(folder)
        return folder

    def _remove_superseded(self) -> None:
        """Delete data and manifests this instance wrote that no retained version references."""
        self._made.add(_manifest_name(self.version))
        self._in_use.append({_manifest_name(self.version), *self._folders()})
        for name in self._made.difference(*self._in_use):
            (self._root / name).remove()
            self._made.remove(name)


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}"


def _count_folders_to_compact(write_no: int) -> int:
    """Return how many of the most recent directories to compact into an append or upsert.

    Compaction is tiered, with one tier per power of `COMPACTION_INTERVAL`, so both the directory
    count and write amplification grow only logarithmically with the number of writes.
    """
    if write_no % COMPACTION_INTERVAL:
        return 0
    return (
        COMPACTION_INTERVAL
        - 1
        + _count_folders_to_compact(write_no // COMPACTION_INTERVAL)
    )


def _get_latest_per_key(layers_df: DataFrame, table: Table) -> DataFrame:
    columns = [*table.schema.names, _TOMBSTONE_COLUMN]
    agg_exprs = [
        F.max_by(name, "_layer").alias(name)
        for name in columns
        if name not in table.key
    ]
    return layers_df.groupBy(*table.key).agg(*agg_exprs).select(columns)


def _drop_tombstones(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter(~F.col(_TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        _TOMBSTONE_COLUMN
    )


def _apply_updates(df: DataFrame, updates_df: DataFrame, table: Table) -> DataFrame:
    return _drop_tombstones(updates_df).unionByName(
        df.join(updates_df, list(table.key), "left_anti")
    )
