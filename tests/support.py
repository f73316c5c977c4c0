"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from musterline.operators.events import LOGIN, LOGOUT
from musterline.plans import sql
from musterline.sources import schemas
from musterline.sources.schemas import Table

INPUT_TABLES = (
    schemas.PLAYER_EVENTS,
    schemas.FEED_FRAMES,
    schemas.PROFILE_VERSIONS,
    schemas.PROFILE_RESPONSES,
    schemas.LOOKUP_CALLS,
    schemas.SERVICE_LOG,
    *schemas.STATE_TABLES,
)
MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
TINY_GROUP = 12

_EVENT_NAMES = {"+": LOGIN, "-": LOGOUT, "?": "ZoneEntered"}


def at(hours: float = 0, **kwargs: float) -> datetime:
    return MONDAY + timedelta(hours=hours, **kwargs)


def make_event(
    seq: int, ts: datetime, character_id: int, name: str | None = LOGIN, **overrides
) -> tuple:
    return (
        seq,
        ts,
        character_id,
        name,
        overrides.get("event_time"),
        overrides.get("world_id", 1),
    )


def script(text: str, first_seq: int = 1) -> list[tuple]:
    """Parse shorthand such as `+7 -7@3 ?8` into event rows.

    Each token has a type (`+` login, `-` logout, `?` other), a character ID and an optional `@hour`.
    """
    events = []
    for seq, token in enumerate(text.split(), first_seq):
        character_id, _, hours = token[1:].partition("@")
        ts = at(float(hours)) if hours else at(seconds=seq)
        events.append(make_event(seq, ts, int(character_id), _EVENT_NAMES[token[0]]))
    return events


def frames(text: str, first_seq: int = 1) -> Iterator[tuple]:
    """Yield the events parsed by `script` as raw JSON feed frames."""
    for seq, ts, character_id, name, *_ in script(text, first_seq):
        payload = {
            "character_id": str(character_id),
            "event_name": name,
            "world_id": "1",
        }
        yield seq, ts, json.dumps({"payload": payload})


def version(
    version_id: int, character_id: int, valid_from: datetime, **overrides
) -> tuple:
    defaults = {"name": "Ada", "faction_id": 1, "world_id": 1, "outfit_id": 0}
    row = defaults | {"outfit_alias": "", "outfit_name": ""} | overrides
    attribute_columns = schemas.PROFILE_VERSIONS.schema.names[3:]
    return (
        version_id,
        character_id,
        valid_from,
        *[row.get(name) for name in attribute_columns],
    )


def to_arrow_table(table: Table, records: Iterable[Sequence]) -> pa.Table:
    row_dicts = [
        dict(zip(table.schema.names, record, strict=True)) for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, records), table.schema)


def write_input_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write every input table to `data_dir`; tables missing from `rows_by_table` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        path = data_dir / f"{table.name}.parquet"
        if not path.is_dir():
            pq.write_table(to_arrow_table(table, rows_by_table.get(table, [])), path)
    return str(data_dir)


def write_landing_file(
    data_dir: Path, table: Table, records: Iterable[Sequence]
) -> str:
    """Add a file to a table's landing directory, with a later mtime than the existing files."""
    landing_dir = data_dir / f"{table.name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    path = landing_dir / f"{file_index}.parquet"
    pq.write_table(to_arrow_table(table, records), path)
    os.utime(path, (at(seconds=file_index).timestamp(),) * 2)
    return str(landing_dir)


def write_skewed_feed(
    spark: SparkSession, data_dir: Path, events: int = 400_000
) -> int:
    """Write one event per second, 20% of them for one character, and return the event count."""
    spark.range(events, numPartitions=8).selectExpr(
        "id AS seq",
        f"timestamp_seconds({int(MONDAY.timestamp())} + id) AS ingest_ts",
        "if(id % 5 = 0, 1, id % 101 + 2) AS character_id",
        f"if(id % 2 = 0, '{LOGIN}', '{LOGOUT}') AS event_name",
        "'' AS event_time",
        "1L AS world_id",
    ).write.parquet(str(data_dir / "player_events.parquet"))
    return events


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = _collect_as_arrow(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def read_published_output(output_dir: Path) -> str:
    """Return the text of the latest published version under `output_dir`."""
    part_files = sorted(max(output_dir.glob("[0-9]*")).glob("part-*"))
    return b"".join(path.read_bytes() for path in part_files).decode()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Count the `jobs` that run inside the block, and the rows `read`, `shuffled` and `written`."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    metrics["jobs"] = scheduler.numTotalJobs() - first_job_id
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics["read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()
            metrics["written"] += stage.outputRecords()


def run_duckdb_query(data_dir: str | Path, statement: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that a result has the same columns, types and rows as the SQL statement `name`."""
    actual = _collect_as_arrow(result)
    expected = run_duckdb_query(data_dir, sql.render_statement(name))
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def _collect_as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, str(type(value)), value) for value in floats_last]
