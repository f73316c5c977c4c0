"""Tests for the state store, table readers, text sinks and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from musterline.jobs.state import initialize_state, union_state_tables
from musterline.plans.catalog import QUERIES
from musterline.sources.schemas import (
    CHARACTER_OUTFIT,
    FACTION_NAMES,
    FEED_FRAMES,
    ONLINE_PLAYERS,
    STATE_TABLES,
    WORLD_NAMES,
    SchemaError,
    table,
)
from musterline.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    replace_materialized,
)
from musterline.sources.store import (
    RETAINED_VERSIONS,
    COMPACTION_INTERVAL,
    Append,
    InsertIfAbsent,
    KeyFilter,
    Overwrite,
    Store,
    Upsert,
)
from musterline.sources.tables import FORMATS, read_table
from musterline.sources.text import Publisher
from tests.support import assert_matches_sql, at, frame, read_published_output, rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def worlds(spark, *records):
    return frame(spark, WORLD_NAMES, records)


def get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_insert_keeps_first_write_and_upsert_keeps_last(spark, tmp_path):
    store = Store(
        spark, str(tmp_path), {WORLD_NAMES: worlds(spark, (1, None), (2, "b"))}
    )
    store.commit([InsertIfAbsent(WORLD_NAMES, worlds(spark, (1, "late"), (3, "c")))])
    store.commit([Upsert(WORLD_NAMES, worlds(spark, (2, "x"), (4, "d")))])
    store.commit([Upsert(WORLD_NAMES, worlds(spark, (2, None)))])
    store.commit([InsertIfAbsent(WORLD_NAMES, worlds(spark, (4, "late"), (5, "")))])
    store.commit([InsertIfAbsent(WORLD_NAMES, worlds(spark))])
    reopened = Store(spark, str(tmp_path))
    assert rows(reopened.read(WORLD_NAMES)) == [
        (1, None),
        (2, None),
        (3, "c"),
        (4, "d"),
        (5, ""),
    ]


def test_store_compacts_upserts_and_deletes_only_its_own_stale_dirs(spark, tmp_path):
    Store(spark, str(tmp_path)).commit(
        [Overwrite(WORLD_NAMES, worlds(spark, (-1, "old")))]
    )
    (existing_dir,) = (tmp_path / "tables/world_names").iterdir()
    store = Store(spark, str(tmp_path))
    for i in range(COMPACTION_INTERVAL + RETAINED_VERSIONS):
        store.commit([Upsert(WORLD_NAMES, worlds(spark, (i % 2, str(i))))])
    assert rows(store.read(WORLD_NAMES)) == [(-1, "old"), (0, "12"), (1, "11")]
    assert set(existing_dir.parent.iterdir()) == {
        existing_dir,
        *get_input_dirs(store.read(WORLD_NAMES)),
    }
    assert len(get_input_dirs(store.read(WORLD_NAMES))) == 1 + RETAINED_VERSIONS
    assert store.superseded() == [str(existing_dir)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        [Overwrite(WORLD_NAMES, spark.range(50_000).selectExpr("id", "'old' AS name"))]
    )
    (base_dir,) = get_input_dirs(store.read(WORLD_NAMES))
    for i in range(2 * COMPACTION_INTERVAL):
        changes = worlds(spark, (i, None), (i + 1, "new"))
        store.commit([Upsert(WORLD_NAMES, changes, removed=F.isnull("name"))])
    store.commit(
        [InsertIfAbsent(WORLD_NAMES, worlds(spark, (3, "back"), (16, "late")))]
    )
    assert base_dir in get_input_dirs(store.read(WORLD_NAMES))
    assert len(get_input_dirs(store.read(WORLD_NAMES))) == 4
    expected = [(3, "back"), (16, "new"), *[(i, "old") for i in range(17, 300)]]
    assert rows(store.read(WORLD_NAMES).filter("id < 300")) == expected
    for key_count in (0, 25, 300):
        filtered_df = store.read(WORLD_NAMES, KeyFilter(spark.range(key_count), "id"))
        assert rows(filtered_df) == [row for row in expected if row[0] < key_count]


def test_appends_are_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    append_count = COMPACTION_INTERVAL**2 + COMPACTION_INTERVAL + 2
    for i in range(append_count):
        store.commit([Append(WORLD_NAMES, worlds(spark, (i, "")))])
    assert rows(store.read(WORLD_NAMES), "id") == [(i,) for i in range(append_count)]
    assert len(get_input_dirs(store.read(WORLD_NAMES))) == 4


def test_failed_commit_preserves_last_committed_state(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        [Overwrite(WORLD_NAMES, worlds(spark, (1, "a")))], {"job": {"batch": 0}}
    )
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("character_id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        writes = [
            Overwrite(WORLD_NAMES, worlds(spark, (2, "b"))),
            Overwrite(ONLINE_PLAYERS, failing_df),
        ]
        store.commit(writes, {"job": {"batch": 1}})
    reopened = Store(spark, str(tmp_path))
    assert rows(reopened.read(WORLD_NAMES)) == [(1, "a")]
    assert reopened.mark("job") == {"batch": 0}


def test_reader_keeps_its_snapshot_and_conflicting_commit_is_rejected(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.commit([Overwrite(WORLD_NAMES, worlds(spark, (1, "a")))])
    stale_store = Store(spark, str(tmp_path))
    writer.commit([Overwrite(WORLD_NAMES, worlds(spark, (2, "b")))])
    assert rows(stale_store.read(WORLD_NAMES)) == [(1, "a")]
    assert stale_store.superseded() == []
    with pytest.raises(FileExistsError):
        stale_store.commit([Overwrite(WORLD_NAMES, worlds(spark, (3, "c")))])
    assert rows(Store(spark, str(tmp_path)).read(WORLD_NAMES)) == [(2, "b")]


def test_store_read_rejects_schema_mismatch(spark, tmp_path):
    mismatched_table = table(
        "world_names", "id", id=WORLD_NAMES.schema["name"].dataType
    )
    Store(spark, str(tmp_path)).commit(
        [Overwrite(mismatched_table, spark.sql("SELECT 'x' AS id"))]
    )
    with pytest.raises(SchemaError, match="world_names.id must be bigint"):
        Store(spark, str(tmp_path)).read(WORLD_NAMES)


def test_initialize_state_seeds_lookup_tables_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initialize_state(store)
    initial_rows = rows(union_state_tables(store))
    initialize_state(store, {WORLD_NAMES: worlds(spark, (99, "new"))})
    assert all(store.holds(table) for table in STATE_TABLES)
    assert (store.read(FACTION_NAMES).count(), store.read(WORLD_NAMES).count()) == (
        3,
        5,
    )
    assert (store.version, rows(union_state_tables(store))) == (1, initial_rows)


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ("(1L, 'a'), (1L, 'b') AS t (id, name)", "the key 1 more than once"),
        ("(1L, 'a'), (NULL, 'b') AS t (id, name)", "a null key"),
        ("(1.0D, 'a') AS t (id, name)", "must be bigint but is double"),
        ("(1L) AS t (id)", "must be string but is missing"),
    ],
)
def test_initialize_state_rejects_invalid_tables_before_writing(
    spark, tmp_path, values, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        initialize_state(
            Store(spark, str(tmp_path)), {WORLD_NAMES: spark.sql(f"VALUES {values}")}
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("fmt", FORMATS)
def test_each_format_round_trips(spark, tmp_path, fmt):
    records = [
        (2**53 + 1, at(microseconds=1), '{"a":\n"é\\",b"}'),
        (2, at(1), None),
        (3, at(2), ""),
    ]
    path = str(tmp_path / "frames")
    options = FORMATS[fmt] | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    frame(spark, FEED_FRAMES, records).write.options(**options).save(path, fmt)
    assert rows(read_table(spark, path, FEED_FRAMES, fmt)) == sorted(records)


def test_read_table_accepts_export_with_narrow_ints_and_timestamp_ntz(spark, tmp_path):
    path = str(tmp_path / "export")
    spark.sql(
        "SELECT 1 AS character_id, 2 AS outfit_id, TIMESTAMP_NTZ '2025-03-03 01:00:00' AS updated"
    ).write.parquet(path)
    assert rows(read_table(spark, path, CHARACTER_OUTFIT)) == [(1, 2, at(1))]
    with pytest.raises(SchemaError):
        read_table(spark, path, WORLD_NAMES)


def test_read_table_parses_csv_export_timestamps_as_utc(spark, tmp_path):
    path = tmp_path / "character_outfit.csv"
    path.write_text(
        "character_id,outfit_id,updated\n1,2,2025-03-03 01:00:00.000005\n3,,\n"
    )
    expected = [(1, 2, at(1, microseconds=5)), (3, None, None)]
    assert rows(read_table(spark, str(path), CHARACTER_OUTFIT, "csv")) == expected


def test_failed_document_is_not_published(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path), keep=2)
    for text in "abc":
        publisher.publish(
            spark.sql(f"VALUES (2, 'é'), (1, '{text}') AS t (line_no, line)")
        )
    with pytest.raises(PySparkException):
        publisher.publish(
            spark.range(1).selectExpr(
                "id AS line_no", "string(raise_error('x')) AS line"
            )
        )
    assert read_published_output(tmp_path) == "c\né\n"
    assert sorted(path.name for path in tmp_path.glob("0*")) == [
        "0000000002",
        "0000000003",
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_dir,) = get_input_dirs(materialize(outer_df))
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_replace_materialized_deletes_previous_result(spark):
    previous_df = materialize(spark.range(3))
    (previous_dir,) = get_input_dirs(previous_df)
    assert (
        replace_materialized(previous_df, previous_df.union(previous_df)).count() == 6
    )
    assert not previous_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_checkpoint_dir_deleted_at_exit(monkeypatch):
    monkeypatch.setattr("musterline.sources.scratch.atexit", mock_atexit := Mock())
    context = Mock(
        master="local[2]", getCheckpointDir=Mock(side_effect=[None, "file:/own"])
    )
    assert (
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)) == "file:/own"
    )
    (cleanup, temp_dir), kwargs = mock_atexit.register.call_args
    context.setCheckpointDir.assert_called_once_with(temp_dir)
    assert Path(temp_dir).is_dir()
    cleanup(temp_dir, **kwargs)
    assert not Path(temp_dir).exists()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_frames",
        "ingest_profiles",
        "rejected_frames",
        "refresh_profile_cache",
        "store_profile_responses",
        "rebuild_metrics_from_raw",
        "restart_tracker",
        "track_online_players",
    ],
)
def test_job_rerun_on_same_store_is_idempotent(spark, data_root, tmp_path, name):
    data_dir = str(data_root / "sf0.001")
    QUERIES[name](spark, data_dir, state=str(tmp_path))
    assert_matches_sql(
        QUERIES[name](spark, data_dir, state=str(tmp_path)), name, data_dir
    )
