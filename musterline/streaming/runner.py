"""Write a stream to a store with exactly-once semantics.

The checkpoint lives inside the store, and each batch id is committed together with its writes.
On restart Spark replays at most the last micro-batch, which is skipped if already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterline.sources.files import Location
from musterline.sources.scratch import scratch_scope
from musterline.sources.store import CommitMarker, Store, Write

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The settings are applied temporarily to a session that other threads may be starting queries on.
_QUERY_START_LOCK = Lock()


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    build_writes: Callable[[DataFrame], Iterable[Write | CommitMarker]],
    *,
    publish: Callable[[], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the job `name`, committing `build_writes(batch_df)` for each micro-batch.

    `publish` runs after each commit, and again on replay in case it was interrupted. `every` is the
    trigger interval, such as "30 seconds"; without it, the job processes available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_marker = {"query": query_id, "batch": batch_id}
        with scratch_scope():
            if store.mark(name) == batch_marker:
                # Stateful operators only save their state when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                store.commit(build_writes(batch_df), {name: batch_marker})
            if publish:
                publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK, _use_rocksdb_state_store(store.spark):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", _checkpoint_location(name, store).uri)
            .trigger(**trigger)
            .start()
        )


def has_checkpoint(name: str, store: Store) -> bool:
    """Return whether the job has a checkpoint to resume from."""
    return _checkpoint_location(name, store).exists()


def _checkpoint_location(name: str, store: Store) -> Location:
    return Location(store.spark, f"{store.path}/checkpoints/{name}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store, unless the session already sets a provider."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    override_keys = unset_keys if _STATE_PROVIDER in unset_keys else []
    for key in override_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in override_keys:
            spark.conf.unset(key)
