"""End-to-end queries that run the full tracker or only its presence tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.jobs import tracker
from musterline.jobs.state import repair_names, initialize_state, union_state_tables
from musterline.operators.gauges import build_scrape_table
from musterline.plans.common import load, open_store, resolve_output_folder
from musterline.sources.schemas import (
    CACHE_TABLES,
    CHARACTER_OUTFIT,
    FEED_FRAMES,
    LIST_TABLES,
    ONLINE_PLAYERS,
    PLAYER_EVENTS,
    PRESENCE,
    PROFILE_RESPONSES,
    PROFILE_VERSIONS,
    SERVICE_LOG,
    STATE_TABLES,
    Table,
)
from musterline.sources.store import Store
from musterline.sources.tables import FolderSource
from musterline.streaming.fetcher import FetcherConfig
from musterline.streaming.tracker import start_tracker


def setup_state_store(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Load the six state tables into a store, reopen it and return its contents."""
    return union_state_tables(
        Store(
            spark, _prepare_store(FolderSource(spark, data_dir), state, *STATE_TABLES)
        )
    )


def repair_state_store(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Repair missing or incomplete characters and outfits from the directory; list the defects."""
    store = open_store(spark, data_dir, state, ONLINE_PLAYERS, *CACHE_TABLES)
    return repair_names(store, *load(spark, data_dir, PROFILE_VERSIONS))


def track_feed_stream(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the streaming tracker on the raw feed with the stored cache; return the final gauges."""
    return _run_tracker_and_scrape(
        FolderSource(spark, data_dir), state, output, fetcher=None
    )


def track_with_fetcher(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the streaming tracker, batching lookup requests and caching responses as they arrive."""
    return _run_tracker_and_scrape(
        FolderSource(spark, data_dir), state, output, FetcherConfig()
    )


def rebuild_metrics_from_raw(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild all state from the raw archives in one batch run and publish the metrics document."""
    source = FolderSource(spark, data_dir)
    return tracker.rebuild(
        spark,
        frames=source.path_of(FEED_FRAMES),
        responses=source.path_of(PROFILE_RESPONSES),
        state=_prepare_store(source, state, *LIST_TABLES),
        output=resolve_output_folder(spark, output),
    )


def track_online_players(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Rebuild the online set from the feed and return it with each character's latest login."""
    store = open_store(spark, data_dir, state)
    tracker.track_online(store, *load(spark, data_dir, PLAYER_EVENTS))
    online = store.read(PRESENCE).filter("online")
    return online.select("character_id", F.col("last_seq").alias("login_seq"))


def merge_presence_changes(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Merge the feed into the stored online set; report added, removed and retained characters."""
    store = open_store(spark, data_dir, state, ONLINE_PLAYERS)
    return tracker.merge_presence(store, *load(spark, data_dir, PLAYER_EVENTS))


def restart_tracker(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Replay the feed with the logged restart; return each character's presence and membership."""
    events, profiles, log = load(
        spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS, SERVICE_LOG
    )
    store = open_store(spark, data_dir, state, CHARACTER_OUTFIT)
    store, characters = tracker.replay_with_restart(store, events, profiles, log)
    online = store.read(ONLINE_PLAYERS).withColumn("online", F.lit(True))
    return (
        characters.join(online, "character_id", "left")
        .fillna({"online": False})
        .join(store.read(CHARACTER_OUTFIT), "character_id", "left")
    )


def _run_tracker_and_scrape(
    data: FolderSource,
    state: str | None,
    output: str | None,
    fetcher: FetcherConfig | None,
) -> DataFrame:
    state = _prepare_store(data, state, *CACHE_TABLES, *LIST_TABLES)
    start_tracker(
        data.spark,
        frames=data.path_of(FEED_FRAMES),
        responses=data.path_of(PROFILE_RESPONSES),
        state=state,
        output=resolve_output_folder(data.spark, output),
        fetcher=fetcher,
    ).awaitTermination()
    return build_scrape_table(Store(data.spark, state))


def _prepare_store(data: FolderSource, state: str | None, *tables: Table) -> str:
    """Initialize a store with `tables` from the source folder and return its path."""
    store = open_store(data.spark, data.path, state)
    initialize_state(store, data.read_all(*tables), tables)
    return store.path
