"""Queries for historical gauge values at past scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.exposition import OUTFIT_GAUGE, POPULATION_GAUGE, sample_line
from musterline.operators import history
from musterline.operators.instants import (
    START,
    TimestampIndex,
    get_log_timestamps,
    build_scrape_index,
)
from musterline.plans.common import load, resolve_output_folder
from musterline.sources.schemas import (
    LIST_TABLES,
    PLAYER_EVENTS,
    PROFILE_VERSIONS,
    SERVICE_LOG,
)
from musterline.sources.scratch import materialize
from musterline.sources.text import Publisher, write_backfill


def population_gauge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the population gauge at every past scrape."""
    tables, scrapes = _load_inputs(spark, data_dir)
    return _build_population_history(tables, scrapes)


def outfit_gauge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outfit gauge using the cache state as of each past scrape."""
    tables, scrapes = _load_inputs(spark, data_dir)
    return history.expand_gauge_runs(
        history.build_outfit_runs(*tables, scrapes), OUTFIT_GAUGE, scrapes
    )


def export_gauge_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of both gauges as timestamped text, partitioned by day, and return it.

    Each run adds a numbered version under `output`.
    """
    publisher = Publisher(spark, resolve_output_folder(spark, output))
    tables, scrapes = _load_inputs(spark, data_dir)
    events, profiles, *_ = tables
    lookups = history.lookups_at_scrapes(events, profiles, scrapes)
    spans = history.build_cached_online_spans(
        history.changes_at_scrapes(events, scrapes), lookups, scrapes
    )
    runs_by_gauge = {
        OUTFIT_GAUGE: history.build_outfit_runs(
            *tables, scrapes, lookups=lookups, spans=spans
        ),
        POPULATION_GAUGE: history.build_population_runs(*tables, scrapes, spans=spans),
    }
    backfill_lines = history.build_backfill_lines(runs_by_gauge, scrapes)
    publisher.publish_with(lambda folder: write_backfill(backfill_lines, folder))
    samples = backfill_lines.withColumn("sample_ts", F.explode("times"))
    return samples.select("sample_ts", sample_line(F.col("sample_ts")).alias("line"))


def outfit_gauge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outfit gauge's history into daily min, mean and max values."""
    tables, scrapes = _load_inputs(spark, data_dir)
    return history.summarize_daily(
        history.build_outfit_runs(*tables, scrapes), OUTFIT_GAUGE, scrapes
    )


def gauge_series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outfit gauge's series per day to track its cardinality in the monitoring system."""
    return history.compute_series_churn(
        outfit_gauge_daily(spark, data_dir), OUTFIT_GAUGE
    )


def misattributed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the online characters with an incorrect cached outfit at each scrape."""
    events, profiles, log = load(
        spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS, SERVICE_LOG
    )
    return history.count_misattributed_members(
        events, profiles, build_scrape_index(log)
    )


def faction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population balance between factions per server and day."""
    return history.faction_balance(population_gauge_history(spark, data_dir))


def prime_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's typical population by weekday and hour."""
    tables, scrapes = _load_inputs(spark, data_dir)
    return history.prime_time_profile(
        _build_population_history(tables, scrapes), scrapes
    )


def restart_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player undercount caused by tracker restarts at each scrape."""
    events, log = load(spark, data_dir, PLAYER_EVENTS, SERVICE_LOG)
    return history.restart_undercount(
        events, build_scrape_index(log), TimestampIndex(get_log_timestamps(log, START))
    )


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[list[DataFrame], TimestampIndex]:
    *tables, log = load(
        spark, data_dir, PLAYER_EVENTS, PROFILE_VERSIONS, *LIST_TABLES, SERVICE_LOG
    )
    return tables, build_scrape_index(log)


def _build_population_history(
    tables: list[DataFrame], scrapes: TimestampIndex
) -> DataFrame:
    return history.expand_gauge_runs(
        history.build_population_runs(*tables, scrapes), POPULATION_GAUGE, scrapes
    )
