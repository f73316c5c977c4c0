"""Test that every corpus query returns the same rows after recovering from lost shuffle output."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

import corpus_pipeline
from musterline.llm import queries
from tests.support import rows

QUERIES = [
    corpus_pipeline.run,
    queries.simhash_components,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.license_matches,
    queries.source_mix,
    queries.archived_pages,
    queries.pages_without_boilerplate,
    queries.quality_scores,
    queries.quality_rule_verdicts,
]


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering the map output of each new shuffle once."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    initial_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        pending_ids = set()
        while not stop_event.wait(0.02):
            for shuffle_id in pending_ids:
                # The ContextCleaner may have removed a finished shuffle since the last poll.
                with suppress(Py4JJavaError):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)
            pending_ids = set(
                filter(
                    tracker.getNumAvailableOutputs,
                    get_shuffle_ids() - initial_ids - lost_ids,
                )
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


def count_failed_stages(spark: SparkSession) -> int:
    """Count failed stage attempts across the jobs retained in Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = context.statusStore().jobsList(None).toVector()
    return sum(jobs.apply(i).numFailedStages() for i in range(jobs.size()))


@pytest.fixture(scope="module")
def outcomes(spark, strained, data_root):
    """Run each query as a baseline, then with broadcasts disabled and shuffle loss injected."""

    def run_queries(session: SparkSession) -> dict:
        def run_query(query):
            return rows(query(session, str(data_root / "sf0.001")))

        with ThreadPoolExecutor(4) as pool:
            return {query: pool.submit(run_query, query) for query in QUERIES}

    baseline = run_queries(spark)
    with losing_shuffles(strained) as lost_ids:
        recovered = run_queries(strained)
    assert len(lost_ids) > 50
    assert count_failed_stages(spark) > 10
    return baseline, recovered


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_shuffle_loss_does_not_change_results(outcomes, query):
    baseline, recovered = outcomes
    assert recovered[query].result() == baseline[query].result() != []
