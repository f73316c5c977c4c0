"""Compare every query expressible in plain SQL against its reference statement run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from musterline.plans import sql
from musterline.plans.catalog import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_input_tables


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "recorded": str(data_root / "sf0.01"),
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, splitting, folders, scalable_plans):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    On the edge-case tables, every key with more than a few rows is treated as skewed and split.
    """

    def run_query(name, dataset):
        return QUERIES[name](
            splitting if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["recorded", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_matches_sql(results[name, tables].result(), name, folders[tables])
