from __future__ import annotations

import inspect
import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from musterline.operators.skew import GROUP_ROWS_SETTING
from musterline.session import build_session
from musterline.sources.store import Store
from tests.support import TINY_GROUP

# Cartesian products, nested loop joins, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
    r"|windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour offset and a DST change within the test data: neither may affect results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_groups(spark):
    """Treat every key with more than a dozen rows as a hot key, so that small inputs get split."""
    spark.conf.set(GROUP_ROWS_SETTING, TINY_GROUP)
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(scope="session")
def splitting(spark):
    """Return a second session with the `tiny_groups` threshold always set."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, TINY_GROUP)
    return session


@pytest.fixture(scope="module")
def scalable_plans():
    """Assert that no DataFrame written or collected to Arrow has unscalable plan operators."""

    def with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        yield


@pytest.fixture(scope="module")
def crashing():
    """Yield a context manager that crashes a store's next micro-batch before or after its commit."""
    original_commit = Store.commit
    planned_crashes = {}

    def commit_or_crash(store, writes, marks=None):
        should_crash = marks and store.path in planned_crashes
        if not should_crash or planned_crashes[store.path]:
            original_commit(store, writes, marks)
        if should_crash:
            raise RuntimeError("made-up crash")

    @contextmanager
    def inject_crash(state: Path | str, after_commit: bool):
        planned_crashes[str(state)] = after_commit
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield
        del planned_crashes[str(state)]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_or_crash)
        yield inject_crash


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's tests concurrently, since a single test leaves most cores idle.

    Pytest then only reports each result. Tests with a function-scoped fixture other than `tmp_path`
    still run serially, because such fixtures may change settings or capture output.
    """

    def is_shareable(item, name):
        *_, fixture = item._fixtureinfo.name2fixturedefs.get(name, [None])
        if fixture is None or name == "tmp_path" or name in get_parameters(item):
            return True
        return fixture.scope != "function" and not fixture.params

    def get_parameters(item):
        marks = item.iter_markers("parametrize")
        names = [
            name for mark in marks for name in re.findall(r"\w+", str(mark.args[0]))
        ]
        return {name: item.callspec.params[name] for name in names}

    def resolve_argument(item, name):
        if name in get_parameters(item):
            return get_parameters(item)[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.module is request.module and all(
                is_shareable(item, n) for n in item.fixturenames
            ):
                names = inspect.signature(item.obj).parameters
                future = pool.submit(
                    item.obj, *[resolve_argument(item, name) for name in names]
                )
                item.runtest = future.result
