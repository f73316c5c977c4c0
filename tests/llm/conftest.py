from __future__ import annotations

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from musterline.operators.skew import GROUP_ROWS_SETTING


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with automatic broadcast joins off and a hot-key threshold of 12 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_ROWS_SETTING, 12)
    return session


@pytest.fixture(scope="session")
def sessions(spark, strained):
    """Return the sessions keyed by the join strategy they use for small tables."""
    return {"broadcast": spark, "shuffle": strained}


@pytest.fixture
def watched(spark, monkeypatch):
    """Return a session and a list recording explode nodes under a broadcast in its write plans."""
    session = spark.newSession()
    original_write = DataFrame.write.fget
    broadcast_explodes = []

    def write(df):
        if df.sparkSession is session:
            plan, broadcast_depths = (
                df._jdf.queryExecution().executedPlan().toString(),
                [],
            )
            for indent, node in re.findall(r"^([ :+-]*)(.*)$", plan, re.MULTILINE):
                broadcast_depths = [
                    depth for depth in broadcast_depths if depth < len(indent)
                ]
                if node.startswith("BroadcastExchange"):
                    broadcast_depths.append(len(indent))
                elif broadcast_depths and node.startswith("Generate explode"):
                    broadcast_explodes.append(node)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write))
    return session, broadcast_explodes
