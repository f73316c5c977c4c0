"""Test graph algorithms on inputs needing many iterations, and PageRank against a direct solver."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from musterline.operators.graphs import (
    connected_components,
    resolve_pointer_chains,
    page_rank,
)
from musterline.plans import sql
from musterline.plans.outfits import outfit_attraction_rank
from tests.support import run_duckdb_query, rows


def solve_pagerank(nodes, edges, damping):
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[target], index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes)))


@pytest.mark.usefixtures("tiny_groups")
def test_resolves_pointer_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(100)]
    fan_in = [(node, 50) for node in range(200, 230)]
    cycle = [(301, 302), (302, 303), (303, 301), (300, 301), (400, None)]
    pointers_df = spark.createDataFrame(
        chain + fan_in + cycle, "node long, target long"
    )
    terminals = {
        node: (terminal, hops)
        for node, terminal, hops, is_resolved in rows(
            resolve_pointer_chains(pointers_df)
        )
        if is_resolved
    }
    expected = {node: (100, 100 - node) for node, _ in chain} | {400: (400, 0)}
    assert terminals == expected | {node: (100, 51) for node, _ in fan_in}


@pytest.mark.usefixtures("tiny_groups")
def test_connected_components_on_long_path_and_large_star(spark):
    path = pairwise(random.Random(1).sample(range(-50, 100), 150))
    star = [(999, leaf) for leaf in range(500, 540)]
    edges = [(max(edge), min(edge)) for edge in [*path, *star]]
    roots = dict(
        rows(connected_components(spark.createDataFrame(edges, "high long, low long")))
    )
    path_nodes = range(-49, 100)
    star_nodes = [*range(501, 540), 999]
    assert roots == dict.fromkeys(path_nodes, -50) | dict.fromkeys(star_nodes, 500)


@pytest.mark.usefixtures("tiny_groups")
def test_page_rank_with_hub_cycle_and_dangling_nodes(spark):
    nodes = list(range(40))
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (1, 31, 1),
        (31, 32, 5),
        (32, 31, 1),
    ]
    scores_df = page_rank(
        spark.range(40).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        damping=0.3,
    )
    assert [score for _, score in rows(scores_df)] == pytest.approx(
        solve_pagerank(nodes, edges, 0.3), 1e-7
    )


def test_attraction_rank_on_recorded_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    versions, transfers = (
        run_duckdb_query(data_dir, sql.render_statement(name))
        for name in ("versions", "moves")
    )
    outfits = sorted(set(versions["outfit_id"].to_pylist()) - {0})
    edges = [
        (*transfer, 1)
        for transfer in rows(transfers, "from_outfit_id", "to_outfit_id")
        if all(transfer)
    ]
    sources, targets, _ = zip(*edges)
    result = rows(outfit_attraction_rank(spark, str(data_dir)))
    assert [row[:3] for row in result] == [
        (o, targets.count(o), sources.count(o)) for o in outfits
    ]
    assert [row[3] for row in result] == pytest.approx(
        solve_pagerank(outfits, edges, 0.85), 1e-7
    )
