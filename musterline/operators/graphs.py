"""Iterative join-based graph algorithms. Each pass is materialized and replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.operators.skew import HeavyKeys, lookup_join
from musterline.sources.scratch import materialize, replace_materialized

_PAGE_RANK_ITERATIONS_PER_PASS = 12


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve `node, target` pointers to a terminal node: one with a null target or no row.

    Returns `node, target, hops, ended`, where `ended` is false for a path that enters a cycle.
    Pointer jumping doubles the distance covered in each pass, so n hops take log n passes. If a
    pass resolves no new paths, the remaining ones can never terminate.
    """
    paths = materialize(
        pointers.select(
            "node",
            F.coalesce("target", "node").alias("target"),
            F.col("target").isNotNull().cast("bigint").alias("hops"),
            F.col("target").isNull().alias("ended"),
        )
    )
    previous_count = None
    while (unresolved_count := paths.filter(~F.col("ended")).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        successors = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = lookup_join(
            paths.filter(~F.col("ended")), successors, "target", "left"
        ).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        paths = replace_materialized(
            paths, paths.filter("ended").unionByName(extended_paths)
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node, where `root` is its component's smallest node.

    `edges` holds pairs `high, low` with `high > low`. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and even a long chain takes only a logarithmic number of passes in practice.

    The passes use sort-merge joins. Both sides have a row per node, so broadcasting either would
    take many times its on-disk size in memory at every step.
    """
    edges = materialize(edges.select("high", "low"))
    while not _is_star_forest(edges):
        min_neighbours = _get_min_neighbours(edges).toDF("low", "smallest")
        edges = replace_materialized(
            edges,
            lookup_join(edges.hint("merge"), min_neighbours, "low", "left")
            .select("high", F.coalesce("smallest", "low").alias("low"))
            .distinct(),
        )
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = replace_materialized(
            edges,
            lookup_join(edges.hint("merge"), _get_min_neighbours(edges), "high")
            .select(new_high.alias("high"), F.col("smallest").alias("low"))
            .distinct(),
        )
    return edges.toDF("node", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return `node, score`: the PageRank over `source, target, weight` edges, summing to 1.

    Dangling nodes distribute their score evenly across all nodes. That only scales the solution, so
    the iterations omit it and the final normalization accounts for it. Unnormalized scores increase
    monotonically, so the growth of their total bounds the L1 error, which ends below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, "source").select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    # Add zero-weight self-loops to retain nodes with no incoming edges.
    transitions = materialize(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )
    heavy_keys = HeavyKeys.find(transitions, "node")
    # A skew join reads the scores twice, so iterations that use one cannot be chained.
    iterations = 1 if heavy_keys else _PAGE_RANK_ITERATIONS_PER_PASS
    error_bound_factor = damping**iterations / (1 - damping**iterations)

    scores = materialize(nodes.select("node", F.lit(1.0).alias("score")))
    total = 0.0
    while True:
        previous_scores = scores
        for _ in range(iterations):
            scores = (
                heavy_keys.join(transitions, scores)
                .groupBy(F.col("target").alias("node"))
                .agg((1 + F.sum(F.col("share") * F.col("score"))).alias("score"))
            )
        scores = replace_materialized(previous_scores, scores)
        previous_total = total
        total = scores.agg(F.sum("score")).first()[0] or 0.0
        if (total - previous_total) * error_bound_factor <= tolerance * total:
            return scores.withColumn("score", F.try_divide("score", F.lit(total)))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root or has exactly one edge, which leads to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
