"""Mix corpus sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more if its hash falls below the fractional part of the rate. The texts are scanned
twice and are shuffled only if there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.columns import word_count
from musterline.llm.frames import join_lookup, unique_column_name
from musterline.operators.timeline import assign_row_numbers
from musterline.sources.scratch import materialize

_DRAW_BITS = 53


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    draws: int = 32,
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row per sampled copy, with `size, source_size, target` and a zero-based `copy`.

    `weights` maps sources to weights; unlisted sources get weight 0. A sequence is assigned
    round-robin to the sources in code point order, nulls last. The budget is `share` of the total
    `size` (word count by default; null counts as 0) and is allocated by weight. Each target is
    capped at `max_repeats` times the source size, and the excess is redistributed by weight.

    With few or long documents, a single draw of the extra copies can be far off target, so each
    source uses the closest of `draws` seeded draws. Results are deterministic regardless of
    partitioning.

    Null is treated as a regular source. Duplicate rows are each counted and get the same number of
    copies. With `keep_unused`, an unsampled document is kept as one row with a null `copy`. Input
    columns pass through, except that any named like the four output columns are overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if min(weight_values, default=-1) < 0 or share < 0 or max_repeats < 1 or draws < 1:
        raise ValueError(
            "weights and share must be 0 or more, max_repeats and draws 1 or more"
        )
    size = (
        word_count(F.col(text)) if size is None else F.zeroifnull(size).cast("bigint")
    )
    doc_hash = F.xxhash64(F.lit(seed), id_column, text)
    doc_sizes = materialize(
        documents.select(
            F.col(source).alias("key"), size.alias("size"), doc_hash.alias("ticket")
        )
    )
    sources = doc_sizes.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    rates = materialize(
        _with_sampling_rates(_with_weights(sources, weights), share, max_repeats)
    )

    plan_column = unique_column_name(documents, "plan")
    plan = F.col(plan_column)
    n_copies = _copy_count(plan["rate"], doc_hash, plan["draw"])
    copy_indices = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    return (
        join_lookup(
            documents,
            F.col(source),
            _with_best_draw(rates, doc_sizes, draws),
            plan_column,
        )
        .withColumns(
            {
                "size": size,
                "source_size": plan["size"],
                "target": plan["target"],
                "copy": copy_indices,
            }
        )
        .withColumn("copy", (F.explode_outer if keep_unused else F.explode)("copy"))
        .drop(plan_column)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = materialize(sources)
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(F.col("key").isNull(), weights.get(None)).otherwise(
            weight_map[F.col("key")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked, _ = assign_row_numbers(
        sources.withColumn("last", F.isnull("key")), ["last", "key"], "rank"
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _with_sampling_rates(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add `target` and `rate`, raising the size per unit weight until the budget is allocated."""
    size, weight = F.col("size"), F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = size_per_weight * weight >= max_repeats * size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            # Sum as decimals so the result does not depend on summation order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_size_per_weight = (share * total_size - max_repeats * capped_size) / float(
            uncapped_weight
        )
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(size_per_weight * weight, max_repeats * size)
    rate = F.zeroifnull(F.try_divide(target, size))
    return sources.select(
        "key", "rows", size, target.alias("target"), rate.alias("rate")
    )


def _with_best_draw(rates: DataFrame, doc_sizes: DataFrame, draws: int) -> DataFrame:
    sampled_size = F.col("size") * _copy_count(
        F.col("source.rate"), F.col("ticket"), F.col("draw")
    )
    return (
        join_lookup(doc_sizes, F.col("key"), rates, "source")
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
        .groupBy("source", "draw")
        .agg(F.abs(F.sum(sampled_size) - F.col("source.target")).alias("miss"))
        .groupBy("source")
        .agg(F.min(F.struct("miss", "draw"))["draw"].alias("draw"))
        .select("source.*", "draw")
    )


def _copy_count(rate: Column, doc_hash: Column, draw: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(doc_hash, draw), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    return F.floor(rate).cast("int") + (uniform < rate - F.floor(rate)).cast("int")
