"""Array folds that accumulate large results in linear time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZES = (32_768, 1_024, 32)


def fold_in_chunks(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold `values` starting from the struct `initial`, and return the accumulated `found` array.

    `merge` may append to `found`, but must not depend on its contents. Spark copies the entire
    accumulator at every step, so values are processed in nested chunks, each of which accumulates
    only its own results.
    """

    def fold(state: Column, items: Column, chunk_sizes: Sequence[int]) -> Column:
        def finish(acc: Column) -> Column:
            return acc.withField("found", F.concat(state["found"], acc["found"]))

        chunk_state = state.withField("found", F.slice(state["found"], 1, 0))
        if not chunk_sizes:
            return F.aggregate(items, chunk_state, merge, finish)
        chunk_size, *inner_sizes = chunk_sizes
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(chunk_size)
        )
        chunks = F.transform(starts, lambda start: F.slice(items, start, chunk_size))
        return F.aggregate(
            chunks,
            chunk_state,
            lambda acc, chunk: fold(acc, chunk, inner_sizes),
            finish,
        )

    fast_path = F.when(
        F.size(values) <= _CHUNK_SIZES[-1], F.aggregate(values, initial, merge)
    )
    return fast_path.otherwise(fold(initial, values, _CHUNK_SIZES))["found"]
