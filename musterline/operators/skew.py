"""Detect heavy keys, which have too many rows for one task, and perform skew-aware joins.

One stuck client can send a third of the feed, and one outfit can hold a third of the players.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.musterline.groupRows"
DEFAULT_GROUP_ROWS = 50_000

_SAMPLED_ROWS_AT_LIMIT = 100
_SPLITS_PER_PARTITION = 8
_MAX_SPLITS = 65_536
_MAX_HEAVY_KEYS = 8_192


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have without being split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def split_limit(spark: SparkSession) -> int:
    """Return the maximum useful number of splits for heavy keys on this cluster."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(_SPLITS_PER_PARTITION * num_partitions, _MAX_SPLITS)


@dataclass(frozen=True)
class HeavyKeys:
    """Integer keys whose row count exceeds `get_group_row_limit`, with the total count in `rows`.

    The list is bounded. If it is not `complete`, it holds the top n keys, so any other key has less
    than 1/n of the rows. Which keys are listed affects only how rows are routed, never the result.
    """

    column: str
    values: tuple[int, ...]
    rows: int
    complete: bool

    @classmethod
    def find(cls, df: DataFrame, column: str, input_fraction: float = 1.0) -> HeavyKeys:
        """Detect heavy keys by estimating row counts from a sample of `column`.

        If `df` is already a sample, `input_fraction` is its fraction of the full table.
        """
        row_limit = get_group_row_limit(df.sparkSession)
        max_keys = min(split_limit(df.sparkSession), _MAX_HEAVY_KEYS)
        fraction = min(input_fraction, _SAMPLED_ROWS_AT_LIMIT / row_limit)
        key_counts = dict(
            df.select(column)
            .sample(fraction / input_fraction, seed=0)
            .groupBy(column)
            .count()
            .filter(F.col(column).isNotNull() & (F.col("count") > row_limit * fraction))
            .orderBy(F.desc("count"))
            .limit(max_keys)
            .collect()
        )
        estimated_rows = round(sum(key_counts.values()) / fraction)
        return cls(
            column,
            tuple(key_counts),
            estimated_rows,
            complete=len(key_counts) < max_keys,
        )

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def match(self) -> Column:
        if not self:
            return F.lit(False)
        return F.expr(
            f"`{self.column}` IN ({', '.join(f'{key}L' for key in self.values)})"
        )

    def only(self, df: DataFrame) -> DataFrame:
        return df.filter(self.match)

    def without(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.match | F.col(self.column).isNull())

    def within_limit(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is known not to be heavy, or no rows if the list is incomplete."""
        return self.without(df) if self.complete else df.limit(0)

    def beyond_limit(self, df: DataFrame) -> DataFrame:
        """Return the rows that `within_limit` excludes."""
        return self.only(df) if self.complete else df

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to a lookup table with one row per join key, without shuffling heavy-key rows.

        Only the lookup rows for the heavy keys are broadcast.
        """
        join_keys = [self.column, *also_on]
        if not self:
            return df.join(lookup, join_keys, how)
        heavy_joined = self.only(df).join(
            F.broadcast(self.only(lookup)), join_keys, how
        )
        return self.without(df).join(lookup, join_keys, how).unionByName(heavy_joined)

    def join_beyond_limit(
        self, df: DataFrame, lookup: DataFrame, how: str
    ) -> DataFrame:
        """Like `join`, but only for the rows selected by `beyond_limit`."""
        if not self.complete:
            return self.join(df, lookup, how)
        return self.only(df).join(F.broadcast(self.only(lookup)), self.column, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, handling any skew on `key`."""
    return HeavyKeys.find(df, key).join(df, lookup, how)
