"""Queries on the profile directory, a table of profile versions effective from `valid_from`.

Ties on `valid_from` within a character are broken by recording order: by `version_id`, or by
`response_id` and `pos` for profiles decoded from raw responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.operators.timeline import Timeline, previous_non_null

NO_OUTFIT = 0
PROFILE_COLUMNS = (
    "name",
    "faction_id",
    "world_id",
    "outfit_id",
    "outfit_alias",
    "outfit_name",
)

_RECORDING_ORDER = ("version_id", "response_id", "pos")


def filter_affiliated_memberships(memberships: DataFrame) -> DataFrame:
    """Keep the rows that reference an outfit."""
    return memberships.filter(F.col("outfit_id") != NO_OUTFIT)


def version_order(profiles: DataFrame) -> list[str]:
    """Return the columns that order the versions, oldest first."""
    return [
        "valid_from",
        *[name for name in _RECORDING_ORDER if name in profiles.columns],
    ]


def get_latest_by_key(
    profiles: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` of the latest version for each value of `key`."""
    latest_version = F.max_by(F.struct(*columns), F.struct(*version_order(profiles)))
    return (
        profiles.groupBy(key)
        .agg(latest_version.alias("newest"))
        .select(key, "newest.*")
    )


def get_first_known_times(profiles: DataFrame) -> DataFrame:
    """Return each character's earliest `valid_from` as `known_from`."""
    return profiles.groupBy("character_id").agg(F.min("valid_from").alias("known_from"))


def resolve_profiles(
    lookups: DataFrame,
    profiles: DataFrame,
    columns: Sequence[str] = PROFILE_COLUMNS,
    *,
    at: str = "ingest_ts",
    identity: Sequence[str] = ("seq",),
    keep_unfound: bool = False,
    few_per_character: bool = False,
) -> DataFrame:
    """As-of join each lookup to `columns` of the profile version valid at its timestamp.

    Lookups and versions are unioned into one timeline per character, and the latest version is
    forward-filled. Cost scales with the sum of their row counts, not the product as in a range join.
    Lookups are deduplicated on character, timestamp and `identity`. Set `few_per_character` only if
    no character has many lookups; it skips measuring the lookups for skew.
    """
    recording_order = version_order(profiles)[1:]
    num_tiebreakers = max(len(recording_order), len(identity))
    order_by = ["_at", "_is_lookup", *[f"_tie{i}" for i in range(num_tiebreakers)]]

    def build_sort_keys(
        ts_col: str, is_lookup: int, tiebreakers: Sequence[str]
    ) -> list[Column]:
        padding = [F.lit(0)] * (num_tiebreakers - len(tiebreakers))
        values = [F.col(ts_col), F.lit(is_lookup), *map(F.col, tiebreakers), *padding]
        return [value.alias(name) for value, name in zip(values, order_by)]

    aliases = dict(zip([at, *identity], ["_at", *order_by[2:]]))
    versions = profiles.select(
        "character_id",
        *build_sort_keys("valid_from", 0, recording_order),
        F.struct(*columns).alias("_version"),
    )
    combined = lookups.select(
        *[name for name in lookups.columns if name not in aliases],
        *build_sort_keys(at, 1, identity),
    ).unionByName(versions, allowMissingColumns=True)

    timeline = Timeline.measure(
        versions if few_per_character else combined, "character_id", order_by
    )
    filled = timeline.scan(
        combined,
        _found=previous_non_null("_version"),
        **{f"_last{name}": previous_non_null(name) for name in order_by},
    )
    is_duplicate = F.struct(*order_by) == F.struct(
        *[F.col(f"_last{name}").alias(name) for name in order_by]
    )
    resolved = filled.filter((F.col("_is_lookup") == 1) & ~is_duplicate)
    if not keep_unfound:
        resolved = resolved.filter(F.col("_found").isNotNull())
    return resolved.select(
        *[
            F.col(aliases.get(name, name)).cast(dtype).alias(name)
            for name, dtype in lookups.dtypes
        ],
        "_found.*",
    )
