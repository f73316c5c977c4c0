"""Recommend outfits to unaffiliated characters.

A naive Bayes model scores each outfit that has members in the character's faction and world and has
not merged into another. The score is the number of such characters observed joining it, multiplied
by the share of those members with the same prime time. Outfit size is only a prior for the joins.

The score depends only on a character's segment: faction, world and prime time. Exact rankings are
therefore computed once per segment, without scoring individual character-outfit pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.arrays import struct_array
from musterline.models.habits import DAY_PARTS, day_part
from musterline.operators.directory import (
    NO_OUTFIT,
    filter_affiliated_memberships,
    get_latest_by_key,
)
from musterline.operators.outfits import get_merge_targets, get_outfit_moves
from musterline.operators.sessions import build_play_sessions
from musterline.operators.skew import lookup_join
from musterline.sources.scratch import materialize

_HOME_KEYS = ["faction_id", "world_id"]
_AUDIENCE_KEYS = [*_HOME_KEYS, "prime_time"]
_OUTFIT_HOME_KEYS = [*_HOME_KEYS, "outfit_id"]
_NO_PRIME_TIME = -1
_MIN_CORRELATION = 0.001
# Number of members that count as one observed join in the prior.
_MEMBERS_PER_JOIN = 4


def recommend_outfits(
    events: DataFrame, profiles: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return each unaffiliated character's top outfits, with rank (`place`) and `probability`."""
    characters = materialize(
        get_latest_by_key(profiles, "character_id", [*_HOME_KEYS, "outfit_id"])
        .join(_get_prime_times(events), "character_id", "left")
        .fillna(_NO_PRIME_TIME, ["prime_time"])
    )
    scores = materialize(_score_outfits(characters, profiles))
    totals = scores.groupBy(*_AUDIENCE_KEYS).agg(F.sum("score").alias("total"))
    # Spark keeps only the top-k rows per group in each partition before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy(*_AUDIENCE_KEYS).orderBy(F.desc("score"), "outfit_id")
    )
    top_outfits = materialize(
        scores.withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .join(totals, _AUDIENCE_KEYS)
    )
    return (
        characters.filter(F.col("outfit_id") == NO_OUTFIT)
        .drop("outfit_id")
        .join(top_outfits, _AUDIENCE_KEYS)
        .select(
            "character_id",
            "place",
            "outfit_id",
            (F.col("score") / F.col("total")).alias("probability"),
        )
    )


def _get_prime_times(events: DataFrame) -> DataFrame:
    """Return the part of the day in which each character most often starts a session."""
    return (
        build_play_sessions(events)
        .groupBy("character_id", day_part("start_ts").alias("part"))
        .count()
        .groupBy("character_id")
        .agg(
            F.max_by("part", F.col("count") * len(DAY_PARTS) + F.col("part")).alias(
                "prime_time"
            )
        )
    )


def _score_outfits(characters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each outfit per time of day, for every faction and world where it has members."""
    moves = get_outfit_moves(profiles).select(
        "character_id", F.col("to_outfit_id").alias("outfit_id")
    )
    joiners = materialize(filter_affiliated_memberships(moves).distinct())
    homes = characters.select("character_id", *_HOME_KEYS)
    joiner_counts = (
        lookup_join(joiners, homes, "character_id").groupBy(*_OUTFIT_HOME_KEYS).count()
    )
    smoothed_count = F.zeroifnull("count") + F.col("members") / _MEMBERS_PER_JOIN
    return (
        _estimate_prime_time_shares(filter_affiliated_memberships(characters))
        .join(joiner_counts, _OUTFIT_HOME_KEYS, "left")
        .join(get_merge_targets(profiles).dropna(), "outfit_id", "left_anti")
        .select(
            *_OUTFIT_HOME_KEYS, smoothed_count.alias("appeal"), F.inline("audiences")
        )
        .select(
            *_AUDIENCE_KEYS,
            "outfit_id",
            (F.col("appeal") * F.col("fit")).alias("score"),
        )
    )


def _estimate_prime_time_shares(members: DataFrame) -> DataFrame:
    """Return each outfit's `members` and prime-time shares (`audiences`) per home (faction, world).

    Shares are shrunk towards the home's overall distribution, more strongly the less outfits vary.
    """
    parts = range(len(DAY_PARTS))
    counts_by_part = F.array(
        *[F.count_if(F.col("prime_time") == part) for part in parts]
    )
    outfit_stats = materialize(
        members.groupBy(*_OUTFIT_HOME_KEYS)
        .agg(F.count("*").alias("members"), counts_by_part.alias("own"))
        .join(
            members.groupBy(*_HOME_KEYS).agg(counts_by_part.alias("home")), _HOME_KEYS
        )
    )
    counts = [F.col("own")[part] for part in parts]
    home_counts = [F.col("home")[part] + 1 for part in parts]
    total = sum(counts)
    prior = [count / sum(home_counts) for count in home_counts]

    # Method of moments: per degree of freedom, Pearson's statistic has the mean 1 + (n - 1) rho.
    chi_squared = sum((n - total * p) ** 2 / (total * p) for n, p in zip(counts, prior))
    rho_estimate = F.try_divide(
        F.sum(chi_squared / (len(parts) - 1) - 1), F.sum(total - 1)
    )
    correlation = outfit_stats.filter(total > 1).agg(rho_estimate).first()[0] or 0
    weight = max(round(1 / max(correlation, _MIN_CORRELATION)) - 1, len(parts))

    shares = {
        part: (counts[part] + weight * prior[part]) / (total + weight) for part in parts
    }
    shares[_NO_PRIME_TIME] = F.lit(1.0)
    audiences = struct_array(
        *[{"prime_time": part, "fit": share} for part, share in shares.items()]
    )
    return outfit_stats.select(
        *_OUTFIT_HOME_KEYS, "members", audiences.alias("audiences")
    )
