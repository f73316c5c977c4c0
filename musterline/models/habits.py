"""Segment regular players by the time of day at which they log in."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import floor_div, hour_of_day
from musterline.operators.events import logins
from musterline.sources.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")

# A single k-means run can converge to a local optimum that merges two distinct clusters.
_KMEANS_RUNS = 3


def day_part(ts: str) -> Column:
    """Return the index in `DAY_PARTS` of the six-hour UTC window that contains `ts`."""
    return floor_div(hour_of_day(ts), 24 // len(DAY_PARTS))


def segment_by_play_time(
    events: DataFrame, segments: int = 4, min_logins: int = 5
) -> DataFrame:
    """Return each regular player's share of logins per day part and their k-means `segment`."""
    day_part_index = day_part("ingest_ts")
    login_shares = materialize(
        logins(events)
        .distinct()
        .groupBy("character_id")
        .agg(
            F.count("*").alias("logins"),
            *[
                (F.count_if(day_part_index == i) / F.count("*")).alias(name)
                for i, name in enumerate(DAY_PARTS)
            ],
        )
        .filter(F.col("logins") >= min_logins)
    )
    # Many characters have identical shares, so fit the model on distinct points weighted by count.
    weighted_points = materialize(login_shares.groupBy(*DAY_PARTS).count())
    if weighted_points.count() < 2:
        return login_shares.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*DAY_PARTS))
    kmeans = KMeans(k=segments, maxIter=100, weightCol="count", predictionCol="segment")
    models = [
        kmeans.setSeed(seed).fit(weighted_points.withColumn("features", features))
        for seed in range(_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(login_shares.withColumn("features", features)).drop(
        "features"
    )
