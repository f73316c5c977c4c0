"""Churn prediction: which characters will not log in during the next week.

The last seven days of the feed are held out. The model is trained on examples from one week
earlier, whose labels are known by the cutoff, so no data after the cutoff leaks into training.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import DAY, period_index
from musterline.operators.events import logins
from musterline.sources.scratch import materialize

HORIZON_DAYS = 7
RECENT_DAYS = 14

_REGULARIZATION = 0.005


def predict_churn(events: DataFrame) -> DataFrame:
    """Return `recent_logins, churned, churn_probability` per character active before the cutoff."""
    daily_logins = materialize(
        logins(events)
        .groupBy("character_id", period_index("ingest_ts", DAY).alias("day"))
        .agg(F.count_distinct("seq").alias("logins"))
    )
    cutoff = (daily_logins.agg(F.max("day")).first()[0] or 0) - HORIZON_DAYS + 1
    training_logins = daily_logins.filter(F.col("day") < cutoff)
    probability = _fit_churn_model(
        _build_examples(training_logins, cutoff - HORIZON_DAYS)
    )
    return _build_examples(daily_logins, cutoff).select(
        "character_id",
        "recent_logins",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_examples(daily_logins: DataFrame, cutoff: int) -> DataFrame:
    """Build features and churn labels for characters with a recent login before day `cutoff`."""
    days_ago = cutoff - F.col("day")

    def count_recent_logins(days: int) -> Column:
        return F.sum(F.when(days_ago.between(1, days), F.col("logins")).otherwise(0))

    days_since_login = F.min(F.when(days_ago >= 1, days_ago))
    active_days = F.count_if(days_ago >= 1)
    features = [
        F.log1p(count_recent_logins(RECENT_DAYS)),
        F.log1p(count_recent_logins(HORIZON_DAYS)),
        F.log(active_days),
        F.log(days_since_login),
        F.log(F.max(days_ago)),
        # Inactivity scaled by login frequency: a gap is a stronger signal for a daily player.
        F.log1p(
            (days_since_login - 1)
            * (active_days - 1)
            / (F.max(days_ago) - days_since_login + 1)
        ),
    ]
    return (
        daily_logins.filter(days_ago <= RECENT_DAYS)
        .groupBy("character_id")
        .agg(
            count_recent_logins(RECENT_DAYS).alias("recent_logins"),
            (F.min(days_ago) >= 1).alias("churned"),
            F.array(*features).alias("features"),
        )
        .filter(F.col("recent_logins") > 0)
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over `features`."""
    # Features derive from small counts, so most examples are duplicates. Group them and weight
    # by count.
    weighted_examples = materialize(examples.groupBy("features", "churned").count())
    class_counts = Counter(
        dict(weighted_examples.groupBy("churned").sum("count").collect())
    )
    if len(class_counts) < 2:
        return F.lit((class_counts[True] + 1) / (class_counts.total() + 2))
    model = LogisticRegression(
        regParam=_REGULARIZATION, tol=1e-9, weightCol="count"
    ).fit(
        weighted_examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("churned").cast("double").alias("label"),
            "count",
        )
    )
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
