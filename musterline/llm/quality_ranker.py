"""Document quality scoring with a Bradley-Terry model, thresholded at a corpus quantile.

A document's Bradley-Terry strength is a linear function of its text features. The probability that
one document is preferred to another is the sigmoid of their difference in strength, so the weights
minimise the logistic loss on the feature differences of preference pairs. Features are computed on
the executors; only those of a bounded labelled sample are collected to the driver for training.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from musterline.llm.columns import null_to_empty
from musterline.llm.frames import bounded_sample, unique_column_name
from musterline.sources.scratch import materialize

ACCEPT_THRESHOLD = 0.3

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>=^_`|~{}[]\\",
    "line_feeds": "\n",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "word_starts",
    "short_words",
    "shouted_words",
    "stuttered_words",
    "repeated_pairs",
    "repeated_lines",
    "brevity",
)

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
_PAIRS_PER_EXAMPLE = 10
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 100
# Scores are binned by log-odds, which caps the histogram at 8,193 rows.
_LOG_ODDS_LIMIT = 32
_BINS_PER_UNIT = 128


@dataclass(frozen=True)
class Ranker:
    """Linear model over `FEATURES`, calibrated so that strength is the log-odds of high quality.

    `doubts` holds the mean predicted probability of low quality for the positive and the negative
    examples, in that order. The two are equal for a ranker trained only on preference pairs, whose
    strengths are mean-centred.
    """

    weights: tuple[float, ...]
    intercept: float
    doubts: tuple[float, float] = (0.0, 1.0)

    def poor_share(self, strengths: np.ndarray, counts: np.ndarray) -> float:
        """Estimate the low-quality fraction by rescaling the mean prediction between `doubts`."""
        positive_mean, negative_mean = self.doubts
        corpus_mean = np.average(_sigmoid(-strengths), weights=counts)
        return (
            (corpus_mean - positive_mean) / (negative_mean - positive_mean)
            if negative_mean > positive_mean + 1e-6
            else 0.0
        )

    def strength(self, text: Column) -> Column:
        weights = np.array(self.weights)
        intercept = self.intercept

        @F.arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            log_odds = (_build_feature_matrix(texts) * weights).sum(axis=1) + intercept
            return pa.array(np.clip(log_odds, -_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT))

        return strength(null_to_empty(text).cast("binary"))


_NEUTRAL_RANKER = Ranker((0.0,) * len(FEATURES), _LOG_ODDS_LIMIT)


def fit_ranker(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
) -> Ranker:
    """Fit a ranker that ranks documents labelled 1 above those labelled 0.

    At most `max_examples` labelled ids are sampled by hash. Null ids, null labels and ids with
    conflicting labels are ignored, and ids are deduplicated. If either class is missing, no
    training pairs exist and the returned ranker scores all documents equally.
    """
    consistent_labels = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.avg(F.col(label).cast("int")).alias("label"))
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    )
    sample = bounded_sample(consistent_labels, F.col("id"), max_examples)
    examples = _collect_features(sample, documents, id_column, text)
    positives, negatives = (
        np.array([row.features for row in examples if row.label == y]) for y in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return _NEUTRAL_RANKER
    return _calibrate_ranker(
        _fit_bradley_terry(*_sample_pairs(positives, negatives)), positives, negatives
    )


def fit_to_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    max_pairs: int = 10_000,
) -> Ranker:
    """Fit a ranker on pairwise `preferences`, given as `winner` and `loser` id columns.

    At most `max_pairs` pairs are sampled by hash. Duplicate and conflicting pairs are retained;
    self-pairs and pairs with a null or unknown id are ignored. If no pairs remain, the returned
    ranker scores all documents equally.

    Preferences only give relative quality, so `score_quality` rejects nothing with this ranker
    unless `reject_share` is set.
    """
    valid_pairs = preferences.select("winner", "loser").filter(
        F.col("winner") != F.col("loser")
    )
    sample = materialize(
        bounded_sample(valid_pairs, F.struct("winner", "loser"), max_pairs)
    )
    sampled_ids = sample.select(
        F.explode(F.array("winner", "loser")).alias("id")
    ).distinct()
    features = dict(_collect_features(sampled_ids, documents, id_column, text))
    pairs = [
        pair
        for pair in sorted(sample.collect())
        if all(doc_id in features for doc_id in pair)
    ]
    if not pairs:
        return _NEUTRAL_RANKER
    winners, losers = (
        np.array([features[doc_id] for doc_id in doc_ids]) for doc_ids in zip(*pairs)
    )
    weights = _fit_bradley_terry(winners, losers)
    mean_strength = np.concatenate([winners, losers]).mean(axis=0) @ weights
    return Ranker(tuple(weights.tolist()), -float(mean_strength), doubts=(0.5, 0.5))


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    *,
    text: str = "text",
    reject_share: float | None = None,
    pass_mark: float = ACCEPT_THRESHOLD,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `score` between 0 and 1 and an `accepted` flag for `score >= pass_mark`.

    Scores increase with the ranker's strength and are shifted so that the threshold falls at the
    `reject_share` quantile of the corpus. This defaults to the ranker's estimate of the low-quality
    fraction, so almost nothing is rejected from a clean corpus. Documents in the same strength bin
    (width 1/128) are accepted or rejected together, whichever is closer to the target fraction.

    Null text is scored as empty, and duplicate rows are counted separately. Other columns pass
    through, and existing `score` and `accepted` columns are overwritten.

    To avoid materializing the corpus, features are computed twice: for the quantile and for the
    output. Set `only` to materialize and pass through just those columns and compute features once.
    """
    if not 0 < pass_mark < 1 or not 0 <= (reject_share or 0) <= 1:
        raise ValueError("pass_mark and reject_share must lie between 0 and 1")
    strength_column = unique_column_name(documents, "strength")
    with_strength = documents.withColumn(strength_column, ranker.strength(F.col(text)))
    if only is not None:
        with_strength = materialize(with_strength.select(*only, strength_column))
    cutoff = _quantile(
        with_strength.select(F.col(strength_column).alias("strength")),
        ranker,
        reject_share,
    )
    score = 1 / (1 + (1 / pass_mark - 1) * F.exp(cutoff - F.col(strength_column)))
    scored = with_strength.withColumn("score", score).drop(strength_column)
    return scored.withColumn("accepted", F.col("score") >= pass_mark)


def _quantile(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None
) -> float:
    """Approximate the `reject_share` quantile of strength as a midpoint between histogram bins."""
    histogram = (
        strengths.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(sorted(histogram), float).T
    centres = (bins + 0.5) / _BINS_PER_UNIT
    target_count = counts.sum() * (
        ranker.poor_share(centres, counts) if reject_share is None else reject_share
    )
    cutoffs = [centres[0] - 1, *(centres[:-1] + centres[1:]) / 2, centres[-1] + 1]
    return float(cutoffs[np.abs(np.cumsum([0, *counts]) - target_count).argmin()])


def _collect_features(
    sample: DataFrame, documents: DataFrame, id_column: str, text: str
) -> list[Row]:
    """Join a bounded sample to `documents` on `id` and return sorted rows with their `features`."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    return sorted(
        documents.select(
            F.col(id_column).alias("id"), null_to_empty(F.col(text)).alias("text")
        )
        .join(F.broadcast(sample), "id")
        .select(
            *sample.columns,
            extract_features(F.col("text").cast("binary")).alias("features"),
        )
        .groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
        .collect()
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    ratios = np.array(
        [_compute_feature_ratios(text.as_py()) for text in texts]
    ).reshape(-1, len(FEATURES))
    # The square root spreads out small ratios, separating slightly noisy text from clean text.
    return np.sqrt(ratios)


def _compute_feature_ratios(text: bytes) -> list[float]:
    """Compute `FEATURES` over the full text. None uses a word list, so all are language-agnostic."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    bigrams = list(zip(words, words[1:]))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    return [
        *_CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        len(words) / n_bytes,
        np.count_nonzero(np.fromiter(map(len, words), int) <= 3) / n_words,
        sum(map(bytes.isupper, words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        1 / n_words,
    ]


def _sample_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample positive-negative pairs with a fixed seed, using each class's examples about evenly."""
    n_pairs = _PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
    shuffled_indices = np.random.default_rng(0).permutation(n_pairs)
    return (
        positives[np.arange(n_pairs) % len(positives)],
        negatives[shuffled_indices % len(negatives)],
    )


def _fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    return _fit_logistic_regression(
        winners - losers, np.ones(len(winners)), _RIDGE_PENALTY
    )


def _calibrate_ranker(
    weights: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> Ranker:
    """Calibrate strengths to log-odds with Platt scaling, since a pairwise fit has no intercept."""
    strengths = np.concatenate([positives, negatives]) @ weights
    targets = np.repeat(
        [1 - 1 / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    inputs = np.column_stack([strengths, np.ones(len(strengths))])
    slope, intercept = _fit_logistic_regression(inputs, targets, ridge=1e-9)
    positive_probs, negative_probs = np.split(
        _sigmoid(-slope * strengths - intercept), [len(positives)]
    )
    mean_low_quality_probs = (
        float(positive_probs.mean()),
        float(negative_probs.mean()),
    )
    return Ranker(
        tuple((slope * weights).tolist()), float(intercept), mean_low_quality_probs
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus a ridge penalty using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) / len(inputs) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs / len(inputs)
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if math.isclose(prev_loss, new_loss, rel_tol=1e-10):
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
