"""Scores document quality from pairwise preferences and filters on a quantile threshold.

In the Bradley-Terry model, one document is preferred to another with a probability that is the
logistic function of the difference in their strengths. Strength is linear in a text's signals, so
fitting is logistic regression on the signal differences. Texts are scanned once; all later steps
use the much smaller table of signals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp
from skyledger.llm import lookup
from skyledger.llm.arrays import to_matrix
from skyledger.llm.quality_signals import SIGNALS, quality_signals
from skyledger.operators.selection import kth_smallest
from skyledger.sources.workspace import pin

# Scores are scaled so that the rejection threshold always maps to this value.
PASS_SCORE = 0.3

_PAIRS_PER_DOCUMENT = 8
_RIDGE_PENALTY = 1e-3
_STRENGTH_STEPS = 20
_STRENGTH_LIMIT = 200


def score_quality(
    docs: DataFrame,
    *,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    reject_share: float | None = None,
    max_pairs: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` (0 to 1), a `passes` flag and `key` for each row.

    The model is trained on `preferences` (`winner` and `loser` ids) if given, otherwise on pairs
    drawn from `labels` (`doc_id` and a `quality` of 1 or 0). At most `max_pairs` pairs are sampled.
    The lowest-scoring `reject_share` of all rows is rejected, but ties at the threshold pass. By
    default, `reject_share` is chosen to best match the full set of labels.

    Training ignores nulls and ids with no matching document; conflicting examples count on both
    sides. With no training pairs, all rows tie and pass. Null text is scored as an empty string.
    """
    if labels is None and (preferences is None or reject_share is None):
        raise ValueError("Give labels, or both preferences and reject_share")
    signals = quality_signals(lookup.select_key_and_text(docs), ["key"])
    features = pin(signals.select("key.doc_id", "key", "signals"))
    if labels is not None:
        binary_labels = labels.select(
            "doc_id", (F.col("quality") == 1).alias("good")
        ).dropna()
        labelled = pin(
            features.drop("key").join(binary_labels.distinct(), "doc_id").distinct()
        )
    if preferences is None:
        differences = _sample_label_pairs(labelled, max_pairs, seed)
    else:
        differences = _sample_preference_pairs(features, preferences, max_pairs, seed)
    strength = _strength(fit_bradley_terry(differences))
    features = features.withColumn("strength", strength)
    if reject_share is None:
        reject_share = _find_optimal_reject_share(
            features, labelled.withColumn("strength", strength)
        )

    margin = F.col("strength") - _quantile_threshold(features, reject_share)
    score = 1 / (1 + (1 / PASS_SCORE - 1) * F.exp(-margin))
    passes = (score >= PASS_SCORE).alias("passes")
    return features.select("doc_id", "strength", score.alias("score"), passes, "key")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `score_quality` with `options`, preserving all columns."""
    scored = score_quality(docs, **options)
    return lookup.anti_join_by_key(
        docs, pin(scored.filter(~F.col("passes")).select("key").distinct())
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights minimising L2-regularised logistic loss on winner-minus-loser signal differences."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scales = np.sqrt((differences**2).mean(axis=0)) + 0.02
    scaled = differences / scales

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + _RIDGE_PENALTY / 2 * candidate @ candidate
        )

    while True:
        residuals = (1 - np.tanh(scaled @ weights / 2)) / 2
        neg_gradient = scaled.T @ residuals / len(scaled) - _RIDGE_PENALTY * weights
        hessian = (scaled.T * (residuals * (1 - residuals))) @ scaled / len(scaled)
        newton_step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), neg_gradient
        )
        best_weights = min(
            (weights + newton_step / 4**power for power in range(5)), key=loss
        )
        if loss(best_weights) > loss(weights) - 1e-12:
            return weights / scales
        weights = best_weights


def _sample_label_pairs(labelled: DataFrame, max_pairs: int, seed: int) -> np.ndarray:
    """Return signal differences for sampled positive/negative pairs, with several per document."""
    sort_keys = (F.xxhash64(F.lit(seed), "doc_id"), "signals")
    sample_size = math.ceil(max_pairs / _PAIRS_PER_DOCUMENT)
    positives, negatives = (
        labelled.filter(F.col("good") == label)
        .orderBy(*sort_keys)
        .limit(sample_size)
        .toArrow()["signals"]
        for label in (True, False)
    )
    if not len(positives) or not len(negatives):
        return np.zeros((0, len(SIGNALS)))
    n_pairs = min(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)), max_pairs)
    winners = np.arange(n_pairs)
    losers = np.random.RandomState(seed).permutation(n_pairs)
    return (
        to_matrix(positives)[winners % len(positives)]
        - to_matrix(negatives)[losers % len(negatives)]
    )


def _sample_preference_pairs(
    features: DataFrame, preferences: DataFrame, max_pairs: int, seed: int
) -> np.ndarray:
    signals = pin(features.groupBy("doc_id").agg(F.min("signals")))
    pairs = preferences.select("winner", "loser").filter(
        F.col("winner") != F.col("loser")
    )
    sample_hash = F.xxhash64(F.lit(seed), "winner", "loser")
    pairs = pairs.orderBy(sample_hash).limit(max_pairs)
    pairs = pairs.join(signals.toDF("winner", "better"), "winner")
    pairs = pairs.join(signals.toDF("loser", "worse"), "loser").withColumn(
        "lot", sample_hash
    )
    pairs = pairs.toArrow().sort_by("lot")
    if not len(pairs):
        return np.zeros((0, len(SIGNALS)))
    return to_matrix(pairs["better"]) - to_matrix(pairs["worse"])


def _strength(weights: np.ndarray) -> Column:
    return sum(
        F.col("signals")[index] * weight
        for index, weight in enumerate(weights.tolist())
    )


def _find_optimal_reject_share(features: DataFrame, labelled: DataFrame) -> float:
    """Return the fraction of all rows below the threshold with the lowest misclassification cost.

    `PASS_SCORE` sets the relative cost of false negatives and false positives. Both tables are
    aggregated into fixed-size histograms of strength. If thresholds tie, the middle one is used.
    """
    strength = clamp(F.col("strength"), -_STRENGTH_LIMIT, _STRENGTH_LIMIT)
    combined = features.select(
        "strength", F.lit(None).cast("boolean").alias("good")
    ).union(labelled.select("strength", "good"))
    bin_counts = combined.groupBy(
        F.floor((strength + _STRENGTH_LIMIT) * _STRENGTH_STEPS), "good"
    ).count()
    n_bins = 2 * _STRENGTH_LIMIT * _STRENGTH_STEPS + 2
    histograms = {label: np.zeros(n_bins) for label in (None, True, False)}
    for bin_index, label, count in bin_counts.collect():
        histograms[label][bin_index + 1] = count
    cum_total, cum_positives, cum_negatives = map(np.cumsum, histograms.values())
    if not cum_positives[-1] or not cum_negatives[-1]:
        return 0.0
    costs = (1 - PASS_SCORE) * cum_positives - PASS_SCORE * cum_negatives
    best_bins = np.flatnonzero(costs < costs.min() + 1e-6)
    return cum_total[best_bins[len(best_bins) // 2]] / cum_total[-1]


def _quantile_threshold(features: DataFrame, reject_share: float) -> float:
    """Return the midpoint between the exact strength quantile and the next lower strength."""
    if not 0 <= reject_share < 1:
        raise ValueError("The share to reject must be at least 0 and less than 1")
    counts = features.groupBy(F.lit(0).alias("all"), F.col("strength").alias("value"))
    counts = pin(counts.agg(F.count("*").alias("weight")))
    quantile = kth_smallest(
        counts,
        ["all"],
        lambda n: F.least(F.round(n * float(reject_share)) + 1, n),
        "value",
    ).first()
    if quantile is None:
        return 0.0
    lower = (
        counts.filter(F.col("value") < quantile.value).agg(F.max("value")).first()[0]
    )
    return quantile.value - 1 if lower is None else (lower + quantile.value) / 2
