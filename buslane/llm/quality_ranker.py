"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A text's strength is a weighted sum of its features, and the probability that one text is preferred
to another is the logistic function of the difference in strength. The weights are therefore fitted
with a logistic loss on feature differences. Strengths only define a ranking, so the classification
threshold is set at a quantile of the strengths across the whole corpus.

Each row is scored from its text alone, so duplicate rows and null ids each get a result, identical
texts get identical scores, and null text is treated as empty. Other columns are never read.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm import logistic, quality_rules
from buslane.llm.arrays import safe_ratio
from buslane.llm.corpus import doc_id, sample_by_label, stage
from buslane.llm.tasks import Columns, flatten_column, to_list_array, apply_text_udf

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": quality_rules.SYMBOLS,
    "exclamations": b"!?",
    "stops": b".,;:",
    "brackets": b"()[]{}=/\\_",
    "newlines": b"\n",
}
_NGRAM_LENGTHS = (2, 3, 5, 10)
_COVERAGE_FEATURES = (
    "line_coverage",
    *(f"coverage_{length}" for length in _NGRAM_LENGTHS),
)

# Two size features, plus each ratio and its square root, which emphasizes small ratios.
FEATURE_COUNT = 2 + 2 * (len(_BYTE_KINDS) + len(_COVERAGE_FEATURES))

# Added to the byte ratio denominator so that a few marks in a very short text have little effect.
_PRIOR_BYTES = 100

_L2_PENALTY = 0.1
_CALIBRATION_L2_PENALTY = 1e-3

# Strengths are binned on a grid that is finest near 0, which bounds the histogram size.
_GRID_STEPS = 1000


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and a linear calibration from strength to the log-odds of high quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    def strength(self, features: Column) -> Column:
        return sum(
            features[i] * weight for i, weight in enumerate(self.weights.tolist())
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    score_threshold: float = 0.5,
    reject_share: float | None = None,
    max_examples: int = 20_000,
    pairs_per_example: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``strength`` for each row.

    ``labels`` has ``doc_id`` and ``label`` columns; label 1 is preferred to label 0. The weights
    are fitted on at most ``max_examples`` documents per label, each paired at least
    ``pairs_per_example`` times with documents of the other label.

    The lowest-ranked ``reject_share`` of rows score below ``score_threshold`` and are predicted 0.
    Ties stay on the same side of the threshold. By default the fraction is the expected reject rate
    for this corpus, estimated from the labels. If either class is missing, no ranking can be
    learned and all rows get the same score.
    """
    features_col = apply_text_udf(features, "features array<float>")["features"]
    features_df = stage(docs.select(doc_id(), features_col.alias("features")))
    ranker = _train_ranker(
        features_df,
        sample_by_label(labels, features_df, max_examples),
        pairs_per_example,
    )
    strengths_df = features_df.select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )

    log_odds = F.lit(ranker.intercept)
    if ranker.slope > 0:
        threshold = _compute_threshold(strengths_df, ranker, reject_share)
        log_odds = ranker.slope * (F.col("strength") - threshold) + math.log(
            score_threshold / (1 - score_threshold)
        )
    score = logistic.probability(log_odds)
    predicted = (score >= score_threshold).cast("int")
    return strengths_df.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def features(texts: Sequence[bytes]) -> Columns:
    """Extract ``FEATURE_COUNT`` size, byte frequency and repetition features per text."""
    metrics = quality_rules.compute_text_metrics(texts, _NGRAM_LENGTHS)
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    smoothed_size = counts.sum(axis=1) + _PRIOR_BYTES
    ratios = [
        safe_ratio(counts[:, list(chars)].sum(axis=1), smoothed_size)
        for chars in _BYTE_KINDS.values()
    ]
    ratios += [metrics[name] for name in _COVERAGE_FEATURES]
    mean_word_length = safe_ratio(metrics["word_chars"], metrics["n_words"])
    columns = [
        np.log1p(metrics["n_words"]),
        np.log1p(mean_word_length),
        *ratios,
        *np.sqrt(ratios),
    ]
    values = np.column_stack(columns).astype(np.float32).ravel()
    return {
        "features": to_list_array(values, np.arange(len(texts) + 1) * FEATURE_COUNT)
    }


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights from the winner and loser features of each preference pair."""
    differences = winners - losers
    scale = np.sqrt((differences**2).mean(axis=0)) + 1e-3
    return (
        logistic.fit(differences / scale, np.ones(len(differences)), _L2_PENALTY)
        / scale
    )


def _train_ranker(
    features_df: DataFrame, sample_df: DataFrame, pairs_per_example: int
) -> QualityRanker:
    examples = (
        features_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .select("label", "features", F.xxhash64("features").alias("lot"))
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )
    inputs = (
        flatten_column(examples, "features").astype(float).reshape(-1, FEATURE_COUNT)
    )
    labels = examples["label"].to_numpy()
    positives = inputs[labels == 1]
    negatives = inputs[labels == 0]
    if not len(positives) or not len(negatives):
        return QualityRanker(
            np.zeros(FEATURE_COUNT),
            0.0,
            math.log((len(positives) + 1) / (len(negatives) + 1)),
        )

    pair_idx = np.arange(pairs_per_example * max(len(positives), len(negatives)))
    shuffled_idx = np.random.default_rng(0).permutation(pair_idx)
    weights = fit_bradley_terry(
        positives[pair_idx % len(positives)], negatives[shuffled_idx % len(negatives)]
    )
    return QualityRanker(
        weights, *logistic.calibrate(inputs @ weights, labels, _CALIBRATION_L2_PENALTY)
    )


def _compute_threshold(
    strengths_df: DataFrame, ranker: QualityRanker, reject_share: float | None
) -> float:
    """Return the ``reject_share`` strength quantile, midway between the two bins it separates."""
    bin_col = F.round(F.asinh("strength") * _GRID_STEPS).alias("step")
    histogram = strengths_df.groupBy(bin_col).count().toArrow().sort_by("step")
    bins = histogram["step"].to_numpy()
    counts = histogram["count"].to_numpy()
    if reject_share is None:
        log_odds = ranker.slope * np.sinh(bins / _GRID_STEPS) + ranker.intercept
        reject_share = np.average(logistic.sigmoid(-log_odds), weights=counts)
    cdf = np.append(0, counts.cumsum()) / counts.sum()
    padded_bins = np.concatenate(
        [bins[:1] - _GRID_STEPS, bins, bins[-1:] + _GRID_STEPS]
    )
    split_idx = np.abs(cdf - reject_share).argmin()
    return math.sinh(padded_bins[split_idx : split_idx + 2].mean() / _GRID_STEPS)
