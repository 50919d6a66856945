"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a few hundred
linear features. The normal equations are accumulated per partition and summed in Spark, so the
amount collected to the driver depends on the number of features, not on the dataset size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkscore.llm.examples import build_training_examples
from linkscore.llm.tasks import map_texts
from linkscore.llm.text_statistics import STATISTICS, text_statistics
from linkscore.plans.workspace import store

# Bin width and clipping range for calibrating ridge scores, which cluster near 0 and 1.
SCORE_STEP = 0.002
LOWEST_SCORE = -1.0
HIGHEST_SCORE = 2.0
# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, features: int, seed: int) -> FourierFeatures:
        """Sample random frequencies for a kernel with the given bandwidth per statistic."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), features // 2)
        )
        return cls(samples / bandwidths[:, None])

    @property
    def size(self) -> int:
        """The number of features, including the intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic curve mapping ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability that the full ``text`` is high quality.

        Every row is scored from its text alone, without a shuffle, so duplicate texts get the same
        score. Null texts are treated as empty.
        """
        return docs.withColumn(column, map_texts(self._calibrated, "double"))

    def _calibrated(self, texts: pa.Array) -> pa.Array:
        ridge_scores = self.features(text_statistics(texts)) @ self.weights
        return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.03,
    max_examples: int = 1_000_000,
    seed: int = 42,
) -> QualityModel:
    """Fit the classifier to at most ``max_examples`` documents in ``labels`` (``doc_id, label``).

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses
    leave-one-out scores, which avoids in-sample bias without a separate holdout set. With no
    examples every score is 0.5; with a single class, every score equals that class's label.
    """
    statistics = map_texts(_statistics_column, "array<double>").alias("statistics")
    stddev_exprs = {
        name: f"stddev_pop(statistics[{i}])" for i, name in enumerate(STATISTICS)
    }
    examples = store(
        build_training_examples(docs, labels, max_examples, described_by=statistics),
        **stddev_exprs,
    )
    bandwidths = bandwidth * np.array(
        [max(examples.figures[n] or 0, MIN_FEATURE_SCALE) for n in STATISTICS]
    )
    feature_map = FourierFeatures.draw(bandwidths, features, seed)
    gram, moments = _compute_normal_equations(examples.frame, feature_map)
    inverse = np.linalg.inv(gram + penalty * np.eye(feature_map.size))
    weights = inverse @ moments
    score_bins = _count_by_leave_one_out_score(
        examples.frame, feature_map, weights, inverse
    )
    examples.discard()
    return QualityModel(feature_map, weights, *fit_isotonic_curve(score_bins))


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    Takes ``(score, examples, positives)`` bins and returns the knots and their fitted values.
    """
    pools: list[tuple[float, float, int, int]] = []
    for score, count, positives in sorted(score_bins):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, pooled_count, pooled_positives = pools.pop()
            count, positives = count + pooled_count, positives + pooled_positives
        pools.append((min_score, score, count, positives))
    points = {
        knot: positives / count
        for *bounds, count, positives in pools
        for knot in bounds
    }
    return np.array(list(points) or [0.0]), np.array(list(points.values()) or [0.5])


def _statistics_column(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())


def _build_design_matrix(
    batch: pa.RecordBatch, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return feature_map(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by summing one symmetric matrix's upper triangle across partitions."""
    size = feature_map.size + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(_build_design_matrix(batch, feature_map))
            total += augmented.T @ augmented
        flat_idx = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": flat_idx, "value": total.ravel()[flat_idx]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(expr("sum(value) AS value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    symmetric = upper + np.triu(upper, 1).T
    return symmetric[:-1, :-1], symmetric[:-1, -1]


def _count_by_leave_one_out_score(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Count the examples and positive labels in each leave-one-out score bin."""

    def compute_score_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, feature_map)
            leverage = (design @ inverse * design).sum(axis=1)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            bin_idx = np.rint(np.clip(scores, LOWEST_SCORE, HIGHEST_SCORE) / SCORE_STEP)
            yield pa.record_batch({"step": bin_idx.astype(np.int32), "label": labels})

    scored = examples.mapInArrow(compute_score_bins, "step int, label int")
    bin_counts = scored.groupBy("step").agg(F.count("*"), F.sum("label")).collect()
    return [
        (bin_idx * SCORE_STEP, count, positives)
        for bin_idx, count, positives in bin_counts
    ]
