"""A linear classifier on character n-grams that are scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss. Features are log-scaled
n-gram counts rather than relative frequencies, so a long text does not dilute a short insult.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod

from linkscore.llm.arrays import to_lists, to_struct
from linkscore.llm.examples import build_training_examples
from linkscore.llm.tasks import (
    add_package_to_worker_path,
    map_texts,
    iter_slices,
    text_bytes,
)
from linkscore.llm.words import NORMALISED
from linkscore.plans.workspace import store

HASH_BITS = 22
BUCKETS = 1 << HASH_BITS
# Cap n-gram counts so that one heavily repeated word cannot dominate a text's score.
SATURATION = 4
_LOG_COUNTS = np.log1p(np.arange(SATURATION + 1))
# Training reads the feature matrix in batches of this many examples, without copying it.
EXAMPLE_BATCH_SIZE = 256
_SEPARATORS_AS_SPACES = bytes.maketrans(
    NORMALISED.separators, b" " * len(NORMALISED.separators)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed n-gram features. ``buckets`` is sorted."""

    gram_sizes: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, output_column: str = "score") -> DataFrame:
        """Add or replace ``output_column`` with the probability that the whole ``text`` is toxic.

        Every row is scored from its text alone, without a shuffle, so identical texts get the same
        score. A null or empty text has no n-grams and gets the intercept's probability.
        """
        return docs.withColumn(output_column, map_texts(self._probabilities, "double"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        row, feature, count = _extract_features(texts, self.gram_sizes, self.buckets)
        margins = np.bincount(
            row, self.weights[feature] * _LOG_COUNTS[count], len(texts)
        )
        return pa.array(_sigmoid(self.intercept + margins))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    gram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8),
    min_evidence: float = 10.83,
    penalty: float = 3.0,
    max_examples: int = 20_000,
    max_features: int = 50_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Fit the classifier to the documents that have a row in ``labels`` (``doc_id, label``).

    Spark computes each n-gram's document frequency over at most ``max_examples`` texts per class.
    Feature selection keeps the ``max_features`` n-grams most strongly associated with the toxic
    class whose G statistic reaches ``min_evidence`` (by default, p < 0.001). N-grams associated
    with the clean class are excluded, so benign padding cannot offset an insult. The weights are
    fitted with an L2 ``penalty`` on a sparse matrix capped at about ``max_entries`` entries,
    downsampling the examples if needed. With no examples every score is 0.5; with only one class,
    it is the smoothed class prior.
    """
    examples = store(
        build_training_examples(docs, labels, max_examples),
        toxic="coalesce(sum(label), 0)",
    )
    num_toxic = examples.figures["toxic"]
    num_clean = examples.rows - num_toxic
    selected_features = (
        _document_frequencies(examples.frame, gram_sizes)
        .withColumn("evidence", expr(_g_statistic_sql(num_toxic, num_clean)))
        .filter(
            f"evidence >= {min_evidence} AND toxic * {num_clean} > clean * {num_toxic}"
        )
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    buckets, toxic_freq, clean_freq = (
        selected_features[name].to_numpy() for name in ("bucket", "toxic", "clean")
    )
    log_ratios = np.log((toxic_freq + 1) / (num_toxic + 2)) - np.log(
        (clean_freq + 1) / (num_clean + 2)
    )

    def build_feature_lists(texts: pa.Array) -> pa.Array:
        row, feature, count = _extract_features(texts, gram_sizes, buckets)
        entries = to_struct(feature=feature.astype(np.int32), count=count)
        return to_lists(entries, row, len(texts))

    sample_fraction = max_entries / max(toxic_freq.sum() + clean_freq.sum(), 1)
    sampled = examples.frame.filter(
        pmod(F.hash("doc_id"), lit(1 << 20)) < sample_fraction * (1 << 20)
    )
    features = map_texts(
        build_feature_lists, "array<struct<feature: int, count: tinyint>>"
    )
    matrix = sampled.select("label", features.alias("features")).toArrow()
    examples.discard()
    weights, intercept = _fit_logistic(matrix, log_ratios, penalty)
    return ToxicityModel(gram_sizes, buckets, weights * log_ratios, intercept)


def _count_hashed_ngrams(
    texts: pa.Array, gram_sizes: tuple[int, ...], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and count of each text's distinct n-grams.

    An n-gram lies within one lowercased word and the separators on either side of it. If
    ``bucket_mask`` is given, only the buckets it selects are counted.
    """
    normalised = (
        (text or b"").translate(_SEPARATORS_AS_SPACES) for text in texts.to_pylist()
    )
    strings = [f" {text.decode(errors='replace').lower()} " for text in normalised]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    row = np.repeat(
        np.arange(len(strings), dtype=np.int32), [len(string) for string in strings]
    )
    is_word_char = code_points != ord(" ")
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    within_word = np.ones_like(is_word_char)
    key_chunks = []
    for size in range(1, max(gram_sizes) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[size - 1 :]
        ) * np.uint32(0x9E3779B1)
        within_word = within_word[: len(hashes)] & (
            is_word_char[size - 2 : -1] if size > 2 else True
        )
        if size in gram_sizes:
            positions = np.flatnonzero(within_word)
            buckets = hashes[positions] >> 32 - HASH_BITS
            selected = slice(None) if bucket_mask is None else bucket_mask.take(buckets)
            key_chunks.append(
                row[positions[selected]].astype(np.int64) << HASH_BITS
                | buckets[selected]
            )
    keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
    return keys >> HASH_BITS, keys & BUCKETS - 1, counts


def _extract_features(
    texts: pa.Array, gram_sizes: tuple[int, ...], buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unscaled sparse feature matrix in COO format: row, feature and count."""
    bucket_mask = np.zeros(BUCKETS, bool)
    bucket_mask[buckets] = True
    row, bucket, count = _count_hashed_ngrams(texts, gram_sizes, bucket_mask)
    return (
        row,
        np.searchsorted(buckets, bucket),
        np.minimum(count, SATURATION).astype(np.int8),
    )


def _document_frequencies(
    examples: DataFrame, gram_sizes: tuple[int, ...]
) -> DataFrame:
    """Return ``bucket, clean, toxic`` document counts, pre-aggregated per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BUCKETS, 2), np.int32)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            row, bucket, _ = _count_hashed_ngrams(chunk["text"], gram_sizes)
            np.add.at(
                counts.reshape(-1),
                2 * bucket + chunk["label"].to_numpy()[row],
                np.int32(1),
            )
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    add_package_to_worker_path(examples.sparkSession)
    return (
        examples.select(text_bytes().alias("text"), "label")
        .mapInArrow(count_partition, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(expr("sum(clean) AS clean"), expr("sum(toxic) AS toxic"))
    )


def _g_statistic_sql(num_toxic: int, num_clean: int) -> str:
    """Build the SQL for a G-test of independence on an n-gram's 2x2 contingency table."""

    def sum_xlogx(*counts: object) -> str:
        return " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)

    cells = sum_xlogx(
        "toxic",
        "clean",
        f"{num_toxic} - toxic",
        f"{num_clean} - clean",
        num_toxic + num_clean,
    )
    marginals = sum_xlogx(
        num_toxic,
        num_clean,
        "toxic + clean",
        f"{num_toxic + num_clean} - toxic - clean",
    )
    return f"2 * ({cells} - ({marginals}))"


def _fit_logistic(
    matrix: pa.Table, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. An empty pseudo-example per class keeps the intercept finite."""

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        loss = (
            2 * np.logaddexp(0, intercept) - intercept + penalty * weights @ weights / 2
        )
        scaled_weights = weights * scales
        weight_grad = np.zeros(len(scales))
        intercept_grad = 2 * _sigmoid(intercept) - 1
        for batch in matrix.to_batches(EXAMPLE_BATCH_SIZE):
            labels, feature_lists = batch["label"].to_numpy(), batch["features"]
            row = np.repeat(
                np.arange(len(labels)), feature_lists.value_lengths().to_numpy()
            )
            feature, count = (
                field.to_numpy() for field in feature_lists.flatten().flatten()
            )
            log_counts = _LOG_COUNTS.take(count)
            margins = intercept + np.bincount(
                row, scaled_weights.take(feature) * log_counts, len(labels)
            )
            residuals = _sigmoid(margins) - labels
            loss += np.logaddexp(0, margins).sum() - labels @ margins
            weight_grad += np.bincount(
                feature, residuals[row] * log_counts, len(scales)
            )
            intercept_grad += residuals.sum()
        return loss, np.append(scales * weight_grad + penalty * weights, intercept_grad)

    solution = _minimise_lbfgs(compute_loss_and_grad, np.zeros(len(scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 300
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search.

    ``objective`` returns the loss and its gradient.
    """
    (loss, grad), history = objective(params), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-8 * loss:
            break
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
