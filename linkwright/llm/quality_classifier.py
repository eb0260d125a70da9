"""Text quality scoring using regularized quadratic discriminant analysis.

See Friedman, "Regularized Discriminant Analysis" (1989). Good and bad documents are each modeled as a
Gaussian over a few text statistics. Good prose clusters tightly while low-quality text deviates in many
directions, which per-class covariances capture and a linear decision boundary would not.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.ragged import Ragged
from linkwright.llm.tasks import apply_text_udf
from linkwright.llm.words import (
    STOP_WORDS,
    SYMBOLS,
    hash_word,
    is_ascii_upper,
    lower_ascii,
    shingle_hashes,
    word_hashes,
)
from linkwright.operators.frames import aggregate

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "stop_words",
    "symbols",
    "punctuation",
    "capitals",
    "digits",
    "repeated_words",
    "stuttered_words",
    "repeated_runs",
)

# Smooth rates with a pseudocount of typical words so that short texts do not become outliers.
_PRIOR_WORDS = 20
_PRIOR_WORD_BYTES = 6
_PRIOR_STOP_WORD_RATE = 0.3
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Gaussian:
    """The distribution of one class. `whitening` is the precomputed inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, omitting the constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is of good quality.

    Null texts and texts with no words score 0, and long texts are not truncated. Rows are scored
    independently, so duplicates are kept and get the same score, and empty input gives empty output.
    Other columns, including nulls, pass through unless an output column has the same name.
    """

    bad: Gaussian
    good: Gaussian

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `score` column to the output of `with_statistics`."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return features_df.withColumn(
            "score", F.arrow_udf(score_batch, "double")("statistics")
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents scoring at least `min_score`, unchanged. Runs in one pass without a shuffle."""
        return docs.filter(
            apply_text_udf(
                lambda texts: pa.array(self.probabilities(_compute_statistics(texts))),
                "double",
            )
            >= min_score
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.where(features[:, 0] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` array column with each text's `STATISTICS`, transformed to be closer to Gaussian."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return Ragged.of_lengths(
            _compute_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        ).as_lists()

    return docs.withColumn(
        "statistics", apply_text_udf(featurize_batch, "array<float>")
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on all `with_statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels_df`.

    Class moments are aggregated in Spark, so the driver collects at most four rows regardless of training
    set size. Each class covariance is shrunk toward the pooled within-class covariance by `pooling`, then
    toward the diagonal matrix of overall variances by `shrinkage`.

    Null ids, null or conflicting labels and texts with no words are ignored, and labels are deduplicated.
    If either class has no examples, every text with at least one word scores the smoothed fraction of good
    examples, which is 0.5 when there are no examples at all.
    """
    moments = _compute_class_moments(features_df, labels_df)
    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), p)
                for p in log_priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    within_class_cov = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    gaussians = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended_cov = (1 - pooling) * covariance + pooling * within_class_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )
        gaussians.append(
            Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)), log_prior)
        )
    return QualityModel(*gaussians)


def _compute_class_moments(features_df: DataFrame, labels_df: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the examples of each class."""
    doc_labels_df = aggregate(
        labels_df.filter("quality IN (0, 1)"),
        ["doc_id"],
        label="min(quality)",
        other="max(quality)",
    )
    # Flag texts with no words instead of filtering them: predicate pushdown would compute the statistics twice.
    vectors_df = features_df.selectExpr(
        "doc_id", "statistics[0] > 0 AS worded", "concat(array(1D), statistics) AS x"
    )
    train_df = vectors_df.join(doc_labels_df.filter("label = other"), "doc_id")
    upper_indices = list(combinations_with_replacement(range(len(STATISTICS) + 1), 2))
    sum_exprs = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in upper_indices)
    totals_df = aggregate(train_df, ["label", "worded"], sums=f"array({sum_exprs})")

    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    rows, columns = np.transpose(upper_indices)
    for label, has_words, values in totals_df.collect():
        if has_words:
            moments[int(label), rows, columns] = moments[int(label), columns, rows] = (
                values
            )
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_statistics(batch: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text, taking log1p of sizes and square roots of per-word rates."""
    texts = Ragged.of_texts(batch)
    words = word_hashes(lower_ascii(texts))
    n_words = words.lengths
    smoothed_n_words = n_words + _PRIOR_WORDS

    def count_chars(characters: str) -> np.ndarray:
        return texts.count(
            np.logical_or.reduce([texts.values == byte for byte in characters.encode()])
        )

    is_stop_word = np.isin(
        words.values, np.array([hash_word(word) for word in STOP_WORDS], np.uint64)
    )
    is_consecutive_repeat = (words.values[1:] == words.values[:-1]) & (
        np.diff(words.owners()) == 0
    )
    sizes = [
        n_words,
        (texts.lengths + _PRIOR_WORDS * _PRIOR_WORD_BYTES) / smoothed_n_words,
        smoothed_n_words / (count_chars("\n") + 1),
    ]
    counts = [
        words.count(is_stop_word) + _PRIOR_WORDS * _PRIOR_STOP_WORD_RATE,
        count_chars(SYMBOLS),
        count_chars(".,;:!?"),
        texts.count(is_ascii_upper(texts.values)),
        count_chars("0123456789"),
        _count_duplicates(words),
        words.count(is_consecutive_repeat),
        _count_duplicates(shingle_hashes(words, 3)),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(counts / smoothed_n_words)]).T.astype(
        np.float32
    )


def _count_duplicates(hashes: Ragged) -> np.ndarray:
    """Count duplicate values per row, excluding first occurrences, using a single sort for all rows."""
    row_bits = len(hashes).bit_length()
    keys = np.sort(
        (hashes.owners().astype(np.uint64) << (64 - row_bits))
        | (hashes.values >> row_bits)
    )
    return hashes.count(keys[1:] == keys[:-1])
