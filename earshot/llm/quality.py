"""Classify document quality using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed text statistics. High-quality documents cluster tightly while low-quality ones
vary widely, which per-class covariances capture and a linear decision boundary would not. Fitting needs only per-class
sums and sums of products, so it uses every labelled document and collects just a few hundred values to the driver.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    find_equal_runs,
    list_array,
    mix64,
    counts_to_segment_ids,
    segment_sums,
    window_hashes,
)
from earshot.llm.texts import Texts, Words, map_texts

KEEP_THRESHOLD = 0.3

STATISTICS = (
    "words",
    "word_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "line_break_share",
    "short_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "repeated_trigram_share",
)
_SHORT_WORD_BYTES = 3


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate hash count and maximum hash frequency, given ``counts`` hashes per text."""
    index_bits = len(counts).bit_length()
    sorted_keys = np.sort(
        counts_to_segment_ids(counts).view(np.uint64) << 64 - index_bits
        | hashes >> index_bits
    )
    run_starts, run_lengths = find_equal_runs(sorted_keys)
    doc_indices = (sorted_keys[run_starts] >> 64 - index_bits).view(np.int64)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, doc_indices, run_lengths)
    return counts - np.bincount(doc_indices, minlength=len(counts)), max_frequencies


def text_statistics(texts: Texts) -> np.ndarray:
    """Compute ``STATISTICS`` per text, using log (sizes) and arcsine square root (ratios) to stabilise variance."""
    data, words = texts.data, Words(texts)
    word_bytes = segment_sums(words.lengths, words.offsets)
    letters, upper_case, digits, punctuation, line_breaks = (
        segment_sums(mask, texts.offsets, np.int32)
        for mask in (
            ((data | 32) - ord("a") < 26) | (data > 127),
            data - ord("A") < 26,
            data - ord("0") < 10,
            (data == ord(".")) | (data == ord(",")),
            data == ord("\n"),
        )
    )
    hashes = words.hashes()
    repeated_words, max_frequencies = _count_repeats(mix64(hashes), words.counts)
    # Pad each text with two zeros so that every word starts a trigram without crossing into the next text.
    pad_positions = np.repeat(words.offsets[1:], 2)
    is_word = np.insert(np.ones(len(hashes), bool), pad_positions, False)[:-2]
    repeated_trigrams, _ = _count_repeats(
        window_hashes(np.insert(hashes, pad_positions, 0), 3)[is_word], words.counts
    )
    short_words = segment_sums(words.lengths <= _SHORT_WORD_BYTES, words.offsets)

    word_count = np.maximum(words.counts, 1)
    byte_stats = np.array(
        [
            upper_case,
            digits,
            punctuation,
            word_bytes - letters - digits - punctuation,
            line_breaks,
        ]
    )
    word_stats = np.array(
        [
            short_words,
            repeated_words,
            np.maximum(max_frequencies - 1, 0),
            repeated_trigrams,
        ]
    )
    ratios = np.vstack(
        [byte_stats / np.maximum(texts.lengths, 1), word_stats / word_count]
    )
    return np.vstack(
        [np.log1p([words.counts, word_bytes / word_count]), np.arcsin(np.sqrt(ratios))]
    ).T


class _Gaussian:
    """Multivariate Gaussian for one class. Precomputes the inverse Cholesky factor so scoring needs no linear solve."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self.whitening = np.linalg.inv(cholesky_factor).T
        self.half_log_determinant = np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matrix product, explicit sums round a row identically regardless of its position in the batch.
        whitened = sum(map(np.outer, self.whitening, (features - self.mean).T))
        squared_mahalanobis = sum(np.square(whitened))
        return -squared_mahalanobis / 2 - self.half_log_determinant


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


class QualityModel:
    """Binary classifier built from the sums of ``[1, x] * [1, x]'`` over the low- and high-quality classes.

    ``pooling`` blends each class covariance with the pooled covariance. ``shrinkage`` then shrinks it toward the
    overall feature variances, which keeps it invertible. If either class is empty, every score is the smoothed prior
    probability of high quality.
    """

    def __init__(self, moments: np.ndarray, pooling: float, shrinkage: float):
        class_counts = moments[:, 0, 0]
        self.log_prior_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
        self.classes = []
        if class_counts.all():
            means, covariances = zip(*map(_mean_and_covariance, moments))
            pooled_cov = np.average(covariances, axis=0, weights=class_counts)
            # The variance floor prevents a feature that was constant in training from dominating the score.
            variances = np.diag(
                np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-3)
            )
            for mean, class_cov in zip(means, covariances):
                blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
                self.classes.append(
                    _Gaussian(
                        mean, (1 - shrinkage) * blended_cov + shrinkage * variances
                    )
                )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each row of features."""
        log_odds = np.full(len(features), self.log_prior_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_class_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(
            batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS)),
            0,
            1.0,
            axis=1,
        )
        soft_labels = batch["good"].to_numpy()
        moments += [
            (features.T * weights) @ features
            for weights in (1 - soft_labels, soft_labels)
        ]
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on the ``text`` of documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null ids and other label values are ignored. Duplicate documents each count, and a document with conflicting labels
    is weighted in each class by its fraction of those labels. Only the features are shuffled, never the text.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )

    def extract_features(texts: Texts) -> pa.Array:
        return list_array(
            text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    soft_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
    )
    moment_sums = (
        docs.select(
            "doc_id",
            map_texts("text", extract_features, "array<double>").alias("statistics"),
        )
        .join(soft_labels, "doc_id")
        .select("statistics", "good")
        .mapInArrow(_compute_class_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value
    return QualityModel(moments, pooling, shrinkage)


def _score_column(model: QualityModel) -> Column:
    return map_texts(
        "text", lambda texts: pa.array(model.scores(text_statistics(texts))), "double"
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    The score depends only on the full ``text``, so duplicate rows get the same score. Null text is scored as empty.
    """
    return docs.withColumn("score", _score_column(model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def filter_high_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that ``with_quality`` classifies as high quality, leaving their columns unchanged."""
    return docs.filter(_score_column(model) >= threshold)
