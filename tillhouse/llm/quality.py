"""A text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

It trains on trusted (positive) documents and unlabelled documents, an unknown fraction of which are also positive. That
fraction, the class prior, is estimated first (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). The
negative risk is then the loss on unlabelled text minus the prior times the loss on trusted text, clamped at zero
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Both steps need only means over the unlabelled documents, which are computed on the full corpus. Each mean takes one
pass over the document statistics, so Newton's method is used to keep the number of passes low.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import GOLDEN_GAMMA, to_list_array, expand_runs, run_offsets
from tillhouse.llm.texts import hash_words, map_texts, text_bytes
from tillhouse.llm.training import sample_by_id, sigmoid
from tillhouse.runtime import materialize, scratch_scope

# A SumFn sums per-row values over a block of rows. A MeanFn takes a SumFn and averages those values over all rows.
SumFn = Callable[[np.ndarray], np.ndarray]
MeanFn = Callable[[SumFn], np.ndarray]

# Byte classes whose ratios are used as features. The remaining ASCII symbols and control bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
    b"|<>{}\\",
)
_WEIGHT_DECAY = 1e-3
_TOLERANCE = 1e-8
_BLOCK_ROWS = 1024
# Per-block contributions to a mean are summed as integer multiples of this unit, so the result is order-independent.
_FIXED_POINT_UNIT = 2.0**-48


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    class_table = np.full(256, len(_BYTE_CLASSES), np.int32)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        class_table[list(class_bytes)] = class_id
    data, offsets = text_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    sizes = np.diff(offsets)
    bins = np.repeat(
        np.arange(len(texts), dtype=np.int32) * num_classes, sizes
    ) + class_table.take(data)
    return (
        np.bincount(bins, minlength=num_classes * len(texts)).reshape(-1, num_classes)
        / np.maximum(sizes, 1)[:, None]
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the count of its most frequent hash."""
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    runs = run_offsets(text_ids, hashes)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, text_ids[runs[:-1]], np.diff(runs))
    return np.bincount(text_ids[runs[:-1]], minlength=len(max_counts)), max_counts


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per full text.

    The columns are the square roots of the byte class and repetition ratios, followed by log-scaled lexical diversity,
    bytes per word and word count.
    """
    words, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    text_ids, positions = expand_runs(word_counts)
    lag1, lag2 = (np.where(positions >= lag, np.roll(words, lag), 0) for lag in (1, 2))
    adjacent_repeats = np.bincount(text_ids[words == lag1], minlength=len(texts))
    distinct_trigrams, _ = _distinct_and_max_counts(
        (lag2 * GOLDEN_GAMMA + lag1) * GOLDEN_GAMMA + words, offsets, text_ids
    )
    distinct_words, max_counts = _distinct_and_max_counts(words, offsets, text_ids)
    repeats = np.column_stack(
        [
            adjacent_repeats,
            word_counts - distinct_trigrams,
            np.maximum(max_counts - 1, 0),
        ]
    )
    return np.column_stack(
        [
            np.sqrt(_byte_class_ratios(texts)),
            np.sqrt(repeats / np.maximum(word_counts, 1)[:, None]),
            np.log(distinct_words + 2) / np.log(word_counts + 2),
            np.log((np.diff(text_bytes(texts)[1]) + 1) / (word_counts + 1)),
            np.log1p(word_counts),
        ]
    )


def _deviation_features(
    statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return each statistic's log-scaled deviation above and below the typical trusted range, plus a bias term."""
    z_scores = (statistics - mean) / scale
    return np.column_stack(
        [
            np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)),
            np.ones(len(z_scores)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on deviations from trusted text. `prior` is the estimated fraction of good documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        features = _deviation_features(text_statistics(texts), self.centre, self.spread)
        return pa.array(sigmoid((features * self.weights).sum(axis=1)))


def _logistic_loss_terms(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed logistic loss with `rows` as negatives, followed by its gradient and flattened Hessian."""
    logits = rows @ weights
    probabilities = sigmoid(logits)
    hessian = (rows.T * (probabilities * (1 - probabilities))) @ rows
    return np.hstack(
        [np.logaddexp(0, logits).sum(), probabilities @ rows, hessian.ravel()]
    )


def _l2_penalty_terms(weights: np.ndarray) -> np.ndarray:
    return _WEIGHT_DECAY * np.hstack(
        [weights @ weights / 2, weights, np.eye(len(weights)).ravel()]
    )


def _newton_step(losses: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Return the step minimising the maximum of one or two quadratic loss approximations, and the predicted decrease.

    This is the Newton step for a convex combination of the losses, with the mixing weight found by bisection.
    """
    values = losses[:, 0]
    gradients = losses[:, 1 : width + 1]
    hessians = losses[:, width + 1 :]
    low, high = 0.0, 1.0
    for _ in range(50):
        alpha = (low + high) / 2
        gradient, hessian = (
            (1 - alpha) * terms[0] + alpha * terms[-1]
            for terms in (gradients, hessians)
        )
        step = -np.linalg.solve(hessian.reshape(width, width), gradient)
        predicted = (
            values + gradients @ step + hessians @ np.outer(step, step).ravel() / 2
        )
        low, high = (alpha, high) if predicted[-1] > predicted[0] else (low, alpha)
    return step, values.max() - predicted.max()


def _minimise_max_loss(
    loss_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> np.ndarray:
    """Find the weights minimising the maximum of one or two convex losses, each in `_logistic_loss_terms` format."""
    weights = np.zeros(width)
    losses = loss_fn(weights)
    step, decrease = _newton_step(losses, width)
    while decrease > _TOLERANCE:
        trial_losses = loss_fn(weights + step)
        if trial_losses[:, 0].max() <= losses[:, 0].max() - decrease / 100:
            weights, losses = weights + step, trial_losses
            step, decrease = _newton_step(losses, width)
        else:
            step, decrease = step / 2, decrease / 2
    return weights


def estimate_prior(positive: np.ndarray, unlabelled_mean: MeanFn, count: int) -> float:
    """Estimate the fraction of positives among the `count` unlabelled rows using best-bin estimation.

    Rows are ranked by a positive-versus-unlabelled classifier. At a threshold that excludes all negatives, the ratio of
    the unlabelled to the positive tail fraction equals the prior. The threshold with the lowest upper confidence bound
    on that ratio is used.
    """

    def compute_losses(weights: np.ndarray) -> np.ndarray:
        positive_loss = _logistic_loss_terms(-positive, weights) / len(positive)
        return np.array(
            [
                positive_loss
                + unlabelled_mean(partial(_logistic_loss_terms, weights=weights))
                + 10 * _l2_penalty_terms(weights)
            ]
        )

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(thresholds, (rows * weights).sum(axis=1), "right"),
            minlength=len(thresholds) + 1,
        )

    weights = _minimise_max_loss(compute_losses, positive.shape[1])
    thresholds = np.sort((positive * weights).sum(axis=1))
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - np.cumsum(unlabelled_mean(compute_histogram))[:-1]
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * num_rows)) for num_rows in (len(positive), count)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 1.0)
    )


def fit_non_negative_risk(
    positive: np.ndarray, unlabelled_mean: MeanFn, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss."""

    def compute_losses(weights: np.ndarray) -> np.ndarray:
        positive_risk = prior * _logistic_loss_terms(-positive, weights) / len(
            positive
        ) + _l2_penalty_terms(weights)
        unlabelled_risk = unlabelled_mean(
            partial(_logistic_loss_terms, weights=weights)
        )
        negative_risk = unlabelled_risk - prior * _logistic_loss_terms(
            positive, weights
        ) / len(positive)
        return np.array([positive_risk, positive_risk + negative_risk])

    return _minimise_max_loss(compute_losses, positive.shape[1])


def _fit_pu_model(
    positive: np.ndarray, statistics_mean: MeanFn, count: int, prior: float | None
) -> QualityModel:
    if not len(positive) or not count:
        width = positive.shape[1]
        return QualityModel(
            np.zeros(width), np.ones(width), np.zeros(2 * width + 1), 0.5
        )
    mean = positive.mean(axis=0)
    scale = positive.std(axis=0) + 0.02

    def unlabelled_mean(sum_fn: SumFn) -> np.ndarray:
        return statistics_mean(
            lambda rows: sum_fn(_deviation_features(rows, mean, scale))
        )

    positive = _deviation_features(positive, mean, scale)
    prior = estimate_prior(positive, unlabelled_mean, count) if prior is None else prior
    return QualityModel(
        mean, scale, fit_non_negative_risk(positive, unlabelled_mean, prior), prior
    )


def fit_from_statistics(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model on rows from `text_statistics`. If either input is empty, the model scores every text 0.5."""
    return _fit_pu_model(
        positive,
        lambda sum_fn: sum_fn(unlabelled) / len(unlabelled),
        len(unlabelled),
        prior,
    )


def _block_means(
    blocks: DataFrame, count: int, width: int, sum_fn: SumFn
) -> np.ndarray:
    """Compute means over the `count` rows of statistics in `blocks`, collecting only one partial sum per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = (
            sum_fn(block.values.to_numpy().reshape(-1, width))
            for batch in batches
            for block in batch["block"]
        )
        total = sum(
            np.rint(block_sum / count / _FIXED_POINT_UNIT).astype(np.int64)
            for block_sum in sums
        )
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    partition_totals = blocks.mapInArrow(sum_partition, "total binary").collect()
    return (
        sum(np.frombuffer(total, np.int64) for (total,) in partition_totals)
        * _FIXED_POINT_UNIT
    )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model using the documents whose ids are in `trusted` as positives and all of `docs` as unlabelled data.

    At most `max_examples` trusted documents are sampled, and only their statistics are collected to the driver. The
    unlabelled set includes documents with null ids, and duplicate rows count once. `prior` is the fraction of good
    documents, if known.
    """
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    trusted_ids = (
        texts_df.select("id")
        .join(trusted.select(col(id_column).alias("id")), "id", "left_semi")
        .distinct()
    )
    width = text_statistics(pa.array([""])).shape[1]

    def compute_statistics(batch: pa.Array) -> pa.Array:
        statistics = text_statistics(batch)
        return to_list_array(
            np.arange(len(batch) + 1) * statistics.shape[1], statistics.ravel()
        )

    stats_col = map_texts(compute_statistics, "text", "array<double>").alias("row")
    block_id = pmod(xxhash64("id", "row"), lit(texts_df.count() // _BLOCK_ROWS + 1))
    block_col = flatten(sort_array(collect_set(struct("id", "row")))["row"]).alias(
        "block"
    )
    with scratch_scope():
        stats_df = materialize(texts_df.select("id", stats_col))
        sampled_df = stats_df.join(
            broadcast(sample_by_id(trusted_ids, max_examples)), "id"
        )
        examples = (
            sampled_df.groupBy("id")
            .agg(F.max("row").alias("row"))
            .toArrow()
            .sort_by("id")
        )
        positive = (
            examples["row"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        )
        blocks = materialize(stats_df.groupBy(block_id).agg(block_col).select("block"))
        count = (blocks.agg(F.sum(size("block"))).first()[0] or 0) // width
        return _fit_pu_model(
            positive, partial(_block_means, blocks, count, width), count, prior
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 (higher is better), based only on each row's full text. No shuffle is required.

    Null text is scored as an empty string. All rows are preserved, including duplicates, and an existing `score_column`
    is overwritten.
    """
    return docs.withColumn(score_column, map_texts(model.score, text_column, "double"))
