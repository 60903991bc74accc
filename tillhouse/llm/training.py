"""Shared training utilities: label cleaning, bounded deterministic sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one `label` (0 or 1) per `id`, dropping null ids, invalid labels and ids with conflicting labels."""
    cleaned = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )
    cleaned = cleaned.filter("id IS NOT NULL AND label IN (0, 1)")
    label_ranges = cleaned.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_by_id(df: DataFrame, most: int) -> DataFrame:
    """Uniformly sample up to `most` rows by lowest `id` hash, so the result is independent of partitioning."""
    return df.orderBy(xxhash64("id")).limit(most)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def minimise_with_adam(
    gradient_func: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    least: np.ndarray | float = -np.inf,
    most: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping each weight to [`least`, `most`]."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, num_steps + 1):
        grad = gradient_func(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.clip(
            weights - learning_rate * (1 - (step - 1) / num_steps) * update, least, most
        )
    return weights
