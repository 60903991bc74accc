"""Utilities for reading embeddings as Spark DataFrames and as NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.llm.arrays import expand_runs
from tillhouse.operators.projection import aggregate, with_columns
from tillhouse.runtime import materialize

# A 128-bit hash used to find identical vectors without shuffling the vectors themselves.
FINGERPRINT = "struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b)"
_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one row per `id`, with `vector` set to null unless it is finite, non-zero and has no null elements.

    For duplicate ids, the greatest valid vector is kept. A null id always gets a null vector. Only the ids are
    shuffled to detect duplicates, so vectors with unique ids stay in their partitions.
    """
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    vectors = with_columns(
        vectors, vector=f"if(id IS NOT NULL AND {_IS_VALID_VECTOR}, vector, NULL)"
    )
    duplicate_ids = materialize(
        aggregate(vectors, "id", rows="count(*)")
        .filter("rows > 1")
        .selectExpr("id AS repeated")
    )
    if duplicate_ids.isEmpty():
        return vectors
    unique_df, duplicates_df = (
        vectors.join(duplicate_ids, expr("id <=> repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return materialize(
        unique_df.union(aggregate(duplicates_df, "id", vector="max(vector)"))
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding any shorter than `dimensions`."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dimensions:
        return values.reshape(len(vectors), dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[expand_runs(vectors.value_lengths().to_numpy())] = values
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to roughly unit magnitude to prevent overflow, using a power of two so the scaling is exact."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def inner_products(
    matrix: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of pairs of rows, summing from the first component to the last.

    Rounding in matrix multiplication depends on operand shape. A fixed summation order gives the same result in any task.
    """
    chunk_size = max(1, (1 << 17) // matrix.shape[1])
    products = np.empty(len(left_idx))
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.cumsum(
            matrix[left_idx[chunk]] * matrix[right_idx[chunk]], axis=1
        )[:, -1]
    return products + 0.0
