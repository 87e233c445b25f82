"""Validate embedding columns and convert them to NumPy matrices for use on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, when


def finite_vector(df: DataFrame) -> Column:
    """Return ``embedding`` as ``vector``, or null if any component is null or non-finite.

    Single-precision values are upcast only inside tasks, which halves the shuffle size.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, so this comparison also catches NaN.
    is_invalid = exists(vector, lambda x: x.isNull() | (F.abs(x) >= float("inf")))
    return when(~is_invalid, vector).alias("vector")


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a list column without nulls to a dense matrix, zero-padding vectors to ``dim``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    lengths = vectors.value_lengths().to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row's largest magnitude to near 1 to avoid overflow or underflow when squaring.

    The scale factor is a power of two, so scaling is exact.
    """
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length and return them as float32."""
    matrix = rescale_rows(matrix)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
