"""Helpers for validating embedding columns and working with them as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import single_chunk

# Spark orders NaN above infinity, so one comparison excludes both.
_IS_FINITE_NONZERO = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)


def infer_dimension(df: DataFrame) -> int:
    """Return the most common dimension of the finite, nonzero embeddings. Ties go to the smaller."""
    length_counts_df = (
        df.filter(_IS_FINITE_NONZERO)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    return most_common["length"] if most_common else 1


def is_valid_embedding(dimension: int) -> str:
    """Return a SQL predicate checking that ``embedding`` is finite, nonzero and of this dimension."""
    return f"coalesce(size(embedding) = {dimension} AND {_IS_FINITE_NONZERO}, false)"


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        single_chunk(lists).flatten().to_numpy().astype(dtype).reshape(len(lists), -1)
    )


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, rescaling to avoid overflow and underflow. Rows must be nonzero."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / row_norms(vectors)[:, None]
