"""Shared steps for operators on embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_keys(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles, and two keys that only equal vectors share."""
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .withColumn("key_a", F.xxhash64("embedding")).withColumn("key_b", F.xxhash64(F.lit(1), "embedding")))


def usable(vectors: DataFrame) -> DataFrame:
    """:func:`with_keys` without vectors that are null, zero, or hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return with_keys(vectors).filter(finite & F.exists("embedding", lambda x: x != 0))


def row_counts(vectors: DataFrame) -> dict[int, int]:
    """How many rows there are of each number of components."""
    return {row["size"]: row["count"] for row in vectors.groupBy(F.size("embedding").alias("size")).count().collect()}


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of :func:`matrix` at length one. None of them may be zero."""
    vectors = matrix(column)
    vectors = vectors / np.abs(vectors).max(1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
