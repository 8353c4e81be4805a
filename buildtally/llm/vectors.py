"""Embedding validation and conversion shared by the vector operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buildtally.operators.frames import summarize

# Also rejects NaN and null elements: Spark sorts NaN above infinity, and array_contains returns null
# when there is no match and the array contains a null.
_FINITE = "NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < double('inf')"


class Vectors(NamedTuple):
    """Rows whose `embedding` arrays all have the same length and only finite components."""

    rows: DataFrame
    dimensions: int
    count: int


def filter_valid_vectors(embeddings: DataFrame) -> Vectors:
    """Drop the rows whose `embedding` is null or empty, or has a null, infinite or NaN component.

    Vectors of different lengths are not comparable, so only the most frequent length is kept, with ties going to
    the longest. Other columns are unchanged. If no row is valid, `dimensions` is 0.
    """
    finite_rows = embeddings.filter(_FINITE)
    length_counts = summarize(
        finite_rows.selectExpr("array_size(embedding) AS dimensions"),
        ["dimensions"],
        rows="count(*)",
    )
    dimensions, count = length_counts.orderBy(
        "rows", "dimensions", ascending=False
    ).first() or (0, 0)
    return Vectors(
        finite_rows.filter(f"array_size(embedding) = {dimensions}"), dimensions, count
    )


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(float, copy=False)
        .reshape(len(vectors), dimensions)
    )
