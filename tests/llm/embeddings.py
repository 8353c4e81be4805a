"""Small synthetic embedding tables for tests."""

from math import inf, nan

import numpy as np
import pyarrow as pa

# Names that the vector operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "code error kept encoded vector dimensions rows place part values sums whitened deviation pos col".split()


def make_valid_rows(count=120, dimensions=16, seed=0):
    """Return ids, correlated vectors and labels, including null ids and labels and duplicate ids, vectors and rows."""
    rng = np.random.default_rng(seed)
    vectors = (
        rng.normal(size=(count, dimensions))
        @ rng.normal(size=(dimensions, dimensions))
        / 8
    ).astype("f4")
    rows = [
        (3 * n - 7, vector, None if n % 5 == 0 else n % 3)
        for n, vector in enumerate(vectors.tolist())
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, rows[9][1], 1),
        (rows[1][0], rows[50][1], 2),
        (2**40, rows[2][1], None),
    ]


def make_invalid_rows(dimensions=16):
    invalid = [[0.5] * (dimensions - 1) + [value] for value in (None, nan, inf, -inf)]
    return [
        (-100 - n, vector, 0)
        for n, vector in enumerate(
            [None, [], [1.0], [0.1] * (dimensions + 8), *invalid]
        )
    ]


def make_embeddings_table(rows):
    """Create an Arrow table from `(vec_id, embedding, label)` rows, plus conflicting column names."""
    base_fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    records = [
        dict.fromkeys(CONFLICTING_COLUMNS, "extra") | dict(zip(base_fields, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(base_fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())),
    )


def make_embeddings_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(make_embeddings_table(rows)).coalesce(num_partitions)
