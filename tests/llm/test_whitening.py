"""Test block-matrix whitening against an in-memory NumPy reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from buildtally.llm import queries, whitening
from buildtally.llm.vectors import filter_valid_vectors
from buildtally.llm.whitening import RowBlocks, fit_whitening, whiten
from tests.llm.corpus import table
from tests.llm.embeddings import (
    make_embeddings_table,
    make_embeddings_df,
    make_invalid_rows,
    make_valid_rows,
)
from tests.support import assert_same_rows, rows

TYPES = ["bigint", "int", "bigint", "bigint", "double", "double", "double"]


def reference_components(input_rows):
    ids, vectors, *_ = zip(*input_rows)
    quantised = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    deviations = ((len(ids) * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)
    u, singular_values, components = np.linalg.svd(
        quantised - quantised.mean(axis=0), full_matrices=False
    )
    whitened = (
        u
        * np.sqrt(len(ids))
        * [np.sign(max(component, key=abs)) for component in components]
    )
    explained_variance_ratio = singular_values**2 / np.sum(singular_values**2)
    return [
        (
            vec_id,
            index + 1,
            len(ids),
            deviation,
            float(value),
            float(explained_variance_ratio[index]),
            0.0,
        )
        for vec_id, deviation, values in zip(ids, deviations, whitened)
        for index, value in enumerate(values[:32])
    ]


def run_whitening(spark, data_dir, input_rows):
    pq.write_table(make_embeddings_table(input_rows), data_dir / "embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(data_dir))
    assert [dtype for _, dtype in result.dtypes] == TYPES
    return rows(result)


def test_edge_case_whitening_matches_reference(spark, tmp_path):
    actual = run_whitening(spark, tmp_path, [*make_invalid_rows(), *make_valid_rows()])
    assert_same_rows(actual, reference_components(make_valid_rows()))


def test_fits_and_whitens_unseen_vectors_with_small_blocks_and_multiple_slabs(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "BLOCKS_PER_SLAB", 10)
    train_rows = make_valid_rows(dimensions=6)
    test_rows = make_valid_rows(dimensions=6, seed=1)[:100]
    dfs = (
        make_embeddings_df(spark, input_rows) for input_rows in (train_rows, test_rows)
    )
    train_blocks, test_blocks = (
        RowBlocks.of(filter_valid_vectors(df), block_values=42) for df in dfs
    )
    assert train_blocks.height == 7 and len(list(test_blocks._slabs())) > 1

    model = fit_whitening(train_blocks, components=4)
    vectors = np.array([vector for _, vector, _ in train_rows])
    assert np.cov((vectors @ model.matrix).T, bias=True) == pytest.approx(np.eye(4))
    expected = [
        (vec_id, pytest.approx((vector - vectors.mean(axis=0)) @ model.matrix))
        for vec_id, vector, _ in test_rows
    ]
    assert rows(whiten(test_blocks, model).rows()) == expected


def test_zero_variance_component_maps_to_zero(spark, tmp_path):
    actual = run_whitening(spark, tmp_path, [(1, [0.0, 0.5], 0), (2, [1.0, 0.5], 0)])
    first_component = [(1, 1, 2, 4096, -1.0, 1.0, 1.0), (2, 1, 2, 4096, 1.0, 1.0, 1.0)]
    assert_same_rows(
        actual,
        [*first_component, *((vec_id, 2, 2, 4096, 0.0, 0.0, 1.0) for vec_id in (1, 2))],
    )


def test_empty_input(spark, tmp_path):
    assert run_whitening(spark, tmp_path, []) == []


def test_whitened_embeddings_query_matches_reference(spark, corpus_dir):
    result = queries.whitened_embeddings(spark, corpus_dir)
    assert result.columns == [
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    ]
    assert_same_rows(
        rows(result),
        reference_components(table(corpus_dir, "embeddings", "vec_id", "embedding")),
    )
