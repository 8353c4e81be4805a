"""Test grid-accelerated product quantisation against brute-force nearest-centroid search."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from buildtally.llm import queries
from buildtally.llm.vector_codes import (
    GridSearch,
    QuantisationConfig,
    compress_vectors,
    train_codebooks,
)
from buildtally.llm.vectors import filter_valid_vectors
from tests.llm.corpus import table
from tests.llm.embeddings import (
    make_embeddings_table,
    make_embeddings_df,
    make_invalid_rows,
    make_valid_rows,
)
from tests.support import sort_rows, rows


def reference_nearest_centroids(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(input_rows, num_subspaces=8, num_centroids=16, iterations=6):
    ids, vectors, labels = zip(
        *sorted(input_rows, key=lambda row: (row[0] is None, row[:2]))
    )
    codes, errors, codebook_values = [], 0, []
    for points in np.split(
        np.floor(np.array(vectors) * 4096).astype(int), num_subspaces, axis=1
    ):
        codebook = points[:num_centroids].copy()
        for _ in range(iterations):
            nearest, _ = reference_nearest_centroids(points, codebook)
            for centroid_id in set(nearest):
                codebook[centroid_id] = points[nearest == centroid_id].sum(
                    axis=0
                ) // np.sum(nearest == centroid_id)
        nearest, distances = reference_nearest_centroids(points, codebook)
        codes = [*codes, nearest]
        errors = errors + distances
        codebook_values = [*codebook_values, *codebook.flat]
    label_errors = Counter()
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for label, error in zip(labels, errors):
        label_errors[label] += error
    records = zip(ids, np.transpose(codes).tolist(), errors, labels)
    return sort_rows(
        (vec_id, bytes(code).hex(), error, label_errors[label], digest)
        for vec_id, code, error, label in records
    )


@pytest.mark.parametrize("cell_width", [None, 1, 2, 5, 1000])
def test_grid_search_matches_brute_force_including_ties(cell_width):
    rng = np.random.default_rng(1)
    centroids = np.tile(rng.integers(-6, 7, (8, 3)), (2, 1))
    search = GridSearch(centroids, cell_width, cache_bytes=20_000)
    for points in rng.integers(-9, 10, (5, 700, 3)):
        assert np.array_equal(
            search.nearest(points), reference_nearest_centroids(points, centroids)
        )


def test_grid_search_caches_cells_and_prunes_candidates(monkeypatch):
    visited, original = [], GridSearch._undominated
    monkeypatch.setattr(
        GridSearch,
        "_undominated",
        lambda self, cells: visited.extend(cells) or original(self, cells),
    )
    rng = np.random.default_rng(2)
    search = GridSearch(rng.integers(0, 1000, (64, 2)), 100)
    points = rng.integers(0, 1000, (5000, 2))
    candidate_counts = [
        len(search.candidates(batch).flatten()) for batch in np.split(points, 2)
    ]
    assert len(visited) == 100 and sum(candidate_counts) < 64 * len(points) / 6


@pytest.mark.parametrize(
    "usable", [make_valid_rows(), make_valid_rows()[:3], []], ids=["odd", "few", "none"]
)
def test_edge_case_codes_match_brute_force(spark, tmp_path, usable):
    input_rows = [*make_invalid_rows(), *reversed(usable)] if usable else []
    pq.write_table(make_embeddings_table(input_rows), tmp_path / "embeddings.parquet")
    assert rows(queries.embedding_codes(spark, str(tmp_path))) == (
        reference_codes(usable) if usable else []
    )


def test_reported_error_matches_squared_reconstruction_error(spark):
    vectors = filter_valid_vectors(
        make_embeddings_df(spark, make_valid_rows(dimensions=7))
    )
    codebooks = train_codebooks(
        vectors, QuantisationConfig(parts=3, entries=40, rounds=1, scale=100)
    )
    codes = compress_vectors(vectors, codebooks, keep=("embedding",))
    for original, error, decoded in codes.select(
        "embedding", "error", codebooks.decode(col("code"))
    ).collect():
        assert np.sum(
            (np.floor(np.multiply(original, 100)) - np.multiply(decoded, 100)) ** 2
        ) == pytest.approx(error)


def test_rejects_oversized_codebook_and_scaling_overflow():
    with pytest.raises(ValueError, match="entries"):
        QuantisationConfig(entries=257)
    with pytest.raises(OverflowError, match="smaller"):
        QuantisationConfig().cut(np.full((1, 8), 1e30))


def test_embedding_codes_query_matches_reference(spark, corpus_dir):
    result = queries.embedding_codes(spark, corpus_dir)
    assert result.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert rows(result) == reference_codes(
        table(corpus_dir, "embeddings", "vec_id", "embedding", "label")
    )
