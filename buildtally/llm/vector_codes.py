"""Product quantisation: split each vector into subvectors and replace each with its nearest codebook centroid.

Nearest-centroid search uses a coarse grid. Each subvector's cell is looked up in a hash table. On a cache miss,
centroids that cannot be nearest to any point in the cell are pruned and the remaining candidates are cached.
Distances are computed only to those candidates. All arithmetic uses integers, so the codes do not depend on the
grid, row order or partitioning.

Each training iteration scans all vectors and shuffles only per-task partial sums. Encoding needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, struct

from buildtally.llm.arrays import (
    CACHE_BYTES,
    StringCache,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
)
from buildtally.llm.vectors import Vectors, to_matrix
from buildtally.operators.frames import summarize

_ENTRIES_PER_BYTE = 256
_DIFFERENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class QuantisationConfig:
    """Train `parts` codebooks of `entries` centroids for `rounds` iterations, on components `floor(scale * x)`."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= _ENTRIES_PER_BYTE:
            raise ValueError(
                f"a code needs at least one part, and 1 to {_ENTRIES_PER_BYTE} entries for each"
            )

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Scale and split vectors into integers indexed by (subspace, vector, component), zero-padding as needed."""
        scaled = np.pad(
            np.floor(vectors * self.scale),
            ((0, 0), (0, -vectors.shape[1] % self.parts)),
        )
        if (4 * np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2**63:
            raise OverflowError(
                f"at a scale of {self.scale}, squared distances exceed 64 bits; choose a smaller one"
            )
        return (
            scaled.astype(np.int64).reshape(len(scaled), self.parts, -1).swapaxes(0, 1)
        )


class GridSearch:
    """Nearest-centroid search that caches the candidate centroids for each grid cell."""

    def __init__(
        self,
        entries: np.ndarray,
        cell_width: int | None = None,
        cache_bytes: int = CACHE_BYTES,
    ):
        """`cell_width` defaults to the mean per-component standard deviation of the centroids."""
        self._entries = entries
        self._width = cell_width or max(1, int(entries.std(axis=0).mean()))
        self._remembered = StringCache(self._undominated, cache_bytes)

    def candidates(self, points: np.ndarray) -> pa.ListArray:
        """Return, for each point, the sorted indexes of the centroids that may be nearest somewhere in its cell."""
        cells = np.ascontiguousarray(points // self._width)
        return self._remembered(
            to_binary_array(
                cells.view(np.uint8).ravel(),
                cells[0].nbytes * np.arange(len(cells) + 1),
            )
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        candidate_lists = self.candidates(points)
        indexes = candidate_lists.flatten().to_numpy()
        counts = candidate_lists.value_lengths().to_numpy()
        offsets = lengths_to_offsets(counts)[:-1]
        differences = np.repeat(points, counts, axis=0) - self._entries[indexes]
        distances = _squared_norms(differences)
        min_distances = np.minimum.reduceat(distances, offsets)
        tied_indexes = np.where(
            distances == np.repeat(min_distances, counts), indexes, len(self._entries)
        )
        return np.minimum.reduceat(tied_indexes, offsets), min_distances

    def _undominated(self, cells: pa.Array) -> pa.ListArray:
        """Prune centroids whose minimum distance to a cell exceeds another centroid's maximum distance."""
        lower_bounds = (
            np.frombuffer(flatten_strings(cells)[0], np.int64).reshape(
                -1, 1, self._entries.shape[1]
            )
            * self._width
        )
        below = lower_bounds - self._entries
        above = self._entries - (lower_bounds + self._width - 1)
        min_distances = _squared_norms(np.maximum(np.maximum(below, above), 0))
        max_distances = _squared_norms(np.minimum(below, above))
        is_candidate = min_distances <= max_distances.min(axis=1, keepdims=True)
        return to_list_array(
            np.nonzero(is_candidate)[1], lengths_to_offsets(is_candidate.sum(axis=1))
        )


class _Assignments(NamedTuple):
    """Subvectors, nearest centroid indexes and squared distances, each indexed by (subspace, vector)."""

    parts: np.ndarray
    indexes: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids indexed by (subspace, centroid, component), for vectors of length `dimensions`."""

    entries: np.ndarray
    dimensions: int
    settings: QuantisationConfig

    def encode(self, embedding: Column) -> Column:
        """Encode a valid vector as a struct of `code` (one byte per subvector) and squared `error` in scaled units."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, indexes, distances in self._assign(batches):
                offsets = len(indexes) * np.arange(indexes.shape[1] + 1)
                codes = to_binary_array(
                    indexes.T.astype(np.uint8).ravel(), offsets
                ).cast(pa.binary())
                yield pa.StructArray.from_arrays(
                    [codes, pa.array(distances.sum(axis=0))], ["code", "error"]
                )

        return arrow_udf(encode, "struct<code: binary, error: bigint>")(embedding)

    def decode(self, code: Column) -> Column:
        """Reconstruct an approximate vector from its code, in the original units."""

        def decode(codes: pa.Array) -> pa.Array:
            indexes = flatten_strings(codes)[0].reshape(len(codes), self.settings.parts)
            scaled = self.entries[np.arange(self.settings.parts), indexes].reshape(
                len(codes), -1
            )[:, : self.dimensions]
            offsets = pa.array(self.dimensions * np.arange(len(codes) + 1), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, (scaled / self.settings.scale).ravel()
            )

        return arrow_udf(decode, "array<double>")(code)

    def improved(self, vectors: DataFrame) -> "Codebooks":
        """Run one k-means iteration, moving each centroid to its cluster's floored mean. Unused ones are unchanged."""
        shape = (*self.entries.shape[:2], self.entries.shape[2] + 1)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra trailing component counts the assigned subvectors.
            sums = np.zeros(shape, np.int64)
            for subvectors, indexes, _ in self._assign(
                batch["embedding"] for batch in batches
            ):
                with_counts = np.pad(
                    subvectors, ((0, 0), (0, 0), (0, 1)), constant_values=1
                )
                np.add.at(
                    sums, (np.arange(len(subvectors))[:, None], indexes), with_counts
                )
            yield pa.record_batch(
                {"place": np.arange(sums.size), "amount": sums.ravel()}
            )

        partial_sums = vectors.select("embedding").mapInArrow(
            compute_partial_sums, "place bigint, amount bigint"
        )
        totals = np.zeros(shape, object)
        for flat_index, total in summarize(
            partial_sums, ["place"], total="sum(CAST(amount AS DECIMAL(38)))"
        ).collect():
            totals.flat[flat_index] = int(total)
        sums, counts = totals[..., :-1], totals[..., -1:]
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        return Codebooks(centroids.astype(np.int64), self.dimensions, self.settings)

    def _assign(self, batches: Iterator[pa.Array]) -> Iterator[_Assignments]:
        searches = [
            GridSearch(centroids, cache_bytes=2 * CACHE_BYTES // len(self.entries))
            for centroids in self.entries
        ]
        for batch in batches:
            chunk_size = max(1, _DIFFERENCES_PER_BATCH // self.entries[0].size)
            for start in range(0, len(batch), chunk_size):
                subvectors = self.settings.cut(
                    to_matrix(batch.slice(start, chunk_size), self.dimensions)
                )
                matches = [
                    search.nearest(points)
                    for search, points in zip(searches, subvectors)
                ]
                yield _Assignments(subvectors, *map(np.array, zip(*matches)))


def train_codebooks(
    vectors: Vectors, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Train codebooks with k-means over all vectors, seeded from those with the smallest `vec_id`s.

    Null IDs sort last, and ties are broken by embedding. Rows are not deduplicated. With fewer vectors than
    `config.entries`, each codebook has one centroid per vector. Empty input produces empty codebooks.
    """
    seeds = (
        vectors.rows.orderBy(asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .take(config.entries)
    )
    if not seeds:
        return Codebooks(np.zeros((0, 0, 0), np.int64), 0, config)
    centroids = config.cut(np.array([seed.embedding for seed in seeds], float))
    codebooks = Codebooks(centroids, vectors.dimensions, config)
    for _ in range(config.rounds):
        codebooks = codebooks.improved(vectors.rows)
    return codebooks


def compress_vectors(
    vectors: Vectors, codebooks: Codebooks, keep: tuple[str, ...] = ("vec_id",)
) -> DataFrame:
    """Return each row's `keep` columns, `code` and `error`. Rows are encoded independently, regardless of ID."""
    encoded = vectors.rows.select(
        struct(*keep).alias("kept"), codebooks.encode(col("embedding")).alias("encoded")
    )
    return encoded.select("kept.*", "encoded.*")


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
