"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between many words and a small set of landmarks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from buildtally.llm.arrays import lengths_to_offsets, ranges, split_by_size

_CHARS_PER_BATCH = 1 << 13
_KEY_BITS, _GAP_BITS = 44, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EIGENVALUE_TOLERANCE = 1e-6


class Subsequences(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format: word index, subsequence hash and weight."""

    words: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of the given `lengths`, including word boundaries.

    A subsequence may skip up to `max_gaps` characters. Each skip multiplies its weight by `decay`, so an inserted
    character weakens a match without eliminating it. Cosine similarity is raised to `degree` to suppress chance matches.
    Words too short for any subsequence are padded with spaces so that they still match themselves.
    """

    lengths: tuple[int, ...] = (6,)
    max_gaps: int = 3
    decay: float = 0.8
    degree: int = 1

    def subsequences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[slice, Subsequences]]:
        """Yield the slice and L2-normalised feature vectors for each batch of words. Cost is linear in word length."""
        min_length = min(self.lengths) - 2
        words = [word and word.ljust(min_length) for word in words]
        lengths = np.fromiter(map(len, words), np.int64) + 2
        for batch in split_by_size(lengths, _CHARS_PER_BATCH):
            yield batch, self._features(f" {'  '.join(words[batch])} ", lengths[batch])

    def _features(self, padded_text: str, lengths: np.ndarray) -> Subsequences:
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_to_word = np.repeat(np.arange(len(lengths)), lengths)
        remaining_chars = lengths_to_offsets(lengths)[char_to_word + 1] - np.arange(
            len(code_points)
        )
        packed = []
        for char_offsets in chain(
            *(
                combinations(range(1, length + self.max_gaps), length - 1)
                for length in self.lengths
            )
        ):
            starts = np.flatnonzero(remaining_chars > char_offsets[-1])
            hashes = code_points[starts] * _HASH_MULTIPLIER
            for offset in char_offsets:
                hashes = (hashes + code_points[offset:][starts]) * _HASH_MULTIPLIER
            keys = (hashes >> np.uint64(64 - _KEY_BITS)).view(np.int64)
            packed.append(
                (char_to_word[starts] << _KEY_BITS | keys) << _GAP_BITS
                | char_offsets[-1] - len(char_offsets)
            )
        packed = np.sort(np.concatenate(packed))
        is_new = np.diff(packed >> _GAP_BITS, prepend=-1) != 0
        gap_weights = (self.decay ** np.arange(self.max_gaps + 1))[
            packed & (1 << _GAP_BITS) - 1
        ]
        weights = np.bincount(np.cumsum(is_new) - 1, gap_weights)
        coords = packed[is_new] >> _GAP_BITS
        word_indices = coords >> _KEY_BITS
        norms = np.sqrt(np.bincount(word_indices, weights**2))
        return Subsequences(
            word_indices, coords & (1 << _KEY_BITS) - 1, weights / norms[word_indices]
        )


class Landmarks:
    """Landmark words for the Nystrom kernel approximation, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words = list(words)
        self._kernel = kernel
        batches = [
            features._replace(words=features.words + batch.start)
            for batch, features in kernel.subsequences(self.words or [""])
        ]
        word_indices, keys, weights = map(np.concatenate, zip(*batches))
        order = np.argsort(keys, kind="stable")
        unique_keys, self._firsts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = pd.Index(unique_keys)
        self._owners = word_indices[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of up to a few thousand rows."""
        for batch, features in self._kernel.subsequences(words):
            key_indices = self._keys.get_indexer(features.keys)
            matched = np.flatnonzero(key_indices >= 0)
            counts = self._counts[key_indices[matched]]
            query_entries = np.repeat(matched, counts)
            landmark_entries = ranges(self._firsts[key_indices[matched]], counts)
            shape = batch.stop - batch.start, len(self.words)
            flat_indices = (
                features.words[query_entries] * len(self.words)
                + self._owners[landmark_entries]
            )
            cosines = np.bincount(
                flat_indices,
                features.weights[query_entries] * self._weights[landmark_entries],
                minlength=shape[0] * shape[1],
            )
            cosines[flat_indices] = reduce(
                np.multiply, [cosines[flat_indices]] * self._kernel.degree
            )
            yield cosines.reshape(shape)

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by `coefficients`, a vector or matrix with one row per landmark."""
        products = [
            rows.astype(coefficients.dtype, copy=False) @ coefficients
            for rows in self.similarities(words)
        ]
        return np.concatenate([coefficients[:0], *products])

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix, which maps similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.combine(self.words, np.eye(len(self.words)))
        )
        above_tolerance = eigenvalues > _EIGENVALUE_TOLERANCE
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
