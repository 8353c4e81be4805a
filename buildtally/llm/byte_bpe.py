"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Texts are pre-tokenized into pieces by `splitting`. A task merges a piece the first time it occurs and then serves
its ids from a cache. Each token carries its starting byte offset, which maps any token range back to the text and
lets the decoder validate token positions. No shuffle is required.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from buildtally.llm.arrays import (
    StringCache,
    make_batched_udf,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
)
from buildtally.llm.documents import TEXT
from buildtally.llm.splitting import BYTE_LEVEL, Splitter

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"
_NO_TOKEN = np.iinfo(np.int32).max
# Vectorized merging takes quadratic time in the piece length, so longer pieces use a heap.
_MAX_VECTORIZED_LENGTH = 48


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pair_ranks = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._ranks = ranks
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._token_lengths = np.diff(flatten_strings(self._tokens)[1])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(pair_ranks, np.int64)
        self._pair_ids = np.array([*pair_ranks.values(), _NO_TOKEN])
        self._splitter = Splitter(BYTE_LEVEL)
        self._ids_of = StringCache(self._merge)

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and their starting byte offsets for each text."""
        pieces = self._splitter.split(texts)
        ids_per_piece = self._ids_of(pieces.values)
        ids = ids_per_piece.flatten().to_numpy()
        row_offsets = ids_per_piece.offsets.to_numpy()[pieces.text_offsets]
        return to_list_array(ids, row_offsets), _to_relative_offsets(
            lengths_to_offsets(self._token_lengths[ids]), row_offsets
        )

    def decode(self, ids: pa.Array, offsets: pa.Array | None = None) -> pa.Array:
        """Decode each list of ids to bytes. Raises if an id is unknown or a token does not start at its offset."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        data, byte_offsets = flatten_strings(tokens)
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        if offsets is not None and not offsets.flatten().equals(
            _to_relative_offsets(byte_offsets, row_offsets).flatten()
        ):
            raise ValueError(
                "the tokens do not fit their offsets; were they encoded with another vocabulary?"
            )
        return to_binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, collecting them in a buffer with one slot per input byte."""
        data, offsets = flatten_strings(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN)
        needs_merge = ids[starts] == _NO_TOKEN
        short_mask = needs_merge & (lengths <= _MAX_VECTORIZED_LENGTH)
        long_mask = needs_merge & (lengths > _MAX_VECTORIZED_LENGTH)
        self._merge_in_step(data, starts[short_mask], lengths[short_mask], ids)
        for start, length in zip(starts[long_mask], lengths[long_mask]):
            merged_ids = self._merge_by_heap(data[start : start + length].tobytes())
            ids[start : start + len(merged_ids)] = merged_ids
        has_token = ids != _NO_TOKEN
        return to_list_array(ids[has_token], lengths_to_offsets(has_token)[offsets])

    def _merge_in_step(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges, writing the results to `ids` in place.

        Pieces with the same token count form a matrix. Each row merges its lowest-ranked pair and moves to the
        next matrix, which is one column narrower.
        """
        max_width = lengths.max(initial=0)
        tokens = np.empty((0, max_width), np.int64)
        row_starts = starts[:0]
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            tokens = np.vstack(
                [tokens, self._byte_ids[data[new_starts[:, None] + columns]]]
            )
            row_starts = np.append(row_starts, new_starts)
            pair_indices = self._pairs.get_indexer(
                (tokens[:, :-1] << 32 | tokens[:, 1:]).ravel()
            )
            merge_ranks = self._pair_ids[pair_indices].reshape(-1, width - 1)
            rows = np.arange(len(tokens))
            best_pos = merge_ranks.argmin(axis=1)
            done = merge_ranks[rows, best_pos] == _NO_TOKEN
            ids[row_starts[done, None] + columns] = tokens[done]
            tokens[rows, best_pos] = merge_ranks[rows, best_pos]
            keep_mask = (columns != best_pos[:, None] + 1) & ~done[:, None]
            tokens = tokens[keep_mask].reshape(-1, width - 1)
            row_starts = row_starts[~done]

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece using a min-heap and a linked list of token boundaries.

        A queued merge is skipped as stale if either of its boundaries has been removed.
        """
        next_boundary = {pos: pos + 1 for pos in range(len(piece) + 1)}
        prev_boundary = {pos: pos - 1 for pos in next_boundary}
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, stop: int) -> None:
            if (
                start >= 0
                and stop <= len(piece)
                and (rank := self._ranks.get(piece[start:stop])) is not None
            ):
                heapq.heappush(heap, (rank, start, stop))

        for pos in range(len(piece)):
            push_candidate(pos, pos + 2)
        while heap:
            _, start, stop = heapq.heappop(heap)
            if next_boundary.get(next_boundary.get(start)) == stop:
                del next_boundary[next_boundary[start]]
                next_boundary[start], prev_boundary[stop] = stop, start
                push_candidate(prev_boundary[start], stop)
                push_candidate(start, next_boundary[stop])
        return [
            self._ranks[piece[start:stop]]
            for start, stop in next_boundary.items()
            if start < len(piece)
        ]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids` and `token_offsets` (each token's starting byte).

    With `round_trip`, the ids are also decoded in the same pass into the binary column `decoded`.
    Null or empty text yields no tokens. Special tokens such as `<|endoftext|>` are treated as ordinary text. Rank
    ties are broken by merging the leftmost pair first. Rows are processed independently, so null ids and duplicate
    rows pass through, and empty input gives empty output. Task memory is proportional to the task's longest text.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        columns = {"token_ids": ids, "token_offsets": offsets}
        if round_trip:
            columns["decoded"] = codec.decode(ids, offsets)
        return pa.record_batch(columns).to_struct_array()

    encode_udf = make_batched_udf(
        encode, f"{_ENCODED_SCHEMA}, decoded binary" if round_trip else _ENCODED_SCHEMA
    )
    return docs.select("doc_id", encode_udf(expr(TEXT)).alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes. A null list decodes to empty bytes.

    Fails on an unknown token id or, if the DataFrame has `token_offsets`, on an offset mismatch.
    """
    decode_udf = make_batched_udf(
        lambda rows: codec.decode(*rows.flatten()),
        "binary",
        size=lambda rows: pc.list_value_length(rows.field(0)),
    )
    input_columns = [
        name for name in ("token_ids", "token_offsets") if name in encoded_docs.columns
    ]
    return encoded_docs.select(
        "doc_id", decode_udf(struct(*input_columns)).alias("decoded")
    )


def _to_relative_offsets(byte_offsets: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    return to_list_array(
        byte_offsets[:-1]
        - np.repeat(byte_offsets[row_offsets[:-1]], np.diff(row_offsets)),
        row_offsets,
    )
