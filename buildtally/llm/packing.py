"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Sequences are filled one at a
time. Each step picks, among the examples that fit, the one whose demand vector has the largest weighted dot product
with the remaining capacity. A large remaining loss budget therefore favors responses, and a small one favors prompts.

Each partition is packed independently in bounded windows, with no shuffle. Token ids are little-endian
unsigned 32-bit integers, and the loss mask has one byte per token.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from buildtally.llm.arrays import (
    SLICE_BYTES,
    batch_rows,
    lengths_to_offsets,
    ranges,
    iter_rows,
    split_by_size,
    to_binary_array,
)
from buildtally.llm.documents import TEXT
from buildtally.llm.token_files import WordEncoder

ID_BYTES = 4
WINDOW_PIECES = 4096

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
        "segments": pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64()))),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)
_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.loss_mask), 1, len(self.loss_mask) - self.loss_mask.count(0)


def encode_examples(
    docs: DataFrame, encoder: WordEncoder, prompt: str = "''", end_id: int = 0
) -> DataFrame:
    """Encode each row as its `prompt`, `text` and `end_id`, returning `doc_id`, `ids` and `loss_mask`.

    `prompt` is a SQL expression. Only prompt tokens are masked out of the loss. A null prompt or text is treated
    as empty.
    """
    encode = _make_encode_transform(docs.sparkSession, encoder, end_id)
    return _select_texts(docs, prompt).mapInArrow(
        encode, "doc_id bigint, ids binary, loss_mask binary"
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    window: int = WINDOW_PIECES,
) -> DataFrame:
    """Pack examples (`doc_id`, `ids`, `loss_mask`) into sequences and return one row per sequence.

    Each row has a unique `sequence_id`, plus `n_tokens`, `loss_tokens`, `ids`, `loss_mask` and `segments`. A segment
    records its `start` and `length` in the source example, that example's total `doc_tokens`, and its `offset` in
    the sequence. A sequence is padded to the token limit unless its length is a power of two. Padding is masked
    out of the loss.

    An example is split only if it exceeds a limit on its own, and every token belongs to exactly one segment. Each
    row is a separate example, so null and duplicate `doc_id`s pass through. Examples with null or empty `ids` are
    skipped, and tokens past the end of the mask count toward the loss. Ties are broken by longest, then earliest
    example. Empty input gives empty output. Which examples are packed together depends on the input partitioning
    and `window`.
    """
    valid_examples = examples.selectExpr(
        "bigint(doc_id) AS doc_id", "ids", "loss_mask"
    ).where("ids IS NOT NULL")
    return _pack_sequences(valid_examples, _make_pack_transform(limits, pad_id, window))


def pack_texts(
    docs: DataFrame,
    encoder: WordEncoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str = "''",
    end_id: int = 0,
) -> DataFrame:
    """Fuse `encode_examples` and `pack_examples` to use one Python worker instead of two. Pads with `end_id`."""
    encode = _make_encode_transform(docs.sparkSession, encoder, end_id)
    pack = _make_pack_transform(limits, end_id, WINDOW_PIECES)
    return _pack_sequences(
        _select_texts(docs, prompt), lambda batches: pack(encode(batches))
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its `sequence_id` and its slice of the sequence's `ids`."""
    segment_ids_expr = (
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length)) AS ids"
    )
    return sequences.selectExpr("sequence_id", "ids", "inline(segments)").selectExpr(
        "* EXCEPT (ids)", segment_ids_expr
    )


def dot_product_bin_pack(
    demands: list[tuple[int, ...]], capacity: tuple[int, ...]
) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin's item indexes. Every item must fit in an empty bin.

    Dimensions are weighted by total demand, so the most constrained one has the highest weight. Items with equal
    demands are scored once.
    """
    pending_by_demand = defaultdict(list)
    for index in reversed(range(len(demands))):
        pending_by_demand[demands[index]].append(index)
    unique_demands = sorted(pending_by_demand, reverse=True)
    sizes = np.array(unique_demands, float).T.copy()
    bin_capacity = np.array(capacity, float)
    weighted_sizes = sizes * (np.sum(demands, axis=0) / bin_capacity**3)[:, None]
    has_pending = np.ones(len(unique_demands), bool)
    while has_pending.any():
        remaining_capacity = bin_capacity.copy()
        bin_items = []
        while (
            fits := has_pending & (sizes <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best = np.where(fits, remaining_capacity @ weighted_sizes, -1).argmax()
            bin_items.append(pending_by_demand[unique_demands[best]].pop())
            has_pending[best] = bool(pending_by_demand[unique_demands[best]])
            remaining_capacity -= sizes[:, best]
        yield bin_items


def _select_texts(docs: DataFrame, prompt: str) -> DataFrame:
    prompt_expr = f"make_valid_utf8(coalesce({prompt}, '')) AS prompt"
    return docs.selectExpr("bigint(doc_id) AS doc_id", prompt_expr, f"{TEXT} AS text")


def _pack_sequences(df: DataFrame, pack: _BatchTransform) -> DataFrame:
    packed = df.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    return packed.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def _make_encode_transform(
    spark: SparkSession, encoder: WordEncoder, end_id: int
) -> _BatchTransform:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_encoder = worker_cache.value.setdefault("encoder", encoder)
        for batch in batches:
            sizes = pc.add(
                pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
            ).to_numpy()
            for row_slice in split_by_size(sizes, 2 * SLICE_BYTES):
                yield _encode_batch(batch[row_slice], cached_encoder, end_id)

    # Python workers reuse broadcast values across tasks, which keeps the encoder's word cache warm.
    worker_cache = spark.sparkContext.broadcast({})
    return encode


def _make_pack_transform(
    limits: SequenceLimits, pad_id: int, window: int
) -> _BatchTransform:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for example in iter_rows(batches)
            for piece in _split_example(example, limits)
        )
        sequences = (
            _build_sequence(bin_pieces, limits, pad_id)
            for bin_pieces in _pack_pieces(pieces, limits, window)
        )
        return batch_rows(
            sequences, _SEQUENCE_SCHEMA, size=lambda sequence: len(sequence["ids"])
        )

    if min(*limits, window) < 1:
        raise ValueError("the limits and the window must be positive")
    return pack


def _encode_batch(
    docs: pa.RecordBatch, encoder: WordEncoder, end_id: int
) -> pa.RecordBatch:
    encoded, offsets = encoder.encode(pa.concat_arrays([docs["prompt"], docs["text"]]))
    starts, lengths = (
        values.reshape(2, -1).T.ravel() for values in (offsets[:-1], np.diff(offsets))
    )
    ends = lengths_to_offsets(lengths)[2::2]
    ids = np.insert(encoded[ranges(starts, lengths)].astype("<u4"), ends, end_id)
    mask = np.insert(np.repeat(np.tile(np.uint8([0, 1]), len(docs)), lengths), ends, 1)
    example_offsets = np.append(0, ends) + np.arange(len(docs) + 1)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "ids": to_binary_array(ids.view(np.uint8), ID_BYTES * example_offsets).cast(
                pa.binary()
            ),
            "loss_mask": to_binary_array(mask, example_offsets).cast(pa.binary()),
        }
    )


def _split_example(example: dict, limits: SequenceLimits) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    doc_tokens = len(example["ids"]) // ID_BYTES
    mask = (example["loss_mask"] or b"").ljust(doc_tokens, b"\x01")
    start = 0
    while start < doc_tokens:
        stop = min(start + limits.tokens, doc_tokens)
        if stop - start - mask.count(0, start, stop) > limits.loss_tokens:
            stop = start + int(
                np.flatnonzero(np.frombuffer(mask[start:stop], np.uint8))[
                    limits.loss_tokens
                ]
            )
        ids = example["ids"][ID_BYTES * start : ID_BYTES * stop]
        yield _Piece(example["doc_id"], start, doc_tokens, ids, mask[start:stop])
        start = stop


def _pack_pieces(
    pieces: Iterable[_Piece], limits: SequenceLimits, window: int
) -> Iterator[list[_Piece]]:
    """Bin-pack pieces one window at a time, carrying the bin with the fewest tokens over to the next window."""

    def pack_bins(buffer: list[_Piece]) -> list[list[_Piece]]:
        return [
            [buffer[i] for i in indexes]
            for indexes in dot_product_bin_pack(
                [piece.demand for piece in buffer], limits
            )
        ]

    buffer = []
    for count, piece in enumerate(pieces, 1):
        buffer.append(piece)
        if count % window == 0:
            buffer, *closed_bins = sorted(
                pack_bins(buffer),
                key=lambda bin_pieces: sum(len(p.ids) for p in bin_pieces),
            )
            yield from closed_bins
    if buffer:
        yield from pack_bins(buffer)


def _build_sequence(pieces: list[_Piece], limits: SequenceLimits, pad_id: int) -> dict:
    segments, n_tokens = [], 0
    for piece in pieces:
        segments.append(
            (
                piece.doc_id,
                piece.start,
                len(piece.loss_mask),
                piece.doc_tokens,
                n_tokens,
            )
        )
        n_tokens += len(piece.loss_mask)
    mask = b"".join(piece.loss_mask for piece in pieces)
    padding = 0 if n_tokens.bit_count() == 1 else limits.tokens - n_tokens
    return {
        "n_tokens": n_tokens,
        "loss_tokens": n_tokens - mask.count(0),
        "segments": segments,
        "ids": b"".join(piece.ids for piece in pieces)
        + pad_id.to_bytes(ID_BYTES, "little") * padding,
        "loss_mask": mask + bytes(padding),
    }
