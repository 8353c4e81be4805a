"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference (PFOR) blocks.

The stream is split at document boundaries into segments of about 65,000 ids. Each row of the `segments` table holds
one segment: its `blocks` (see `pfor`), the `block_starts` index, and the `doc_ids` and `lengths` of its documents.
Uncompressed Parquet serves only as a container, so that Spark's commit protocol handles executor loss on any file
system. Each task writes one `part` of the stream, and the `parts` table records each part's starting token offset.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from buildtally.llm import pfor
from buildtally.llm.arrays import (
    CACHE_BYTES,
    SLICE_BYTES,
    StringCache,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
    to_binary_array,
)
from buildtally.llm.documents import TEXT
from buildtally.operators.frames import ROWS_THROUGH_CURRENT, summarize
from buildtally.sinks.batches import read_committed_tables, new_version

SEGMENT_IDS = 1 << 16
_WORDS_AT_ONCE = 64
_SEGMENT = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
# Use small row groups to limit reader memory usage.
_ENVELOPE = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


class WordEncoder:
    """Wrapper around a byte-level tokenizer from the tokenizers library that caches token ids per distinct word.

    Texts are split only at guaranteed pre-token boundaries, so the ids match those from encoding the whole text.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_unsafe_tokens = any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
        if (
            not is_plain_byte_level
            or has_unsafe_tokens
            or any(config[name] for name in ("normalizer", "truncation", "padding"))
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
        self._tokenizer: Tokenizer | None = None
        self._ids_of = StringCache(self._encode_words, 2 * CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_strings(texts)
        is_boundary = _find_safe_boundaries(data)
        # A boundary just before the end of a text may depend on a byte from the next text, so discard it.
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(to_binary_array(data, word_offsets))
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated at safe boundaries, which halves the tokenizer's work."""
        if self._tokenizer is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        order = np.argsort(np.asarray(pc.starts_with(words, " ")), kind="stable")
        data, offsets = flatten_strings(words.take(order))
        can_concat = _find_safe_boundaries(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        texts = to_binary_array(
            data, np.union1d(offsets[::_WORDS_AT_ONCE], offsets[~can_concat])
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            map(
                encode,
                batched(texts.cast(pa.large_string()).to_pylist(), _WORDS_AT_ONCE),
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        ).take(np.argsort(order))


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: WordEncoder,
    end_id: int = 0,
    percentile: float = pfor.WIDTH_PERCENTILE,
    order_by: str = "doc_id",
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending order of the `order_by` column.

    Existing output at `path` is replaced atomically. Null or empty text produces only `end_id`, and a very long
    text produces an oversized segment. Every row is written: null sort keys come last, and ties are broken by a
    hash of the text. Empty input produces files with no segments.
    The texts are shuffled once, into at most `spark.sql.shuffle.partitions` range partitions.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        cached_encoder = worker_cache.value.setdefault("encoder", encoder)
        for batch in batches:
            for row_slice in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), 2 * SLICE_BYTES
            ):
                segments = []
                for segment in _encode_segments(
                    batch[row_slice], cached_encoder, end_id, percentile
                ):
                    segments.append(
                        {
                            "part": TaskContext.get().partitionId(),
                            "start_in_part": tokens_written,
                            **segment,
                        }
                    )
                    tokens_written += segment["n_tokens"]
                yield pa.RecordBatch.from_pylist(segments, _SEGMENT)

    spark = docs.sparkSession
    sort_cols = ["unnamed", "key"]
    # Python workers retain broadcast values between tasks, so the encoder's word cache is reused too.
    worker_cache = spark.sparkContext.broadcast({})
    key_exprs = (f"{order_by} IS NULL AS unnamed", f"{order_by} AS key")
    keyed_df = docs.selectExpr(
        *key_exprs, "bigint(doc_id) AS doc_id", f"{TEXT} AS text"
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .selectExpr("*", "xxhash64(text) AS tie")
        .sortWithinPartitions(*sort_cols, "tie")
    )
    with new_version(spark, path) as table_path:
        segments_df = sorted_df.mapInArrow(
            encode_partition, from_arrow_schema(_SEGMENT)
        )
        segments_df.write.options(**_ENVELOPE).parquet(table_path("segments"))
        part_sizes_df = summarize(
            spark.read.parquet(table_path("segments")),
            ["part"],
            n_tokens="sum(n_tokens)",
        )
        start = f"sum(n_tokens) OVER (ORDER BY part {ROWS_THROUGH_CURRENT}) - n_tokens AS part_start"
        part_sizes_df.selectExpr("part", start).write.parquet(table_path("parts"))


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read documents that overlap the token range [start, stop), by default all. Only their blocks are decoded.

    Each row has `doc_id`, `start` (token offset in the stream), `n_tokens` (including the end id), and `ids` as
    little-endian unsigned 32-bit integers.
    """
    stop = np.iinfo(np.int64).max if stop is None else stop

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_documents(segment, start, stop)

    segments_df, parts_df = read_committed_tables(spark, path, "segments", "parts")
    with_offsets_df = segments_df.join(parts_df, "part").selectExpr(
        "*", "part_start + start_in_part AS start"
    )
    overlapping_df = with_offsets_df.where(
        f"start < {stop:d} AND start + n_tokens > {start:d}"
    )
    return overlapping_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a pre-token is guaranteed to start. The first and last entries are False."""
    is_visible = data - np.uint8(0x21) < 0x5E
    is_space = data == ord(" ")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[1:-2] |= is_space[1:-1] & is_visible[2:]
    # A single newline between visible characters is its own pre-token.
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary


def _encode_segments(
    docs: pa.RecordBatch, encoder: WordEncoder, end_id: int, percentile: float
) -> Iterator[dict]:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids.astype(np.uint32), offsets[1:], end_id)
    lengths = np.diff(offsets) + 1
    offsets = lengths_to_offsets(lengths)
    for row_slice in split_by_size(lengths, SEGMENT_IDS):
        segment_tokens = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
        blocks, block_starts = pfor.pack(segment_tokens, percentile)
        yield {
            "n_tokens": len(segment_tokens),
            "doc_ids": docs["doc_id"][row_slice].to_pylist(),
            "lengths": lengths[row_slice].astype(np.int32),
            "block_starts": block_starts.astype(np.int32),
            "blocks": blocks,
        }


def _decode_documents(
    segment: pa.StructScalar, start: int, stop: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
    segment_start = segment["start"].as_py()
    start_doc = int(np.searchsorted(offsets[1:], start - segment_start, "right"))
    stop_doc = max(start_doc, int(np.searchsorted(offsets[:-1], stop - segment_start)))
    offsets = offsets[start_doc : stop_doc + 1]
    ids = pfor.unpack(
        segment["blocks"].as_py(),
        segment["block_starts"].values.to_numpy(),
        offsets[0],
        offsets[-1],
    )
    return pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values[start_doc:stop_doc],
            "start": segment_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                ids.view(np.uint8), ids.itemsize * (offsets - offsets[0])
            ).cast(pa.binary()),
        }
    )
