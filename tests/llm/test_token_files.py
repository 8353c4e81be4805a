"""Test PFOR block and token file round trips, and check token IDs against the tokenizers library."""

import struct
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buildtally.llm import pfor, queries, token_files
from buildtally.llm.documents import tokenizer_file
from buildtally.llm.token_files import WordEncoder, read_token_files, write_token_files
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    table,
)
from tests.support import Stop, sort_rows, rows, settings, stopping


@pytest.fixture
def encoder():
    return WordEncoder(tokenizer_file(queries.TRAINING_TOKENIZER))


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.TRAINING_TOKENIZER)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def expected_rows(docs):
    """Return the expected token file rows for documents written in the given order."""
    ids = [[*tokens, 0] for tokens in reference_token_ids([text for _, text in docs])]
    records = zip(docs, accumulate(map(len, ids), initial=0), ids)
    return [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), start, tokens in records
    ]


def test_pfor_block_layout_matches_documented_format():
    values = np.array([1000, 1001, 1002, 1003] * 32)
    values[5] = 1000 + (0x1234 << 2 | 1)
    blocks, offsets = pfor.pack(np.append(values, [7, 7]))
    first_block = (
        struct.pack("<IBBB", 1000, 2, 1, 2)
        + bytes([0b11100100] * 32)
        + bytes([5, 0x34, 0x12])
    )
    assert (blocks, offsets.tolist()) == (
        first_block + struct.pack("<IBBB", 7, 0, 0, 0),
        [0, len(first_block)],
    )


@hypothesis_settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0.1, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(
    count, typical_bits, outlier_bits, percentile, data
):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.07, outlier_bits, typical_bits)
    )
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    blocks, offsets = pfor.pack(values, percentile)
    assert pfor.unpack(blocks, offsets, 0, count).tolist() == values.tolist()
    assert (
        pfor.unpack(blocks, offsets, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_range_read_requires_only_overlapping_blocks():
    blocks, offsets = pfor.pack(np.arange(1000) ** 2)
    masked_blocks = bytes(offsets[2]) + blocks[offsets[2] : offsets[4]]
    assert (
        pfor.unpack(masked_blocks, offsets, 300, 512).tolist()
        == (np.arange(300, 512) ** 2).tolist()
    )


def test_word_encoder_matches_reference_token_ids(encoder):
    texts = generate_edge_case_texts(5000)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)
    with pytest.raises(ValueError, match="byte-level"):
        WordEncoder(tokenizer_file(queries.COUNTING_TOKENIZER))


def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, odd_docs, encoder, tmp_path
):
    def sort_key(doc):
        return (
            doc[0] is None,
            doc[0],
            int.from_bytes(xxhash.xxh64_digest(doc[1].encode(), 42), signed=True),
        )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(odd_docs, str(tmp_path), encoder)
    expected = expected_rows(
        sorted(
            ((doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()),
            key=sort_key,
        )
    )
    assert len(list(tmp_path.glob("segments/*/*.parquet"))) == 3
    assert rows(read_token_files(spark, str(tmp_path))) == sort_rows(expected)
    assert (
        rows(
            read_token_files(spark, str(tmp_path), expected[12][1] - 1, expected[30][1])
        )
        == expected[11:30]
    )


def test_mix_is_written_sorted_by_order_by_column(spark, encoder, tmp_path):
    mix = [(2, "again", "a"), (1, "once", "b"), (2, "again", "c")]
    write_token_files(
        documents(spark, mix[::-1]), str(tmp_path), encoder, order_by="source"
    )
    assert rows(read_token_files(spark, str(tmp_path))) == sorted(
        expected_rows([row[:2] for row in mix])
    )


def test_interrupted_write_preserves_files_and_empty_input_overwrites_them(
    spark, no_docs, encoder, tmp_path
):
    write_token_files(documents(spark, [(1, "old")]), str(tmp_path), encoder)
    with stopping(token_files, "summarize"), pytest.raises(Stop):
        write_token_files(documents(spark, [(2, "new")]), str(tmp_path), encoder)
    assert rows(read_token_files(spark, str(tmp_path))) == expected_rows([(1, "old")])
    write_token_files(no_docs, str(tmp_path), encoder)
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_token_file_contents_query_matches_reference(spark, corpus_dir):
    expected = [
        (*row, crc32(ids))
        for *row, ids in expected_rows(
            sorted(table(corpus_dir, "documents", "doc_id", "text"))
        )
    ]
    assert rows(queries.token_file_contents(spark, corpus_dir)) == expected
