"""Test sequence packing against a reference heuristic and check round trips. Prompts are synthetic."""

from collections import defaultdict
from fractions import Fraction
from random import Random
from zlib import crc32

import numpy as np
import pytest

from buildtally.llm import queries
from buildtally.llm.documents import tokenizer_file
from buildtally.llm.packing import (
    SequenceLimits,
    dot_product_bin_pack,
    encode_examples,
    pack_examples,
    explode_segments,
)
from buildtally.llm.token_files import WordEncoder
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table
from tests.llm.test_token_files import reference_token_ids
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file(queries.TRAINING_TOKENIZER))


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bins(demands, capacity):
    weights = [
        Fraction(sum(sizes), limit**3) for sizes, limit in zip(zip(*demands), capacity)
    ]
    pending, bins, residual = list(range(len(demands))), [[]], capacity

    def score(item):
        return (
            sum(
                weight * size * free
                for weight, size, free in zip(weights, demands[item], residual)
            ),
            demands[item],
        )

    while pending:
        if candidates := [
            item
            for item in pending
            if all(size <= free for size, free in zip(demands[item], residual))
        ]:
            best = max(candidates, key=score)
            pending.remove(best)
            bins[-1].append(best)
            residual = [free - size for free, size in zip(residual, demands[best])]
        else:
            bins, residual = [*bins, []], capacity
    return bins


@pytest.mark.parametrize("capacity", [(64, 4, 32), (64, 64, 64), (128, 2, 32)])
def test_bin_packing_matches_reference(capacity):
    rng = Random(3)
    demands = [
        (tokens, 1, rng.randint(0, min(tokens, 32)))
        for tokens in rng.choices(range(1, 65), k=120)
    ]
    assert list(dot_product_bin_pack(demands * 2, capacity)) == reference_bins(
        demands * 2, capacity
    )


def test_examples_with_complementary_demands_share_a_sequence():
    demands = [(32, 1, 30)] * 5 + [(32, 1, 2)] * 5
    assert list(dot_product_bin_pack(demands, (64, 8, 32))) == [
        [item, item + 5] for item in range(5)
    ]


def test_instruction_packing_preserves_loss_masks_and_reaches_all_limits(
    spark, encoder
):
    rng = Random(5)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=50)
    docs = [
        (
            n,
            generate_prose(n, rng.choice([0, 1, 5, 12, 40])),
            generate_prose(-n, rng.choice([0, 2, 9])),
        )
        for n in range(300)
    ]
    examples = encode_examples(
        documents(spark, docs), encoder, prompt="nullif(source, '')", end_id=7
    )
    sequences = pack_examples(examples, limits, pad_id=9, window=40).collect()

    segments_by_doc = defaultdict(dict)
    for sequence in sequences:
        tokens = list(
            zip(
                np.frombuffer(sequence.ids, "<u4").tolist(),
                sequence.loss_mask,
                strict=True,
            )
        )
        padding = (
            0
            if sequence.n_tokens in (1, 2, 4, 8, 16, 32, 64)
            else 96 - sequence.n_tokens
        )
        assert (
            tokens[sequence.n_tokens :] == [(9, 0)] * padding
            and sum(sequence.loss_mask) == sequence.loss_tokens
        )
        for segment in sequence.segments:
            segments_by_doc[segment.doc_id][segment.start] = tokens[segment.offset :][
                : segment.length
            ]
    loads = [
        (sequence.n_tokens, len(sequence.segments), sequence.loss_tokens)
        for sequence in sequences
    ]
    assert tuple(np.max(loads, axis=0)) == limits

    _, texts, prompts = map(list, zip(*docs))
    for doc_id, (prompt_ids, response_ids) in enumerate(
        zip(reference_token_ids(prompts), reference_token_ids(texts))
    ):
        expected = [(token, 0) for token in prompt_ids] + [
            (token, 1) for token in [*response_ids, 7]
        ]
        assert [
            token
            for _, chunk in sorted(segments_by_doc[doc_id].items())
            for token in chunk
        ] == expected
        assert (len(segments_by_doc[doc_id]) == 1) == (
            len(expected) <= 96 and len(response_ids) < 50
        )


def test_edge_case_tokens_appear_in_exactly_one_segment(odd_docs, encoder):
    doc_ids, texts, _ = zip(*make_edge_case_rows())
    expected = [
        (doc_id, start, len(ids) + 1, as_bytes([*ids, 0][start : start + 1024]))
        for doc_id, ids in zip(
            doc_ids, reference_token_ids([text or "" for text in texts])
        )
        for start in range(0, len(ids) + 1, 1024)
    ]
    segments_df = explode_segments(pack_examples(encode_examples(odd_docs, encoder)))
    assert rows(segments_df, "doc_id", "start", "doc_tokens", "ids") == sort_rows(
        expected
    )


def test_skips_missing_ids_and_defaults_missing_loss_mask_to_ones(spark):
    input_rows = [
        (1, None, None),
        (2, b"", b"\x01"),
        (3, as_bytes([5, 6]), None),
        (4, as_bytes([7, 8]), b"\x00"),
    ]
    packed_df = pack_examples(
        spark.createDataFrame(
            input_rows, "doc_id int, ids binary, loss_mask binary"
        ).coalesce(1)
    )
    assert rows(packed_df, "ids", "loss_mask") == [
        (as_bytes([5, 6, 7, 8]), bytes([1, 1, 0, 1]))
    ]


def test_empty_input(no_docs, encoder):
    assert (
        rows(explode_segments(pack_examples(encode_examples(no_docs, encoder)))) == []
    )


def test_packed_documents_query_packs_each_token_once_with_little_padding(
    spark, corpus_dir
):
    doc_ids, texts = zip(*table(corpus_dir, "documents", "doc_id", "text"))
    tokens = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(doc_ids, reference_token_ids(list(texts)))
    }
    segments = rows(queries.packed_documents(spark, corpus_dir))
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens[doc_id]))
        assert checksum == crc32(as_bytes(tokens[doc_id][start : start + length]))
        doc_offsets[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*segment[5:], segment[2]) for segment in segments
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert max(seq_lengths.values()) == 1024 and sum(
        seq_lengths.values()
    ) > 0.98 * 1024 * len(seq_lengths)
