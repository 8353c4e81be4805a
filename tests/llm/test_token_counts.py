"""Test token counts against the tokenizers library."""

import json
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from buildtally.llm import queries, transducer
from buildtally.llm.arrays import lengths_to_offsets, prefix_scan
from buildtally.llm.documents import tokenizer_file
from buildtally.llm.token_counts import TokenCounter, count_tokens
from buildtally.llm.transducer import WORD_END, CountingTransducer
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    table,
)
from tests.support import sort_rows, rows


def reference_token_counts(texts, name=queries.COUNTING_TOKENIZER):
    encodings = Tokenizer.from_file(str(tokenizer_file(name))).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def expected_rows(docs):
    texts = [text or "" for _, text, *_ in docs]
    docs_with_counts = zip(docs, texts, reference_token_counts(texts))
    return sort_rows(
        (doc[0], len(text.encode()), count, count > 2048)
        for doc, text, count in docs_with_counts
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 8, 13])
def test_prefix_scan_preserves_operand_order(length):
    letters = np.array(list("abcdefghijklm"[:length]), object)
    assert prefix_scan(letters, np.add).tolist() == np.cumsum(letters).tolist()


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
)
def test_counts_match_reference_for_edge_case_and_periodic_texts(name):
    long_words = [
        "x" + "a" * 7001,
        "b " + "ha" * 4000,
        "─" * 3001,
        "".join(Random(1).choices("ab", k=5000)),
    ]
    texts = (
        generate_edge_case_texts(3000) + long_words + ["".join(map(chr, range(0x400)))]
    )
    counts = TokenCounter.from_file(tokenizer_file(name)).count(pa.array(texts))
    assert counts.to_pylist() == reference_token_counts(texts, name)


@pytest.mark.parametrize("seed", range(5))
def test_transducer_matches_bpe_for_random_merges_with_state_eviction(
    seed, monkeypatch
):
    monkeypatch.setattr(transducer, "_CHUNKS_AT_ONCE", 3)
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 9:
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        *map("".join, product("ab", repeat=7)),
        "".join(rng.choices("ab", k=3000)),
        "a" * 999,
        "ab" * 700,
    ]

    byte_merges = [
        (tuple(left.encode()), tuple(right.encode())) for left, right in merges
    ]
    offsets = lengths_to_offsets([len(word) for word in words])
    symbols = np.array(list("".join(words).encode()))
    symbols[offsets[1:] - 1] += WORD_END
    counts = CountingTransducer(
        byte_merges, marks_word_ends=False, most_states=10
    ).count(symbols, offsets)
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert counts.tolist() == [len(model.tokenize(word)) for word in words]


def test_rejects_unsupported_tokenizer():
    config = json.loads(tokenizer_file(queries.COUNTING_TOKENIZER).read_bytes())
    with pytest.raises(ValueError, match="can be compiled"):
        TokenCounter(config | {"normalizer": {"type": "NFKC"}})


def test_edge_case_rows_and_token_limit_boundary(spark, counter):
    docs = [*make_edge_case_rows(), (200, "a " * 2048), (201, "a " * 2049)]
    assert rows(count_tokens(documents(spark, docs), counter)) == expected_rows(docs)


def test_empty_input(no_docs, counter):
    assert rows(count_tokens(no_docs, counter)) == []


def test_token_counts_query_matches_reference(spark, corpus_dir):
    result = queries.token_counts(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert rows(result) == expected_rows(
        table(corpus_dir, "documents", "doc_id", "text")
    )
