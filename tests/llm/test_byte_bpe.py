"""Test pre-tokenization against the regular expressions it replaces, and encoding against tiktoken."""

from hashlib import sha256
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from buildtally.llm import queries
from buildtally.llm.arrays import StringCache
from buildtally.llm.byte_bpe import BytePairCodec, decode_documents, encode_documents
from buildtally.llm.documents import tokenizer_file
from buildtally.llm.splitting import (
    BYTE_LEVEL,
    WORD_LEVEL,
    WORD_LEVEL_PATTERN,
    Splitter,
)
from tests.llm.corpus import (
    SPLIT_PATTERN,
    generate_edge_case_texts,
    make_edge_case_rows,
    table,
    tiktoken_encoding,
)
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def codec():
    return queries.load_training_codec()


@pytest.mark.parametrize(
    ("rule", "pattern"), [(BYTE_LEVEL, SPLIT_PATTERN), (WORD_LEVEL, WORD_LEVEL_PATTERN)]
)
def test_splitter_matches_regex_on_all_short_texts(rule, pattern):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sl1! \né", repeat=length)
    ]
    pieces = Splitter(rule).split(pa.array(texts))
    actual = pieces.values.cast(pa.string()).to_pylist()
    assert [actual[a:b] for a, b in pairwise(pieces.text_offsets)] == [
        regex.findall(pattern, text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_on_edge_cases_long_words_and_unicode(name):
    unicode_texts = [
        f"a{chr(cp)}'s 1{chr(cp)}2"
        for cp in range(0, 0x20000, 7)
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        *generate_edge_case_texts(2000),
        *unicode_texts,
        *("ab" * n + "a" * n for n in range(40)),
        " " * 500 + "x",
        "漢字" * 3000,
    ]
    codec = BytePairCodec.from_file(tokenizer_file(name))
    encoding = tiktoken_encoding(name)
    ids, offsets = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_decode_rejects_invalid_token_ids(codec):
    _, offsets = codec.encode(pa.array(["hello world"]))
    with pytest.raises(ValueError, match="offsets"):
        codec.decode(pa.array([[0, 1]]), offsets)
    with pytest.raises(IndexError):
        codec.decode(pa.array([[60_000]]))


@pytest.mark.parametrize(
    ("capacity", "computed"), [(1000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a"])]
)
def test_cache_computes_each_string_once_until_full(capacity, computed):
    misses = []
    cache = StringCache(
        lambda strings: misses.extend(strings.to_pylist()) or pc.utf8_length(strings),
        capacity,
    )
    assert [
        cache(pa.array(strings)).to_pylist()
        for strings in (["a", "bb", "a"], ["ccc", "a"])
    ] == [[1, 2, 1], [3, 1]]
    assert misses == computed


def test_edge_case_rows_round_trip_with_correct_offsets(odd_docs, codec):
    encoding = tiktoken_encoding()
    encoded = encode_documents(odd_docs, codec)
    ids = [
        (doc_id, encoding.encode_ordinary(text or ""))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert rows(encoded) == sort_rows(
        (
            i,
            tokens,
            [0, *accumulate(map(len, encoding.decode_tokens_bytes(tokens)))][:-1],
        )
        for i, tokens in ids
    )
    assert rows(decode_documents(encoded, codec)) == sort_rows(
        (i, (text or "").encode()) for i, text, _ in make_edge_case_rows()
    )


def test_decodes_without_offsets_and_replaces_invalid_utf8(spark, codec):
    tokens_df = spark.sql(
        "VALUES (1, array(31373, 995)), (2, NULL) AS generated(doc_id, token_ids)"
    )
    assert rows(decode_documents(tokens_df, codec)) == [(1, b"hello world"), (2, b"")]
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61ff') AS text")
    assert rows(
        encode_documents(invalid_utf8_df, codec, round_trip=True), "decoded"
    ) == [(b"a\xef\xbf\xbd",)]


def test_empty_input_returns_no_rows(no_docs, codec):
    assert rows(decode_documents(encode_documents(no_docs, codec), codec)) == []


def test_round_trip_query_matches_tiktoken(spark, corpus_dir):
    encoding, expected = tiktoken_encoding(), []
    for doc_id, text in table(corpus_dir, "documents", "doc_id", "text"):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, corpus_dir)) == sorted(expected)
