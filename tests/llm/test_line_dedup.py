"""Test chunking and line deduplication against a line-by-line in-memory reference."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
import xxhash

from buildtally.llm import line_dedup, queries
from buildtally.llm.line_dedup import (
    line_chunks,
    line_pairs,
    remove_repeated_chunks,
    find_repeated_chunks,
)
from tests.llm.corpus import documents, make_edge_case_rows, table
from tests.support import sort_rows, rows

PASSAGE = [
    f"line {number} of a passage that many documents share" for number in range(30)
]


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text, window=2, min_lines=2):
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [0] * len(lines)
    for i in range(len(lines)):
        for lag in range(min(window, i + 1)):
            rolling_hashes[i] ^= to_int64(
                hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            )
    boundaries = [
        i + 1
        for i in range(min_lines - 1, len(lines) - min_lines)
        if all(
            rolling_hashes[i] < min(rolling_hashes[i - k], rolling_hashes[i + k])
            for k in range(1, min_lines)
        )
    ]
    return [
        (start, tuple(lines[start:stop]))
        for start, stop in pairwise([0, *boundaries, len(lines)])
    ]


def reference_pairs(text):
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
    return [
        (first, tuple(lines[first : last + 1]))
        for first, last in pairwise(nonblank_indices)
    ]


def reference_duplicate_lines(chunks_by_doc, keep_first):
    """Return each document's line numbers in duplicate chunks: those to remove, and first occurrences to keep."""
    occurrences_by_chunk = defaultdict(list)
    to_remove = defaultdict(set)
    to_keep = defaultdict(set)
    for doc, chunks in chunks_by_doc.items():
        for start, lines in chunks:
            if sum(bool(line.encode().strip()) for line in lines) > 1:
                occurrences_by_chunk[lines].append(
                    (doc, range(start, start + len(lines)))
                )
    for occurrences in occurrences_by_chunk.values():
        first_doc, first_span = occurrences[0]
        duplicates = [
            (doc, span)
            for doc, span in occurrences
            if doc != first_doc or span.start >= first_span.stop
        ]
        for doc, span in occurrences if duplicates and not keep_first else duplicates:
            to_remove[doc].update(span)
        if duplicates and keep_first:
            to_keep[first_doc].update(first_span)
    return to_remove, to_keep


def reference_line_dedup(docs, keep_first=True, pairs=True, **chunk_options):
    def sort_key(doc):
        return (
            doc[0] is None,
            doc[0],
            to_int64(xxhash.xxh64_intdigest(doc[1].encode(), 42)),
        )

    distinct = sorted({doc[:2] for doc in docs if doc[1] is not None}, key=sort_key)
    results = {}
    chunk_dups, first_chunks = reference_duplicate_lines(
        {doc: reference_chunks(doc[1], **chunk_options) for doc in distinct}, keep_first
    )
    pair_dups, first_pairs = reference_duplicate_lines(
        {doc: reference_pairs(doc[1]) for doc in distinct if pairs}, keep_first
    )
    for doc in distinct:
        removed = (chunk_dups[doc] | pair_dups[doc]) - (
            first_pairs if pairs else first_chunks
        )[doc]
        deduped_text = "\n".join(
            line for i, line in enumerate(doc[1].split("\n")) if i not in removed
        )
        results[doc] = (
            deduped_text,
            len(removed),
            len(removed & chunk_dups[doc]),
            len(removed - chunk_dups[doc]),
        )
    return sort_rows((doc[0], *results.get(doc[:2], (None, 0, 0, 0))) for doc in docs)


@pytest.fixture(scope="module")
def docs():
    rng = Random(2)
    shifted = [
        (
            300 + n,
            "\n".join([*(f"own {n} {k}" for k in range(n)), *PASSAGE, f"end {n}"]),
        )
        for n in range(8)
    ]
    noisy = [
        (400 + n, "\n".join(rng.choices(["a", "b", "é\r", "", " "], k=n)))
        for n in range(40)
    ]
    duplicates = [(doc_id, "\n".join(PASSAGE * 2)) for doc_id in (500, 500, None)]
    return [
        *make_edge_case_rows(),
        *shifted,
        *noisy,
        *duplicates,
        (600, "\n".join(str(n % 20_000) for n in range(30_000))),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"pairs": False}, {"window": 3, "min_lines": 3, "keep_first": False}],
)
def test_edge_case_rows_match_reference(spark, docs, options, monkeypatch):
    monkeypatch.setattr(line_dedup, "COPIES_PER_TASK", 3)
    assert rows(
        remove_repeated_chunks(documents(spark, docs), **options)
    ) == reference_line_dedup(docs, **options)


def test_fully_removes_shifted_passage_mostly_by_chunk_matches(spark, docs):
    shifted = documents(spark, [doc for doc in docs if doc[0] in range(300, 308)])
    first, *rest = rows(
        remove_repeated_chunks(shifted), "doc_id", "text", "by_chunks", "by_pairs"
    )
    assert first[1].split("\n") == [*PASSAGE, "end 0"]
    for n, (_, text, by_chunks, by_pairs) in enumerate(rest, 1):
        assert (
            text.split("\n") == [*(f"own {n} {k}" for k in range(n)), f"end {n}"]
            and by_chunks >= 2 * by_pairs
        )


def test_keeps_one_complete_copy_of_each_overlapping_passage(spark):
    result = remove_repeated_chunks(
        documents(spark, [(1, "A\nB"), (2, "A\nB\nC"), (3, "B\nC")])
    )
    assert rows(result, "doc_id", "text") == [(1, "A\nB"), (2, "B\nC"), (3, "")]


def test_fully_removes_short_duplicate_passages_within_unique_text(spark):
    input_rows, expected = [], []
    for separator in ("\n", "\n\n"):
        for length in range(2, 7):
            passage = separator.join(
                f"shared {len(input_rows)} {k}" for k in range(length)
            )
            for copy_index in range(4):
                n = len(input_rows)
                input_rows.append((n, f"before {n}\n{passage}\nafter {n}"))
                expected.append(
                    (n, f"before {n}\nafter {n}", passage.count("\n") + 1)
                    if copy_index
                    else (*input_rows[n], 0)
                )
    assert (
        rows(
            remove_repeated_chunks(documents(spark, input_rows)),
            "doc_id",
            "text",
            "removed_lines",
        )
        == expected
    )


def test_collapses_consecutive_identical_lines_to_first_pair(spark):
    def make_text(n, copies):
        return "\n".join([f"before {n}", *[f"again {n}"] * copies, f"after {n}"])

    result = remove_repeated_chunks(
        documents(spark, [(n, make_text(n, n)) for n in (3, 4, 5, 181)])
    )
    expected = [
        (3, make_text(3, 3), 0),
        *((n, make_text(n, 2), n - 2) for n in (4, 5, 181)),
    ]
    assert rows(result, "doc_id", "text", "removed_lines") == expected


@pytest.mark.parametrize("cut", [line_chunks, line_pairs])
def test_hash_collisions_do_not_cause_false_duplicates(spark, docs, cut):
    chunks = cut(documents(spark, docs[:-1]))
    with_collisions, expected = (
        rows(find_repeated_chunks(chunks, True, bits), "key.doc_id", "first_line")
        for bits in (1, 64)
    )
    assert with_collisions == expected != []


def test_empty_input_returns_no_rows(no_docs):
    assert rows(remove_repeated_chunks(no_docs)) == []


def test_query_matches_reference_without_python_udfs(
    spark, corpus_dir, capsys, monkeypatch
):
    original_checkpoint = line_dedup.checkpoint
    monkeypatch.setattr(
        line_dedup,
        "checkpoint",
        lambda frame: frame.explain() or original_checkpoint(frame),
    )
    result = queries.deduplicated_lines(spark, corpus_dir)
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )
    input_rows = table(corpus_dir, "documents", "doc_id", "text")
    actual = rows(result)
    assert actual == reference_line_dedup(input_rows)
    before, after = (
        Counter(pair for doc in docs for _, pair in reference_pairs(doc[1]))
        for docs in (input_rows, actual)
    )
    assert all(after[pair] for pair, count in before.items() if count > 1)
