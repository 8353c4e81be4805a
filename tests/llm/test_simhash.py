"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from buildtally.llm import queries
from buildtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_similar_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    COLUMNS,
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tests.support import sort_rows, rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (
        "".join(char.lower() if char.isascii() else char for char in text)
        .encode()
        .split()
    )
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) & ALL_BITS).bit_count()


def reference_groups(docs):
    fingerprints = [fingerprint((text or "").encode()) for _, text, *_ in docs]
    groups = [{index} for index in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        sort_rows(docs[member][:1] for member in group)[0][0] for group in groups
    ]
    return sort_rows(
        (doc[0], *fields, len(group))
        for doc, *fields, group in zip(docs, fingerprints, group_ids, groups)
    )


@pytest.fixture(scope="module")
def docs():
    """Return the edge-case rows plus a chain of sliding-window near-duplicates whose endpoints are dissimilar."""
    words = generate_prose(99, 1500).split()
    return [
        *make_edge_case_rows(),
        *(
            (500 - step, " ".join(words[2 * step :][:1000]), "drift")
            for step in range(100)
        ),
    ]


def test_fingerprints_match_reference():
    texts = [
        *generate_edge_case_texts(300),
        "",
        "One",
        "One Two",
        "É a b c",
        generate_prose(1, 500),
        "a b " * 40_000 + generate_prose(2, 9),
    ]
    assert [fingerprint(text.encode()) & ALL_BITS for text in texts] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "segments", "tile_size"), [(2, 32, 1024), (2, 16, 4), (3, 8, 20)]
)
def test_similar_pairs_match_brute_force(spark, max_distance, segments, tile_size):
    rng, fingerprints = Random(3), set()
    for base_hash in (0, ALL_BITS, rng.getrandbits(64), 0x5555555555555555):
        for _ in range(50):
            flips = rng.sample(
                [0, 1, 2, 3, 17, 30, 31, 32, 61, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add(
                int.from_bytes(
                    (base_hash ^ sum(1 << bit for bit in flips)).to_bytes(8),
                    signed=True,
                )
            )
    df = spark.createDataFrame(pa.table({"fingerprint": sorted(fingerprints)}))
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    }
    assert (
        set(rows(find_similar_pairs(df, max_distance, segments, tile_size))) == expected
    )


def test_edge_case_and_transitive_groups_match_brute_force(spark, docs):
    expected = reference_groups(docs)
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    assert rows(near_duplicate_groups(documents(spark, docs))) == expected


def test_deduplication_keeps_one_row_per_group(spark, docs):
    expected = reference_groups(docs)
    deduped_df = drop_near_duplicates(documents(spark, docs))
    deduped_rows = rows(deduped_df, *COLUMNS[:3])
    assert deduped_df.columns == COLUMNS and set(deduped_rows) <= set(docs)
    assert len(deduped_rows) == round(sum(1 / size for *_, size in expected))
    assert {row[0] for row in deduped_rows} == {
        group_id for _, _, group_id, _ in expected
    }


def test_empty_input(no_docs):
    assert rows(near_duplicate_groups(no_docs)) == []


def test_near_duplicates_query_matches_reference(spark, corpus_dir):
    expected = reference_groups(table(corpus_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value & ALL_BITS:016x}", *group)
        for doc_id, value, *group in expected
    ]
    assert rows(queries.near_duplicates(spark, corpus_dir)) == expected_hex
