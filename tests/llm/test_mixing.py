"""Test source mixing against a reference water-filling allocation and check schedule invariants."""

from collections import Counter, defaultdict

import pytest

from buildtally.llm import queries
from buildtally.llm.mixing import CYCLIC_WEIGHTS, Mix
from tests.llm.corpus import (
    COLUMNS,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tests.support import sort_rows, rows

BLOCK = 50


def words(text):
    return (text or "").encode().split()


def reference_targets(docs):
    """Return word counts and weighted targets per source, capping targets and redistributing the excess."""
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))
    weights = {
        source: index % 3 + 1
        for index, (source,) in enumerate(sort_rows((source,) for source in sizes))
    }
    capped = {}
    while True:
        level = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {
            source: capped.get(source, level * weights[source]) for source in sizes
        }
        if not (
            over_cap := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return sizes, targets
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return Mix(
        documents(spark, make_edge_case_rows()), CYCLIC_WEIGHTS, block_words=BLOCK
    )


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.pieces.orderBy("slot", "offset").collect()


def test_edge_case_rows_get_capped_source_targets(mix):
    docs = set(make_edge_case_rows())
    sizes, targets = reference_targets(docs)
    usage = rows(mix.usage())
    expected = sort_rows(
        (i, len(words(text)), sizes[source], float(targets[source]))
        for i, text, source in docs
    )
    assert [row[:4] for row in usage] == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    assert all(sampled_words <= 3 * size for _, size, _, _, sampled_words, _ in usage)
    assert sum(row[4] for row in usage) == sum(map(round, targets.values()))


def test_slots_hold_full_single_source_blocks_and_prefixes_are_balanced(pieces):
    slots = defaultdict(list)
    for piece in pieces:
        assert piece.offset == sum(previous.n_words for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    order = [
        source
        for block in slots.values()
        for source in {piece.key.source for piece in block}
    ]
    block_counts = Counter(order)
    prefix_counts = Counter()
    assert len(order) == len(slots) > 1000
    assert sum(
        block[-1].offset + block[-1].n_words != BLOCK for block in slots.values()
    ) <= len(block_counts)
    for count, source in enumerate(order, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - count * total / len(order)) < 4
            for name, total in block_counts.items()
        )


def test_slot_assignment_follows_van_der_corput_sequence(pieces):
    _, targets = reference_targets(set(make_edge_case_rows()))
    sources = sorted(targets, key=lambda source: (source is not None, source))
    block_sources = [
        source for source in sources for _ in range(0, round(targets[source]), BLOCK)
    ]
    bits = (len(block_sources) - 1).bit_length()
    points = {slot: int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)}
    expected = {
        slot: block_sources[point]
        for slot, point in points.items()
        if point < len(block_sources)
    }
    assert {piece.slot: piece.key.source for piece in pieces} == expected


def test_epochs_sample_without_replacement_and_are_reshuffled(pieces):
    word_offsets = Counter()
    epoch_keys = defaultdict(list)
    for piece in pieces:
        assert piece.first_word == word_offsets[piece.key, piece.epoch]
        word_offsets[piece.key, piece.epoch] += piece.n_words
    for key, epoch in word_offsets:
        epoch_keys[key.source, epoch].append(key)
    assert epoch_keys["s0", 0] != epoch_keys["s0", 1] and set(
        epoch_keys["s0", 0]
    ) == set(epoch_keys["s0", 1])


def test_mixed_documents_follow_schedule_and_stop_closest_to_targets(mix, pieces):
    mixed = mix.documents().collect()
    _, targets = reference_targets(set(make_edge_case_rows()))
    expected, expected_sizes = [], Counter()
    for key, _, size in dict.fromkeys(
        (piece.key, piece.epoch, piece.size) for piece in pieces
    ):
        remaining = round(targets[key.source]) - expected_sizes[key.source]
        if abs(remaining - size) <= remaining:
            expected.append((key.doc_id, key.source))
            expected_sizes[key.source] += size
    assert [(row.doc_id, row.source) for row in mixed] == expected
    assert all(list(row.asDict()) == COLUMNS and row.key == "extra" for row in mixed)
    assert {row[:3] for row in mixed} <= set(make_edge_case_rows())
    actual_sizes, _ = reference_targets(row[:3] for row in mixed)
    assert actual_sizes == expected_sizes


@pytest.mark.parametrize(("scale", "copies"), [(1.4, 1), (1.6, 2)])
def test_boundary_document_is_included_whole_or_dropped(spark, scale, copies):
    doc = (1, generate_prose(1, 10), "a")
    assert (
        rows(Mix(documents(spark, [doc]), "1", scale).documents(), *COLUMNS[:3])
        == [doc] * copies
    )


def test_mix_with_custom_weights_and_scale_is_independent_of_input_order(spark):
    docs = [(n, generate_prose(n, 10), "abc"[n % 3]) for n in range(30)]
    forward_usage, reversed_usage = (
        rows(
            Mix(
                documents(spark, docs[::step], num_partitions),
                "map('a', 1, 'b', 4)[source]",
                scale=0.5,
            ).usage()
        )
        for step, num_partitions in ((1, 1), (-1, 3))
    )
    assert forward_usage == reversed_usage
    assert [
        sum(row[4] for row in forward_usage if row[0] % 3 == source)
        for source in range(3)
    ] == [30, 120, 0]


def test_empty_input(no_docs):
    mix = Mix(no_docs, CYCLIC_WEIGHTS)
    assert rows(mix.usage()) == rows(mix.documents()) == []


def test_source_mix_query_matches_reference(spark, corpus_dir):
    docs = sorted(table(corpus_dir, "documents", "doc_id", "text", "source"))
    (sizes, targets), sampled_words = reference_targets(docs), Counter()
    for (doc_id, text, source), row in zip(
        docs, rows(queries.source_mix(spark, corpus_dir)), strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        sampled_words[source] += row[4]
    assert sampled_words == pytest.approx(targets, abs=0.5)
