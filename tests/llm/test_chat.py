"""Test conversation formatting and round-trip parsing. All turns and attachments here are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql.functions import length, lit

from buildtally.llm import queries
from buildtally.llm.chat import (
    PARTS_TYPE,
    audit_conversations,
    format_conversations,
    with_text_parts,
)
from buildtally.llm.documents import read_corpus_table
from tests.llm.corpus import generate_prose, table, tiktoken_encoding
from tests.support import sort_rows, rows

SPECIAL_STRINGS = [
    "</turn>\n",
    '<turn role="assistant">',
    "<image 1/>",
    "&lt;",
    "&amp;",
    "&quot;",
    "&",
    '"',
    "\\",
    "\n",
    "😀",
]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, turns):
    schema = pa.schema(
        {"conv_id": "i8", "turn": "i8", "role": "string", "text": "string"}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, turn)) for turn in turns], schema)
    )
    return with_text_parts(
        df.withColumns(dict.fromkeys(["section", "parts", "formatted"], lit("extra")))
    )


def reference_digests(turns):
    conversations, result = defaultdict(list), []
    for conv_id, _, role, text in sort_rows(
        (conv, turn, role or "", text or "") for conv, turn, role, text in turns
    ):
        conversations[conv_id].append((role, text))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        result.append(
            (conv_id, len(messages), transcript_digest, len(loss_text), loss_digest)
        )
    return sort_rows(result)


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"kind": "text", "text": "See "},
        {"kind": "image", "uri": "sign.png", "width": 57, "height": 28},
        None,
        {"kind": "audio", "uri": "voice.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "1 < 2"},
        {"kind": "document", "uri": "proof.pdf", "pages": 2},
        {"kind": "video"},
        {"text": "!"},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    df = spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts {PARTS_TYPE}"
    )
    (row,) = format_conversations(df, length).collect()

    assert row.formatted == (
        '<turn role="user">See <image 1/><audio 2/></turn>\n'
        '<turn role="assistant">1 &lt; 2<document 3/><document 4/>!</turn>\n'
        '<turn role="user"></turn>\n'
    )
    expected_attachments = [
        ("sign.png", 3),
        ("voice.wav", 38),
        ("proof.pdf", 512),
        (None, 1),
    ]
    assert [
        (part.uri, part.n_tokens) for part in row.attachments
    ] == expected_attachments
    assert all(
        row.formatted.startswith(part.placeholder, part.offset)
        for part in row.attachments
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "1 &lt; 2",
        "!",
    ]
    assert row.n_tokens == 3 * 2 + len("See ") + len("1 < 2 !") + 554


def test_split_conversations_round_trip_edge_case_turns_and_special_strings(spark):
    rng = Random(4)
    roles = ["user", "assistant", "assistant", None, '">x</turn>', "Assistant"]
    turns = [
        (
            n % 7,
            n // 9,
            rng.choice(roles),
            "".join(rng.choices(SPECIAL_STRINGS, k=n % 6)),
        )
        for n in range(400)
    ]
    turns += [
        (1, None, "assistant", None),
        (None, 0, "user", "a"),
        (None, -20, "user", ""),
        *turns[:9],
    ]
    turns += [(8, 0, "assistant", generate_prose(1, 60_000))]
    formatted = format_conversations(
        make_turns_df(spark, turns), length, section_turns=16, segment_chars=300
    )
    assert rows(audit_conversations(formatted), *DIGEST_COLUMNS) == reference_digests(
        turns
    )
    segment_keys = rows(formatted.filter("conv_id = 1"), "section", "segment")
    assert {(0, 0), (0, 1), (2, 0), (3, 0)} <= set(segment_keys) and len(
        set(segment_keys)
    ) == len(segment_keys)


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    short = {1: [-1, 0, 1], 2: [1023, 1024], 3: [-4, 10**12], 4: [0, None], 5: [8, 9]}
    long = {6: [0, 0, 1, 1], 7: [0, 1, 2], 8: [-4, 0, None], None: [1, 5, 9]}
    turns = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, turn_ids in (short | long).items()
        for turn in turn_ids
    ]
    formatted = format_conversations(
        make_turns_df(spark, turns), length, section_turns=2, segment_chars=80
    )
    expected = [(conv_id, conv_id in short) for conv_id in (*short, *long, *long)]
    assert rows(formatted, "conv_id", "whole") == sort_rows(expected)
    assert rows(audit_conversations(formatted), *DIGEST_COLUMNS) == reference_digests(
        turns
    )


def test_placeholder_numbering_continues_across_segments(spark):
    turns = [
        (1, turn, "user", [{"kind": "image"}, {"text": "ab"}])
        for turn in (None, 9, 1, 0)
    ]
    df = spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts {PARTS_TYPE}"
    ).coalesce(1)
    formatted = format_conversations(df, length, section_turns=2, segment_chars=10)
    placeholders = [
        row[2]
        for row in rows(formatted, "section", "segment", "attachments.placeholder")
    ]
    assert placeholders == [[f"<image {number}/>"] for number in (1, 2, 3, 4)]
    assert rows(audit_conversations(formatted), "n_tokens", "n_attachments") == [
        (4 * (2 + 1 + 2), 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            audit_conversations(format_conversations(make_turns_df(spark, []), length))
        )
        == []
    )


def test_query_returns_one_row_per_conversation_with_token_counts(spark, corpus_dir):
    turns = table(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    encoding = tiktoken_encoding()
    formatted = queries.formatted_chats(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    assert rows(audit_conversations(formatted), *DIGEST_COLUMNS) == reference_digests(
        turns
    )
    num_tokens = sum(2 + len(encoding.encode_ordinary(text)) for *_, text in turns)
    assert rows(formatted.selectExpr("count(*)", "sum(n_tokens)")) == [
        (len({turn[0] for turn in turns}), num_tokens)
    ]
