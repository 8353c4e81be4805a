"""Helpers for building small test corpora. All text is synthetic."""

import base64
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken

from buildtally.llm.documents import tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fragments that commonly expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = [
    *"'st1²!aéΣİß漢😀",
    *(
        "re",
        "ll",
        "'S",
        "aa",
        "ha",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """key row document size score kept fingerprint lines start part slot epoch taken digest sha256 delivery
    verdict encoded n_tokens n_words origin weight cuts stays tie""".split()
COLUMNS = ["doc_id", "text", "source", *CONFLICTING_COLUMNS]


def generate_prose(seed, num_words=60):
    """Generate sentences of random synthetic words."""
    rng = Random(seed)

    def generate_word():
        return "".join(
            rng.choices("an be ka mu ne ol ri sé ta vo".split(), k=rng.randint(1, 4))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.12 else "") for _ in range(num_words)
    )


def generate_edge_case_texts(count, seed=0):
    rng = Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def make_edge_case_rows():
    """Return `(doc_id, text, source)` rows with nulls, blanks, a very long text, ties, and duplicate texts and rows."""
    return [
        *((i, generate_prose(i, 30 + 7 * i), f"s{i % 3}") for i in range(10, 30)),
        *(
            (100 + i, text, "awkward")
            for i, text in enumerate(generate_edge_case_texts(40))
        ),
        (1, None, "s0"),
        (2, "", None),
        (3, " \n\t", "blank"),
        (4, generate_prose(4, 60_000), "s1"),
        (-5, generate_prose(10, 100), None),
        (2**40, generate_prose(11, 107).replace(" ", "  "), "s2"),
        *[(6, generate_prose(6), "s0")] * 2,
        (7, generate_prose(70), "s0"),
        (7, generate_prose(71), "s1"),
        (None, generate_prose(12, 114), "s0"),
        (None, generate_prose(8), None),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows, plus conflicting column names."""
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in COLUMNS}
    )
    records = [
        dict.fromkeys(COLUMNS, "extra") | dict(zip(COLUMNS, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        num_partitions
    )


def table(data_dir, name, *columns):
    """Read the given columns of an input table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
