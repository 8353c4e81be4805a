"""Count tokens exactly, without materialising them, by compiling a tokenizer into finite-state transducers.

Two deterministic transducers run in sequence: `splitting` marks word ends, and `transducer` reads the marked
bytes and emits token counts. Both convert chunks of text to state transition maps and compose them with a prefix scan.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, octet_length
from tokenizers import normalizers

from buildtally.llm.arrays import make_batched_udf, flatten_strings
from buildtally.llm.documents import TEXT
from buildtally.llm.splitting import (
    BYTE_LEVEL,
    WORD_LEVEL,
    WORD_LEVEL_PATTERN,
    SplitRule,
    Splitter,
)
from buildtally.llm.transducer import WORD_END, CountingTransducer, SymbolSequence

CONTEXT_TOKENS = 2048

# Byte-level vocabularies map these bytes to the same code points, and all others, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Normaliser configuration of word-level vocabularies, as serialised in their tokenizer files.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Below U+0300, NFC is a no-op and Python's lowercasing matches the tokenizers library.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


class TokenCounter:
    """Token counter that matches the tokenizers library for byte-level BPE, with or without an end-of-word suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        rule = _infer_split_rule(config)
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (_token_to_symbols(left, ""), _token_to_symbols(right, suffix))
            for left, right in pairs
        ]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._folding = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._folds = rule is WORD_LEVEL
        self._splitter = Splitter(rule)
        self._transducer = CountingTransducer(merges, marks_word_ends=bool(suffix))

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Build a counter from a tokenizer JSON file."""
        return cls(json.loads(Path(path).read_bytes()))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count. An added token, such as `<|endoftext|>`, counts as one and ends a word."""
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        normalized = [self._fold(part) for parts in split_texts for part in parts]
        pre_tokens = self._splitter.split(pa.array(normalized, pa.string()))
        data, offsets = flatten_strings(pre_tokens.values)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += WORD_END

        parts_per_text = np.fromiter(map(len, split_texts), np.int64)
        part_to_text = np.repeat(np.arange(len(texts)), parts_per_text)
        counts = parts_per_text - 1
        np.add.at(
            counts,
            part_to_text,
            self._transducer.count(symbols, offsets[pre_tokens.text_offsets]),
        )
        return pa.array(counts)

    def column_function(self) -> Callable[[Column], Column]:
        """Return `count` as a UDF over a non-null text column."""
        return make_batched_udf(self.count, "long")

    def _fold(self, text: str) -> str:
        if not self._folds:
            return text
        return (
            text.lower()
            if text.isascii() or not _NON_LATIN_PATTERN.search(text)
            else self._folding.normalize_str(text)
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > max_tokens`) for each row.

    No special tokens are added and nothing is truncated; null or empty text has zero tokens. Rows are processed
    independently with no shuffle, so null ids and duplicate rows are preserved, and empty input gives empty output.
    Each task holds a bounded number of states, plus memory proportional to its longest text.
    """
    text = expr(TEXT)
    n_bytes = octet_length(text).cast("long")
    n_tokens = counter.column_function()(text)
    counts_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


def _token_to_symbols(token: str, suffix: str) -> SymbolSequence:
    *rest, last = (_CHAR_TO_BYTE[char] for char in token.removesuffix(suffix))
    return *rest, last + WORD_END if suffix and token.endswith(suffix) else last


def _infer_split_rule(config: dict) -> SplitRule:
    """Return the tokenizer's split rule. Raise ValueError if its tokens cannot be counted exactly."""
    model, normalizer, pre_tokenizer = (
        config[key] or {} for key in ("model", "normalizer", "pre_tokenizer")
    )
    *split_steps, byte_level_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_flags += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_flags += [
        normalizer and token["normalized"] for token in config["added_tokens"]
    ]
    unsupported_flags.append(byte_level_step.get("add_prefix_space"))
    if (
        model["type"] == "BPE"
        and byte_level_step.get("type") == "ByteLevel"
        and not any(unsupported_flags)
    ):
        word_split = {
            "type": "Split",
            "pattern": {"Regex": WORD_LEVEL_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        if byte_level_step["use_regex"] and not split_steps and not normalizer:
            return BYTE_LEVEL
        if (
            not byte_level_step["use_regex"]
            and split_steps == [word_split]
            and normalizer.get("normalizers") == _NORMALIZERS
        ):
            return WORD_LEVEL
    raise ValueError(
        "only byte-level BPE with one of the two standard split patterns can be compiled"
    )
