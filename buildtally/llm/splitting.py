r"""Pre-tokenization without regular expressions.

Each code point maps to a character class, and each class to a transition function of a small finite automaton.
Function composition is associative, so a single prefix scan gives the state before every code point. The state and
class together determine whether a piece starts there. `BYTE_LEVEL` finds the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

and `WORD_LEVEL` finds the matches of `WORD_LEVEL_PATTERN`.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buildtally.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    prefix_scan,
    to_binary_array,
)

WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# English contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITESPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = range(0xD800, 0xE000)

# Character classes, which also encode the patterns' lookahead. QUOTE_n is an apostrophe before an n-letter contraction
# suffix. LAST_BLANK (U+0020) and LAST_SPACE (any other whitespace) directly precede a non-whitespace character.
OTHER, LETTER, NUMBER, QUOTE_1, QUOTE_2, SPACE, LAST_BLANK, LAST_SPACE = _CLASSES = (
    range(8)
)
# Automaton states. BETWEEN follows a completed piece, and OWING_n means n letters of a contraction remain.
BETWEEN, IN_OTHERS, IN_LETTERS, IN_NUMBERS, IN_SPACES, AFTER_BLANK, OWING_1, OWING_2 = (
    _STATES
) = range(8)


class SplitRule(NamedTuple):
    """A pre-tokenization rule. `step` maps (state, character class) to (next state, whether a piece starts)."""

    step: Callable[[int, int], tuple[int, bool]]
    keeps_spaces: bool


class Pieces(NamedTuple):
    """The pieces of a batch of texts, flattened in order, with each text's offset into `values`."""

    values: pa.Array
    text_offsets: np.ndarray


def _byte_level_step(state: int, kind: int) -> tuple[int, bool]:
    if state in (OWING_1, OWING_2):
        return BETWEEN if state == OWING_1 else OWING_1, False
    if kind in (QUOTE_1, QUOTE_2) and state not in (IN_OTHERS, AFTER_BLANK):
        return OWING_1 if kind == QUOTE_1 else OWING_2, True
    if kind in (LAST_BLANK, LAST_SPACE):
        return AFTER_BLANK if kind == LAST_BLANK else BETWEEN, True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACES}.get(
        kind, IN_OTHERS
    )
    return next_state, state not in (next_state, AFTER_BLANK)


def _word_level_step(state: int, kind: int) -> tuple[int, bool]:
    return (
        (BETWEEN, True)
        if kind == NUMBER or kind >= SPACE
        else _byte_level_step(state, kind)
    )


BYTE_LEVEL = SplitRule(_byte_level_step, keeps_spaces=True)
WORD_LEVEL = SplitRule(_word_level_step, keeps_spaces=False)


class Splitter:
    """A `SplitRule` compiled to lookup tables. Transition functions are indexed, so composing two takes one lookup."""

    def __init__(self, rule: SplitRule):
        transitions = np.array(
            [[rule.step(state, kind) for state in _STATES] for kind in _CLASSES],
            np.uint8,
        )
        interior_functions = [
            tuple(targets) for targets in transitions[..., 0].tolist()
        ]
        # The first code point of each text ignores the previous state, which resets the automaton.
        initial_functions = [
            (targets[BETWEEN],) * len(_STATES) for targets in interior_functions
        ]
        functions = _all_compositions({*interior_functions, *initial_functions})
        function_to_id = {function: index for index, function in enumerate(functions)}

        self._keeps_spaces = rule.keeps_spaces
        self._class_of = _build_char_class_table()
        self._opens = transitions[..., 1].astype(bool)
        self._inside = np.array(
            [function_to_id[function] for function in interior_functions], np.uint16
        )
        self._first = np.array(
            [function_to_id[function] for function in initial_functions], np.uint16
        )
        self._composed = np.array(
            [[function_to_id[_compose(f, g)] for g in functions] for f in functions],
            np.uint16,
        )
        self._state_after = np.array(
            [function[BETWEEN] for function in functions], np.uint8
        )

    def split(self, texts: pa.Array) -> Pieces:
        """Split UTF-8 texts into pieces."""
        data, offsets = flatten_strings(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_bounds = np.searchsorted(char_offsets, offsets)
        text_starts = text_bounds[text_bounds < len(char_offsets)]
        classes = self._classify(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"), text_bounds
        )

        function_ids = self._inside.take(classes)
        function_ids[text_starts] = self._first.take(classes[text_starts])
        prefix_function_ids = prefix_scan(
            function_ids, lambda left, right: _look_up(self._composed, left, right)
        )
        previous_states = np.roll(self._state_after.take(prefix_function_ids), 1)
        previous_states[text_starts] = BETWEEN

        starts = np.flatnonzero(_look_up(self._opens, classes, previous_states))
        pieces = Pieces(
            to_binary_array(data, np.append(char_offsets[starts], len(data))),
            np.searchsorted(starts, text_bounds),
        )
        if self._keeps_spaces:
            return pieces
        is_non_space = classes[starts] < SPACE
        return Pieces(
            pieces.values.filter(pa.array(is_non_space)),
            lengths_to_offsets(is_non_space)[pieces.text_offsets],
        )

    def _classify(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        classes = self._class_of.take(code_points)

        is_non_space = np.append(classes != SPACE, False)
        is_non_space[text_bounds] = False
        last_spaces = np.flatnonzero((classes == SPACE) & is_non_space[1:])
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
        )

        quotes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_bounds[np.searchsorted(text_bounds, quotes, "right")] - quotes
        )
        for suffix in _CONTRACTIONS:
            matches = quotes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.int32(table.shape[1]) + columns)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _all_compositions(steps: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    functions = frontier = steps
    while (
        frontier := {
            _compose(function, step) for function in frontier for step in steps
        }
        - functions
    ):
        functions = functions | frontier
    return sorted(functions)


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class using Arrow's Unicode tables, since Python's lag behind the tokenizers'."""
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES, assume_unique=True
    )
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.large_string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[_WHITESPACE] = SPACE
    return table
