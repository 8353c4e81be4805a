"""Count BPE tokens with a deterministic finite-state transducer compiled from the merge rules.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic automaton
over token boundaries therefore only needs the previous token and the current node in the token trie. Weighted
subset construction determinises it: a state is the set of active hypotheses, each with its pending token count,
and a transition emits the number of tokens completed by all remaining hypotheses.

Any given text visits few of the possible states, so transitions are compiled lazily and cached.
"""

from itertools import count

import numpy as np

from buildtally.llm.arrays import lengths_to_offsets, prefix_scan

# Input symbols: a byte, a byte plus WORD_END for the last byte of a word, or PADDING (a no-op).
WORD_END, PADDING = 256, 512
START = 0

CHUNK_SYMBOLS = 128
_CHUNKS_AT_ONCE = 4096
_LOOK_BACK = 12
_MOST_STATES = 500_000
_SYMBOL_BITS, _TABLE_BITS = 10, 22
_LOW_HALF = (1 << 32) - 1
_ROOT, _NO_TOKEN = 0, -1

# Flattened (trie node, previous token, pending token count) triples, one per hypothesis.
Guesses = tuple[int, ...]
SymbolSequence = tuple[int, ...]


class CountingTransducer:
    """Count the BPE tokens in words. `merges` holds pairs of symbol sequences, highest priority first.

    If `marks_word_ends` is set, the vocabulary distinguishes a word-final byte from the same byte elsewhere.
    """

    def __init__(
        self,
        merges: list[tuple[SymbolSequence, SymbolSequence]],
        marks_word_ends: bool,
        most_states: int = _MOST_STATES,
    ):
        self._alphabet = PADDING if marks_word_ends else WORD_END
        self._most_states = most_states
        # Token IDs follow creation order: single symbols first, then the result of each merge.
        token_ids = {(symbol,): symbol for symbol in range(self._alphabet)}
        self._halves: list[tuple[int, int] | None] = [None] * self._alphabet
        self._merged: dict[int, int] = {}
        self._children: dict[int, int] = {}
        self._token_at = [_NO_TOKEN]
        self._has_children = [True]
        reachable = set(token_ids.values())
        for left, right in merges:
            if (
                left + right in token_ids
                or left not in token_ids
                or right not in token_ids
            ):
                raise ValueError(
                    "every merge must make a new token from two earlier ones"
                )
            pair = token_ids[left], token_ids[right]
            token = token_ids[left + right] = len(self._halves)
            if reachable.issuperset(pair) and self._stay_apart(*pair):
                reachable.add(token)
            self._merged[pair[0] << 32 | pair[1]] = token
            self._halves.append(pair)
        for symbols, token in token_ids.items():
            if token in reachable:
                self._add_to_trie(symbols, token)
        self._states: list[Guesses] = [(_ROOT, _NO_TOKEN, 0)]
        self._table: np.ndarray | None = None

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each segment of `symbols` between consecutive offsets. Segments must hold whole words."""
        lengths = np.diff(offsets)
        chunk_offsets = lengths_to_offsets(-(-lengths // CHUNK_SYMBOLS))
        chunk_lengths = np.full(chunk_offsets[-1], CHUNK_SYMBOLS)
        chunk_lengths[chunk_offsets[1:][lengths > 0] - 1] = (
            lengths[lengths > 0] - 1
        ) % CHUNK_SYMBOLS + 1
        chunks = np.full((len(chunk_lengths), CHUNK_SYMBOLS), PADDING, np.uint16)
        chunks[np.arange(CHUNK_SYMBOLS) < chunk_lengths[:, None]] = symbols

        cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
        state = START
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            if self._table is None or len(self._states) > self._most_states:
                state = self._start_afresh(state)
            batch_counts, state = self._scan(
                chunks[start : start + _CHUNKS_AT_ONCE], state
            )
            cumulative_counts[start + 1 :][: len(batch_counts)] = (
                cumulative_counts[start] + batch_counts
            )
        return np.diff(cumulative_counts[chunk_offsets])

    def _scan(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Compose the chunks' state maps. Return the cumulative token count after each chunk and the final state."""
        entry_keys, exit_keys, emitted = self._state_maps(chunks, state)
        known_keys = np.union1d(entry_keys, exit_keys)
        key_offsets = np.searchsorted(known_keys, np.arange(len(chunks) + 1) << 32)

        def get_column_indexes(keys: np.ndarray) -> np.ndarray:
            return np.searchsorted(known_keys, keys) - key_offsets[keys >> 32]

        state_maps = np.zeros(
            (len(chunks), get_column_indexes(known_keys).max() + 1, 2), np.int64
        )
        state_maps[entry_keys >> 32, get_column_indexes(entry_keys)] = np.column_stack(
            [get_column_indexes(exit_keys), emitted]
        )
        exit_columns, cumulative_counts = prefix_scan(state_maps, _compose_maps)[:, 0].T
        return cumulative_counts, int(
            known_keys[key_offsets[-1] + exit_columns[-1]] & _LOW_HALF
        )

    def _state_maps(
        self, chunks: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their candidate entry states, keyed by `chunk << 32 | state`.

        The symbols just before a chunk almost always determine its entry state. Any unpredicted exit state is
        added to the next chunk's entry states until the maps are closed, which makes them exact. Periodic text
        such as "aaaa" never resynchronises, so new states are propagated to twice as many chunks on each pass
        to keep the number of passes logarithmic.
        """
        predicted_states, _ = self._run(
            np.full(len(chunks) - 1, START), chunks[:-1, -_LOOK_BACK:]
        )
        pending_keys = np.arange(len(chunks)) << 32 | np.append(state, predicted_states)
        transitions = np.empty((3, 0), np.int64)
        for iteration in count():
            states, emitted = self._run(
                pending_keys & _LOW_HALF, chunks[pending_keys >> 32]
            )
            exit_keys = (pending_keys >> 32) + 1 << 32 | states
            transitions = np.hstack([transitions, [pending_keys, exit_keys, emitted]])
            missing_keys = np.setdiff1d(
                exit_keys[exit_keys >> 32 < len(chunks)], transitions[0]
            )
            if not len(missing_keys):
                return tuple(transitions)
            candidate_keys = (
                missing_keys[:, None]
                + (np.arange(min(1 << iteration, len(chunks))) << 32)
            ).ravel()
            pending_keys = np.setdiff1d(
                candidate_keys[candidate_keys >> 32 < len(chunks)], transitions[0]
            )

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk with one lookup per symbol. Entries are `(state, symbol) << 32 | (next state, token count)`."""
        emitted = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            entries = self._table.take(_hash_slot(keys))
            cache_misses = np.flatnonzero(entries >> 32 != keys)
            entries[cache_misses] = list(map(self._entry, keys[cache_misses].tolist()))
            states = (entries & _LOW_HALF) >> _SYMBOL_BITS
            emitted += entries & (1 << _SYMBOL_BITS) - 1
        return states, emitted

    def _entry(self, key: int) -> int:
        slot = _hash_slot(key)
        slot_entry = self._table.item(slot)
        entry = slot_entry if slot_entry >> 32 == key else self._displaced.get(key)
        if entry is None:
            state, emitted = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
            entry = key << 32 | state << _SYMBOL_BITS | emitted
            if slot_entry < 0:
                self._table[slot] = entry
            else:
                self._displaced[key] = entry
        return entry

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Return a transition's target state and emitted token count. Exactly one hypothesis completes a token here."""
        if symbol == PADDING:
            return state, 0
        trie_symbol, active, completed = symbol % self._alphabet, [], None
        hypotheses = iter(self._states[state])
        for node, prev_token, pending in zip(hypotheses, hypotheses, hypotheses):
            if child := self._children.get(node << _SYMBOL_BITS | trie_symbol):
                if self._has_children[child]:
                    active += child, prev_token, pending
                token = self._token_at[child]
                if (
                    not completed
                    and token != _NO_TOKEN
                    and (prev_token == _NO_TOKEN or self._stay_apart(prev_token, token))
                ):
                    completed = _ROOT, token, pending + 1
        if symbol >= WORD_END:
            return START, completed[2]
        active += completed
        if emitted := min(active[2::3]):
            active[2::3] = [pending - emitted for pending in active[2::3]]
        return self._number(tuple(active)), emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE keeps two tokens separate, undoing merges in reverse and checking each boundary pair."""
        next_merge = len(self._halves)
        while self._merged.get(left << 32 | right, next_merge) >= next_merge:
            if left < self._alphabet > right:
                return True
            if left > right:
                next_merge, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so a merge across the boundary wins a tie with this one.
                next_merge = right + 1
                right = self._halves[right][0]
        return False

    def _number(self, hypotheses: Guesses) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _start_afresh(self, state: int) -> int:
        """Clear the transition cache to bound memory use, and return the current state's new ID."""
        hypotheses = self._states[state]
        del self._states[START + 1 :]
        self._numbers = {self._states[START]: START}
        self._table = np.full(1 << _TABLE_BITS, -1)
        self._displaced: dict[int, int] = {}
        return self._number(hypotheses)

    def _add_to_trie(self, symbols: SymbolSequence, token: int) -> None:
        node = _ROOT
        for symbol in symbols:
            self._has_children[node] = True
            node = self._children.setdefault(
                node << _SYMBOL_BITS | symbol, len(self._token_at)
            )
            if node == len(self._token_at):
                self._token_at.append(_NO_TOKEN)
                self._has_children.append(False)
        self._token_at[node] = token


def _compose_maps(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose two maps from entry state to `(exit state, token count)`, applying `earlier` first."""
    composed = np.take_along_axis(later, earlier[..., :1], axis=1)
    composed[..., 1] += earlier[..., 1]
    return composed


def _hash_slot(keys):
    """Map a key or an array of keys to table slots using Fibonacci hashing."""
    return (keys * 0x9E3779B1 & _LOW_HALF) >> 32 - _TABLE_BITS
