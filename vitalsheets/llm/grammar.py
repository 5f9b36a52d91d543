"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token ids, with random access."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from vitalsheets.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from vitalsheets.llm.tokenizing import TOKEN_ID_DTYPE

# A rule stores two symbols and a length, so it only saves space when used at least four times.
MIN_PAIR_COUNT = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


class Grammar(NamedTuple):
    """A compressed sequence of symbols and the rules that expand it.

    The lowest symbols are terminals, which map to the token ids in ``alphabet``. The rest are
    non-terminals, which map in order to the symbol pairs in ``rules``. ``expansion_lengths`` holds
    the number of token ids that each non-terminal expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each field as little-endian integers.

        Symbols use the smallest dtype that fits them all; other fields use 32 bits.
        """
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        dtypes = (TOKEN_ID_DTYPE, symbol_dtype, TOKEN_ID_DTYPE, symbol_dtype)
        return {
            name: array.astype(dtype).tobytes()
            for name, array, dtype in zip(self._fields, self, dtypes)
        }

    @classmethod
    def from_bytes(cls, buffers: Mapping[str, bytes]) -> Grammar:
        """Deserialise a grammar from the output of ``to_bytes``."""
        alphabet = np.frombuffer(buffers["alphabet"], TOKEN_ID_DTYPE)
        lengths = np.frombuffer(buffers["expansion_lengths"], TOKEN_ID_DTYPE)
        symbol_dtype = _symbol_dtype(len(alphabet) + len(lengths))
        rules = np.frombuffer(buffers["rules"], symbol_dtype).reshape(-1, 2)
        return cls(
            alphabet, rules, lengths, np.frombuffer(buffers["sequence"], symbol_dtype)
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the overlapping symbols."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), self.expansion_lengths]
        )
        symbols = self.sequence.astype(np.int64)
        offsets = lengths_to_offsets(lengths[self.sequence])[:-1]
        left_symbols, right_symbols = self.rules.astype(np.int64).T
        token_ids = np.empty(stop - start, TOKEN_ID_DTYPE)
        while symbols.size:
            in_range = (offsets < stop) & (offsets + lengths[symbols] > start)
            terminal_idx = np.flatnonzero(in_range & (symbols < n_terminals))
            token_ids[offsets[terminal_idx] - start] = self.alphabet[
                symbols[terminal_idx]
            ]
            nonterminal_idx = np.flatnonzero(in_range & (symbols >= n_terminals))
            rule_ids = symbols[nonterminal_idx] - n_terminals
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + lengths[left_symbols[rule_ids]]]
            )
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress token ids by repeatedly replacing frequent pairs with new symbols.

    Rather than replacing only the most frequent pair, each pass replaces every occurrence that
    outranks the two overlapping it. Conflicts still resolve in favour of the more frequent pair,
    and each pass takes only a few array operations.
    """
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1)[token_ids]
    rules = np.zeros((0, 2), np.int64)
    lengths = np.ones(len(alphabet), np.int64)
    # A pair and its position must fit in a single 64-bit sort key.
    while (
        len(sequence) > MIN_PAIR_COUNT and len(lengths) ** 2 * len(sequence) < 1 << 62
    ):
        prev_length = len(sequence)
        sequence, new_rules = _replace_pairs(sequence, len(lengths))
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if len(sequence) > (1 - MIN_GAIN) * prev_length:
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sequence[:-1] * n_symbols + sequence[1:]
    position_bits = len(pairs).bit_length()
    keys = np.sort(pairs << position_bits | np.arange(len(pairs)))
    runs = run_offsets(keys >> position_bits)
    frequent = np.flatnonzero(np.diff(runs) >= MIN_PAIR_COUNT)
    counts = np.diff(runs)[frequent]
    positions = keys[concat_ranges(runs[frequent], counts)] & ((1 << position_bits) - 1)
    pair_ids = segment_ids(counts)

    rank = np.zeros(len(pairs) + 2, np.int32)
    rank[positions + 1] = np.repeat(
        np.argsort(np.argsort(counts, kind="stable")) + 1, counts
    )
    # Pairs overlap within a run of the same symbol, so skip every second one.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    index_in_run = concat_ranges(
        0, np.diff(run_offsets(repeats - np.arange(len(repeats))))
    )
    rank[repeats[index_in_run % 2 == 0] + 1] = 0
    selected = np.flatnonzero(
        ((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:]))[positions]
    )

    has_min_count = (
        np.bincount(pair_ids[selected], minlength=len(counts)) >= MIN_PAIR_COUNT
    )
    selected = selected[has_min_count[pair_ids[selected]]]
    sequence[positions[selected]] = (n_symbols + np.cumsum(has_min_count) - 1)[
        pair_ids[selected]
    ]
    rules = np.column_stack(
        np.divmod(keys[runs[frequent[has_min_count]]] >> position_bits, n_symbols)
    )
    return np.delete(sequence, positions[selected] + 1), rules


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(max(n_symbols - 1, 0)).newbyteorder("<")
