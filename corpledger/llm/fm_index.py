"""An FM-index over the words of one shard (Ferragina and Manzini 2000)."""

from __future__ import annotations

import numpy as np

from corpledger.llm.arrays import lengths_to_offsets
from corpledger.llm.suffixes import build_suffix_array_doubling

SAMPLE_INTERVAL = 8


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & low_mask
        )


class WaveletTree:
    """A balanced, pointerless wavelet tree with one bit vector per level.

    Left children precede right children on each level, following Claude and Navarro (2012).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            left = np.compress(~bits, symbols)
            right = np.compress(bits, symbols)
            self._levels.append((shift, RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(int(symbols.max()) + 1, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, bits, n_left in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_left + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            is_right = bits.at(positions)
            n_ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An index for batched phrase count and locate queries over a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array_doubling(text)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._last_column = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = np.compress(is_sampled, suffix_array)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and match count for each slice of ``symbols``.

        Uses backward search. The slices must contain only symbols that occur in the index.
        """
        rows = np.tile([[0], [self._first_rows[-1]]], len(starts))
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            ranks = self._last_column.rank(symbol, rows[:, active])
            rows[:, active] = self._first_rows[symbol] + ranks
            active = active[(ranks[0] < ranks[1]) & (lengths[active] > n_matched)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._last_column.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_rows[symbols] + ranks
        return positions
