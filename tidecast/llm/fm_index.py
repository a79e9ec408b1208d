"""An FM-index over a sequence of token IDs (Ferragina and Manzini, 2000).

All query methods are vectorized: they take and return arrays.
"""

from __future__ import annotations

import numpy as np

from tidecast.llm.batches import lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix, in lexicographic order.

    The last symbol must be the only 0 (the sentinel). Uses prefix doubling: each pass doubles the
    compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    alphabet_size = int(symbols.max()) + 1
    keys, prefix_len = np.zeros(size, np.int64), 0
    while prefix_len < size and alphabet_size ** (prefix_len + 1) < 2**63:
        keys *= alphabet_size
        keys[: size - prefix_len] += symbols[prefix_len:]
        prefix_len += 1

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits = self._words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self._before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, supporting access and rank queries.

    Uses the wavelet matrix layout: each level is contiguous, with all left children before all
    right children, so traversal needs no pointers. The least significant bit splits first, which
    leaves the leaf nodes in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << bit)) != 0
            self._levels.append(_RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, (symbols & (1 << bit)) != 0)
        return positions - self.smaller[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_right = level.at(positions)
            symbols += is_right * (1 << bit)
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self.smaller[symbols]

    @staticmethod
    def _descend(
        level: _RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(is_right, level.zeros + n_ones, positions - n_ones)


class FMIndex:
    """A full-text index over a sequence of positive symbols.

    Stores the Burrows-Wheeler transform and a suffix array sampled at every ``sample_every``-th
    text position.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching suffix array row and match count (backward search).

        Phrase ``i`` is ``phrases[i, :lengths[i]]``. Negative symbols never match.
        """
        bounds = np.tile([[0], [self._size]], len(phrases))
        offsets = self._transform.smaller
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((lengths > column) & (bounds[0] < bounds[1]))
            symbols = phrases[active, column]
            in_alphabet = (symbols > 0) & (symbols < len(offsets) - 1)
            bounds[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            symbols = symbols[in_alphabet]
            bounds[:, active] = offsets[symbols] + self._transform.rank(
                symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            done = self._sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.rank(rows[done])] + steps
            )
            symbols, ranks = self._transform.access(rows[~done])
            rows = self._transform.smaller[symbols] + ranks
            pending = pending[~done]
            steps += 1
        return positions
