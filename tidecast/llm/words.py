"""Vectorized tokenization, word shingling and character n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecast.llm.batches import lengths_to_offsets, concat_ranges

WordRule = Callable[[np.ndarray], np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def non_blanks(data: np.ndarray) -> np.ndarray:
    """Word rule: match all bytes except space and ASCII controls from tab to carriage return."""
    return (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")


def non_punctuation(data: np.ndarray) -> np.ndarray:
    """Word rule: match ASCII letters and digits, and all non-ASCII bytes."""
    return (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )


def letters(data: np.ndarray) -> np.ndarray:
    """Word rule: match letters of any script."""
    mask = _in_char_range(data, "a", "z")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    is_letter = np.char.isalpha(_decode_code_points(non_ascii_bytes).view("<U1"))
    mask[non_ascii_indices] = is_letter[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
    return mask


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Word rule: match letters of any script and ASCII digits."""
    return letters(data) | _in_char_range(data, "0", "9")


class TokenizedTexts:
    """Texts split into ASCII-lowercased words, each a run of bytes matching ``word_rule``.

    ``codes`` holds each word's index into ``vocabulary``. Text ``i`` has ``counts[i]`` words,
    stored in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, word_rule: WordRule):
        self._data, self._text_starts = _get_string_buffers(
            _pad_with_spaces(pc.ascii_lower(texts))
        )
        word_mask = word_rule(self._data)
        self._edges = np.append(
            np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1, len(word_mask)
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, pa.py_buffer(self._edges), pa.py_buffer(self._data)
        )
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(self._edges, self._text_starts) // 2
        self.counts: np.ndarray = np.diff(self.bounds)

    def character_spans(
        self, text_ids: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``[start_word, end_word)`` to code point offsets in their texts."""
        continuation_offsets = np.flatnonzero((self._data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base = to_char_offsets(self._text_starts[text_ids] + 1)
        starts = self._edges[2 * start_word]
        ends = self._edges[2 * end_word - 1]
        return to_char_offsets(starts) - base, to_char_offsets(ends) - base

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``width``-word shingles, in order, and the count per text.

        A text with at least one word but fewer than ``width`` has one shingle of all its words.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        starts = lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = hash_strings(self.vocabulary)[
            self.codes
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            hashes *= _GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)]
        return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of hashes modulo 2^64. An empty segment sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, bounds = _get_string_buffers(strings)
    return mix64(
        segment_sums(mix64(concat_ranges(0, np.diff(bounds)) * 256 + data), bounds)
    )


def first_code_points(words: pa.Array) -> np.ndarray:
    """Return the first code point of each word."""
    return _decode_code_points(
        _get_string_buffers(pc.utf8_slice_codeunits(words, 0, 1))[0]
    )


def hash_char_ngrams(
    words: pa.Array, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``bits``-bit character n-gram hashes, one row per order, and each word's offsets.

    Words are padded with a space on each side. One n-gram of each order starts at every character
    and at the leading space, so every word has at least one.
    """
    padded = _pad_with_spaces(words)
    code_points = _decode_code_points(_get_string_buffers(padded)[0])
    lengths = pc.utf8_length(padded).to_numpy()
    starts = lengths_to_offsets(lengths)
    positions = concat_ranges(starts[:-1], lengths - 1)
    last_positions = np.repeat(starts[1:] - 1, lengths - 1)
    hashes = np.ones(len(positions), np.uint64)
    grams = []
    for order in range(1, max(orders) + 1):
        hashes = (hashes + code_points[positions]) * _GOLDEN_GAMMA
        positions += positions < last_positions
        if order in orders:
            grams.append((hashes >> np.uint64(64 - bits)).astype(np.int32))
    return np.stack(grams), lengths_to_offsets(lengths - 1)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _pad_with_spaces(strings: pa.Array) -> pa.Array:
    empty = pa.scalar("", strings.type)
    space = pa.scalar(" ", strings.type)
    return pc.binary_join_element_wise(empty, strings, empty, space)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = strings.cast(pa.large_string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
