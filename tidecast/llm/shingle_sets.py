"""Shingle sets for a batch of texts, and blocking keys that guarantee similar sets share a key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidecast.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    lengths_to_group_ids,
    concat_ranges,
)
from tidecast.llm.words import TokenizedTexts, non_blanks, segment_sums, mix64

# Common shingles are stored in an 8 MB bitmap. False positives only affect key ordering.
_BITMAP_BITS = 26
# Width of each of the two counts that prefix a key: its bucket's rare and total shingle counts.
_COUNT_BITS = 4
_MAX_COUNT = (1 << _COUNT_BITS) - 1


def build_shingle_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a fixed-size membership bitmap for ``shingles`` with a low false positive rate."""
    bitmap = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    np.bitwise_or.at(bitmap, *_bitmap_positions(shingles.view(np.uint64)))
    return bitmap


class ShingleSets:
    """The distinct shingles of each text as 64-bit hashes. Words are split on whitespace."""

    def __init__(self, texts: pa.Array, width: int):
        hashes, counts = TokenizedTexts(texts, non_blanks).shingles(width)
        row_ids = lengths_to_group_ids(counts)
        _sort_segments(hashes, counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_ids[1:] != row_ids[:-1])
        self._shingles = hashes[is_first]
        self._owners = row_ids[is_first]
        self.sizes = np.bincount(self._owners, minlength=len(texts))

    def as_lists(self) -> pa.Array:
        """Return each set as a list of signed integers."""
        return build_list_array(
            self._owners, len(self.sizes), self._shingles.view(np.int64)
        )

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit hashes of each set's full contents."""
        offsets = lengths_to_offsets(self.sizes)
        hash_arrays = (self._shingles, mix64(self._shingles))
        return [segment_sums(hashes, offsets).view(np.int64) for hashes in hash_arrays]

    def repeated(self) -> pa.Array:
        """Return the shingles that occur in more than one set, all in the first row's list."""
        sorted_shingles = np.sort(self._shingles)
        duplicates = np.unique(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        ).view(np.int64)
        return build_list_array(
            np.zeros(len(duplicates), np.int64), len(self.sizes), duplicates
        )

    def meeting_keys(self, min_percent: int, common_bitmap: np.ndarray) -> pa.Array:
        """Return blocking keys such that sets with Jaccard similarity >= ``min_percent`` share one.

        Shingles are hashed into buckets, and each key is a hash of one bucket's full contents.
        Similar sets differ in at most ``d`` shingles, and therefore in at most ``d`` buckets. Under
        a global key order, their first shared key is among the first ``d + 1`` keys of each (prefix
        filtering). Buckets are ranked by their number of rare shingles (those not in
        ``common_bitmap``) and then by size, largest first, since unrelated texts rarely match on
        such buckets. Keys with only common shingles may be hot keys and are encoded as negative.

        The bucket count depends on the size of the larger set in a pair, so each set also emits
        keys for every higher bucket count that a matching set could have.
        """
        max_match_sizes = 100 * self.sizes // min_percent
        n_keys = max_match_sizes - self.sizes + 1
        min_bits, max_bits = (
            _group_bits(sizes, min_percent) for sizes in (self.sizes, max_match_sizes)
        )
        byte_index, bit_mask = _bitmap_positions(self._shingles)
        is_rare = (common_bitmap[byte_index] & bit_mask) == 0
        row_ids, keys = [], []
        for extra_bits in range((max_bits - min_bits).max() + 1):
            n_buckets = np.where(
                (min_bits + extra_bits <= max_bits) & (self.sizes > 0),
                1 << (min_bits + extra_bits),
                0,
            )
            ranked_keys = self._ranked_groups(n_buckets, is_rare)
            prefix_lengths = np.minimum(n_keys, n_buckets)
            row_ids.append(lengths_to_group_ids(prefix_lengths))
            keys.append(
                ranked_keys[
                    concat_ranges(lengths_to_offsets(n_buckets)[:-1], prefix_lengths)
                ]
            )
        row_ids = np.concatenate(row_ids)
        keys = np.concatenate(keys)
        is_hot = keys >> np.uint64(64 - _COUNT_BITS) == _MAX_COUNT
        keys = (keys >> np.uint64(1)).view(np.int64)
        keys = np.where(is_hot, ~keys, keys)
        order = np.argsort(row_ids, kind="stable")
        return build_list_array(row_ids, len(self.sizes), keys[order])

    def _ranked_groups(self, n_buckets: np.ndarray, is_rare: np.ndarray) -> np.ndarray:
        """Return each set's sorted bucket keys: a rank in the high bits, then a content hash."""
        offsets = lengths_to_offsets(n_buckets)
        active_indices = np.flatnonzero(n_buckets[self._owners])
        row_ids = self._owners[active_indices]
        shingles = self._shingles[active_indices]
        bucket_ids = offsets[row_ids] + (
            shingles.view(np.int64) & (n_buckets[row_ids] - 1)
        )
        content_hashes = mix64(concat_ranges(n_buckets, n_buckets))
        np.add.at(content_hashes, bucket_ids, shingles)
        keys = mix64(content_hashes)
        for ids_to_count in (bucket_ids, bucket_ids[is_rare[active_indices]]):
            inverted_counts = np.maximum(
                _MAX_COUNT - np.bincount(ids_to_count, minlength=len(keys)), 0
            )
            keys >>= np.uint64(_COUNT_BITS)
            keys |= inverted_counts.astype(np.uint64) << np.uint64(64 - _COUNT_BITS)
        _sort_segments(keys, n_buckets)
        return keys


def _group_bits(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Return log2 of each set's bucket count, allowing at least 1.5 buckets per required key."""
    n_keys = 100 * sizes // min_percent - sizes + 1
    return np.frexp(n_keys + n_keys // 2)[1].astype(np.int64)


def _bitmap_positions(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bit_index = (shingles >> np.uint64(64 - _BITMAP_BITS)).view(np.int64)
    return bit_index >> 3, np.uint8(1) << (bit_index & 7).astype(np.uint8)


def _sort_segments(values: np.ndarray, lengths: np.ndarray) -> None:
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:], strict=False):
        values[start:end].sort()
