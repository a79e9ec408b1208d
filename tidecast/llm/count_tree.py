"""An R-tree over token count vectors, used for the Jaccard similarity join within a tile.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. In each
bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an upper
bound on their overlap. The same sum against the upper corner of a node's bounding box bounds the
overlap with every set in that subtree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidecast.llm.batches import lengths_to_offsets, lengths_to_group_ids, concat_ranges

_FANOUT = 16
_MIN_GROUPS = 16


def meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether the overlap and set sizes give a Jaccard similarity >= ``threshold_pct``."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountRTree:
    """A bulk-loaded R-tree. Each node stores its bounding box's upper corner and min set size."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > _FANOUT:
            upper_corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            parents = np.maximum.reduceat(upper_corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def search(
        self, query: np.ndarray, threshold_pct: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of eligible points whose sets may be similar to the query's set."""
        size = int(query.sum())
        nodes = np.zeros(1, np.int64)
        for depth, (upper_corners, min_sizes) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if depth == len(self._levels):
                nodes = nodes[eligible_mask[self._order[nodes]]]
            max_overlap = np.minimum(upper_corners[nodes], query).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[
                meets_jaccard_threshold(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold_pct,
                )
            ]
        return self._order[nodes]


def union_similar_sets(
    sets: pa.Array,
    labels: np.ndarray,
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Merge the cluster ``labels`` of every similar pair of sets from ``probes`` and ``indexed``.

    The R-tree generates candidate pairs, which are verified by exact overlap. Pairs already in the
    same cluster are skipped, so a large group of near-duplicates costs about one comparison each.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    tokens = sets.flatten()
    points = _count_vectors(tokens.to_numpy(), sizes)
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_probe = np.zeros(len(encoded.dictionary), bool)
    tree = CountRTree(points[indexed])
    labels = labels.copy()
    unvisited = np.ones(len(sizes), bool)
    for probe in probes:
        unvisited[probe] = False
        eligible_mask = (unvisited & (labels != labels[probe]))[indexed]
        if not eligible_mask.any():
            continue
        candidates = indexed[tree.search(points[probe], threshold_pct, eligible_mask)]
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        is_shared = in_probe[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            meets_jaccard_threshold(
                overlap, sizes[probe], sizes[candidates], threshold_pct
            )
        ]
        labels[np.isin(labels, labels[matches])] = labels[probe]
    return labels


def _count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count each set's tokens per bucket, at about two per bucket to keep the bound tight."""
    n_buckets = max(_MIN_GROUPS, len(tokens) // (2 * len(sizes)))
    flat_indices = lengths_to_group_ids(sizes) * n_buckets + tokens % n_buckets
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sizes), n_buckets
    )


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order points by recursively bisecting the widest dimension at a full-subtree boundary."""
    if len(indices) <= _FANOUT:
        return indices
    extents = np.ptp(points[indices], axis=0)
    split_by_size = np.ptp(sizes[indices]) > extents.max()
    sort_key = sizes[indices] if split_by_size else points[indices, extents.argmax()]
    indices = indices[np.argsort(sort_key, kind="stable")]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    split_idx = subtree_size * max(len(indices) // (2 * subtree_size), 1)
    halves = (
        _bulk_load_order(points, sizes, half) for half in np.split(indices, [split_idx])
    )
    return np.concatenate(list(halves))
