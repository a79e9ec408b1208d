"""Histogram-based gradient boosting with squared-error loss, run in a single task per cohort.

Each feature is discretized into quantile bins, and a *cell* is one bin of one feature. A leaf's
histogram stores one complex number per cell: the residual sum as the real part and the row count as
the imaginary part, so that a single pass over the rows accumulates both.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from tidecast.settings import MAX_TREE_DEPTH, BoostingSettings

_BINS = 32
_MIN_GAIN = 1e-9
# Histograms are built in chunks of rows so that the temporary arrays fit in cache.
_CHUNK_ROWS = 512
_BUNDLE_CHUNK_ROWS = 8192
# Up to this many rows, the per-call overhead of array operations outweighs their per-row cost.
_SMALL_COHORT = 8_000
# From this many rows on, histogram construction dominates, so features are bundled to speed it up.
_LARGE_COHORT = 100_000
_BUNDLE_CODES = 2048
# Each leaf's bitmask takes one bit per cohort row, so bitmasks are only used up to this many leaves.
_MAX_BITMASK_LEAVES = 256
# Rebuild the incrementally updated root histogram this often (in trees) to limit rounding error.
_HISTOGRAM_REBUILD_INTERVAL = 16


class Node(NamedTuple):
    """A tree node: either a split on a feature or a leaf."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    leaf: float | None = None


class _Leaf(NamedTuple):
    """A leaf of a growing tree, ordered so that the highest-gain split sorts first.

    ``total`` and ``histogram`` cover only the sampled subset of ``rows``.
    """

    loss_change: float
    number: int
    rows: np.ndarray
    total: complex
    histogram: np.ndarray | None = None
    best_cell: int = 0


def fit_boosted_trees(
    features: np.ndarray,
    target: np.ndarray,
    names: list[str],
    settings: BoostingSettings,
) -> tuple[float, list[Node]]:
    """Fit a boosted ensemble and return its base score and the nodes of all trees."""
    base_score = float(target.mean())
    grower = _TreeGrower(features, target - base_score, names, settings)
    return base_score, [
        node for tree_id in range(settings.n_trees) for node in grower.grow(tree_id)
    ]


class _RowIndexPartitioner:
    """Tracks a leaf's rows as an index array, with the sampled rows first."""

    def __init__(self, cells_by_feature: np.ndarray):
        self._cells_by_input = cells_by_feature

    def root(self, is_sampled: np.ndarray) -> np.ndarray:
        return np.concatenate([np.flatnonzero(is_sampled), np.flatnonzero(~is_sampled)])

    def split(self, rows: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        goes_left = self._cells_by_input[cell // _BINS].take(rows) <= cell
        return rows.compress(goes_left), rows.compress(~goes_left)

    def sampled(self, leaf: _Leaf) -> np.ndarray:
        return leaf.rows[: int(leaf.total.imag)]

    def leaf_of_row(self, leaves: list[_Leaf]) -> np.ndarray:
        leaf_idx = np.empty(self._cells_by_input.shape[1], dtype=np.intp)
        for i, leaf in enumerate(leaves):
            leaf_idx[leaf.rows] = i
        return leaf_idx


class _RowBitmaskPartitioner:
    """Tracks a leaf's rows as a bitmask over the cohort, so that a split never moves rows."""

    def __init__(self, cells_by_feature: np.ndarray):
        n_features, self._n_rows = cells_by_feature.shape
        cells = range(n_features * _BINS)
        self._goes_left = [
            np.packbits(cells_by_feature[cell // _BINS] <= cell) for cell in cells
        ]
        self._all = self._sample = np.packbits(np.ones(self._n_rows, dtype=bool))

    def root(self, is_sampled: np.ndarray) -> np.ndarray:
        self._sample = np.packbits(is_sampled)
        return self._all

    def split(self, rows: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        left = rows & self._goes_left[cell]
        return left, rows ^ left

    def sampled(self, leaf: _Leaf) -> np.ndarray:
        mask = leaf.rows & self._sample
        if 10 * leaf.total.imag > self._n_rows:
            return np.unpackbits(mask).view(bool).nonzero()[0]
        # A small leaf's mask is sparse, so unpack only the nonzero bytes.
        nonzero_bytes = (mask != 0).nonzero()[0]
        bits = np.unpackbits(mask.take(nonzero_bytes)).view(bool).nonzero()[0]
        return nonzero_bytes.take(bits >> 3) << 3 | bits & 7

    def leaf_of_row(self, leaves: list[_Leaf]) -> np.ndarray:
        leaf_idx = np.zeros(self._n_rows, dtype=np.min_scalar_type(len(leaves)))
        for bit in reversed(range((len(leaves) - 1).bit_length())):
            masks = (leaf.rows for i, leaf in enumerate(leaves) if i >> bit & 1)
            leaf_idx += leaf_idx + np.unpackbits(
                reduce(np.bitwise_or, masks), count=self._n_rows
            )
        return leaf_idx


class _FeatureBundles:
    """Bundles adjacent features with few distinct bin combinations for histogram construction.

    Each row is accumulated once per bundle, under the *code* of its bin combination. The per-code
    totals are then added to their cells, giving the same histogram as accumulating every feature.
    """

    def __init__(self, cells_by_feature: np.ndarray):
        bundles: list[tuple[list[int], np.ndarray]] = []
        for i, bins in enumerate(cells_by_feature % _BINS):
            if bundles:
                combined = bundles[-1][1] * _BINS + bins
                dense_rank = np.cumsum(np.bincount(combined) > 0)
                if dense_rank[-1] <= _BUNDLE_CODES:
                    bundles[-1] = ([*bundles[-1][0], i], dense_rank.take(combined) - 1)
                    continue
            bundles.append(([i], bins.astype(np.intp)))
        self._by_bundle = np.array([codes for _, codes in bundles], dtype=np.uint16)
        self._by_row = np.ascontiguousarray(self._by_bundle.T)
        self._counts = self._by_code(self._by_bundle)
        sources = []
        cells = []
        row_by_code = np.zeros(_BUNDLE_CODES, dtype=np.intp)
        for bundle_idx, (feature_indices, codes) in enumerate(bundles):
            used_codes, row_by_code[codes] = np.flatnonzero(
                self._counts[bundle_idx]
            ), np.arange(len(codes))
            sources += [bundle_idx * _BUNDLE_CODES + used_codes] * len(feature_indices)
            cells += [
                cells_by_feature[i, row_by_code[used_codes]] for i in feature_indices
            ]
        self._sources = np.concatenate(sources)
        self._cells = np.concatenate(cells).astype(np.intp)

    def add(self, totals: np.ndarray, rows: np.ndarray, residual: np.ndarray) -> None:
        """Accumulate the residual sums and counts of ``rows`` into the per-cell ``totals``."""
        code_totals = np.zeros(self._counts.shape, dtype=complex)
        for start in range(0, len(rows), _BUNDLE_CHUNK_ROWS):
            chunk = rows[start : start + _BUNDLE_CHUNK_ROWS]
            weights = residual.take(chunk) + 1j
            for sums, codes in zip(
                code_totals, self._by_row.take(chunk, axis=0).T, strict=True
            ):
                np.add.at(sums, codes.astype(np.intp), weights)
        np.add.at(totals, self._cells, code_totals.take(self._sources))

    def add_sample(
        self, totals: np.ndarray, is_sampled: np.ndarray, residual: np.ndarray
    ) -> None:
        """Like ``add`` for a large sample: sum without gathering rows, and count only excluded rows."""
        excluded = np.flatnonzero(~is_sampled)
        weights = residual.copy()
        weights[excluded] = 0
        counts = self._counts - self._by_code(self._by_row.take(excluded, axis=0).T)
        code_totals = self._by_code(self._by_bundle, weights) + 1j * counts
        np.add.at(totals, self._cells, code_totals.take(self._sources))

    @staticmethod
    def _by_code(
        codes_by_bundle: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.array(
            [np.bincount(codes, weights, _BUNDLE_CODES) for codes in codes_by_bundle]
        )


class _TreeGrower:
    """Grows successive trees from the binned features and the current residuals."""

    def __init__(
        self,
        features: np.ndarray,
        residual: np.ndarray,
        names: list[str],
        settings: BoostingSettings,
    ):
        edges = np.quantile(features, np.arange(1, _BINS + 1) / _BINS, axis=0).T
        # Keep edges above the minimum so that a rare value, such as a promotion flag, stays separable.
        self._edges = np.maximum(
            edges, np.nextafter(features.min(axis=0), np.inf)[:, None]
        )
        cells = [
            i * _BINS + np.searchsorted(self._edges[i, :-1], column, side="right")
            for i, column in enumerate(features.T)
        ]
        cells_by_feature = np.array(cells, dtype=np.uint16)
        self._cells_by_row = np.ascontiguousarray(cells_by_feature.T)
        self._bundles = (
            _FeatureBundles(cells_by_feature)
            if len(features) >= _LARGE_COHORT
            else None
        )
        self._residual = residual
        self._names = names
        self._settings = settings
        self._penalty = max(settings.l2_penalty, 1e-9)
        self._last_level = 2 ** (settings.max_depth or MAX_TREE_DEPTH)
        self._random = np.random.default_rng(settings.seed)
        has_few_leaves = (
            settings.max_leaves or self._last_level
        ) <= _MAX_BITMASK_LEAVES
        use_bitmask = has_few_leaves and len(features) > _SMALL_COHORT
        self._rows = (_RowBitmaskPartitioner if use_bitmask else _RowIndexPartitioner)(
            cells_by_feature
        )
        self._next_root: np.ndarray | None = None

    def grow(self, tree_id: int) -> Iterator[Node]:
        """Grow one tree on a subsample of the rows and features.

        All rows are routed through the tree, and its predictions are subtracted from their residuals.
        """
        settings, (n_rows, n_features) = self._settings, self._cells_by_row.shape
        n_selected = max(1, int(settings.feature_share * n_features))
        is_sampled = np.ones(n_rows, dtype=bool)
        is_selected = np.ones(n_features, dtype=bool)
        if settings.row_share < 1 or n_selected < n_features:
            is_sampled = self._random.random(n_rows) < settings.row_share
            is_selected = self._random.permutation(n_features) < n_selected
        min_rows = np.where(is_selected, settings.min_leaf_rows, np.inf).repeat(_BINS)
        if settings.max_leaves is None and n_rows <= _SMALL_COHORT:
            return self._grow_by_level(tree_id, is_sampled, min_rows)
        return self._grow_by_leaf(tree_id, is_sampled, min_rows)

    def _grow_by_leaf(
        self, tree_id: int, is_sampled: np.ndarray, min_rows: np.ndarray
    ) -> Iterator[Node]:
        """Grow leaf-wise, always splitting the leaf with the highest gain."""
        settings = self._settings
        rows = self._rows.root(is_sampled)
        root = (
            self._root_histogram(is_sampled)
            if self._next_root is None
            else self._next_root
        )
        leaves = [self._assess(1, rows, root, min_rows)]
        while leaves[0].loss_change < -_MIN_GAIN and len(leaves) != settings.max_leaves:
            parent = heapq.heappop(leaves)
            cell = parent.best_cell
            yield Node(
                tree_id,
                parent.number,
                self._names[cell // _BINS],
                self._edges.item(cell),
            )
            for child in self._split(parent, min_rows):
                heapq.heappush(leaves, child)
        values = [self._value(leaf.total) for leaf in leaves]
        self._residual -= np.take(values, self._rows.leaf_of_row(leaves))
        self._next_root = None
        if (
            self._bundles is not None
            and settings.row_share == 1
            and (tree_id + 1) % _HISTOGRAM_REBUILD_INTERVAL
        ):
            self._next_root = _update_root_histogram(root, leaves, values)
        for leaf, value in zip(leaves, values, strict=True):
            yield Node(tree_id, leaf.number, leaf=value)

    def _grow_by_level(
        self, tree_id: int, is_sampled: np.ndarray, min_rows: np.ndarray
    ) -> Iterator[Node]:
        """Grow level-wise, which gives the same tree as leaf-wise growth without a leaf limit."""
        rows = np.arange(len(is_sampled))
        leaf_idx = np.zeros(len(is_sampled), dtype=np.intp)
        node_ids, hists = np.array([1]), self._histogram(rows[is_sampled])[None]
        totals = hists[:, _BINS - 1]
        while node_ids[0] < self._last_level:
            scores = self._split_scores(hists, totals[:, None], min_rows)
            cells = scores.argmax(axis=1)
            is_split = (
                self._score(totals) - scores[np.arange(len(cells)), cells] < -_MIN_GAIN
            )
            if not is_split.all():
                values = self._value(totals)
                is_done = ~is_split[leaf_idx]
                self._residual[rows[is_done]] -= values[leaf_idx[is_done]]
                yield from _leaves(tree_id, node_ids[~is_split], values[~is_split])
                if not is_split.any():
                    return
                rows = rows[~is_done]
                leaf_idx = (np.cumsum(is_split) - 1)[leaf_idx[~is_done]]
                node_ids, cells, hists, totals = (
                    x[is_split] for x in (node_ids, cells, hists, totals)
                )
            for node_id, cell in zip(node_ids.tolist(), cells.tolist(), strict=True):
                yield Node(
                    tree_id, node_id, self._names[cell // _BINS], self._edges.item(cell)
                )

            parents = np.arange(len(cells))
            split_cell = cells[leaf_idx]
            left_totals = hists[parents, cells]
            leaf_idx = 2 * leaf_idx + (
                self._cells_by_row[rows, split_cell // _BINS] > split_cell
            )
            node_ids = (2 * node_ids[:, None] + [0, 1]).ravel()
            totals = np.column_stack([left_totals, totals - left_totals]).ravel()
            if node_ids[0] < self._last_level:
                smaller = 2 * parents + (totals.imag[1::2] < left_totals.imag)
                in_smaller = is_sampled[rows] & (leaf_idx == smaller[leaf_idx // 2])
                smaller_hists = self._histograms(
                    rows[in_smaller], leaf_idx[in_smaller] // 2, len(parents)
                )
                child_hists = np.empty((len(node_ids), hists.shape[1]), dtype=complex)
                child_hists[smaller], child_hists[smaller ^ 1] = (
                    smaller_hists,
                    hists - smaller_hists,
                )
                hists, totals = child_hists, child_hists[:, _BINS - 1]
        values = self._value(totals)
        self._residual[rows] -= values[leaf_idx]
        yield from _leaves(tree_id, node_ids, values)

    def _root_histogram(self, is_sampled: np.ndarray) -> np.ndarray:
        if self._bundles is None:
            return self._histogram(np.flatnonzero(is_sampled))
        totals = np.zeros(len(self._names) * _BINS, dtype=complex)
        self._bundles.add_sample(totals, is_sampled, self._residual)
        return totals.reshape(-1, _BINS).cumsum(axis=1).ravel()

    def _histogram(self, rows: np.ndarray) -> np.ndarray:
        """Build the histogram of ``rows``, cumulative over each feature's bins."""
        n_features = len(self._names)
        totals = np.zeros(n_features * _BINS, dtype=complex)
        if self._bundles is not None and len(rows) > _BUNDLE_CODES:
            self._bundles.add(totals, rows, self._residual)
        else:
            for start in range(0, len(rows), _CHUNK_ROWS):
                chunk = rows[start : start + _CHUNK_ROWS]
                weights = (self._residual.take(chunk) + 1j).repeat(n_features)
                np.add.at(
                    totals, self._cells_by_row.take(chunk, axis=0).ravel(), weights
                )
        return totals.reshape(n_features, _BINS).cumsum(axis=1).ravel()

    def _histograms(
        self, rows: np.ndarray, leaf: np.ndarray, n_leaves: int
    ) -> np.ndarray:
        """Build one cumulative histogram per leaf, given each row's ``leaf`` index."""
        n_features = len(self._names)
        totals = np.zeros(n_leaves * n_features * _BINS, dtype=complex)
        cells = self._cells_by_row.take(rows, axis=0) + leaf[:, None] * (
            n_features * _BINS
        )
        np.add.at(
            totals, cells.ravel(), (self._residual.take(rows) + 1j).repeat(n_features)
        )
        return totals.reshape(-1, _BINS).cumsum(axis=1).reshape(n_leaves, -1)

    def _value(self, totals: np.ndarray | complex) -> np.ndarray | float:
        return (
            self._settings.learning_rate * totals.real / (totals.imag + self._penalty)
        )

    def _score(self, totals: np.ndarray | complex) -> np.ndarray | float:
        return totals.real * totals.real / (totals.imag + self._penalty)

    def _split_scores(
        self, left: np.ndarray, total: np.ndarray | complex, min_rows: np.ndarray
    ) -> np.ndarray:
        """Return the score of splitting after each cell, or 0 if a child would have too few rows."""
        right = total - left
        has_min_rows = np.minimum(left.imag, right.imag) >= min_rows
        return (self._score(left) + self._score(right)) * has_min_rows

    def _assess(
        self, node_id: int, rows: np.ndarray, hist: np.ndarray, min_rows: np.ndarray
    ) -> _Leaf:
        """Build a leaf from its histogram and find its best split that satisfies ``min_rows``."""
        total = hist.item(_BINS - 1)
        scores = self._split_scores(hist, total, min_rows)
        cell = int(scores.argmax())
        return _Leaf(
            self._score(total) - scores.item(cell), node_id, rows, total, hist, cell
        )

    def _split(self, leaf: _Leaf, min_rows: np.ndarray) -> list[_Leaf]:
        cell, left_id = leaf.best_cell, 2 * leaf.number
        left_rows, right_rows = self._rows.split(leaf.rows, cell)
        left_total = leaf.histogram.item(cell)
        children = [
            _Leaf(0.0, left_id, left_rows, left_total),
            _Leaf(0.0, left_id + 1, right_rows, leaf.total - left_total),
        ]
        if left_id >= self._last_level:
            return children
        # Histogram subtraction: scan only the smaller child and derive its sibling from the parent.
        smaller, larger = sorted(children, key=lambda child: child.total.imag)
        smaller_hist = self._histogram(self._rows.sampled(smaller))
        return [
            self._assess(smaller.number, smaller.rows, smaller_hist, min_rows),
            self._assess(
                larger.number, larger.rows, leaf.histogram - smaller_hist, min_rows
            ),
        ]


def _update_root_histogram(
    root: np.ndarray, leaves: list[_Leaf], values: list[float]
) -> np.ndarray | None:
    """Return the root histogram after subtracting leaf ``values``, or None if a leaf has no histogram."""
    if any(leaf.histogram is None for leaf in leaves):
        return None
    return root - sum(
        v * leaf.histogram.imag for v, leaf in zip(values, leaves, strict=True)
    )


def _leaves(tree_id: int, node_ids: np.ndarray, values: np.ndarray) -> Iterator[Node]:
    for node_id, value in zip(node_ids.tolist(), values.tolist(), strict=True):
        yield Node(tree_id, node_id, leaf=value)
