"""Test that the fast paths for small and large cohorts grow the same trees as the default path."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import assert_same_rows
from tidecast.models import tree_growth
from tidecast.settings import DEPTHWISE_TREES, LEAFWISE_TREES


def grow_tree_nodes(n_rows, settings):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.integers(3, size=(n_rows, 2)), rng.normal(size=(n_rows, 4))]
    )
    target = (
        features[:, 0] * features[:, 2]
        + np.sin(features).sum(axis=1)
        + rng.normal(size=n_rows)
    )
    nodes = tree_growth.fit_boosted_trees(
        features, target, list("abcdef"), replace(settings, n_trees=8)
    )[1]
    return sorted(nodes)


def spy_on_grower(method_name):
    original = getattr(tree_growth._TreeGrower, method_name)
    return patch.object(
        tree_growth._TreeGrower, method_name, autospec=True, side_effect=original
    )


@pytest.mark.parametrize("n_rows", [1, 25, 3000])
def test_level_wise_growth_produces_identical_trees(monkeypatch, n_rows):
    level_wise_nodes = grow_tree_nodes(n_rows, DEPTHWISE_TREES)
    monkeypatch.setattr(tree_growth, "_SMALL_COHORT", 0)
    assert level_wise_nodes == grow_tree_nodes(n_rows, DEPTHWISE_TREES)


def test_feature_bundling_produces_same_trees(monkeypatch):
    expected = grow_tree_nodes(20_000, LEAFWISE_TREES)
    monkeypatch.setattr(tree_growth, "_LARGE_COHORT", 0)
    assert_same_rows(grow_tree_nodes(20_000, LEAFWISE_TREES), expected)


@pytest.mark.parametrize(
    ("changes", "n_counted"), [({}, 1), ({"row_share": 0.9}, 8), ({"max_depth": 3}, 8)]
)
def test_root_histogram_is_computed_only_if_not_derivable_from_previous_tree(
    monkeypatch, changes, n_counted
):
    settings = replace(LEAFWISE_TREES, **changes)
    expected = grow_tree_nodes(20_000, settings)
    monkeypatch.setattr(tree_growth, "_LARGE_COHORT", 0)
    with spy_on_grower("_root_histogram") as histogram_spy:
        assert_same_rows(grow_tree_nodes(20_000, settings), expected)
    assert histogram_spy.call_count == n_counted
