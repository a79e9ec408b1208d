"""Tests for the forecasting models: training, data leakage and accuracy."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_sql, make_series_rows
from tidecast.models.boosting import BoostedTrees
from tidecast.models.tree_growth import fit_boosted_trees
from tidecast.operators.features import FEATURES, next_step_features
from tidecast.operators.points import filter_valid_points
from tidecast.queries import sql, training
from tidecast.settings import DEPTHWISE_TREES, LEAFWISE_TREES, BoostingSettings
from tidecast.sources.inputs import read_input
from tidecast.sources.runs import Run

# Upper bound on the median per-series ratio of model error to naive baseline error.
MAX_ERROR_RATIO = 0.85
SMALL_BOOSTING_SETTINGS = replace(DEPTHWISE_TREES, n_trees=30)


@pytest.fixture
def points(spark, small_data):
    return filter_valid_points(read_input(spark, small_data, "series_points"))


def load_holdout(data_dir, query_name, min_rows):
    """Return the last 14 rows of each series that has at least ``min_rows`` rows.

    The ``last_known`` column holds the last value before the holdout period.
    """
    rows = (
        run_reference_sql(data_dir, sql.load_sql(query_name))
        .to_pandas()
        .sort_values(["ds", "row_id"])
    )
    rows = rows[rows.groupby("series_id").y.transform("size") >= min_rows]
    last_known = rows.groupby("series_id").y.transform(lambda values: values.iloc[-15])
    return rows.assign(last_known=last_known).groupby("series_id").tail(14)


def median_error_ratio(predictions, expected, baseline_col):
    actual = predictions.select("row_id", "prediction").toPandas()
    assert sorted(actual.row_id) == sorted(expected.row_id)
    assert np.isfinite(actual.prediction).all()
    rows = expected.merge(actual)
    errors = pd.DataFrame(
        {"model": rows.y - rows.prediction, "naive": rows.y - rows[baseline_col]}
    ).abs()
    errors = errors.groupby(rows.series_id).mean().query("naive > 0")
    return (errors.model / errors.naive).median()


def test_stump_splits_on_rare_binary_feature():
    noise = np.random.default_rng(0).random(1000)
    flag = np.arange(1000) < 5
    stump_settings = BoostingSettings(n_trees=1, learning_rate=1, max_depth=1)
    base_score, (root, *leaves) = fit_boosted_trees(
        np.column_stack([noise, flag]),
        2 + 8.0 * flag,
        ["noise", "flag"],
        stump_settings,
    )
    assert root.feature == "flag"
    assert 0 < root.threshold <= 1
    assert [base_score + node.leaf for node in sorted(leaves)] == pytest.approx([2, 10])


def reference_tree_leaves(inputs, residual, settings):
    """Grow a tree by exhaustive split search and return the row indices in each leaf."""

    def score(rows):
        return residual[rows].sum() ** 2 / (len(rows) + settings.l2_penalty)

    leaves = {1: np.arange(len(residual))}
    while len(leaves) != settings.max_leaves:
        splits = [
            (score(left) + score(right) - score(rows), node_id, left, right)
            for node_id, rows in leaves.items()
            if node_id < 2 ** (settings.max_depth or 30)
            for column in inputs[rows].T
            for left, right in [
                (rows[column < v], rows[column >= v]) for v in np.unique(column)
            ]
            if min(len(left), len(right)) >= settings.min_leaf_rows
        ]
        gain, node_id, left, right = max(
            splits, key=lambda split: split[0], default=(0,) * 4
        )
        if gain <= 0:
            break
        del leaves[node_id]
        leaves |= {2 * node_id: left, 2 * node_id + 1: right}
    return leaves


@pytest.mark.parametrize(
    "settings", [replace(DEPTHWISE_TREES, row_share=1, feature_share=1), LEAFWISE_TREES]
)
def test_boosting_matches_exhaustive_split_search(settings):
    rng = np.random.default_rng(0)
    inputs = rng.integers(8, size=(2000, 3)).astype(float)
    target = inputs[:, 0] * inputs[:, 1] + inputs[:, 2] + rng.normal(size=2000)
    base_score, nodes = fit_boosted_trees(
        inputs, target, list("abc"), replace(settings, n_trees=3)
    )
    residual = target - base_score
    for tree in range(3):
        expected = []
        for rows in reference_tree_leaves(inputs, residual, settings).values():
            expected.append(
                0.05 * residual[rows].sum() / (len(rows) + settings.l2_penalty)
            )
            residual[rows] -= expected[-1]
        actual = [
            node.leaf for node in nodes if node.tree == tree and node.feature is None
        ]
        assert sorted(actual) == pytest.approx(sorted(expected))


@pytest.mark.parametrize(
    ("settings", "most_leaves"), [(DEPTHWISE_TREES, 64), (LEAFWISE_TREES, 31)]
)
def test_trees_reach_but_never_exceed_size_limits(settings, most_leaves):
    # The target sums ten binary features, so every leaf has a positive-gain split up to the limit.
    inputs = np.random.default_rng(0).integers(2, size=(5000, 10)).astype(float)
    _, nodes = fit_boosted_trees(
        inputs, inputs.sum(axis=1), list("abcdefghij"), replace(settings, n_trees=20)
    )
    leaf_counts = Counter(node.tree for node in nodes if node.feature is None)
    assert sorted(leaf_counts) == list(range(20))
    assert max(leaf_counts.values()) == most_leaves
    assert settings.max_depth is None or max(node.node for node in nodes) < 2 ** (
        settings.max_depth + 1
    )


def test_seasonal_model_beats_last_value_baseline(spark, medium_data):
    predictions = training.forecast_seasonal(spark, medium_data)
    expected = load_holdout(medium_data, "points", min_rows=16)
    assert median_error_ratio(predictions, expected, "last_known") < MAX_ERROR_RATIO


def test_training_limits_are_enforced_or_reported(spark):
    with pytest.raises(ValueError, match="depth"):
        BoostingSettings(n_trees=1, max_depth=31)
    columns = {"row_id": F.col("id"), "series_id": F.col("id") % 2, "y": F.lit(2.0)}
    columns |= dict.fromkeys(FEATURES, F.lit(1.0)) | {"lag_7": F.col("id") % 2 * 1e30}
    df = spark.range(10).withColumns(columns)
    split_model = BoostedTrees.fit(
        df, replace(SMALL_BOOSTING_SETTINGS, max_cohort_rows=4)
    )
    assert_same_rows(split_model.predict(df).select("prediction"), [(2.0,)] * 10)
    assert_same_rows(
        BoostedTrees.fit(df, SMALL_BOOSTING_SETTINGS).clipped_series(), [(1,)]
    )


def test_long_series_rows_are_routed_to_forest_trained_on_their_level(spark):
    """The rows differ only in level, so their scaled features are indistinguishable."""
    level = F.col("id").cast("double")
    features = {
        name: level if name.startswith(("lag", "roll_mean")) else F.lit(1)
        for name in FEATURES
    }
    columns = {
        "row_id": F.col("id"),
        "series_id": F.lit(1),
        "y": level + F.floor(level / 1000) ** 2,
    }
    df = spark.range(4000).withColumns(features | columns)
    model = BoostedTrees.fit(df, replace(SMALL_BOOSTING_SETTINGS, piece_rows=1000))
    assert model.forests.count() == 4
    predictions = model.predict(df).selectExpr("row_id", "prediction AS y")
    assert_same_rows(predictions, df.select("row_id", "y"))


def test_loaded_model_predictions_match_in_memory_model(
    spark, small_data, workspace, points
):
    actual = training.train_save_score(spark, small_data, workspace.root).toPandas()
    assert (
        len(actual) == points.groupBy("series_id").count().where("count >= 29").count()
    )
    np.testing.assert_allclose(
        actual.prediction_loaded, actual.prediction_fresh, rtol=1e-12
    )
    actual = actual.merge(
        next_step_features(points).toPandas(), on=["series_id", "ds"], validate="1:1"
    )
    assert (actual.last_y == actual.lag_1).all()
    assert (actual.prediction_loaded / actual.roll_mean_7 - 1).abs().median() < 0.25

    with pytest.raises(ValueError, match="lag_7"):
        BoostedTrees.load(workspace.folder("bundle")).predict(
            next_step_features(points).drop("lag_7")
        )
    with pytest.raises(FileNotFoundError):
        BoostedTrees.load(workspace.folder("absent"))


def test_future_forecast_extrapolates_pattern_and_omits_unsupported_seasonalities(
    spark, make_data, workspace
):
    def pattern(t):
        return 100 + 0.2 * t + 10 * math.sin(2 * math.pi * t / 7)

    history = {1: [pattern(t) for t in range(200)], 2: [3.0, 3.0], 3: [1.0]}
    data_dir = make_data(series_points=make_series_rows(history))
    training.seasonal_future_forecast(spark, data_dir, workspace.root)
    actual = training.seasonal_future_forecast(
        spark, data_dir, workspace.root
    ).toPandas()
    actual = actual.sort_values(["series_id", "step_no"])
    expected = [pattern(t) for t in range(200, 214)] + [3] * 14
    np.testing.assert_allclose(actual.prediction, expected, rtol=0.002)
    np.testing.assert_allclose(actual.trend + actual.weekly, actual.prediction)
    np.testing.assert_allclose(actual.weekly[:7], actual.weekly[7:14])
    assert not actual.daily.any()
    assert not actual.yearly.any()


def test_backtest_beats_naive_baseline_in_every_fold(spark, small_data, workspace):
    actual = training.learned_rolling_backtest(
        spark, small_data, workspace.root, "trial"
    )
    folds_sql = f"""
        WITH input AS ({sql.load_sql("points")})
        SELECT series_id, (n - pos) // 14 + 1 AS fold_no, min(previous_ds) AS origin_ds,
               avg(abs(y - lag_1)) AS naive_mae
        FROM (SELECT *, lag(ds) OVER (PARTITION BY series_id ORDER BY pos) AS previous_ds
              FROM ({sql.load_sql("features_of_input")}))
        WHERE n >= 71 AND fold_no <= 3
        GROUP BY 1, 2"""
    best = actual.where("is_best").select(
        "series_id", "fold_no", "origin_ds", "naive_mae"
    )
    assert_same_rows(best, run_reference_sql(small_data, folds_sql))

    rows = actual.toPandas()
    min_rmse = rows.groupby(["series_id", "fold_no"]).rmse.transform("min")
    assert (rows.rmse == min_rmse)[rows.is_best].all()
    ratios = (
        (rows.mae / rows.naive_mae).groupby([rows.fold_no, rows.model_name]).median()
    )
    assert len(ratios) == 6
    assert (ratios < MAX_ERROR_RATIO).all()
    assert Run(workspace, "trial").folder.table(
        "predictions"
    ).read().count() == 14 * len(rows)
