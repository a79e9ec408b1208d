"""Tests for training on cohorts that exceed the per-task row limit."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_realtime_request,
    make_series_rows,
)
from tidecast.models import boosting
from tidecast.models.boosting import BoostedTrees, Cohorts
from tidecast.operators.features import FEATURES, build_features
from tidecast.operators.points import filter_valid_points
from tidecast.plans import forecasting
from tidecast.queries import training
from tidecast.session import as_table, materialize
from tidecast.settings import DEPTHWISE_TREES, MODELS, RunSettings, TrainingSettings
from tidecast.sources.inputs import REGRESSORS, read_input

SERIES_IDS = (1, 2, 3)
SMALL_COHORT_MODELS = MODELS | {
    name: replace(MODELS[name], n_trees=3, n_cohorts=1, max_cohort_rows=100)
    for name in ("depthwise_trees", "leafwise_trees")
}
TRAINING_SETTINGS = TrainingSettings(("depthwise_trees",), models=SMALL_COHORT_MODELS)
ZERO_ERRORS = [(key, 0.0) for key in SERIES_IDS]


@pytest.fixture
def fleet(make_data):
    """Write linear series with equal slopes, which show drift and any forest predicts exactly."""
    rows = make_series_rows(
        {key: [1000.0 * key + t for t in range(180)] for key in SERIES_IDS}
    )
    return make_data(
        series_points=[row | {"price": 2.0, "promo": 0} for row in rows],
        predict_requests=[make_realtime_request(key, key, 181) for key in SERIES_IDS],
    )


@pytest.fixture
def waves(make_input):
    rows = make_series_rows(
        {key: [key * math.sin(t) + t % 7 for t in range(120)] for key in SERIES_IDS}
    )
    return filter_valid_points(make_input("series_points", rows))


@pytest.fixture
def training_plans(monkeypatch):
    """Capture the physical plans of the forest training jobs."""
    plans = []

    def materialize_spy(df):
        if "nodes" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(boosting, "materialize", materialize_spy)
    return plans


def assert_exact_holdout(predictions):
    assert_same_rows(
        predictions.selectExpr("series_id", "prediction - y"), ZERO_ERRORS * 14
    )


def test_depthwise_trees_split_oversized_cohort(spark, fleet):
    assert_exact_holdout(
        training.forecast_depthwise_trees(spark, fleet, settings=TRAINING_SETTINGS)
    )


def test_forest_assignment_respects_row_limit_and_covers_all_rows(spark):
    series_id = F.when(F.col("id") < 3000, 0).otherwise(F.col("id") % 70 + 1)
    columns = {"row_id": F.col("id"), "series_id": series_id, "y": F.lit(2.0)}
    df = spark.range(6000).withColumns(columns | dict.fromkeys(FEATURES, F.lit(1.0)))
    assigned = Cohorts(df, replace(DEPTHWISE_TREES, max_cohort_rows=200))._placed
    groups = [
        row[1]
        for row in assigned.groupBy("forest_id").agg(F.array_agg("row_id")).collect()
    ]
    assert max(map(len, groups)) <= 200
    assert sorted(row_id for row_ids in groups for row_id in row_ids) == list(
        range(6000)
    )


def test_leafwise_trees_split_oversized_cohort(spark, fleet):
    assert_exact_holdout(
        training.forecast_leafwise_trees(spark, fleet, settings=TRAINING_SETTINGS)
    )


def test_trees_with_regressors_split_oversized_cohort(spark, fleet):
    settings = replace(TRAINING_SETTINGS, regressors=REGRESSORS)
    assert_exact_holdout(
        training.forecast_with_regressors(spark, fleet, settings=settings)
    )


def test_every_backtest_fold_splits_oversized_cohort(spark, fleet):
    folds = training.learned_rolling_backtest(spark, fleet, settings=TRAINING_SETTINGS)
    assert_same_rows(folds.select("series_id", "rmse"), ZERO_ERRORS * 3)


def test_model_selection_handles_split_cohort(spark, fleet):
    settings = replace(
        TRAINING_SETTINGS, candidates=("depthwise_trees", "leafwise_trees")
    )
    results = training.train_and_register(spark, fleet, settings=settings)
    assert_same_rows(results.select("series_id", "rmse"), ZERO_ERRORS * 2)
    assert results.filter("model_version = '1'").count() == len(SERIES_IDS)


def test_retrain_run_registers_every_series_in_split_cohort(spark, fleet):
    summary = training.retrain_run(
        spark, fleet, settings=RunSettings(TRAINING_SETTINGS)
    )
    assert_same_rows(
        summary.filter("version = 1").select("series_id", "rmse"), ZERO_ERRORS
    )


def test_split_cohort_model_can_be_saved_and_loaded(spark, fleet, workspace):
    points = filter_valid_points(read_input(spark, fleet, "series_points"))
    forecasting.train_final_model(
        workspace, points, SMALL_COHORT_MODELS["depthwise_trees"]
    )
    predictions = BoostedTrees.load(workspace).predict(
        forecasting.build_scoring_rows(points)
    )
    assert_same_rows(
        predictions.selectExpr("series_id", "prediction - 180 - 1000 * series_id"),
        ZERO_ERRORS,
    )


def test_scoring_with_saved_forests_avoids_sort_merge_join(
    waves, workspace, no_auto_broadcast
):
    model = forecasting.train_final_model(
        workspace, waves, SMALL_COHORT_MODELS["depthwise_trees"]
    )
    scoring_df = forecasting.build_scoring_rows(waves)
    loaded_predictions = BoostedTrees.load(workspace).predict(scoring_df)
    assert "SortMergeJoin" not in get_physical_plan(loaded_predictions)
    assert loaded_predictions.count() == len(SERIES_IDS)
    assert_same_rows(loaded_predictions, model.predict(scoring_df))


def test_selecting_long_series_avoids_sort_merge_join(
    waves, tiny_blocks, no_auto_broadcast, monkeypatch
):
    plans = []

    def as_table_spy(df):
        if "row_id" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return as_table(df)

    monkeypatch.setattr(boosting, "as_table", as_table_spy)
    Cohorts(as_table(build_features(waves)), DEPTHWISE_TREES)
    assert len(plans) == 1
    assert "SortMergeJoin" not in plans[0]
