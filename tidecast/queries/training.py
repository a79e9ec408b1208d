"""Queries that train, compare and register forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.models.boosting import BoostedTrees
from tidecast.operators import baselines, selection
from tidecast.plans import forecasting, retraining, training
from tidecast.queries._common import open_run, read_points
from tidecast.settings import ERROR_METRICS, RunSettings, TrainingSettings
from tidecast.sources.inputs import REGRESSORS, read_input
from tidecast.sources.workspace import Workspace


def retrain_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the daily job: snapshot, train, register, check drift, gate the canary, plan rollout."""
    summary = retraining.retrain(
        open_run(spark, output_dir, run_id),
        read_input(spark, data_dir, "series_points"),
        read_input(spark, data_dir, "model_bundles"),
        read_input(spark, data_dir, "monitor_files"),
        settings,
    )
    return summary.drop("model_name", "mae")


def drift_triggered_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the hourly monitor: check all series for drift and retrain only those that drifted."""
    return retraining.retrain_drifted(
        open_run(spark, output_dir, run_id),
        read_input(spark, data_dir, "series_points"),
        read_input(spark, data_dir, "model_bundles"),
        settings,
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train all candidates, rank them per series on the holdout, and register the champions."""
    results = training.train_and_register(
        open_run(spark, output_dir, run_id),
        read_points(spark, data_dir, *settings.regressors),
        read_input(spark, data_dir, "model_bundles"),
        settings,
    )
    selection_columns = ("model_role", "champion_advantage", "model_version")
    return results.select("series_id", "model_name", *ERROR_METRICS, *selection_columns)


def forecast_depthwise_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict each series' holdout, one step ahead, with depth-wise boosted trees."""
    run = open_run(spark, output_dir, run_id)
    points = read_points(spark, data_dir, *settings.regressors)
    return training.forecast_holdout(run, points, "depthwise_trees", settings)


def forecast_leafwise_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict each series' holdout, one step ahead, with leaf-wise (best-first) boosted trees."""
    run = open_run(spark, output_dir, run_id)
    points = read_points(spark, data_dir, *settings.regressors)
    return training.forecast_holdout(run, points, "leafwise_trees", settings)


def forecast_seasonal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict each series' holdout from timestamps alone, with a trend and seasonality model."""
    run = open_run(spark, output_dir, run_id)
    points = read_points(spark, data_dir)
    return training.forecast_holdout(run, points, "seasonal", settings)


def forecast_with_regressors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(regressors=REGRESSORS),
) -> DataFrame:
    """Predict each series' holdout with boosted trees, adding price and promotion regressors."""
    return forecast_depthwise_trees(spark, data_dir, output_dir, run_id, settings).drop(
        "price"
    )


def learned_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(
        candidates=("depthwise_trees", "seasonal")
    ),
) -> DataFrame:
    """Backtest the candidates at three rolling origins to check that the champion is stable."""
    points = read_points(spark, data_dir, *settings.regressors)
    return training.backtest(open_run(spark, output_dir, run_id), points, settings)


def train_save_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then forecast the next day both before and after reloading it."""
    bundle_dir = Workspace.open(spark, output_dir).folder("bundle")
    points = read_points(spark, data_dir)
    scoring_rows = forecasting.build_scoring_rows(points)
    fresh_predictions = forecasting.train_final_model(bundle_dir, points).predict(
        scoring_rows
    )
    loaded_predictions = BoostedTrees.load(bundle_dir).predict(scoring_rows)
    return fresh_predictions.withColumnRenamed("prediction", "prediction_fresh").join(
        loaded_predictions.selectExpr("series_id", "prediction AS prediction_loaded"),
        "series_id",
    )


def seasonal_future_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Forecast each series' next 14 days with its seasonal model, including the components."""
    run = open_run(spark, output_dir, run_id)
    return forecasting.write_seasonal_forecast(run, read_points(spark, data_dir))


def seasonal_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each long series into linear trend, weekly and yearly seasonality, and residual."""
    return forecasting.decompose(
        Workspace.open(spark, output_dir), read_points(spark, data_dir)
    )


def naive_last_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each series' last value for the next 14 days as a fallback forecast."""
    return baselines.last_value_forecast(read_points(spark, data_dir))


def baseline_champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three naive baselines on each series' holdout, as a benchmark for trained models."""
    return baselines.rank_baselines(read_points(spark, data_dir))


def baseline_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive baselines' errors on every 14-point fold of each series' history."""
    return baselines.backtest_baselines(read_points(spark, data_dir))


def pick_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion and challenger of each logged training run by its primary metric."""
    return selection.pick_champions(read_input(spark, data_dir, "training_runs")).drop(
        "trained_at"
    )


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each model family ranks first or second across all logged training runs."""
    return selection.leaderboard(read_input(spark, data_dir, "training_runs"))


def register_champions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Register each logged run's champion as its series' next version and update the alias."""
    return training.register_logged_champions(
        open_run(spark, output_dir, run_id),
        read_input(spark, data_dir, "training_runs"),
        read_input(spark, data_dir, "model_bundles"),
    )
