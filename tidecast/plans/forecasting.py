"""Jobs that fit a model on a series' full history to forecast or decompose it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.models.boosting import BoostedTrees
from tidecast.models.seasonal import MIN_SEASONAL_POINTS, SeasonalModel
from tidecast.operators.baselines import explode_horizon
from tidecast.operators.features import build_features, next_step_features
from tidecast.operators.points import filter_by_series, resample_mean
from tidecast.session import as_table, materialize
from tidecast.settings import (
    DEPTHWISE_TREES,
    HORIZON,
    LEAST_SQUARES,
    SEASONAL,
    BoostingSettings,
    SeasonalSettings,
)
from tidecast.sources.runs import Run
from tidecast.sources.workspace import Workspace

# With fewer distinct dates, unregularized yearly seasonality cannot be separated from the trend.
MIN_DECOMPOSITION_DAYS = 365


def train_final_model(
    bundle: Workspace, points: DataFrame, settings: BoostingSettings = DEPTHWISE_TREES
) -> BoostedTrees:
    """Train boosted trees on all feature rows, with no holdout set, and save the model."""
    model = BoostedTrees.fit(as_table(build_features(points)), settings)
    model.save(bundle)
    return model


def train_at_frequency(
    bundle: Workspace, points: DataFrame, frequency: str, settings: BoostingSettings
) -> None:
    """Train boosted trees on per-period means, and save the model with its frequency."""
    features = as_table(build_features(as_table(resample_mean(points, frequency))))
    replace(BoostedTrees.fit(features, settings), frequency=frequency).save(bundle)


def forecast_periods(
    bundle: Workspace, points: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast ``horizon`` periods per series with a saved model, at the model's frequency."""
    model = BoostedTrees.load(bundle)
    resampled = as_table(resample_mean(points, model.frequency))
    period_counts = resampled.groupBy("series_id").agg(F.count("*").alias("n_periods"))
    forecasts = model.forecast(resampled, horizon).join(period_counts, "series_id")
    return forecasts.select(
        "series_id", "step_no", "ds", "n_periods", "recent_mean", "lag_1", "prediction"
    )


def build_scoring_rows(points: DataFrame) -> DataFrame:
    """Return each series' ``last_y`` and next-day features, ready for any model to score."""
    return materialize(next_step_features(points).withColumn("last_y", F.col("lag_1")))


def write_seasonal_forecast(
    run: Run,
    points: DataFrame,
    settings: SeasonalSettings = SEASONAL,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write and return each series' seasonal forecast and components for ``horizon`` days."""
    eligible_series = materialize(
        points.groupBy("series_id")
        .agg(F.max("ds").alias("last_ds"), F.count("*").alias("n_points"))
        .filter(F.col("n_points") >= MIN_SEASONAL_POINTS)
    )
    future_dates = explode_horizon(eligible_series, horizon).select(
        "series_id", "step_no", "ds"
    )
    model = SeasonalModel.fit(points, settings)
    return run.folder.table("forecasts").overwrite(model.components(future_dates))


def decompose(workspace: Workspace, points: DataFrame) -> DataFrame:
    """Decompose series with enough history into trend, seasonality and ``residual``.

    The fitted coefficients are saved to ``workspace``.
    """
    eligible_series = materialize(
        points.groupBy("series_id")
        .agg(F.count_distinct(F.col("ds").cast("date")).alias("n_days"))
        .filter(F.col("n_days") >= MIN_DECOMPOSITION_DAYS)
    )
    model = SeasonalModel.fit(filter_by_series(points, eligible_series), LEAST_SQUARES)
    model.save(workspace)
    components = model.components(points)
    return components.withColumn("residual", F.col("y") - F.col("prediction")).drop(
        "prediction"
    )
