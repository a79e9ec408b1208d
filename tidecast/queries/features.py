"""Feature engineering and data preparation queries for stored series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import features, splits
from tidecast.operators.normalize import normalize
from tidecast.operators.points import resample_daily
from tidecast.plans.feature_tables import IncrementalFeatureTable, write_features
from tidecast.plans.store_updates import merge_load
from tidecast.queries._common import (
    open_run,
    open_store,
    read_points,
    read_upstream_records,
)
from tidecast.session import as_table, small_tasks
from tidecast.sources.inputs import REGRESSORS, read_input
from tidecast.sources.workspace import Workspace


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: point count, duplicates, gaps, and training and monitoring readiness."""
    with small_tasks(spark):
        return as_table(
            splits.profile_series(read_input(spark, data_dir, "series_points"))
        )


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, forward-filling missing days."""
    return resample_daily(read_points(spark, data_dir))


def create_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 14 calendar, lag and rolling features for every point after the warm-up period."""
    history = read_input(spark, data_dir, "series_points")
    return write_features(Workspace.open(spark, output_dir), history)


def create_features_exogenous(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressors: Sequence[str] = REGRESSORS,
) -> DataFrame:
    """Write the features with exogenous regressors, dropping rows that lack any regressor."""
    history = read_input(spark, data_dir, "series_points")
    return write_features(Workspace.open(spark, output_dir), history, regressors)


def create_features_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for one very long series: the sum of all series at each timestamp."""
    return features.total_series_features(read_points(spark, data_dir))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features by calendar day, so gaps do not shift weekly seasonality."""
    return features.calendar_lag_features(read_points(spark, data_dir))


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's time in days and its daily, weekly and yearly Fourier terms."""
    return features.fourier_terms(read_points(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each point as warm-up, training or holdout."""
    return splits.label_splits(read_points(spark, data_dir))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature row for forecasting the day after each series' latest point."""
    return features.next_step_features(read_points(spark, data_dir))


def refresh_features_after_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the upstream table into the store and rewrite only the affected feature rows."""
    run = open_run(spark, output_dir, run_id)
    store = open_store(run.workspace, data_dir)
    feature_table = IncrementalFeatureTable(run.workspace, store).create()
    incoming = normalize(read_upstream_records(spark, data_dir), ["series_id"]).points
    return feature_table.refresh(merge_load(run, store, incoming))
