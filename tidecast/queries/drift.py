"""Queries that detect drift in values, features and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import drift
from tidecast.operators.reports import DRIFT_OUTPUT
from tidecast.operators.served import version_shift
from tidecast.plans.monitoring import run_drift_task
from tidecast.plans.retraining import extract_training_input
from tidecast.queries._common import open_run, read_points, read_reports
from tidecast.settings import DriftSettings
from tidecast.sources.inputs import read_input
from tidecast.sources.workspace import Workspace


def drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Test each series for drift between its latest 90 values and the previous 90."""
    history = read_input(spark, data_dir, "series_points")
    results = run_drift_task(open_run(spark, output_dir, run_id), history, settings)
    return results.drop("threshold", "checked_at")


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the drift check at the end of every week to find when each series began to drift."""
    return drift.drift_history(read_points(spark, data_dir))


def drift_check_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' last 90 days with the previous 90 days, regardless of point count."""
    return drift.check_drift_by_days(read_points(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check on each lag and rolling feature to find which inputs have drifted."""
    return drift.feature_drift(read_points(spark, data_dir))


def approx_drift_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate month-over-month drift from compact stored summaries, accurate to within 0.01."""
    table = Workspace.open(spark, output_dir).table("monthly_summaries")
    summaries = table.overwrite(drift.monthly_summaries(read_points(spark, data_dir)))
    return drift.drift_between_months(summaries, DriftSettings().threshold)


def version_prediction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in served predictions between consecutive model versions."""
    return version_shift(
        read_input(spark, data_dir, "prediction_logs"), DriftSettings().threshold
    )


def drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each drift report triggers retraining."""
    return drift.gate_drift_reports(read_reports(spark, data_dir, DRIFT_OUTPUT))


def series_to_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract the training input for series whose latest drift report triggers retraining."""
    return extract_training_input(
        open_run(spark, output_dir, run_id),
        read_input(spark, data_dir, "series_points"),
        read_input(spark, data_dir, "monitor_files"),
    )
