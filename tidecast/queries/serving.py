"""Queries that score with saved models and audit served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models import scoring
from tidecast.operators import served
from tidecast.operators.bundles import PRODUCTION, resolve_bundles
from tidecast.operators.points import POINT_COLUMNS
from tidecast.operators.requests import check_predict_requests
from tidecast.plans import serving
from tidecast.plans.store_updates import quarantine
from tidecast.queries._common import open_run, read_points
from tidecast.session import materialize
from tidecast.sources.inputs import read_input
from tidecast.sources.registry import ModelRegistry
from tidecast.sources.workspace import Workspace


def validate_predict_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate request bodies against their endpoint's strict schema; quarantine invalid ones."""
    validated = check_predict_requests(read_input(spark, data_dir, "predict_requests"))
    validated = materialize(validated.drop("points"))
    quarantine(Workspace.open(spark, output_dir), serving.PREDICT_QUARANTINE, validated)
    return validated.select("request_id", "endpoint", "verdict", "n_values")


def resolve_serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series' latest saved bundle, champion version and production version."""
    return resolve_bundles(read_input(spark, data_dir, "model_bundles"))


def score_realtime_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and log one prediction per real-time request from the recent values it supplies."""
    requests, predictions = _serve_endpoint(spark, data_dir, output_dir, "realtime")
    return requests.select("request_id", "series_id", "status", "bundle_id").join(
        predictions.select("request_id", "prediction"), "request_id", "left"
    )


def score_batch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the timestamped rows in each batch request and log every prediction."""
    scored = _serve_endpoint(spark, data_dir, output_dir, "batch").answers
    return scored.select(
        "request_id", "row_pos", "series_id", "bundle_id", "ds", "prediction"
    )


def score_feature_requests(
    spark: SparkSession, data_dir: str, stage: str = PRODUCTION
) -> DataFrame:
    """Score caller-supplied feature rows with each series' model in the given stage."""
    bundles = read_input(spark, data_dir, "model_bundles")
    return scoring.score_posted_features(
        _read_endpoint_requests(spark, data_dir, "registry"), bundles, stage
    )


def score_stored_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and log the champion's prediction for every stored point that has features."""
    scored = serving.backfill_predictions(
        Workspace.open(spark, output_dir),
        read_points(spark, data_dir),
        read_input(spark, data_dir, "model_bundles"),
    )
    return scored.select(*POINT_COLUMNS, "bundle_id", "prediction")


def forecast_recursive_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days with each series' champion by feeding its predictions back as lags."""
    bundles = read_input(spark, data_dir, "model_bundles")
    return scoring.forecast_recursively(read_points(spark, data_dir), bundles)


def predictions_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to actuals and compute their errors."""
    logs = read_input(spark, data_dir, "prediction_logs")
    error_columns = ("prediction", "actual", "residual", "ape_percent")
    logs_with_actuals = served.with_actuals(logs, read_points(spark, data_dir))
    return logs_with_actuals.select(
        "log_id", "series_id", "ds", "model_version", *error_columns
    )


def served_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics against actuals for each served model version."""
    logs_with_actuals = predictions_vs_actuals(spark, data_dir)
    return served.served_accuracy(logs_with_actuals, "series_id", "model_version")


def stale_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions served by a stale model version after a newer one should have been live."""
    logs = read_input(spark, data_dir, "prediction_logs")
    return served.audit_stale_versions(
        logs, read_input(spark, data_dir, "model_bundles")
    )


def _read_endpoint_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return read_input(spark, data_dir, "predict_requests").filter(
        F.col("endpoint") == endpoint
    )


def _serve_endpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None, endpoint: str
) -> serving.Served:
    run = open_run(spark, output_dir, None)
    return serving.serve_requests(
        run.workspace,
        _read_endpoint_requests(spark, data_dir, endpoint),
        ModelRegistry(run),
        read_input(spark, data_dir, "model_bundles"),
    )
