"""Queries that gate canary releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import canary, service_metrics
from tidecast.operators.reports import CANARY_METRICS, latest_reports
from tidecast.operators.served import with_actuals
from tidecast.plans.monitoring import (
    run_canary_task,
    run_rollout_task,
    write_canary_reports,
)
from tidecast.queries._common import open_run, read_points, read_reports
from tidecast.settings import CanarySettings, DriftSettings
from tidecast.sources.inputs import read_input
from tidecast.sources.workspace import Workspace


def canary_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: CanarySettings = CanarySettings(),
) -> DataFrame:
    """Decide promote, hold or rollback from each canary report, and derive the business KPIs."""
    reports = read_reports(spark, data_dir, CANARY_METRICS)
    decisions = run_canary_task(open_run(spark, output_dir, run_id), reports, settings)
    return decisions.drop("written_at", "checked_at")


def rollout_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: CanarySettings = CanarySettings(),
) -> DataFrame:
    """Build a dry-run plan of scaling steps from each series' latest canary report."""
    reports = latest_reports(read_reports(spark, data_dir, CANARY_METRICS))
    decisions = canary.gate_reports(reports, settings).select(
        "series_id", "report_id", "decision"
    )
    plan = run_rollout_task(open_run(spark, output_dir, run_id), decisions, settings)
    return plan.select(
        "series_id",
        "step_no",
        "report_id",
        "decision",
        "namespace",
        "track",
        "replicas",
    )


def canary_metrics_from_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate serving logs into canary metrics per series and track, and write JSON reports."""
    metrics = canary.track_metrics(_load_track_metrics(spark, data_dir))
    return write_canary_reports(Workspace.open(spark, output_dir), metrics)


def canary_decision_from_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: CanarySettings = CanarySettings(),
) -> DataFrame:
    """Evaluate each series' canary gate directly from serving logs and write the rollout plan."""
    run = open_run(spark, output_dir, run_id)
    gate_results = canary.gate_tracks(
        canary.track_metrics(_load_track_metrics(spark, data_dir)), settings
    )
    decisions = run.folder.table("decisions_from_logs").overwrite(gate_results)
    run_rollout_task(run, decisions.select("series_id", "decision"), settings)
    return decisions


def canary_decision_timeline(
    spark: SparkSession, data_dir: str, settings: CanarySettings = CanarySettings()
) -> DataFrame:
    """Replay the canary gate for each day using the cumulative metrics up to that day."""
    return canary.decision_timeline(_load_track_metrics(spark, data_dir), settings)


def track_latency_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact distribution test of all stable versus all canary latencies per endpoint."""
    events = read_input(spark, data_dir, "request_events")
    return service_metrics.track_latency_shift(events, DriftSettings().threshold)


def traffic_split(
    spark: SparkSession, data_dir: str, settings: CanarySettings = CanarySettings()
) -> DataFrame:
    """Deterministically route a fraction of scoring requests (10% by default) to the canary."""
    return canary.split_traffic(
        read_input(spark, data_dir, "predict_requests"), settings
    )


def _load_track_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_input(spark, data_dir, "prediction_logs")
    logs_with_actuals = with_actuals(logs, read_points(spark, data_dir))
    return canary.track_evidence(
        read_input(spark, data_dir, "request_events"), logs_with_actuals
    )
