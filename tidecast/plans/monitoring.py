"""Monitoring jobs for data, releases and runs. They write results but send no notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.times import utc_now
from tidecast.operators import exposition
from tidecast.operators.canary import (
    decide_reports,
    metrics_reports,
    rollout_plan,
    round_measures,
)
from tidecast.operators.drift import check_drift
from tidecast.operators.service_metrics import latency_histogram
from tidecast.operators.skew import salted_join
from tidecast.operators.telemetry import (
    FINAL_TASK,
    events_of_runs,
    lock_summary,
    overdue_runs,
    run_states,
)
from tidecast.session import materialize
from tidecast.settings import CanarySettings, DriftSettings
from tidecast.sources.runs import Run, build_events, read_run_events
from tidecast.sources.workspace import Workspace

DRIFT_TASK = "run_drift_check"
CANARY_TASK = "canary_gate_decision"
ROLLOUT_TASK = FINAL_TASK

RUN_STATES = "run_states"
_DRIFT_SCHEMA = """
    series_id bigint, n_points bigint, status string, drift_score double, drift_detected boolean,
    threshold double, checked_at timestamp_ntz"""
_KPIS = {
    "accuracy_percent": "forecast_accuracy_percent",
    "impact_percent": "model_impact_percent",
}


def run_drift_task(
    run: Run, df: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Check each stored series for drift and write one JSON result per series, once per run."""
    table = run.folder.table("drift_results", _DRIFT_SCHEMA, "json")
    if not run.has_finished(DRIFT_TASK):
        with run.task(DRIFT_TASK):
            metadata_cols = {
                "threshold": F.lit(float(settings.threshold)),
                "checked_at": utc_now(),
            }
            table.overwrite(check_drift(df, settings).withColumns(metadata_cols))
    return table.read()


def run_canary_task(
    run: Run, reports: DataFrame, settings: CanarySettings = CanarySettings()
) -> DataFrame:
    """Evaluate each canary report and write the decisions, once per run.

    Valid reports are logged as KPI events and invalid reports as failed task attempts.
    """
    table = run.folder.table("decisions")
    if not run.has_finished(CANARY_TASK):
        with run.task(CANARY_TASK) as events:
            evaluated = decide_reports(reports, settings)
            decisions = table.overwrite(evaluated.withColumn("checked_at", utc_now()))
            is_invalid = F.col("reason") == "invalid_report"
            kpis = {field: F.col(name) for field, name in _KPIS.items()}
            failure = {"task_name": CANARY_TASK, "success": False}
            events.append(
                build_events(decisions.filter(~is_invalid), "report_id", "kpi", **kpis)
            )
            events.append(
                build_events(
                    decisions.filter(is_invalid), "report_id", "task", **failure
                )
            )
    return round_measures(table.read())


def run_rollout_task(
    run: Run, decisions: DataFrame, settings: CanarySettings = CanarySettings()
) -> DataFrame:
    """Write the scaling steps for the canary decisions, once per run, without executing them."""
    table = run.folder.table("rollout_plan")
    if not run.has_finished(ROLLOUT_TASK):
        with run.task(ROLLOUT_TASK):
            table.overwrite(rollout_plan(decisions, settings))
    return table.read()


def write_canary_reports(workspace: Workspace, metrics: DataFrame) -> DataFrame:
    """Write each series' track metrics as a JSON report, one per line, and return the metrics."""
    metrics = materialize(metrics)
    reports = metrics_reports(metrics).select(F.col("body").alias("value"))
    workspace.table("canary_reports", file_format="text").overwrite(reports)
    return metrics


def update_run_states(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Append events not yet in the log, and recompute state only for the runs in ``events``."""
    event_log = workspace.table("run_events")
    state_table = workspace.keyed_table(RUN_STATES, ["run_id"])
    event_log.append_missing(events_of_runs(events), ["event_id"], "event_time")
    affected_runs = events.select("run_id").distinct()
    run_events = salted_join(
        event_log.read(), affected_runs, ["run_id"], ["event_id"], "left_semi"
    )
    state_table.upsert(run_states(run_events))
    return state_table.read()


def export_run_metrics(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Export run telemetry as exposition text, ordered across part files; return the samples."""
    samples = materialize(
        exposition.run_samples(run_states(events), lock_summary(events))
    )
    text = exposition.run_metrics_text(samples)
    workspace.table("run_metrics", file_format="text").overwrite(text)
    return samples


def export_workspace_metrics(workspace: Workspace) -> DataFrame:
    """Export the telemetry of all workspace runs as exposition text, and return the samples.

    Samples with a ``series_id`` describe that series within a run; the rest are run-level.
    """
    events = read_run_events(workspace)
    states = run_states(events, "series_id")
    samples = exposition.run_samples(states, lock_summary(events), "series_id")
    samples = workspace.table("own_metric_samples").overwrite(samples)
    text = exposition.run_metrics_text(samples, "series_id")
    workspace.table("own_metrics", file_format="text").overwrite(text)
    return samples


def export_service_metrics(
    workspace: Workspace, request_events: DataFrame
) -> DataFrame:
    """Export the prediction counter and latency histogram as exposition text; return the samples."""
    samples = materialize(exposition.service_samples(latency_histogram(request_events)))
    text = exposition.service_metrics_text(samples)
    workspace.table("service_metrics", file_format="text").overwrite(text)
    return samples


def write_overdue_alerts(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Write one message per overdue run for a downstream notifier, and return the alerts."""
    failed_task = F.coalesce("last_failed_task", F.lit("none"))
    message = F.format_string(
        "Run %s: %s; last failed task: %s", "run_id", "alert", failed_task
    )
    return workspace.table("alerts").overwrite(
        overdue_runs(events).withColumn("message", message)
    )
