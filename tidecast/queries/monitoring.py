"""Queries over telemetry from retraining runs and the prediction service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import service_metrics, telemetry
from tidecast.operators.reports import TELEMETRY_STATE
from tidecast.plans import monitoring
from tidecast.queries._common import read_reports
from tidecast.sources.inputs import read_input
from tidecast.sources.workspace import Workspace


def run_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate task, artifact, metric and KPI events into one state record per retraining run."""
    events = read_input(spark, data_dir, "run_events")
    return monitoring.update_run_states(Workspace.open(spark, output_dir), events)


def metrics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export run and promotion-lock telemetry as labeled metric samples."""
    events = read_input(spark, data_dir, "run_events")
    return monitoring.export_run_metrics(Workspace.open(spark, output_dir), events)


def service_metrics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each endpoint's prediction counter and latency histogram as metric samples."""
    events = read_input(spark, data_dir, "request_events")
    return monitoring.export_service_metrics(Workspace.open(spark, output_dir), events)


def promotion_lock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize waits, successes and timeouts for the model promotion lock."""
    return telemetry.lock_summary(read_input(spark, data_dir, "run_events"))


def telemetry_state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved telemetry documents, defaulting missing or corrupt values to zero."""
    return telemetry.scan_saved_states(read_reports(spark, data_dir, TELEMETRY_STATE))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each retraining task fails and whether it succeeds on retry."""
    return telemetry.task_reliability(read_input(spark, data_dir, "run_events"))


def overdue_run_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alert for each run that exhausted a task's retries or exceeded the two-hour SLA."""
    events = read_input(spark, data_dir, "run_events")
    alerts = monitoring.write_overdue_alerts(Workspace.open(spark, output_dir), events)
    return alerts.drop("message")


def daily_run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, duration, forecast accuracy and model impact by day."""
    return telemetry.daily_kpis(
        telemetry.run_states(read_input(spark, data_dir, "run_events"))
    )


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and predictions per minute and endpoint from the request log."""
    return service_metrics.request_rate(read_input(spark, data_dir, "request_events"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram and prediction counter for each endpoint."""
    return service_metrics.latency_histogram(
        read_input(spark, data_dir, "request_events")
    )


def latency_histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' daily p95 latency from histogram buckets."""
    return service_metrics.daily_latency_p95(
        read_input(spark, data_dir, "request_events")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latencies per endpoint, with bounded rank error."""
    return service_metrics.hourly_latency_quantiles(
        read_input(spark, data_dir, "request_events")
    )


def dashboard_prediction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predictions per minute from scraped counters, handling resets and missed scrapes."""
    return service_metrics.scraped_prediction_rate(
        read_input(spark, data_dir, "metric_scrapes")
    )


def dashboard_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide p95 latency over sliding five-minute windows from scraped metrics."""
    return service_metrics.scraped_latency_p95(
        read_input(spark, data_dir, "metric_scrapes")
    )
