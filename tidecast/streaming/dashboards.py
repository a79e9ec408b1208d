"""Streaming jobs that incrementally update the monitoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.accuracy import accuracy_percent
from tidecast.functions.histograms import bucket_counts
from tidecast.functions.numbers import is_finite
from tidecast.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    utc_now,
    within_time_range,
)
from tidecast.operators.canary import gate_reports
from tidecast.operators.points import filter_valid_points
from tidecast.operators.reports import CANARY_METRICS, reports_of_kind
from tidecast.operators.served import served_accuracy, with_actuals
from tidecast.operators.service_metrics import (
    LATENCY_WINDOW,
    request_rate_aggregates,
    estimate_p95_from_histogram,
)
from tidecast.operators.skew import salted_join
from tidecast.operators.telemetry import run_states
from tidecast.plans.monitoring import RUN_STATES
from tidecast.session import materialize
from tidecast.settings import CanarySettings
from tidecast.sources.workspace import Workspace
from tidecast.streaming.runner import start_job

# Upsert keys for each table that these jobs maintain.
TABLE_KEYS = {
    "request_rate": ("minute_start", "endpoint"),
    "latency_p95": ("window_start",),
    RUN_STATES: ("run_id",),
    "forecast_accuracy": ("series_id", "target_date"),
    "canary_decisions": ("series_id",),
}
CANARY_HISTORY = "canary_history"

_ACCURACY_INPUT_SCHEMA = """
    log_id bigint, series_id bigint, ds timestamp_ntz, prediction double, row_id bigint, y double,
    target_date date, target_month date"""


def read_dashboard(workspace: Workspace, table_name: str) -> DataFrame:
    """Read the current rows of one of the tables in ``TABLE_KEYS``."""
    return workspace.keyed_table(table_name, TABLE_KEYS[table_name]).read()


def start_request_rate(
    events: DataFrame,
    workspace: Workspace,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that counts requests and predictions per minute and endpoint.

    By default there is no watermark, so late requests always count and every ID stays in state. If
    the source guarantees a ``max_lateness`` such as ``"1 day"``, set it to evict older state.
    """
    windowed = (
        _deduplicate_requests(events, ["endpoint", "n_predictions"], max_lateness)
        .groupBy(F.window("instant", "1 minute"), "endpoint")
        .agg(*request_rate_aggregates())
    )
    rates = windowed.select(
        _window_start().alias("minute_start"), *windowed.drop("window").columns
    )
    return _start_upsert_job(rates, workspace, "request_rate", interval)


def start_latency_p95(
    events: DataFrame,
    workspace: Workspace,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job for sliding-window p95 latency. See ``start_request_rate`` for late data."""
    histograms = (
        _deduplicate_requests(
            events.filter(is_finite("latency_s")), ["latency_s"], max_lateness
        )
        .groupBy(F.window("instant", *LATENCY_WINDOW))
        .agg(bucket_counts(F.col("latency_s")).alias("counts"))
        .select(_window_start().alias("window_start"), "counts")
    )
    return _start_upsert_job(
        estimate_p95_from_histogram(histograms), workspace, "latency_p95", interval
    )


def start_run_telemetry(
    events: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a job that tracks run state. State never expires, as finished runs still get events."""
    return _start_upsert_job(run_states(events), workspace, RUN_STATES, interval)


def start_forecast_accuracy(
    logs: DataFrame, rows: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a job that computes daily error per series from prediction and observation streams.

    A stream-stream join can neither wait indefinitely nor retract a match when an observation is
    corrected. Instead, both sides are stored in a table partitioned by month, and each micro-batch
    recomputes the metrics for the series and days it affects.
    """
    table_name = "forecast_accuracy"
    accuracy_table = workspace.keyed_table(table_name, TABLE_KEYS[table_name])
    inputs_table = workspace.table(
        f"{table_name}_inputs", _ACCURACY_INPUT_SCHEMA, partition_by="target_month"
    )
    valid_logs = logs.filter(F.col("ds").isNotNull() & is_finite("prediction"))
    combined_stream = (
        valid_logs.select("log_id", "series_id", "ds", "prediction")
        .unionByName(filter_valid_points(rows), allowMissingColumns=True)
        .withColumn("target_date", F.col("ds").cast("date"))
        .withColumn("target_month", F.trunc("target_date", "month"))
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        inputs_table.append(batch, label)
        if inputs_table.needs_compaction():
            inputs_table.compact(DataFrame.unionByName)
        keys = list(TABLE_KEYS[table_name])
        history = inputs_table.read().filter(inputs_table.in_partitions_of(batch))
        predictions = history.filter("prediction IS NOT NULL").drop("row_id", "y")
        batch_keys = (
            batch.filter(within_time_range("target_date", predictions))
            .select(*keys)
            .distinct()
        )
        candidates = predictions.filter(within_time_range("target_date", batch))
        affected = materialize(
            salted_join(candidates, batch_keys, keys, ["log_id"], "left_semi")
        )
        matched = with_actuals(affected, filter_valid_points(history)).dropna(
            subset=["actual"]
        )
        metrics = served_accuracy(matched, *keys).drop("n_predictions")
        metrics = metrics.withColumn(
            "accuracy_percent", accuracy_percent(F.col("mape"))
        )
        accuracy_table.upsert(metrics, label)

    return start_job(combined_stream, workspace, table_name, process_batch, interval)


def start_canary_gate(
    monitor_files: DataFrame,
    workspace: Workspace,
    settings: CanarySettings = CanarySettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that evaluates incoming canary reports and keeps each series' latest decision."""
    table_name = "canary_decisions"
    decisions_table = workspace.keyed_table(table_name, TABLE_KEYS[table_name])
    history_table = workspace.table(CANARY_HISTORY)
    decision_cols = ("written_at", "report_id", "decision", "reason")

    def process_batch(batch: DataFrame, label: str) -> None:
        decisions = materialize(gate_reports(batch, settings))
        history_table.append(decisions.withColumn("checked_at", utc_now()), label)
        counts = decisions.selectExpr(
            "series_id",
            *decision_cols,
            "1L AS n_reports",
            "bigint(decision = 'rollback') AS n_rollbacks",
        )
        if decisions_table.exists():
            counts = counts.unionByName(
                decisions_table.read(decisions.select("series_id").distinct())
            )
        merged = counts.groupBy("series_id").agg(
            F.max(F.struct(*decision_cols)).alias("latest"),
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_rollbacks").alias("n_rollbacks"),
        )
        decisions_table.upsert(
            merged.select("series_id", "latest.*", "n_reports", "n_rollbacks"), label
        )

    reports = reports_of_kind(monitor_files, CANARY_METRICS)
    return start_job(reports, workspace, table_name, process_batch, interval)


def _deduplicate_requests(
    events: DataFrame, columns: Sequence[str], max_lateness: str | None
) -> DataFrame:
    """Deduplicate requests, adding the timezone-aware ``instant`` column that watermarks need."""
    event_time = F.timestamp_seconds(F.floor(epoch_seconds(F.col("ts"))))
    requests = events.select("request_id", event_time.alias("instant"), *columns)
    if max_lateness is not None:
        requests = requests.withWatermark("instant", max_lateness)
    return requests.dropDuplicates(["request_id", "instant"])


def _window_start() -> Column:
    return from_epoch_seconds(F.unix_seconds("window.start"))


def _start_upsert_job(
    aggregates: DataFrame, workspace: Workspace, table_name: str, interval: str | None
) -> StreamingQuery:
    table = workspace.keyed_table(table_name, TABLE_KEYS[table_name])
    # Omit the label so that a retried batch is written again. Full-row upserts are idempotent, and
    # Spark commits a batch's state only if the batch is consumed.
    return start_job(
        aggregates,
        workspace,
        table_name,
        lambda batch, _: table.upsert(batch),
        interval,
    )
