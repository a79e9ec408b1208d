"""Test streaming jobs with out-of-order data, redelivery and mid-batch failures."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_series_rows,
)
from tidecast.queries import sql
from tidecast.settings import DriftSettings
from tidecast.streaming import dashboards, series
from tidecast.streaming.runner import write_to_inbox, read_inbox_stream


@pytest.fixture
def feed(workspace, make_input):
    """Write rows to each input's inbox, then run a job from its checkpoint until it catches up."""
    delivery_ids = iter(range(100))

    def write_and_run(start_job, **inputs):
        for name, rows in inputs.items():
            write_to_inbox(workspace, name, make_input(name, rows), next(delivery_ids))
        start_job(
            *[read_inbox_stream(workspace, name) for name in inputs], workspace
        ).awaitTermination()

    return write_and_run


def split_shuffled_rows(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def test_drift_monitor_handles_late_points_and_triggers_once_per_batch(
    workspace, feed, stop_once
):
    def start_monitor(stream_df, workspace):
        return series.start_drift_monitor(stream_df, workspace, DriftSettings(window=2))

    rows = make_series_rows({1: [1.0, 1.0, 5.0, 5.0, 5.0, 5.0], 2: [None]})
    feed(start_monitor, series_points=rows[:2])
    with stop_once("drift_monitor/tails"):
        feed(start_monitor, series_points=rows[4:])
    feed(start_monitor, series_points=rows[2:4])
    status_df = workspace.keyed_table(series.DRIFT_STATUS, ["series_id"]).read()
    assert_same_rows(
        status_df, [(1, 6, "ok", 0.0, False), (2, 0, "insufficient_data", None, None)]
    )
    triggers_df = workspace.table(series.RETRAIN_TRIGGERS).read()
    assert_same_rows(triggers_df.select("series_id", "drift_score"), [(1, 1.0)])


def test_accuracy_joins_late_predictions_or_actuals_and_applies_corrections(
    workspace, feed
):
    def make_prediction(day_offset, value):
        return {"series_id": 1, "ds": day(day_offset), "prediction": value}

    def make_actual(row_id, day_offset, value):
        return {"row_id": row_id, "series_id": 1, "ds": day(day_offset), "y": value}

    def run_and_get_metrics(logs, points):
        feed(
            dashboards.start_forecast_accuracy,
            prediction_logs=logs,
            series_points=points,
        )
        accuracy_df = dashboards.read_dashboard(workspace, "forecast_accuracy")
        return accuracy_df.orderBy("target_date").select("n_scored", "mae").collect()

    assert (
        run_and_get_metrics([make_prediction(0, 9.0)], [make_actual(1, 400, 20.0)])
        == []
    )
    assert run_and_get_metrics(
        [make_prediction(400, 23.0)] * 2, [make_actual(5, 0, 10.0)]
    ) == [(1, 1), (2, 3)]
    assert run_and_get_metrics(
        [], [make_actual(4, 0, 99.0), make_actual(6, 400, 23.0)]
    ) == [(1, 1), (2, 0)]


def test_watermark_evicts_old_state(workspace, make_input):
    for i in range(3):
        event = {"request_id": i, "ts": day(i), "endpoint": "batch"}
        write_to_inbox(
            workspace, "request_events", make_input("request_events", [event]), i
        )
        query = dashboards.start_request_rate(
            read_inbox_stream(workspace, "request_events"), workspace, "1 hour"
        )
        query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]
    assert dashboards.read_dashboard(workspace, "request_rate").count() == 3


def test_state_stores_are_unloaded_on_commit(spark, workspace, feed):
    events = [
        {"event_id": 1, "event_time": day(0), "run_id": "nightly", "kind": "artifact"}
    ]
    for _ in range(2):
        feed(dashboards.start_run_telemetry, run_events=events)
    assert spark.conf.get("spark.sql.streaming.stateStore.unloadOnCommit") == "true"
    states_df = dashboards.read_dashboard(workspace, "run_states")
    assert_same_rows(
        states_df.select("run_id", "artifacts_created_total"), [("nightly", 1)]
    )
