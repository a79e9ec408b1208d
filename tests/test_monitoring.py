"""Tests for drift detection, the canary gate, telemetry and approximate query error bounds."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_canary_report,
    day,
    run_reference_sql,
    collect_dicts,
    make_series_rows,
)
from tidecast.operators.service_metrics import (
    hourly_latency_quantiles,
    scraped_prediction_rate,
)
from tidecast.queries import canary, drift, monitoring, sql
from tidecast.settings import CanarySettings, DriftSettings
from tidecast.sources.runs import Run, read_run_events


def read_text_lines(directory, pattern):
    return [
        line
        for part_file in sorted(Path(directory).glob(pattern))
        for line in part_file.read_text().splitlines()
    ]


def event(event_id, hour, kind, run_id="run", **fields):
    return {
        "event_id": event_id,
        "event_time": day(hour / 24),
        "run_id": run_id,
        "kind": kind,
        **fields,
    }


def test_drift_check_applies_settings_and_writes_json(spark, make_data, workspace):
    data_dir = make_data(series_points=make_series_rows({1: [1.0, 2.0, 2.0, 3.0]}))
    drift.drift_check(
        spark, data_dir, workspace.root, "one", DriftSettings(window=2, threshold=0.5)
    )
    [result] = map(
        json.loads, read_text_lines(workspace.root, "runs/one/drift_results/*/part-*")
    )
    assert (
        result["drift_score"],
        result["drift_detected"],
        result["threshold"],
    ) == (0.5, False, 0.5)
    assert result["checked_at"]
    assert_same_rows(
        read_run_events(workspace).select("task_name", "success"),
        [("run_drift_check", True)],
    )


def test_records_series_not_selected_for_retraining(spark, make_data, workspace):
    def make_report(report_id, series_id, detected):
        body = json.dumps({"drift_detected": detected})
        return make_canary_report(report_id, series_id) | {
            "kind": "drift_output",
            "body": body,
        }

    reports = [
        make_report(1, 1, False),
        make_report(2, 1, True),
        make_report(3, 2, True),
        make_report(4, 2, False),
    ]
    data_dir = make_data(
        series_points=make_series_rows({1: [5.0], 2: [6.0], 3: [7.0]}),
        monitor_files=reports,
    )
    assert_same_rows(
        drift.series_to_retrain(spark, data_dir, workspace.root, "one"),
        [(1, day(0), 5.0, 2)],
    )
    assert_same_rows(
        Run(workspace, "one").folder.table("series_not_chosen").read(), [(2,), (3,)]
    )


def test_approx_monthly_drift_is_within_tolerance_of_exact_statistic(
    spark, medium_data
):
    actual = drift.approx_drift_by_month(spark, medium_data)
    exact = run_reference_sql(medium_data, sql.load_sql("exact_drift_by_month"))
    assert_same_rows(actual.drop("drift_suspected"), exact, absolute=0.01)
    assert actual.filter("drift_suspected <> (drift_estimate > 0.15)").isEmpty()


def test_hourly_quantiles_are_within_rank_error_bound(make_input):
    rng = np.random.default_rng(1)
    groups = {
        day(i): rng.lognormal(size=size).round(3)
        for i, size in enumerate([1, 2, 21, 30_000])
    }
    rows = [
        (ts, latency)
        for ts, group in groups.items()
        for latency in [*group, None, NAN, INF]
    ]
    events = [
        {
            "request_id": i,
            "ts": ts.replace(minute=i % 60),
            "endpoint": "batch",
            "latency_s": latency,
        }
        for i, (ts, latency) in enumerate(rows)
    ]
    actual = collect_dicts(
        hourly_latency_quantiles(make_input("request_events", events + events[:50]))
    )
    assert {row["hour_start"]: row["n_requests"] for row in actual} == {
        ts: len(g) for ts, g in groups.items()
    }
    for row in actual:
        group = groups[row["hour_start"]]
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_seconds"]
            quantile = percentile / 100
            assert value in group
            assert (
                (group < value).mean() - 0.002
                <= quantile
                <= (group <= value).mean() + 0.002
            )


def test_canary_gate_applies_thresholds_and_records_each_report(
    spark, make_data, workspace
):
    data_dir = make_data(
        monitor_files=[
            make_canary_report(1, 1, mape=10.5),
            make_canary_report(2, 1, mape=None),
        ]
    )
    actual = canary.canary_gate(
        spark, data_dir, workspace.root, settings=CanarySettings(max_error_delta=0.01)
    )
    invalid_row = (2, 1, "hold", "invalid_report", *[None] * 5)
    assert_same_rows(
        actual,
        [
            (1, 1, "rollback", "error_regression", 0.05, 0.0, 1000, 89.5, -5.0),
            invalid_row,
        ],
    )
    events = read_run_events(workspace).select(
        "subject_id", "kind", "success", "accuracy_percent"
    )
    assert_same_rows(
        events,
        [(1, "kpi", None, 89.5), (2, "task", False, None), (None, "task", True, None)],
    )


def test_telemetry_updates_run_state_and_deduplicates_events(
    spark, make_data, workspace
):
    final_task = {"task_name": "apply_canary_action", "success": True}
    first_batch = [
        event(1, 1, "task", **final_task),
        event(2, 2, "kpi", accuracy_percent=90.0, impact_percent=3.0),
    ]
    first_batch += [
        event(3, 0, "artifact", run_id="other"),
        event(4, 0, "task", run_id=""),
    ]
    second_batch = [
        first_batch[0],
        event(5, 0, "task"),
        event(6, 3, "task", **final_task),
    ]
    second_batch += [event(7, 2, "model_metrics", mape=120.0, model_version="8")]
    monitoring.run_telemetry(
        spark, make_data("first", run_events=first_batch), workspace.root
    )
    actual = monitoring.run_telemetry(
        spark, make_data("second", run_events=second_batch), workspace.root
    )
    expected = [
        (
            "run",
            day(0),
            day(3 / 24),
            10_800.0,
            2,
            1,
            0,
            None,
            None,
            120.0,
            0.0,
            3.0,
            "8",
        ),
        ("other", day(0), None, 0.0, 0, 0, 1, *[None] * 6),
    ]
    assert_same_rows(actual, expected)


def test_metrics_export_groups_samples_by_family_and_escapes_labels(
    spark, make_data, workspace
):
    events = [
        event(1, 0, "model_metrics", run_id='a"b\\c\nd', rmse=INF, model_version="7")
    ]
    events.append(event(2, 0, "lock", run_id=None, wait_seconds=1.5, acquired=True))
    monitoring.metrics_export(spark, make_data(run_events=events), workspace.root)
    lines = read_text_lines(workspace.root, "run_metrics/*/part-*")
    assert [
        sum(line.startswith(prefix) for line in lines)
        for prefix in ("# HELP", "# TYPE")
    ] == [13, 13]
    assert r'model_rmse{run_id="a\"b\\c\nd"} +Inf' in lines
    assert r'model_version_promoted{run_id="a\"b\\c\nd",version="7"} 1.0' in lines
    assert "promotion_lock_wait_seconds_sum 1.5" in lines
    family = None
    for line in lines:
        family = line.split()[2] if line.startswith("# HELP") else family
        assert line.removeprefix("# HELP ").removeprefix("# TYPE ").startswith(family)


def test_service_metrics_export_lists_buckets_in_ascending_order(
    spark, make_data, workspace
):
    events = [
        {"request_id": 1, "endpoint": "batch", "latency_s": 8.0, "n_predictions": 7}
    ]
    monitoring.service_metrics_export(
        spark, make_data(request_events=events), workspace.root
    )
    lines = read_text_lines(workspace.root, "service_metrics/*/part-*")
    assert [
        line.removeprefix("forecast_prediction_latency_seconds")
        for line in lines[14:19]
    ] == [
        '_bucket{endpoint="batch",le="7.5"} 0.0',
        '_bucket{endpoint="batch",le="10.0"} 1.0',
        '_bucket{endpoint="batch",le="+Inf"} 1.0',
        '_count{endpoint="batch"} 1.0',
        '_sum{endpoint="batch"} 8.0',
    ]
    assert lines[-1] == 'forecast_predictions_total{endpoint="batch"} 7.0'


def test_alerts_include_run_id_and_last_failed_task(spark, make_data, workspace):
    events = [event(i, 9, "task", "stuck", task_name="train_model") for i in range(4)]
    events += [
        event(4, 7, "artifact", "on-the-limit"),
        event(5, 6, "artifact", "silent"),
    ]
    monitoring.overdue_run_alerts(spark, make_data(run_events=events), workspace.root)
    assert sorted(
        row.message for row in workspace.table("alerts").read().collect()
    ) == [
        "Run silent: stalled; last failed task: none",
        "Run stuck: retries_exhausted; last failed task: train_model",
    ]


def test_prediction_rate_handles_counter_resets_failed_scrapes_and_duplicates(
    make_input,
):
    scrapes = [
        {
            "instance_id": 1,
            "endpoint": "batch",
            "scraped_at": day(i),
            "predictions_total": total,
        }
        for i, total in enumerate([100, 130, None, 190, 6, 6])
    ]
    actual = scraped_prediction_rate(make_input("metric_scrapes", scrapes * 2))
    expected = [(day(1), 30), (day(3), 60), (day(4), 6), (day(5), 0)]
    assert_same_rows(actual.select("minute_start", "predictions"), expected)
