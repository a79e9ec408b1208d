"""Test champion selection, the model registry and recovery of interrupted retraining runs."""

from dataclasses import replace

import pytest

from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    make_series_rows,
    make_stump_bundle,
)
from tidecast.queries import sql, training
from tidecast.session import create_literal_df
from tidecast.settings import MODELS, BoostingSettings, RunSettings, TrainingSettings
from tidecast.sources.runs import read_run_events

# These tests cover how a run handles its models, so small ensembles are enough.
SMALL_MODELS = {
    name: replace(model, n_trees=40) if isinstance(model, BoostingSettings) else model
    for name, model in MODELS.items()
}
FAST_RUN_SETTINGS = RunSettings(
    training=TrainingSettings(("depthwise_trees",), models=SMALL_MODELS)
)
NEXT_VERSION_SQL = """
    1 + coalesce((SELECT max(version) FROM model_bundles WHERE series_id = s.series_id), 0)"""


def make_entries(spark, origin, series_ids):
    schema = "series_id bigint, origin string, model_name string, bundle_path string"
    return create_literal_df(
        spark, [(series_id, origin, "trees", None) for series_id in series_ids], schema
    )


@pytest.mark.parametrize(
    "wrong", [{"candidates": ("magic",)}, {"candidates": ()}, {"primary_metric": "r2"}]
)
def test_invalid_candidates_and_metrics_are_rejected(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)


def test_restart_recovers_from_failure_before_alias_update(
    spark, small_data, workspace, stop_once
):
    with stop_once("registry/aliases"):
        training.register_champions(spark, small_data, workspace.root)
    actual = training.register_champions(spark, small_data, workspace.root)
    assert_same_rows(
        actual, run_reference_sql(small_data, sql.load_sql("register_champions"))
    )


def test_retraining_is_skipped_without_drift(spark, make_data, workspace):
    data_dir = make_data(series_points=make_series_rows({1: [1.0, 2.0] * 90}))
    assert training.drift_triggered_retrain(spark, data_dir, workspace.root).isEmpty()
    assert_same_rows(
        read_run_events(workspace).select("task_name"), [("run_drift_check",)]
    )


def test_logged_champions_get_next_versions_in_training_order(spark, make_data):
    def make_run(training_id, day_offset, model_name):
        candidates = [(model_name, 1.0, 1.0, 1.0)]
        return {
            "training_id": training_id,
            "series_id": 1,
            "trained_at": day(day_offset),
            "candidates": candidates,
        }

    runs = [
        make_run(1, 9, "trees"),
        make_run(2, 5, "Seasonal"),
        make_run(4, 2, "trees"),
        make_run(3, 2, "trees"),
    ]
    data_dir = make_data(
        training_runs=runs, model_bundles=[make_stump_bundle(2**31 - 1, 1, 0, 0.0)]
    )
    actual = training.register_champions(spark, data_dir).select(
        "training_id", "version", "has_alias"
    )
    assert_same_rows(
        actual,
        [
            (3, 2**31, False),
            (4, 2**31 + 1, False),
            (2, None, False),
            (1, 2**31 + 2, True),
        ],
    )
