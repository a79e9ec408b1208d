"""Streaming jobs for feature generation, forecasting and drift monitoring on series points.

The state for each series is a bounded history of its latest points. It is stored in a table rather
than in Spark's keyed state, which would send all new points of a hot series to a single task. This
lets each micro-batch use the same skew-safe operators as a batch job. The state table is written
last, so a batch that is replayed after an interruption starts from the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.times import utc_now
from tidecast.models.scoring import score_with_champions
from tidecast.operators.drift import DRIFT_REASON, count_points, drift_status
from tidecast.operators.features import WARM_UP, build_features, following_day_features
from tidecast.operators.ordering import OrderedGroups
from tidecast.operators.points import (
    POINT_COLUMNS,
    collect_recent_points,
    filter_valid_points,
)
from tidecast.session import materialize
from tidecast.settings import DriftSettings
from tidecast.sources.prediction_log import PredictionLog
from tidecast.sources.workspace import Workspace
from tidecast.streaming.runner import start_job

STREAM_ENDPOINT = "stream"
STREAMED_FEATURES = "streamed_features"
DRIFT_STATUS = "drift_status"
RETRAIN_TRIGGERS = "retrain_triggers"


def start_features(
    stream_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a job that appends a feature row for each point that arrives in time order."""
    features_table = workspace.table(STREAMED_FEATURES)

    def write_features(points_df: DataFrame, batch_label: str) -> None:
        # The stored history never exceeds the warm-up length, so only new points get a feature row.
        features_table.append(build_features(points_df), batch_label)

    return _start_ordered_job(
        stream_df, workspace, "features", write_features, interval
    )


def start_point_scoring(
    stream_df: DataFrame,
    workspace: Workspace,
    load_bundles: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that logs the champion model's next-day forecast for each in-order point."""
    prediction_log = PredictionLog(workspace)

    def log_forecasts(points_df: DataFrame, batch_label: str) -> None:
        features_df = following_day_features(points_df).filter("is_new")
        scored_df = score_with_champions(features_df, load_bundles(), like=points_df)
        prediction_log.add_points(scored_df, STREAM_ENDPOINT, batch_label)

    return _start_ordered_job(
        stream_df, workspace, "point_scoring", log_forecasts, interval
    )


def start_drift_monitor(
    stream_df: DataFrame,
    workspace: Workspace,
    settings: DriftSettings = DriftSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that updates each series' drift status, regardless of arrival order.

    Each micro-batch appends a retrain trigger for every series in that batch whose updated status
    shows drift.
    """
    state_table = workspace.keyed_table("drift_monitor/tails", ["series_id"])
    status_table = workspace.keyed_table(DRIFT_STATUS, ["series_id"])
    triggers_table = workspace.table(RETRAIN_TRIGGERS)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.has(batch_label):
            return
        counts_df = count_points(batch_df)
        points_df = filter_valid_points(batch_df)
        if state_table.exists():
            state_df = materialize(
                state_table.read(matching=counts_df.select("series_id"))
            )
            counts_df = counts_df.unionByName(state_df.select("series_id", "n_points"))
            points_df = points_df.unionByName(
                state_df.select("series_id", F.inline("recent"))
            )
        updated_state_df = materialize(
            counts_df.groupBy("series_id")
            .agg(F.sum("n_points").alias("n_points"))
            .join(
                collect_recent_points(points_df, 2 * settings.window),
                "series_id",
                "left",
            )
        )
        status_df = materialize(drift_status(updated_state_df, settings))
        trigger_columns = {
            "trigger_reason": F.lit(DRIFT_REASON),
            "batch": F.lit(batch_label),
            "raised_at": utc_now(),
        }
        status_table.upsert(status_df, batch_label)
        drifted_df = status_df.filter("drift_detected").select(
            "series_id", "drift_score"
        )
        triggers_table.append(drifted_df.withColumns(trigger_columns), batch_label)
        state_table.upsert(updated_state_df, batch_label)

    return start_job(stream_df, workspace, "drift_monitor", process_batch, interval)


def _start_ordered_job(
    stream_df: DataFrame,
    workspace: Workspace,
    job_name: str,
    write_output: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a job that passes each batch's in-order points and their history to ``write_output``.

    New points are flagged with ``is_new``, and ``row_id`` defines arrival order. A point is late
    unless its timestamp is after that of every previously received point in its series. Late points
    are written to ``<job_name>/late_points``.
    """
    state_table = workspace.keyed_table(f"{job_name}/tails", ["series_id"])
    late_points_table = workspace.table(f"{job_name}/late_points")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.has(batch_label):
            return
        points_df = incoming_df = filter_valid_points(batch_df).withColumn(
            "is_new", F.lit(True)
        )
        if state_table.exists():
            state_df = state_table.read(
                matching=incoming_df.select("series_id").distinct()
            )
            history_df = state_df.select(
                "series_id", F.inline("recent"), F.lit(False).alias("is_new")
            )
            points_df = incoming_df.unionByName(history_df)
        # A late point never increases the running maximum timestamp, so the maximum over all
        # preceding points equals the maximum over the accepted ones.
        flagged_df = materialize(
            OrderedGroups(
                points_df, ["series_id"], ["is_new", "row_id"], like=incoming_df
            )
            .running_max("newest", F.col("ds"), include_current=False)
            .select(
                *points_df.columns,
                F.expr("is_new AND (ds <= newest) IS TRUE").alias("is_late"),
            )
        )
        accepted_df = flagged_df.filter("NOT is_late").drop("is_late")
        late_points_table.append(
            flagged_df.filter("is_late").select(*POINT_COLUMNS), batch_label
        )
        write_output(accepted_df, batch_label)
        state_table.upsert(collect_recent_points(accepted_df, WARM_UP), batch_label)

    return start_job(stream_df, workspace, job_name, process_batch, interval)
