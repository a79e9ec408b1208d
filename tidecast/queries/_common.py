"""Shared setup and input helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.points import filter_valid_points
from tidecast.operators.reports import reports_of_kind
from tidecast.operators.upserts import stored_points
from tidecast.settings import SourceSettings
from tidecast.sources.inputs import read_input
from tidecast.sources.readers import table_records
from tidecast.sources.runs import Run
from tidecast.sources.series_store import SeriesStore
from tidecast.sources.workspace import Workspace


def open_run(spark: SparkSession, output_dir: str | None, run_id: str | None) -> Run:
    """Open a run in the workspace at ``output_dir``, or in a new workspace if it is None."""
    return Run(Workspace.open(spark, output_dir), run_id)


def open_store(workspace: Workspace, data_dir: str) -> SeriesStore:
    """Open the workspace's series store, initializing it from the stored history if missing."""
    history = read_input(workspace.spark, data_dir, "series_points")
    return SeriesStore(workspace).create(stored_points(history))


def read_points(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid points from the stored history."""
    return filter_valid_points(
        read_input(spark, data_dir, "series_points"), *extra_columns
    )


def read_reports(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the monitoring reports of the given kind."""
    return reports_of_kind(read_input(spark, data_dir, "monitor_files"), kind)


def read_upstream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upstream database table as text records, in arrival order."""
    settings = SourceSettings("table", order_field="arrival_seq")
    return table_records(read_input(spark, data_dir, "source_rows"), settings)
