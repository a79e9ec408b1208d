"""Job runs, each with its own output directory and telemetry event log."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.times import utc_now
from tidecast.session import create_literal_df
from tidecast.sources.inputs import SCHEMAS
from tidecast.sources.workspace import Workspace

# ``subject_id`` identifies the series, file or report that an event refers to, and ``series_id``
# the series that the subject belongs to. Both are null for run-level events.
EVENT_SCHEMA = SCHEMAS["run_events"] + ", subject_id bigint, series_id bigint"


def build_events(
    rows: DataFrame, subject_col: str, kind: str, **fields: Any
) -> DataFrame:
    """Build one event per row. ``fields`` are event columns, given as literals or expressions."""
    event_cols = [
        F.lit(value).alias(name) for name, value in {"kind": kind, **fields}.items()
    ]
    return rows.select(F.col(subject_col).alias("subject_id"), "series_id", *event_cols)


def read_run_events(workspace: Workspace) -> DataFrame:
    """Read the events of all runs in a workspace, as input to ``tidecast.operators.telemetry``."""
    return workspace.table("runs/*/events", EVENT_SCHEMA).read()


class Run:
    """A single execution of a job.

    Pass an existing ``run_id`` to resume that run, or omit it to start a new one.
    """

    def __init__(self, workspace: Workspace, run_id: str | None = None):
        self.workspace = workspace
        self.spark = workspace.spark
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.folder = workspace.run_folder(self.run_id)
        self._events = self.folder.table("events", EVENT_SCHEMA)

    def event(self, kind: str, **fields: Any) -> DataFrame:
        """Build a single run-level event."""
        placeholder_df = create_literal_df(self.spark, [(None,)], "series_id bigint")
        return build_events(placeholder_df, "series_id", kind, **fields)

    def record(self, *events: DataFrame, label: str | None = None) -> None:
        """Atomically append events with event ID, time and run ID. Idempotent per ``label``."""
        events_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            events,
            create_literal_df(self.spark, [], EVENT_SCHEMA),
        )
        metadata_cols = {
            "event_id": F.xxhash64(
                F.lit(uuid.uuid4().hex), "kind", "task_name", "subject_id"
            ),
            "event_time": utc_now(),
            "run_id": F.lit(self.run_id),
        }
        self._events.append(events_df.withColumns(metadata_cols), label)

    @contextmanager
    def task(self, task_name: str) -> Iterator[list[DataFrame]]:
        """Record the success or failure of the enclosed block as a task event.

        Events added to the yielded list are committed together with the task's first success, so a
        restart never duplicates them.
        """
        events: list[DataFrame] = []
        try:
            yield events
        except Exception:
            self.record(self.event("task", task_name=task_name, success=False))
            raise
        self.record(
            *events,
            self.event("task", task_name=task_name, success=True),
            label=task_name,
        )

    def has_finished(self, task_name: str) -> bool:
        """Return whether a task of this run has succeeded, in this process or an earlier one."""
        return self._events.has(task_name)
