"""Streaming jobs that process ingest and prediction requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.plans.serving import serve_requests
from tidecast.plans.store_updates import apply_requests
from tidecast.sources.registry import ModelRegistry
from tidecast.sources.runs import Run
from tidecast.sources.series_store import SeriesStore
from tidecast.sources.workspace import Workspace
from tidecast.streaming.runner import start_job


def start_ingest(
    requests: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a job that applies merge and replace requests to the series store.

    Late and duplicate requests are handled safely.
    """
    store = SeriesStore(workspace)

    def process_batch(batch: DataFrame, label: str) -> None:
        apply_requests(workspace, store, batch, label)

    return start_job(requests, workspace, "ingest", process_batch, interval)


def start_realtime_scoring(
    requests: DataFrame,
    workspace: Workspace,
    load_bundles: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that scores and logs each realtime request exactly once.

    Models are reloaded for every micro-batch. Requests are deduplicated against the log, so the
    job is stateless.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        serve_requests(
            workspace, batch, ModelRegistry(Run(workspace, label)), load_bundles()
        )

    realtime_requests = requests.filter(F.col("endpoint") == "realtime")
    return start_job(
        realtime_requests, workspace, "realtime_scoring", process_batch, interval
    )
