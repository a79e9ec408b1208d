"""Helpers for starting streaming jobs and replaying stored tables through them."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.times import HOUR, epoch_seconds
from tidecast.session import as_table
from tidecast.sources.files import Files
from tidecast.sources.inputs import SCHEMAS
from tidecast.sources.workspace import Workspace

REPLAY_BATCHES = 3

# Defaults that the session config can override. RocksDB keeps state on disk and off-heap, changelog
# checkpointing uploads only each batch's changes, and preallocation is off because there are many
# small stores. An open store buffers recent writes in native memory, so each store is unloaded when
# its task commits and uses small write buffers.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Maps each input name to its DataFrame and the column that defines arrival order.
ReplayInputs = Mapping[str, tuple[DataFrame, str]]


def read_inbox_stream(workspace: Workspace, input_name: str) -> DataFrame:
    """Stream the Parquet files that arrive in the workspace's inbox for ``input_name``."""
    inbox_path = workspace.path(f"inbox/{input_name}")
    Files(workspace.spark).make_folder(inbox_path)
    reader = workspace.spark.readStream.schema(SCHEMAS[input_name]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(inbox_path)


def write_to_inbox(
    workspace: Workspace, input_name: str, df: DataFrame, delivery_no: int
) -> None:
    """Atomically write ``df`` to the inbox for ``input_name``, at most once per ``delivery_no``."""
    files = Files(workspace.spark)
    target_path = workspace.path(f"inbox/{input_name}/delivery-{delivery_no:06d}")
    if not files.glob(target_path):
        staging_path = workspace.path(f"outbox/{uuid.uuid4().hex}")
        df.write.parquet(staging_path)
        files.move(staging_path, target_path)


def start_job(
    stream: DataFrame,
    workspace: Workspace,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its label to ``process_batch``.

    Batches contain new or updated rows. On restart, the job resumes from its checkpoint and retries
    the unfinished batch with the same label, so writes that use the label are idempotent. The job
    triggers every ``interval``, or processes all available data and stops if none is given.
    """
    conf = stream.sparkSession.conf
    for key, default in _STATE_STORE_CONFIG.items():
        conf.set(key, conf.get(key, default))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: process_batch(batch, f"{job_name}-{batch_id:06d}")
        )
        .option("checkpointLocation", workspace.path(f"checkpoints/{job_name}"))
        .trigger(**trigger)
        .start()
    )


def replay(
    workspace: Workspace,
    inputs: ReplayInputs,
    start_query: Callable[..., StreamingQuery],
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by replaying stored tables in consecutive slices.

    Only rows not already in the inbox are delivered, so a replay can be rerun after a failure or
    when the tables have grown. Inputs with the same ordering column name share slice boundaries,
    and timestamps are split on whole hours. ``start_query`` takes one stream per input, and the
    query resumes from its checkpoint for every slice.
    """
    delivery_paths = Files(workspace.spark).glob(workspace.path("inbox/*/delivery-*"))
    next_delivery_no = (
        max((int(path.rpartition("-")[2]) for path in delivery_paths), default=-1) + 1
    )

    def process_available() -> None:
        start_query(
            *[read_inbox_stream(workspace, name) for name in inputs]
        ).awaitTermination()

    if delivery_paths:
        process_available()
        inputs = {
            name: (_get_undelivered_rows(workspace, name, df), order_col)
            for name, (df, order_col) in inputs.items()
        }
        if all(df.isEmpty() for df, _ in inputs.values()):
            return
    order_cols = {order_col for _, order_col in inputs.values()}
    bounds = {
        order_col: _compute_slice_bounds(inputs, order_col, n_batches)
        for order_col in order_cols
    }
    for slice_no in range(n_batches):
        for name, (df, order_col) in inputs.items():
            lower, upper = bounds[order_col][slice_no]
            arrival = _cast_to_double(df, order_col)
            in_slice = (arrival > lower) & (arrival <= upper)
            write_to_inbox(
                workspace, name, df.filter(in_slice), next_delivery_no + slice_no
            )
        process_available()


def _get_undelivered_rows(
    workspace: Workspace, input_name: str, df: DataFrame
) -> DataFrame:
    reader = workspace.spark.read.schema(SCHEMAS[input_name]).option(
        "recursiveFileLookup", True
    )
    return as_table(df.exceptAll(reader.parquet(workspace.path(f"inbox/{input_name}"))))


def _cast_to_double(df: DataFrame, col_name: str) -> Column:
    is_timestamp = dict(df.dtypes)[col_name] == "timestamp_ntz"
    numeric_col = (
        F.ceil(epoch_seconds(F.col(col_name)) / HOUR)
        if is_timestamp
        else F.col(col_name)
    )
    return numeric_col.cast("double")


def _compute_slice_bounds(
    inputs: ReplayInputs, order_col: str, n_slices: int
) -> list[tuple[float, float]]:
    """Split the range of ``order_col`` into equal-width slices, leaving both ends unbounded."""
    dfs = [df for df, ordered_by in inputs.values() if ordered_by == order_col]
    arrivals = [
        df.select(_cast_to_double(df, order_col).alias("arrival")) for df in dfs
    ]
    min_max_exprs = F.zeroifnull(F.min("arrival")), F.zeroifnull(F.max("arrival"))
    first, last = reduce(DataFrame.union, arrivals).agg(*min_max_exprs).first()
    split_points = [
        first + (last - first) * step / n_slices for step in range(1, n_slices)
    ]
    return list(pairwise([-math.inf, *split_points, math.inf]))
