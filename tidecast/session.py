"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("tidecast")
    builder = builder.config(map={**_DEFAULT_CONFIG, **(config or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidecast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read it back.

    Unlike ``materialize``, this compresses the data, enables column pruning and gives the optimizer
    size statistics. Spark also handles skewed keys automatically when joining two such tables.
    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


@contextmanager
def small_tasks(
    spark: SparkSession, task_bytes: int = 8 * 2**20, partitions: int = 1024
) -> Iterator[None]:
    """Temporarily limit each task to roughly ``task_bytes`` of compressed input.

    Grouping narrow rows by a nearly unique key needs about 30 times their compressed size in
    memory. Shuffles start with at least ``partitions`` partitions, and AQE coalesces the small
    ones. Session settings that already give smaller partitions are kept, and all settings are
    restored on exit.
    """
    conf = spark.conf
    current_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    overrides = {
        key: min(task_bytes, _parse_byte_size(conf.get(key)))
        for key in _PARTITION_SIZE_SETTINGS
    }
    overrides[_INITIAL_PARTITIONS_SETTING] = max(partitions, int(current_partitions))
    original_values = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to a few independent items, one thread each, and return the results in order.

    Their Spark jobs share the cluster and inherit the caller's job group and scheduler pool.
    Errors are raised only after all threads have finished.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation with known size statistics."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
