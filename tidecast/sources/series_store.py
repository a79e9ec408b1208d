"""Time series store with one value per series and timestamp, plus its CSV representation."""

from __future__ import annotations

from functools import reduce
from json import JSONDecodeError

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.skew import lookup_join
from tidecast.operators.upserts import WRITE_SCHEMA, apply_writes, load_writes
from tidecast.session import as_table
from tidecast.sources.tables import Table
from tidecast.sources.workspace import Workspace

# Session config key for the number of hash buckets that a new store partitions its series into.
BUCKETS_SETTING = "spark.tidecast.storeBuckets"
DEFAULT_BUCKETS = 8

_LAYOUT_PATH = "series_store/layout.json"
_CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class SeriesStore:
    """A merge-on-read store of compacted points plus a log of later writes.

    Each change atomically appends only its own rows, regardless of store size. A crash therefore
    cannot lose a stored point or leave a series partially replaced, and writers need no locking.
    Series are partitioned into buckets, so reads and compactions touch only the relevant buckets.
    """

    def __init__(self, workspace: Workspace):
        schema = f"{WRITE_SCHEMA}, bucket int"
        self._table = workspace.table("series_store", schema, partition_by="bucket")
        try:
            self._n_buckets = workspace.read_json(_LAYOUT_PATH)["buckets"]
        except (FileNotFoundError, JSONDecodeError):
            self._n_buckets = int(
                workspace.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            workspace.write_json(_LAYOUT_PATH, {"buckets": self._n_buckets})

    def create(self, points: DataFrame) -> SeriesStore:
        """Initialize the store from ``points`` unless it exists. Later writes take precedence."""
        self._table.create(self._bucketed(load_writes(points, written_at=F.lit(None))))
        return self

    def write(self, writes: DataFrame, label: str | None = None) -> None:
        """Append writes built by ``tidecast.operators.upserts``. Idempotent per ``label``."""
        self._table.append(self._bucketed(writes), label)
        if self._table.needs_compaction():
            self.compact()

    def read(self, series: DataFrame | None = None) -> DataFrame:
        """Return current points with their write time and request, optionally for ``series``."""
        return self.writes(series).filter(F.col("ds").isNotNull()).drop("file_id")

    def writes(self, series: DataFrame | None = None) -> DataFrame:
        """Return current points and tombstones with write metadata, optionally for ``series``."""
        layers = [layer for layer in self._table.read_layers() if layer is not None]
        if series is not None:
            series_ids = as_table(series.select("series_id").distinct())
            in_buckets = self._table.in_partitions_of(self._bucketed(series_ids))
            layers = [
                lookup_join(
                    layer.filter(in_buckets),
                    series_ids,
                    ["series_id"],
                    ["ds"],
                    "left_semi",
                )
                for layer in layers
            ]
        return reduce(
            _merge_writes_with_pruning, [layer.drop("bucket") for layer in layers]
        )

    def compact(self) -> None:
        """Compact the log, keeping write metadata and tombstones to order late-arriving writes."""

        def merge_writes(settled: DataFrame, writes: DataFrame) -> DataFrame:
            return self._bucketed(
                apply_writes(settled.drop("bucket"), writes.drop("bucket"))
            )

        self._table.compact(merge_writes)

    def superseded(self) -> list[str]:
        """Return the directories replaced by compaction, which a retention policy can delete."""
        return self._table.superseded()

    def _bucketed(self, df: DataFrame) -> DataFrame:
        series_hash = F.hash(F.col("series_id").cast("bigint"))
        return df.withColumn("bucket", F.pmod(series_hash, F.lit(self._n_buckets)))


def csv_table(workspace: Workspace, schema: str) -> Table:
    """Return the CSV history table, with a header, microsecond timestamps and lossless numbers."""
    return workspace.table("series_csv", schema, "csv", **_CSV_OPTIONS)


def load_series(table: Table, ts_col: str = "ds", y_col: str = "y") -> DataFrame:
    """Load ``ds``, ``y`` and all extra columns, converting NaN to null and dropping null ``y``."""
    df = table.read().withColumnsRenamed({ts_col: "ds", y_col: "y"})
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    nan_to_null = {name: F.nanvl(name, F.lit(None)) for name in double_cols}
    return df.withColumns(nan_to_null).dropna(subset=["y"])


def _merge_writes_with_pruning(settled: DataFrame, writes: DataFrame) -> DataFrame:
    """Run ``apply_writes`` without shuffling points that precede all writes to their series."""
    write_bounds = writes.groupBy("series_id").agg(
        F.min("ds").alias("first_written"),
        F.bool_or(F.col("ds").isNull()).alias("has_fence"),
    )
    joined = lookup_join(settled, as_table(write_bounds), ["series_id"], ["ds"], "left")
    in_range = F.expr("(ds IS NULL OR has_fence OR ds >= first_written) IS TRUE")
    affected, unaffected = (
        joined.filter(cond).select(settled.columns) for cond in (in_range, ~in_range)
    )
    return unaffected.unionByName(apply_writes(affected, writes))
