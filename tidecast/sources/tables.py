"""Output tables with atomic writes that tolerate crashes and concurrent writers.

``DataFrameWriter``'s overwrite mode deletes the old files first, and its append mode duplicates
rows when a job is retried. Here each write goes to a new subdirectory, a *part*, which becomes
visible only once it has a ``_SUCCESS`` marker. A full part lists the parts it replaces in a
manifest, and readers combine it with every append not listed there, so an append committed during a
rewrite is never lost. Files are never modified or deleted, so a table can be read during a rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.functions.times import within_time_range
from tidecast.session import create_literal_df
from tidecast.sources.files import Files, safe_name

# Merge-on-read tables are compacted after this many appends.
COMPACT_AFTER = 32

_DEFAULT_LABEL = "rows"


class _Part(NamedTuple):
    number: int
    is_full: bool
    label: str
    name: str
    path: str


class _TableSnapshot(NamedTuple):
    """Table state from one listing. ``settled`` holds the base paths that appends apply to."""

    parts: list[_Part]
    settled: list[str]
    appended: list[_Part]
    labels: set[str]

    @property
    def next_number(self) -> int:
        return max((part.number for part in self.parts), default=0) + 1


_EMPTY_SNAPSHOT = _TableSnapshot([], [], [], set())


class Table:
    """A file-based table with atomic overwrites and appends.

    If ``schema`` is given, a table that was never written reads as empty. A table partitioned by
    ``partition_by`` must declare a schema with the partition column last.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: str | bool,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._format = file_format
        self._partition_by = partition_by
        self._options = options
        self._files = Files(spark)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._state().parts)

    def has(self, label: str) -> bool:
        """Return whether a write with ``label`` was ever committed, even if its part expired."""
        return safe_name(label) in self._state().labels

    def create(self, rows: DataFrame) -> None:
        """Write the initial data unless the table exists. Concurrent appends are preserved."""
        if not self.exists():
            self._write(rows, _EMPTY_SNAPSHOT, is_full=True)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Replace the data committed before this call and return ``rows`` re-read from storage."""
        return self._read([self._write(rows, self._state(), is_full=True)])

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows. ``label`` is an idempotency key: a second append with it is a no-op."""
        if label is None or not self.has(label):
            self._write(rows, self._state(), label=label)

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], time_col: str | None = None
    ) -> None:
        """Append the rows whose ``keys`` are not in the table yet."""
        self.append(self.missing(rows, keys, time_col))

    def missing(
        self, rows: DataFrame, keys: Sequence[str], time_col: str | None = None
    ) -> DataFrame:
        """Return the rows whose ``keys`` are not in the table, scanning only their partitions.

        Pass ``time_col`` if rows with equal keys also share a value in that column. Only stored
        rows in the time range of ``rows`` are then compared, and file statistics skip the rest.
        """
        if not self.exists():
            return rows
        existing = self.read().filter(self.in_partitions_of(rows))
        if time_col is not None:
            existing = existing.filter(within_time_range(time_col, rows))
        return rows.join(existing, list(keys), "left_anti")

    def in_partitions_of(self, rows: DataFrame) -> Column:
        """Build a filter for the partitions that ``rows`` would be written to."""
        if self._partition_by is None:
            return F.lit(True)
        partition_values = rows.agg(F.collect_set(self._partition_by)).first()[0]
        return F.col(self._partition_by).isin(partition_values)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self._state()
        return self._read(snapshot.settled + [part.path for part in snapshot.appended])

    def read_layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows and the appended rows, which are ``None`` without any appends."""
        snapshot = self._state()
        append_paths = [part.path for part in snapshot.appended]
        changes = self._read(append_paths) if append_paths else None
        return self._read(snapshot.settled), changes

    def needs_compaction(self) -> bool:
        """Return whether the number of appends has reached the compaction threshold."""
        return len(self._state().appended) >= COMPACT_AFTER

    def compact(self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the base and appended rows with the result of ``merge_fn(base, changes)``.

        Partitions without appends are neither read nor rewritten.
        """
        snapshot = self._state()
        if not (append_paths := [part.path for part in snapshot.appended]):
            return
        changed = {_basename(path) for path in self._partitions(append_paths)}
        base_paths = self._partitions(snapshot.settled)
        kept = [
            path
            for path in base_paths
            if self._partition_by and _basename(path) not in changed
        ]
        changes = self._read(append_paths)
        merged = merge_fn(self._read(sorted(set(base_paths) - set(kept))), changes)
        self._write(merged, snapshot, is_full=True, kept=kept)

    def superseded(self) -> list[str]:
        """Return the directories that are no longer read, which a retention policy can delete."""
        snapshot = self._state()
        active = {*snapshot.settled, *(part.path for part in snapshot.appended)}
        obsolete = []
        for path in (part.path for part in snapshot.parts if part.path not in active):
            partitions = set(self._partitions([path]))
            obsolete += sorted(partitions - active) if partitions & active else [path]
        return obsolete

    def _state(self) -> _TableSnapshot:
        parts = []
        for marker in self._files.glob(f"{self.path}/*/_SUCCESS"):
            part_dir = marker.removesuffix("/_SUCCESS")
            number, kind, _, label = (
                _basename(part_dir).removeprefix("part=").split("-", 3)
            )
            parts.append(
                _Part(int(number), kind == "full", label, _basename(part_dir), part_dir)
            )
        parts.sort()
        base = max((part for part in parts if part.is_full), default=None)
        manifest, base_paths = {"parts": [], "labels": [], "kept": []}, []
        if base is not None:
            if self._files.glob(f"{base.path}.json"):
                manifest = json.loads(self._files.read_text(f"{base.path}.json"))
            root = base.path.removesuffix(base.name)
            base_paths = [
                base.path,
                *(root + relative_path for relative_path in manifest["kept"]),
            ]
        replaced = set(manifest["parts"])
        appended = [
            part for part in parts if not part.is_full and part.name not in replaced
        ]
        labels = {*manifest["labels"], *(part.label for part in parts)}
        return _TableSnapshot(parts, base_paths, appended, labels)

    def _partitions(self, paths: list[str]) -> list[str]:
        """List the partition directories among or under ``paths``; ``paths`` if unpartitioned."""
        if self._partition_by is None:
            return paths
        prefix = f"{self._partition_by}="
        patterns = (
            p if _basename(p).startswith(prefix) else f"{p}/{prefix}*" for p in paths
        )
        return [path for pattern in patterns for path in self._files.glob(pattern)]

    def _write(
        self,
        rows: DataFrame,
        snapshot: _TableSnapshot,
        is_full: bool = False,
        label: str | None = None,
        kept: Sequence[str] = (),
    ) -> str:
        """Write a part. A full part replaces all of ``snapshot`` except the ``kept`` paths."""
        kind = "full" if is_full else "more"
        name = _DEFAULT_LABEL if label is None else safe_name(label)
        # The random token prevents a retry from colliding with files left by a failed attempt.
        path = f"{self.path}/part={snapshot.next_number:08d}-{kind}-{uuid.uuid4().hex[:8]}-{name}"
        if is_full and snapshot.parts:
            manifest = {
                "parts": [part.name for part in snapshot.parts],
                "labels": sorted(snapshot.labels),
                "kept": [
                    "/".join(partition_dir.split("/")[-2:]) for partition_dir in kept
                ],
            }
            self._files.write_text(f"{path}.json", json.dumps(manifest))
        writer = rows.write
        if partition_col := self._partition_by:
            writer = rows.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            )
        writer.format(self._format).options(**self._options).save(path)
        if not self._files.glob(f"{path}/_SUCCESS"):
            # Spark's own _SUCCESS marker can be disabled in the cluster config.
            self._files.write_text(f"{path}/_SUCCESS", "")
        self._schema = self._schema or rows.schema
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return create_literal_df(self.spark, [], self._schema)
        reader = self.spark.read.format(self._format).options(**self._options)
        if self._partition_by is not None:
            return reader.load(paths, schema=self._schema, basePath=self.path).drop(
                "part"
            )
        df = reader.load(paths, schema=self._schema)
        self._schema = self._schema or df.schema
        return df


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where write cost scales with the rows changed.

    Changes are appended and override earlier rows with the same key at read time.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = list(keys)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically insert or replace ``rows`` and delete the keys in ``deleted``."""
        changes = rows.withColumn("_is_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, F.lit(True).alias("_is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(
            changes.withColumn("_change_no", F.lit(self._state().next_number)), label
        )
        if self.needs_compaction():
            self.compact(self._live_rows)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on all its columns."""

        def read_filtered(part_paths: list[str]) -> DataFrame:
            df = self._read(part_paths)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        # Keys are unique within a part, so the first part can be the base even if it is an append.
        snapshot = self._state()
        paths = snapshot.settled + [part.path for part in snapshot.appended]
        base, deltas = paths[:1], paths[1:]
        merged = self._live_rows(
            read_filtered(base), read_filtered(deltas) if deltas else None
        )
        return merged.select(*self._schema.names).drop("_is_deleted", "_change_no")

    def _live_rows(self, rows: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is not None:
            value_struct = F.struct(*rows.drop(*self._keys).columns)
            latest = (
                changes.groupBy(*self._keys)
                .agg(F.max_by(value_struct, "_change_no").alias("latest"))
                .select(*self._keys, "latest.*")
            )
            unchanged = rows.join(changes, self._keys, "left_anti").select(rows.columns)
            rows = unchanged.unionByName(latest)
        return rows.filter(~F.col("_is_deleted"))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
