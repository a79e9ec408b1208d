"""The root directory for a deployment's tables, models and streaming checkpoints."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tidecast.session import get_shared_dir
from tidecast.sources.files import Files, safe_name
from tidecast.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class Workspace:
    """A directory on storage shared by the whole cluster."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Open the workspace at ``root``, or a new one under the session's shared directory."""
        return cls(
            spark, root or f"{get_shared_dir(spark)}/tidecast-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Resolve ``name`` against the workspace root."""
        return f"{self.root.rstrip('/')}/{name}"

    def folder(self, name: str) -> Workspace:
        """Return a nested workspace rooted at the subdirectory ``name``."""
        return Workspace(self.spark, self.path(name))

    def run_folder(self, run_id: str) -> Workspace:
        """Return the nested workspace dedicated to the given run."""
        return self.folder(f"runs/{safe_name(run_id)}")

    def table(
        self,
        name: str,
        schema: str | None = None,
        file_format: str = "parquet",
        **options: Any,
    ) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, self.path(name), schema, file_format, **options)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), keys)

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON metadata file, such as a model's feature list."""
        Files(self.spark).write_text(self.path(name), json.dumps(content, indent=2))

    def read_json(self, name: str) -> dict[str, Any]:
        """Read a JSON file written by ``write_json``."""
        return json.loads(Files(self.spark).read_text(self.path(name)))
