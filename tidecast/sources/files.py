"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

_UNSAFE_CHARS = re.compile(r"[^A-Za-z0-9_-]")
_MAX_NAME_LENGTH = 80


def safe_name(text: str) -> str:
    """Sanitize ``text`` into one path segment, adding a hash if needed to avoid collisions."""
    name = _UNSAFE_CHARS.sub("_", text)[:_MAX_NAME_LENGTH].lstrip("_")
    if name and name == text:
        return name
    return f"{name}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


class Files:
    """Hadoop FileSystem wrapper for small files and directory listings, not for bulk data."""

    def __init__(self, spark: SparkSession):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._config = spark._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including the scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def modified_at(self, pattern: str) -> dict[str, float]:
        """Map each file name matching ``pattern`` to its modification time in epoch seconds."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or ()
        return {
            stat.getPath().getName(): stat.getModificationTime() / 1000
            for stat in statuses
        }

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist yet."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._new_path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def delete_file(self, path: str) -> None:
        """Delete a single file. Non-empty directories are never deleted."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, False)

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._config), hadoop_path
