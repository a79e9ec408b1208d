"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000

# By default Spark allows Arrow batches of up to 64 MB, and each batch is held in several buffers in
# both the JVM and the Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def sanitize_text(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right") - 1,
        )
        yield texts[start:end]
        start = end


def add_text_columns(
    df: DataFrame,
    text_col: str,
    schema_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to chunks of whole texts.

    Only the text column is sent to Python, and there is no shuffle. Existing columns named in
    ``schema_ddl`` are replaced; all others pass through. As a side effect, this limits the
    session's Arrow batch size to a few chunks unless a byte limit is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunks(batch, chunk_bytes):
                columns = zip(compute_fn(texts), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    compute_udf = compute_columns.asNondeterministic()
    struct_col = temp_column_name()
    return (
        df.withColumn(struct_col, compute_udf(sanitize_text(text_col)))
        .withColumns({name: F.col(struct_col)[name] for name in schema.names})
        .drop(struct_col)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    group_ids: np.ndarray,
    n_groups: int,
    values: np.ndarray | pa.Array | Mapping[str, Sequence],
) -> pa.Array:
    """Build one list per group from values sorted by group id. A mapping gives lists of structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), names=list(values))
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
