"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

A cosine similarity of at least ``t`` corresponds to a distance of at most ``r = sqrt(2 - 2t)``.
Each vector is assigned to the Voronoi cell of its nearest pivot, its home cell. The segment between
matching vectors in different cells crosses the hyperplane separating those cells, so their
distances to it sum to at most ``r``, and one of the two is within ``r / 2`` of it. A vector is
therefore replicated only to cells whose boundary is that close, and each cell can be joined
independently. This form of the triangle inequality needs far less replication than comparing
distances to the pivots, which prunes almost nothing in high dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.llm.batches import lengths_to_group_ids, concat_ranges
from tidecast.llm.components import local_connected_components, with_components
from tidecast.session import as_table

# Well above the rounding error of a dot product. It can only add replicas, never false matches.
_FLOAT_TOLERANCE = 1e-7
_MAX_MATRIX_ENTRIES = 1 << 20


@dataclass(frozen=True)
class RangeJoinSettings:
    """Settings for linking vectors with a cosine similarity of at least ``min_cosine``.

    The other settings only affect performance. Each label gets one pivot per ``cell_rows`` vectors,
    up to ``max_pivots``. Cells larger than ``tile_rows`` are split into tiles, which limits each
    comparison to about ``tile_rows`` by ``tile_rows`` vectors.
    """

    min_cosine: float = 0.98
    cell_rows: int = 512
    max_pivots: int = 8192
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError(
                f"A cosine lies between -1 and 1, unlike {self.min_cosine}"
            )


def cluster_embeddings(
    embeddings_df: DataFrame,
    settings: RangeJoinSettings = RangeJoinSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same dimension, the same ``label_col`` value (if given)
    and a cosine similarity that meets the threshold in double precision. ``n_links`` counts the
    other rows that are directly linked. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Rows with a null id have no component and are kept.
    Duplicate rows link to each other, and rows that share an id share a component. Other columns
    are ignored.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    df = embeddings_df.select(id_col, label, vector_col).toDF("id", "label", "vector")
    content_hashes = [
        F.xxhash64(F.lit(seed), "label", "vector").alias(f"h{seed}") for seed in (1, 2)
    ]
    df = df.withColumn("key", F.when(_is_valid_embedding(), F.struct(*content_hashes)))
    distinct_df = as_table(
        df.filter(F.col("key").isNotNull())
        .groupBy("key", "label", F.size("vector").alias("length"))
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    matches_df = as_table(
        _join_cells(as_table(_place(distinct_df, settings)), settings)
    )
    totals_df = as_table(
        matches_df.select("key", "id", "n_links")
        .union(distinct_df.select("key", "id", F.col("copies") - 1))
        .groupBy("key")
        .agg(F.min("id").alias("original"), F.sum("n_links").alias("n_links"))
    )
    link_counts_df = as_table(
        df.select("id", "key").join(totals_df, "key", "left").drop("key")
    )
    links_df = link_counts_df.select("id", "original").union(
        matches_df.select("id", "root")
    )
    return with_components(link_counts_df, links_df).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite & is_nonzero


def _place(vectors_df: DataFrame, settings: RangeJoinSettings) -> DataFrame:
    """Add each vector's ``home`` cell and ``visits``, the cells it is replicated to.

    All labels share one list of pivots, and each label uses the first ``n_pivots`` of them.
    """
    pivot_count = F.least(
        F.ceil(F.count("*") / settings.cell_rows), F.lit(settings.max_pivots)
    )
    pivot_counts_df = as_table(
        vectors_df.groupBy("label", "length").agg(pivot_count.alias("n_pivots"))
    )
    n_pivots = pivot_counts_df.agg(F.max("n_pivots")).first()[0] or 1
    sample = vectors_df.orderBy("key").limit(n_pivots).select("vector").toArrow()
    pivots = _l2_normalize(_to_scaled_matrix(sample["vector"].combine_chunks()))
    half_radius = math.sqrt(2 - 2 * settings.min_cosine) / 2

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_rows = max(_MAX_MATRIX_ENTRIES // max(*pivots.shape, 1), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                points = _l2_normalize(_to_scaled_matrix(chunk["vector"]))
                home_cells, replica_cells = _cells(
                    points, pivots, chunk["n_pivots"].to_numpy(), half_radius
                )
                yield chunk.append_column("home", home_cells).append_column(
                    "visits", replica_cells
                )

    joined_df = vectors_df.join(pivot_counts_df, ["label", "length"])
    schema = StructType(
        [*joined_df.schema, *StructType.fromDDL("home int, visits array<int>")]
    )
    return joined_df.mapInArrow(assign_cells, schema).drop("n_pivots")


def _cells(
    points: np.ndarray, pivots: np.ndarray, n_pivots: np.ndarray, half_radius: float
) -> tuple[pa.Array, pa.Array]:
    n_dims = min(points.shape[1], pivots.shape[1])
    similarities = points[:, :n_dims] @ pivots[:, :n_dims].T
    similarities[np.arange(len(pivots)) >= n_pivots[:, None]] = -np.inf
    home_cells = similarities.argmax(axis=1)
    unique_cells, inverse_idx = np.unique(home_cells, return_inverse=True)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[unique_cells] @ pivots.T, 0))[
        inverse_idx
    ]
    # Distance to a cell boundary = similarity gap to the home pivot / distance between the pivots.
    near_boundary = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= half_radius * pivot_distances + _FLOAT_TOLERANCE
    )
    near_boundary[np.arange(len(home_cells)), home_cells] = False
    offsets = np.append(0, np.cumsum(near_boundary.sum(axis=1))).astype(np.int32)
    replica_cells = pa.ListArray.from_arrays(
        offsets, np.nonzero(near_boundary)[1].astype(np.int32)
    )
    return pa.array(home_cells, pa.int32()), replica_cells


def _join_cells(assigned_df: DataFrame, settings: RangeJoinSettings) -> DataFrame:
    """Return ``key``, ``id``, ``n_links`` and a local component ``root`` per tile and match.

    A tile pairs one slice of the vectors whose home is the cell (``residents``, the build side)
    with one slice of all vectors in the cell, including replicas (``probes``, the probe side).
    Each linked vector gets one row per tile.
    """
    cell_keys = ["label", "length", "cell"]
    replicated_df = assigned_df.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_home_cell = F.col("cell") == F.col("home")
    slice_counts_df = as_table(
        replicated_df.groupBy(*cell_keys)
        .agg(F.count_if(is_home_cell).alias("residents"), F.count("*").alias("probes"))
        .filter((F.col("residents") > 0) & (F.col("probes") > 1))
        .withColumns(
            {
                side: F.ceil(F.col(side) / settings.tile_rows)
                for side in ("residents", "probes")
            }
        )
    )

    def assign_tiles(side: str, other_side: str) -> Column:
        def build_tile(other_slice: Column) -> Column:
            slice_ids = {side: F.pmod("key.h2", side), other_side: other_slice}
            tile_id = slice_ids["residents"] * F.col("probes") + slice_ids["probes"]
            return F.struct(
                tile_id.alias("tile"), F.lit(side == "residents").alias("resident")
            )

        return F.transform(F.sequence(F.lit(0), F.col(other_side) - 1), build_tile)

    probe_tiles = assign_tiles("probes", "residents")
    build_tiles = assign_tiles("residents", "probes")
    all_tiles = F.when(is_home_cell, F.concat(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )
    schema_df = assigned_df.select(
        "key", "id", F.col("copies").alias("n_links"), F.col("id").alias("root")
    )
    return (
        replicated_df.join(slice_counts_df, cell_keys)
        .select(*replicated_df.columns, F.inline(all_tiles))
        .groupBy(*cell_keys, "tile")
        .applyInArrow(
            lambda tile: _join_tile(tile, settings.min_cosine), schema_df.schema
        )
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    home_cells = tile["home"].to_numpy()
    copies = tile["copies"].to_numpy()
    cell = tile["cell"][0].as_py()
    keys = np.stack([hashes.to_numpy() for hashes in tile["key"].flatten()], axis=1)
    _, first_rows, node_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    is_build_side = tile["resident"].to_numpy()
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side)
    replica_cells = tile["visits"].take(build_rows).combine_chunks()
    source_idx = pc.list_parent_indices(replica_cells).to_numpy()
    target_cells = replica_cells.flatten().to_numpy()
    has_replica = np.zeros(
        (max(home_cells.max(), target_cells.max(initial=0)) + 1, len(build_rows)), bool
    )
    has_replica[target_cells, source_idx] = True

    n_links = np.zeros(len(first_rows), np.int64)
    roots = np.arange(len(first_rows))
    n_blocks = len(probe_rows) * len(build_rows) // _MAX_MATRIX_ENTRIES + 1
    for block in np.array_split(probe_rows, n_blocks):
        cosines = (
            vectors[block]
            @ vectors[build_rows].T
            / np.outer(norms[block], norms[build_rows])
        )
        probe_idx, build_idx = np.nonzero(cosines >= min_cosine)
        left = block[probe_idx]
        right = build_rows[build_idx]
        # Vectors replicated to each other's cells match twice; count only in the higher cell id.
        keep_cross_cell = (home_cells[left] < cell) | ~has_replica[
            home_cells[left], build_idx
        ]
        keep_pair = np.where(
            home_cells[left] == cell, node_ids[left] < node_ids[right], keep_cross_cell
        )
        left, right = left[keep_pair], right[keep_pair]
        np.add.at(n_links, node_ids[left], copies[right])
        np.add.at(n_links, node_ids[right], copies[left])
        roots = local_connected_components(
            len(roots), roots[node_ids[left]], roots[node_ids[right]]
        )[roots]
    linked_nodes = np.flatnonzero(n_links)
    return (
        tile.select(["key", "id"])
        .take(first_rows[linked_nodes])
        .append_column("n_links", pa.array(n_links[linked_nodes]))
        .append_column("root", tile["id"].take(first_rows[roots[linked_nodes]]))
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling rows by powers of two to avoid norm overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[lengths_to_group_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy(zero_copy_only=False)
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
