"""Exact Jaccard similarity join of word-shingle sets, using R-trees over their count vectors.

A corpus does not fit in one tree, and with several trees every document would have to be queried
against each of them. Documents are therefore first partitioned into neighborhoods, using a blocking
scheme that never separates two similar sets:

1. Identical sets are deduplicated to one representative.
2. Representatives that share a blocking key (see ``ShingleSets.meeting_keys``) form a cell, and
   cells with mostly the same members form a neighborhood. Most documents belong to none.
3. In each neighborhood, a ``CountRTree`` bounds the overlaps and the candidate pairs are verified.
4. The resulting edges, at most one per document and tile, are merged into connected components.

Shingles are compared by 64-bit hashes and whole sets by 128-bit ones. Nothing else is approximate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.batches import add_text_columns, temp_column_name
from tidecast.llm.components import connected_components, with_components
from tidecast.llm.count_tree import union_similar_sets
from tidecast.llm.shingle_sets import ShingleSets, build_shingle_bitmap
from tidecast.session import as_table, broadcast_if_small

_FINGERPRINT_COLS = ("high", "low")
# Fixed per-set cost added to the shingle count, so that many short texts can't overload a tile.
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent.

    The other settings affect only performance. Up to ``max_common_shingles`` of the most common
    shingles are avoided as blocking keys. A task joins slices of about ``slice_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_common_shingles: int = 2_000_000
    slice_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )


def cluster_documents(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning the id, ``n_shingles`` and ``component_id`` of each row.

    Texts are split on whitespace, with ASCII letters lowercased. A text with fewer words than a
    shingle has one shingle. ``component_id`` is the smallest id in the row's connected component,
    including its own.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and gets a null component. Rows with the same id share a component. Empty input gives
    empty output. Other columns are not read.
    """
    profiles, edges = _find_duplicate_edges(
        docs.select(id_col, text_col).toDF("id", "text"), settings
    )
    return with_components(profiles.select("id", "size"), edges).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_documents`` cluster, with all columns.

    Rows with a null id or no words belong to no cluster and are kept. If several rows share a
    retained id, one is chosen by a hash of its content. Only those rows are aggregated in full.
    """
    profiles, edges = _find_duplicate_edges(
        docs.select(id_col, text_col).toDF("id", "text"), settings
    )
    near_duplicate_ids = connected_components(edges).select(F.col("node").alias("id"))
    repeated_ids = (
        profiles.groupBy("id")
        .agg(F.count("id").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    repeated_ids = as_table(
        repeated_ids.select("id").join(near_duplicate_ids, "id", "left_anti")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        key_col = temp_column_name()
        return docs.join(
            broadcast_if_small(ids.toDF(key_col)), F.col(id_col) == F.col(key_col), how
        )

    unique_docs = filter_by_ids(near_duplicate_ids.union(repeated_ids), "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = (
        filter_by_ids(repeated_ids, "left_semi")
        .select(id_col, F.struct("*"))
        .toDF("id", "row")
    )
    deduped = rows.groupBy("id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _find_duplicate_edges(
    texts: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles with the set ``size``, and edges between ids spanning each cluster."""

    def compute_profiles(chunk: pa.Array) -> list:
        sets = ShingleSets(chunk, settings.shingle_words)
        return [sets.sizes, *sets.fingerprints(), sets.repeated()]

    schema = "size bigint, high bigint, low bigint, repeated array<bigint>"
    profiles = as_table(
        add_text_columns(texts, "text", schema, compute_profiles).drop("text")
    )
    fingerprints = profiles.filter(F.col("size") > 0).select("id", *_FINGERPRINT_COLS)
    representatives = as_table(
        fingerprints.groupBy(*_FINGERPRINT_COLS)
        .agg(F.min("id").alias("original"), F.count("id").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    exact_edges = fingerprints.join(representatives, list(_FINGERPRINT_COLS)).select(
        "id", "original"
    )

    texts = texts.filter(F.col("id").isNotNull())
    common_bitmap = _build_common_shingle_bitmap(profiles, settings.max_common_shingles)
    members = _assign_neighborhoods(_cells(texts, common_bitmap, settings))
    return profiles, exact_edges.union(
        _join_neighborhoods(
            members, _build_shingle_sets(texts, members, settings), settings
        )
    )


def _build_common_shingle_bitmap(profiles: DataFrame, limit: int) -> np.ndarray:
    """Build a bitmap of up to ``limit`` shingles that repeat within the most corpus chunks."""
    shingles = profiles.select(F.explode("repeated").alias("shingle"))
    chunk_counts = as_table(
        shingles.groupBy("shingle").agg(F.count("*").alias("chunks"))
    )
    histogram = (
        chunk_counts.groupBy("chunks")
        .count()
        .toArrow()
        .sort_by([("chunks", "descending")])
    )
    over_limit = histogram["chunks"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    common_shingles = chunk_counts.filter(
        F.col("chunks") > int(over_limit.max(initial=0))
    )
    return build_shingle_bitmap(
        common_shingles.select("shingle").toArrow()["shingle"].to_numpy()
    )


def _cells(
    texts: DataFrame, common_bitmap: np.ndarray, settings: JaccardSettings
) -> DataFrame:
    """Return the blocking ``key`` and ``id`` of representatives, omitting known singleton keys."""

    def compute_blocking_keys(chunk: pa.Array) -> list:
        sets = ShingleSets(chunk, settings.shingle_words)
        return [
            *sets.fingerprints(),
            sets.meeting_keys(settings.min_percent, common_bitmap),
        ]

    entries = (
        add_text_columns(
            texts,
            "text",
            "high bigint, low bigint, keys array<bigint>",
            compute_blocking_keys,
        )
        .groupBy(*_FINGERPRINT_COLS)
        .agg(F.min("id").alias("id"), F.first("keys").alias("keys"))
        .select(F.explode("keys").alias("key"), "id")
    )
    # Negative keys may be hot, so salt them by id to avoid skew and keep them regardless of count.
    is_hot_key = F.col("key") < 0
    key_window = Window.partitionBy("key", F.when(is_hot_key, F.col("id")))
    counted = entries.withColumn("holders", F.count("*").over(key_window))
    return as_table(counted.filter(is_hot_key | (F.col("holders") > 1)).drop("holders"))


def _assign_neighborhoods(cells: DataFrame) -> DataFrame:
    """Assign each cell to one neighborhood, returning ``hood``, ``id`` and a count of ``peers``.

    Near-duplicates share many keys. To shuffle their sets to one task instead of dozens, each
    document is labeled with the smallest id in any of its cells, and each cell is assigned the
    smallest label among its members.
    """
    cell_stats = as_table(
        cells.groupBy("key")
        .agg(
            F.min("id").alias("leader"),
            F.max("id").alias("last"),
            F.count("*").alias("peers"),
        )
        .filter(F.col("leader") != F.col("last"))
    )
    members = as_table(cells.join(cell_stats.drop("last"), "key"))
    doc_labels = members.groupBy("id").agg(F.min("leader").alias("hood"))
    cell_labels = as_table(
        members.join(doc_labels, "id").groupBy("key").agg(F.min("hood").alias("hood"))
    )
    return as_table(
        members.join(cell_labels, "key")
        .groupBy("hood", "id")
        .agg(F.sum("peers").alias("peers"))
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``id``, ``size`` and ``shingles`` for only the documents in a neighborhood."""

    def compute_shingles(chunk: pa.Array) -> list:
        sets = ShingleSets(chunk, settings.shingle_words)
        return [sets.sizes, sets.as_lists()]

    member_texts = texts.join(
        broadcast_if_small(members.select("id")), "id", "left_semi"
    )
    schema = "size bigint, shingles array<bigint>"
    return as_table(
        add_text_columns(member_texts, "text", schema, compute_shingles).drop("text")
    )


def _join_neighborhoods(
    members: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return edges that connect all similar pairs within each neighborhood.

    A large neighborhood is partitioned into slices. Each slice is joined with itself and with the
    neighborhood's anchor, the member with the most peers per shingle. Documents connected to the
    anchor are already one cluster and need no pairwise comparison, so only the remaining documents
    probe the other slices.
    """
    total_cost = F.sum(F.col("size") + _SET_OVERHEAD)
    n_slices = F.ceil(total_cost / settings.slice_shingles)
    member_sizes = members.join(
        sets.groupBy("id").agg(F.sum("size").alias("size")), "id"
    )
    anchor_id = F.max(F.struct(F.col("peers") / F.col("size"), "id"))["id"]
    neighborhoods = as_table(
        member_sizes.groupBy("hood").agg(
            n_slices.alias("n_slices"), anchor_id.alias("anchor")
        )
    )
    assignments = as_table(
        member_sizes.join(neighborhoods, "hood").withColumn(
            "slice", F.pmod(F.xxhash64("id"), "n_slices")
        )
    )
    all_slices = F.sequence(F.lit(0), F.col("n_slices") - 1)
    target_slices = F.when(F.col("id") == F.col("anchor"), all_slices).otherwise(
        F.array("slice")
    )
    within_slice = assignments.withColumn(
        "slice", F.explode(target_slices)
    ).withColumns(
        {
            "batch": F.lit(0),
            "root": F.col("id"),
            "probes": F.lit(True),
            "indexed": F.lit(True),
        }
    )
    roots = as_table(_join_tiles(within_slice, sets, settings))

    multi_slice = assignments.filter(F.col("n_slices") > 1).join(
        roots, ["hood", "id"], "left"
    )
    multi_slice = as_table(multi_slice.withColumn("root", F.coalesce("root", "id")))
    unanchored = multi_slice.filter(F.col("root") != F.col("anchor"))
    if unanchored.isEmpty():
        return roots.drop("hood")
    batch_counts = as_table(unanchored.groupBy("hood").agg(n_slices.alias("n_batches")))
    probe_side = (
        unanchored.join(batch_counts, "hood")
        .withColumn("slice", F.explode(F.array_remove(all_slices, F.col("slice"))))
        .withColumns(
            {"batch": F.pmod(F.xxhash64("id"), "n_batches"), "probes": F.lit(True)}
        )
    )
    build_side = (
        multi_slice.join(batch_counts, "hood")
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1)))
        .withColumn("probes", F.lit(False))
    )
    cross_slice = probe_side.unionByName(build_side).withColumn(
        "indexed", ~F.col("probes")
    )
    return roots.union(as_table(_join_tiles(cross_slice, sets, settings))).drop("hood")


def _join_tiles(
    entries: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Join within each tile and return ``hood``, ``id`` and ``root`` where the root changed."""

    def update_roots(tile: pa.Table) -> pa.Table:
        roots = tile["root"].combine_chunks().dictionary_encode()
        old_roots = roots.indices.to_numpy()
        probes, indexed = (
            np.flatnonzero(tile[col].to_numpy()) for col in ("probes", "indexed")
        )
        shingles = tile["shingles"].combine_chunks()
        new_roots = union_similar_sets(
            shingles, old_roots, probes, indexed, settings.min_percent
        )
        anchor = roots.dictionary.index(tile["anchor"][0]).as_py()
        new_roots[np.isin(new_roots, new_roots[old_roots == anchor])] = anchor
        updated = tile.select(["hood", "id"]).append_column(
            "root", roots.dictionary.take(new_roots)
        )
        return updated.filter(new_roots != old_roots)

    tile_cols = ["hood", "slice", "batch"]
    entries = entries.select(*tile_cols, "id", "root", "anchor", "probes", "indexed")
    return (
        sets.drop("size")
        .join(broadcast_if_small(entries), "id")
        .groupBy(*tile_cols)
        .applyInArrow(update_roots, entries.select("hood", "id", "root").schema)
    )
