"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import as_table


def connected_components(links_df: DataFrame, block_edges: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it.

    ``links_df`` is a two-column edge list. Edges with a null endpoint are ignored. The smallest
    node of each component is omitted from the result.

    Edges point from a node to a smaller parent. Each iteration redirects them to the grandparent
    and then merges each node's parents (the large-star and small-star steps of Kiveris et al.,
    2014), until only stars remain. Tasks contract ``block_edges`` edges at a time into stars, so a
    node has at most one parent per block. A node can have any number of children, but they are
    only grouped in a partial aggregation and in a join whose skewed keys Spark splits.
    """
    links_df = links_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges_df = links_df.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    while True:
        edges_df = as_table(
            edges_df.mapInArrow(
                lambda batches: _contract_partition(batches, block_edges),
                edges_df.schema,
            )
        )
        parents_df = as_table(_min_parents(edges_df))
        if parents_df.filter("unsettled").isEmpty():
            return parents_df.select("node", F.col("lowest").alias("component"))
        grandparents_df = parents_df.select(F.col("node").alias("parent"), "lowest")
        edges_df = (
            edges_df.join(grandparents_df, "parent", "left")
            .select("node", F.coalesce("lowest", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
        )


def with_components(df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id connected to each row's ``id``, including itself."""
    components_df = connected_components(links_df).toDF("id", "component_id")
    return df.join(components_df, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a zero-indexed, in-memory graph with its component's smallest node."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _min_parents(edges_df: DataFrame) -> DataFrame:
    """Return each child's smallest parent and whether it has other parents or its own children."""
    as_child = F.struct("node", "parent")
    as_parent = F.struct(F.col("parent").alias("node"), F.lit(None).alias("parent"))
    not_converged = (F.min("parent") != F.max("parent")) | F.bool_or(
        F.col("parent").isNull()
    )
    return (
        edges_df.select(F.inline(F.array(as_child, as_parent)))
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), not_converged.alias("unsettled"))
        .filter(F.col("lowest").isNotNull())
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_edges):
            block.append(batch.slice(start, block_edges))
            size += len(block[-1])
            if size >= block_edges:
                yield _to_star_edges(pa.Table.from_batches(block))
                block, size = [], 0
    if block:
        yield _to_star_edges(pa.Table.from_batches(block))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks).unique().sort()
    )
    endpoints = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    labels = local_connected_components(len(nodes), *endpoints)
    children = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(labels[children])}
    )
