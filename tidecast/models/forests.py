"""Batch scoring with regression tree ensembles, for any number of models at once.

A forest is a row with ``base_score`` and ``nodes``. Each tree is rooted at node 1. A node with a
feature routes to node ``2n`` if the row's value is below its threshold and to ``2n + 1`` otherwise;
a node without a feature holds a leaf value. A prediction is the base score plus one leaf per tree.

The forests table grows with the number of series, so it is never broadcast, and joining it to the
rows would copy each forest once per row. Instead, forests and rows are shuffled together and sorted
so that every forest directly precedes its rows; tasks then stream through both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.operators.skew import (
    SALT,
    PARTITION_INDEX,
    HotKeys,
    repartition_blocks_round_robin,
)

NODES_TYPE = (
    "array<struct<tree:int,node:int,feature:string,threshold:double,leaf:double>>"
)

# Forests are passed to tasks as primitive arrays, which are empty on data rows. Spark converts
# consecutive null arrays to Arrow far more slowly than empty ones.
_NODE_FIELDS = ("tree", "node", "slot", "threshold", "leaf")
_NODE_COLUMNS = [f"_nodes_{name}" for name in _NODE_FIELDS]
_FOREST_COLUMNS = ["_is_forest", "_base_score", *_NODE_COLUMNS]

# Number of (row, tree) traversals vectorized together; small enough for the arrays to fit in cache.
_MAX_TRAVERSALS_PER_CHUNK = 100_000
# Approximate number of nodes unpacked at once, regardless of how many forests an Arrow batch holds.
_MAX_NODES_PER_CHUNK = 200_000


class ForestBatch:
    """The forests of one Arrow batch as flat arrays, with a mapping from each row to its forest.

    Invalid paths, such as a missing or duplicate node, lead to a sentinel leaf that holds NaN,
    which then propagates to that row's prediction.
    """

    def __init__(self, forests: pa.StructArray, row_forest_idx: np.ndarray):
        nodes = {
            name: forests.field(f"_nodes_{name}").flatten() for name in _NODE_FIELDS
        }
        forest_idx = (
            pc.list_parent_indices(forests.field("_nodes_tree"))
            .to_numpy()
            .astype(np.int64)
        )
        tree_keys, tree_idx = np.unique(
            forest_idx << 32 | _to_int_array(nodes["tree"], -(2**31)) + 2**31,
            return_inverse=True,
        )
        node_ids = np.maximum(_to_int_array(nodes["node"], 0), 0)
        keys, first_idx, counts = np.unique(
            tree_idx << 32 | node_ids, return_index=True, return_counts=True
        )
        self._void = len(forest_idx)

        def find_nodes(lookup_keys: np.ndarray) -> np.ndarray:
            idx = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            return np.where(
                (keys[idx] == lookup_keys) & (counts[idx] == 1),
                first_idx[idx],
                self._void,
            )

        self._roots = find_nodes(np.arange(len(tree_keys)) << 32 | 1)
        self._children = find_nodes(
            ((tree_idx << 32 | 2 * node_ids)[:, None] + [0, 1]).ravel()
        )
        # A slot is a node's 1-based input index; it is 0 for an unknown input and -1 for a leaf.
        slots = np.append(_to_int_array(nodes["slot"], -1), -1)
        thresholds = np.append(to_float_array(nodes["threshold"]), np.nan)
        self._is_split = slots >= 0
        self._inputs = np.maximum(slots - 1, 0)
        self._thresholds = np.where(slots > 0, thresholds, np.nan)
        self._leaves = np.append(to_float_array(nodes["leaf"]), np.nan)

        n_trees = np.bincount(tree_keys >> 32, minlength=len(forests))
        base_scores = np.where(
            n_trees > 0, to_float_array(forests.field("_base_score")), np.nan
        )
        self._base_scores = base_scores[row_forest_idx]
        self._n_trees = n_trees[row_forest_idx]
        self._first_tree = (np.cumsum(n_trees) - n_trees)[row_forest_idx]

    def predict(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's prediction, or NaN. Row ``i``'s inputs start at ``values[offsets[i]]``."""
        values = np.append(values, np.nan)
        predictions = self._base_scores.copy()
        chunk_ids = np.cumsum(self._n_trees) // _MAX_TRAVERSALS_PER_CHUNK
        for rows in np.split(
            np.arange(len(predictions)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            n_trees = self._n_trees[rows]
            row_idx = np.repeat(np.arange(len(rows)), n_trees)
            tree_idx = (
                np.arange(len(row_idx))
                + (self._first_tree[rows] - np.cumsum(n_trees) + n_trees)[row_idx]
            )
            leaf_values = self._walk(
                self._roots[tree_idx], values, offsets[rows][row_idx]
            )
            predictions[rows] += np.bincount(row_idx, leaf_values, minlength=len(rows))
        return predictions

    def _walk(
        self, current_nodes: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(self._is_split[current_nodes])
        while len(active):
            node = current_nodes[active]
            value = values[offsets[active] + self._inputs[node]]
            threshold = self._thresholds[node]
            child = self._children[2 * node + (value >= threshold)]
            child[np.isnan(value) | np.isnan(threshold)] = self._void
            current_nodes[active] = child
            active = active[self._is_split[child]]
        return self._leaves[current_nodes]


EvaluateFn = Callable[[ForestBatch, pa.Array], pa.Array]


def to_float_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of doubles to NumPy, mapping nulls to NaN."""
    return values.to_numpy(zero_copy_only=False)


def input_array(inputs: Sequence[Column | str]) -> Column:
    """Combine the model input columns into one array of doubles."""
    return F.array(*inputs).cast("array<double>")


def sum_trees(forests: ForestBatch, inputs: pa.ListArray) -> pa.Array:
    """Return one prediction per row; null if its forest is malformed or a needed input is missing."""
    offsets = inputs.offsets.to_numpy()[:-1]
    return pa.array(
        forests.predict(to_float_array(inputs.values), offsets), from_pandas=True
    )


def apply_forests(
    df: DataFrame,
    forests: DataFrame,
    key: str,
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
    evaluate: EvaluateFn = sum_trees,
    result: str = "prediction double",
) -> DataFrame:
    """Replace each row's ``inputs`` with the ``result`` of the forest that has the same ``key``.

    ``forests`` contains ``key``, ``base_score``, ``nodes`` and ``input_names``, which names the
    elements of ``inputs``. Every row must have a matching forest. Rows with ``hot`` keys are salted
    by ``spread_by`` across several tasks, and their forests are replicated to each of those tasks.
    """
    partition_cols = [key]
    if hot:
        df = hot.salt(df, spread_by)
        forests = hot.replicate(forests)
        partition_cols = [key, SALT]
    slots = F.transform(
        "nodes", lambda node: F.array_position("input_names", node["feature"])
    )
    node_cols = [
        slots if name == "slot" else F.col(f"nodes.{name}") for name in _NODE_FIELDS
    ]
    models = forests.select(*partition_cols, F.lit(True), "base_score", *node_cols)
    models = models.toDF(*partition_cols, *_FOREST_COLUMNS)
    merged = df.unionByName(models, allowMissingColumns=True)
    merged = (
        repartition_blocks_round_robin(merged, [key], SALT)
        if hot
        else merged.repartition(key)
    )
    merged = merged.sortWithinPartitions(key, F.col("_is_forest").isNull()).drop(
        SALT, PARTITION_INDEX
    )
    merged = merged.withColumns(
        {name: F.coalesce(name, F.array()) for name in _NODE_COLUMNS}
    )
    passthrough = merged.drop("inputs", *_FOREST_COLUMNS)
    output_fields = passthrough.schema.fields + StructType.fromDDL(result).fields
    return merged.mapInArrow(
        partial(_score_partition, evaluate), StructType(output_fields)
    )


def _score_partition(
    evaluate: EvaluateFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_forest = None
    for batch in batches:
        is_forest = batch["_is_forest"].is_valid().to_numpy(zero_copy_only=False)
        forests = batch.select(_FOREST_COLUMNS).filter(is_forest).to_struct_array()
        row_forest_idx = np.cumsum(is_forest)[~is_forest] - 1
        if last_forest is not None:
            forests = pa.concat_arrays([last_forest, forests])
            row_forest_idx = row_forest_idx + 1
        last_forest = forests[-1:]
        if len(row_forest_idx):
            rows = batch.drop_columns(_FOREST_COLUMNS).filter(~is_forest)
            node_counts = _to_int_array(
                pc.list_value_length(forests.field("_nodes_tree")), 0
            )
            chunk_ids = (np.cumsum(node_counts) // _MAX_NODES_PER_CHUNK)[row_forest_idx]
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(rows)]
            ):
                used_idx, local_idx = np.unique(
                    row_forest_idx[start:end], return_inverse=True
                )
                chunk = rows.slice(start, end - start)
                results = evaluate(
                    ForestBatch(forests.take(used_idx), local_idx), chunk["inputs"]
                )
                yield chunk.drop_columns(["inputs"]).append_column("result", results)


def _to_int_array(values: pa.Array, fill_value: int) -> np.ndarray:
    return values.fill_null(fill_value).to_numpy().astype(np.int64)
