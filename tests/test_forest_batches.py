"""Tests that scoring limits the number of tree nodes unpacked per batch."""

import numpy as np
import pyarrow as pa

from tidecast.models.forests import NODES_TYPE, apply_forests, sum_trees


def test_large_forests_with_few_rows_are_scored_in_bounded_batches(spark):
    def sum_trees_with_batch_size(forests, inputs):
        sums = sum_trees(forests, inputs).to_numpy()
        return pa.array(np.column_stack([sums, np.full(len(sums), len(sums))]).tolist())

    leaves_sql = (
        "transform(sequence(1, 50000), tree -> struct(tree, 1, NULL, NULL, id))"
    )
    forests = spark.range(48).selectExpr(
        "id",
        "0D AS base_score",
        f"CAST({leaves_sql} AS {NODES_TYPE}) AS nodes",
        "array('x') AS input_names",
    )
    input_df = spark.range(48).selectExpr("id", "array(0D) AS inputs")
    scored = apply_forests(
        input_df,
        forests,
        "id",
        evaluate=sum_trees_with_batch_size,
        result="found array<double>",
    ).collect()
    assert {row.id: row.found[0] for row in scored} == {
        key: 50_000 * key for key in range(48)
    }
    assert max(row.found[1] for row in scored) <= 4
