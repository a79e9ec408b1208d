"""Test the embedding range join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import collect_sorted, reference_components
from tests.support import assert_same_rows
from tidecast.llm import queries, sql
from tidecast.llm.embedding_dedup import RangeJoinSettings, cluster_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.98), (12, 0.7)])
def test_counts_pairs_once_across_cell_boundaries_and_in_skewed_cells(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(600, dimensions))
    labels = rng.integers(2, size=600)
    vectors[::3] = vectors[0] + rng.normal(0, 0.1, size=(200, dimensions))
    vectors[1:90:3] = vectors[2]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = reference_components(range(600), np.argwhere(adjacency).tolist())

    rows = list(zip(range(600), vectors.tolist(), labels.tolist(), strict=True))
    settings = RangeJoinSettings(min_cosine, cell_rows=16, tile_rows=24)
    result_df = cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), settings, label_col="label"
    )
    assert collect_sorted(result_df, "vec_id") == [
        (vec_id, adjacency[vec_id].sum() - 1, component, vec_id == component)
        for vec_id, component in components.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    rows += [
        (15, [1e300, 0.0], 1),
        *[(16, [1e-300, 0.0], 1)] * 2,
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{EMBEDDINGS_SCHEMA}, id int, kept int"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    expected += [(15, 2, 15, True), *[(16, 2, 15, False)] * 2, (None, 0, None, True)]
    assert (
        collect_sorted(cluster_embeddings(vectors_df, label_col="label"), "vec_id")
        == expected
    )
    assert cluster_embeddings(vectors_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, medium_data, run_sql):
    actual = queries.embedding_duplicates(spark, medium_data).toArrow()
    assert_same_rows(actual, run_sql(medium_data, sql.EMBEDDING_DUPLICATES))
