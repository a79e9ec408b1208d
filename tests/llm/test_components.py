"""Test distributed connected components against a brute-force reference implementation."""

import random

from tests.llm.support import reference_components
from tidecast.llm.components import connected_components


def test_chain_star_and_random_graphs_spanning_multiple_blocks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (None, 3), (7, 7)], "a bigint, b bigint"
    )
    expected = [
        pair
        for pair in reference_components(range(400), edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(connected_components(edges_df, block_edges=8).collect()) == expected


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()
