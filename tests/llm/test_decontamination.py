"""Test the FM-index and the benchmark search against naive scans."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, BLANK_TEXTS, documents, collect_sorted
from tests.support import assert_same_rows
from tidecast.llm import queries, sql
from tidecast.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_benchmark_passages,
    remove_passages,
)
from tidecast.llm.fm_index import FMIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.sampled_from([1, 2, 5, 70_000])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=150), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_index_locates_every_occurrence(symbols, pattern):
    text = [*symbols, 0]
    expected_suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(np.array(text)).tolist() == expected_suffix_array
    index = FMIndex(np.array(symbols), sample_every=5)
    (first,), (count,) = index.search(np.array([pattern]), np.array([len(pattern)]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [10_000, 150])
def test_hits_match_naive_scan_across_shards_and_blocks(spark, block_bytes):
    rng = random.Random(3)
    texts = [rng.choices("abcé", k=rng.randrange(60)) for _ in range(80)]
    items = [rng.choices("abcé", k=rng.randint(3, 9)) for _ in range(14)]
    result_df = find_benchmark_passages(
        documents(spark, [", ".join(words) for words in texts]),
        spark.createDataFrame(
            [(n, " ".join(words)) for n, words in enumerate(items)], BENCHMARK_SCHEMA
        ),
        DecontaminationSettings(
            window_words=5, shard_bytes=900, benchmark_block_bytes=block_bytes
        ),
    )
    result_df = result_df.withColumn(
        "rest", remove_passages(F.col("text"), F.col("passages"))
    )
    for row, words in zip(collect_sorted(result_df), texts, strict=True):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            for window in (item[i : i + 5] for i in range(max(len(item) - 4, 1))):
                for start in range(len(words)):
                    if words[start : start + len(window)] == window:
                        hit_positions.update(range(start, start + len(window)))
                        item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert len(row.passages) == sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert row.rest.replace(",", " ").split() == remaining_words


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "nameless"),
        *[(10, "Two words")] * 2,
        (9, "two WORDS"),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    texts = [*BLANK_TEXTS, "ends in two", "words begin", "two " * 600_000 + "words"]
    rows = [*enumerate(texts), *[(None, "a nameless one")] * 2]
    docs = spark.createDataFrame(
        [(*row, "x") for row in rows], f"{DOCS_SCHEMA}, n_hit string"
    ).coalesce(1)
    result_rows = collect_sorted(find_benchmark_passages(docs, benchmark_df))
    actual = [(row.n_hit, row.item_ids) for row in result_rows]
    assert actual == [(0, [])] * 5 + [(2, ["10", "9"]), (1, []), (1, [])]
    short_docs = docs.filter("doc_id is distinct from 5")
    assert (
        collect_sorted(drop_contaminated(short_docs, benchmark_df))
        == collect_sorted(short_docs)[:5]
    )
    assert collect_sorted(
        drop_contaminated(short_docs, benchmark_df.limit(0))
    ) == collect_sorted(short_docs)
    assert find_benchmark_passages(docs.limit(0), benchmark_df).isEmpty()


def test_query_matches_reference_sql(spark, medium_data, run_sql):
    actual = queries.benchmark_overlap(spark, medium_data).toArrow()
    assert_same_rows(actual, run_sql(medium_data, sql.BENCHMARK_OVERLAP))
    assert any(actual["contaminated"].to_pylist())
