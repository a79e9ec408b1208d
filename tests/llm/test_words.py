"""Test vectorized tokenization and text batching against plain string operations."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidecast.llm.batches import add_text_columns, chunks, lengths_to_group_ids
from tidecast.llm.words import TokenizedTexts, letters, non_blanks, non_punctuation

TEXTS = st.lists(
    st.text("aB1 .\t\x0b\x00\x1cÉß\u00a0中—😀", max_size=30), min_size=1, max_size=5
)
REFERENCE_TOKENIZERS = {
    non_blanks: lambda text: re.findall(r"[^\x20\x09-\x0D]+", text),
    non_punctuation: lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text),
    letters: lambda text: [
        "".join(chars) for is_alpha, chars in groupby(text, str.isalpha) if is_alpha
    ],
}


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(REFERENCE_TOKENIZERS)))
def test_tokens_and_character_spans_match_reference(texts, token_rule):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], token_rule)
    lowered = [text.encode().lower().decode() for text in texts]
    expected = [REFERENCE_TOKENIZERS[token_rule](text) for text in lowered]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == sum(expected, [])
    text_ids = lengths_to_group_ids(tokenized.counts)
    token_indices = np.arange(len(tokenized.codes))
    spans = zip(
        text_ids,
        *tokenized.character_spans(text_ids, token_indices, token_indices + 1),
        strict=True
    )
    assert [lowered[text_id][start:end] for text_id, start, end in spans] == sum(
        expected, []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab ", max_size=20), min_size=1, max_size=6))
def test_shingle_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes, _ = TokenizedTexts(pa.array(texts), non_blanks).shingles(3)
    token_lists = [tokens for tokens in map(str.split, texts) if tokens]
    shingles = [
        tuple(tokens[i : i + 3])
        for tokens in token_lists
        for i in range(max(len(tokens) - 2, 1))
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_chunks_are_size_bounded_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dd"])
    assert [chunk.to_pylist() for chunk in chunks(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "dd"],
    ]


def test_add_text_columns_handles_edge_case_columns_and_evaluates_udf_once(spark):
    invalid_utf8 = F.unhex(F.lit("61FF62")).cast("string").alias("text")
    df = spark.range(1).select(
        invalid_utf8, F.lit(1).alias("a.b"), F.lit("old").alias("COPY")
    )
    df = add_text_columns(df, "text", "copy string", lambda texts: [texts]).filter(
        "copy != ''"
    )
    assert df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython") == 1
    assert df.drop("text").first().asDict() == {"a.b": 1, "copy": "a\ufffdb"}
