"""Test the pipeline on a small corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import BLANK_TEXTS, documents, random_text
from tidecast.session import as_table

SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
    score string, n_hit string, spans string, id string"""
BENCHMARK_QUESTION = random_text(50, 15)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [random_text(seed, 120) for seed in range(12)]
    # The email address is synthetic.
    texts[1] += " ann@example.org"
    texts[2] += f" {BENCHMARK_QUESTION}"
    texts[3] = random_text(3, 30_000)
    texts += [texts[0].upper(), f"{texts[0]} kalo", *BLANK_TEXTS, "12 34"]
    rows = [
        (n, text, "aa", f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[4], (None, random_text(60, 99), None, None, None)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(*row, *"wxyz") for row in rows], SCHEMA)
    docs.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, before, removed_ids = docs.dtypes, Counter(docs.collect()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = as_table(stage(spark, docs, data_dir))
        after = Counter(docs.collect())
        assert docs.dtypes == input_dtypes
        removed_ids.append(sorted(row.doc_id for row in (before - after).elements()))
        added_rows, before = list(after - before), after
    assert removed_ids == [[14, 15, 16, 17], [4, 12, 13], [2], [1]]
    masked_text = f"{random_text(1, 120)} [EMAIL]"
    assert added_rows == [(1, masked_text, "aa", "s1", len(masked_text), *"wxyz")]


def test_deduplicate_uses_80_percent_jaccard_threshold_on_five_word_shingles(
    spark, data_dir
):
    def make_text(prefix, edits=()):
        return " ".join("edit" if n in edits else f"{prefix}{n}" for n in range(100))

    # The first pair shares 86 of 106 shingles (0.81). The second shares 85 of 107 (0.79), but
    # would share 88 of 106 (0.83) with four-word shingles.
    docs = documents(
        spark,
        [
            make_text("a"),
            make_text("a", (30, 60)),
            make_text("b"),
            make_text("b", (0, 30, 60)),
        ],
    )
    deduplicated_df = corpus_pipeline.deduplicate(spark, docs, data_dir)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_run_mixes_documents_that_pass_all_filters(spark, data_dir):
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    assert set(copy_counts) == {None, 0, 1, *range(3, 12)}
    assert set(copy_counts.values()) == {1, 2}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, data_dir, name, stage):
    null_df = spark.createDataFrame([(None,) * 9], SCHEMA)
    assert stage(spark, null_df.limit(0), data_dir).isEmpty()
    keeps_null_row = name not in ("language_id", "source_mixing")
    assert (
        stage(spark, null_df, data_dir).collect() == null_df.collect() * keeps_null_row
    )


def test_unlabeled_corpus_keeps_all_texts_with_letters(spark, data_dir):
    texts = [random_text(1, 40), "Ωμέγα", "12 34", *BLANK_TEXTS]
    docs = spark.createDataFrame(
        [(n, text, *[None] * 7) for n, text in enumerate(texts)], SCHEMA
    )
    filtered_df = corpus_pipeline.identify_language(spark, docs, data_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]
