"""Build a training mix from raw documents in five sequential stages.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including extra columns with any name. Texts are
never truncated, empty input produces empty output, and each stage's docstring describes how it
handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.batches import temp_column_name
from tidecast.llm.decontamination import drop_contaminated
from tidecast.llm.jaccard_join import drop_near_duplicates
from tidecast.llm.language import filter_by_language_score, train_language_model
from tidecast.llm.mixing import apply_mix, plan_mix
from tidecast.llm.personal_data import mask_personal_data
from tidecast.llm.queries import MIX_SETTINGS, mix_weights, read_table
from tidecast.session import as_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages labeled in the ``lang`` column.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    training but can still pass the filter; if every ``lang`` is null, all texts with letters are
    kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    If several rows share that id, only one is kept. Rows with a null id or no words are not
    clustered. Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    The whole document is dropped because the text around a question often reveals the answer.
    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null texts remain null.
    """
    original_text_col = temp_column_name()
    masked_df = mask_personal_data(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` is 1-based.

    A null source is treated as a separate source, texts without words are dropped, and duplicate
    rows are sampled together.
    """
    return apply_mix(docs, plan_mix(docs, mix_weights, MIX_SETTINGS))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_masking", mask),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
