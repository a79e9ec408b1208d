"""Entry points that each run one corpus operator on full tables with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.chat import format_conversations, audit_segments
from tidecast.llm.decontamination import find_benchmark_passages
from tidecast.llm.embedding_dedup import cluster_embeddings
from tidecast.llm.jaccard_join import JaccardSettings, cluster_documents
from tidecast.llm.language import identify_languages, train_language_model
from tidecast.llm.licenses import scan_licenses
from tidecast.llm.mixing import MixSettings, plan_mix
from tidecast.llm.personal_data import CORE_KINDS, find_personal_data
from tidecast.llm.quotas import Source
from tidecast.llm.toxicity import score_toxicity, train_toxicity_model
from tidecast.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, filter_urls
from tidecast.session import create_literal_df

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
NEAR_DUPLICATE_SETTINGS = JaccardSettings(shingle_words=4, min_percent=85)
MIX_SETTINGS = MixSettings(volume=1.5, max_repeats=2)


def mix_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Return the production weights, cycling through 3, 1 and 2 in source order."""
    return dict(zip(sources, cycle((3, 1, 2)), strict=False))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the location of each notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.array_max("licenses.containment").alias("containment"),
        F.to_json("licenses").alias("notices"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = create_literal_df(spark, URL_RULES, RULES_SCHEMA)
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Render each conversation and return counts and digests of the segments parsed back from it."""
    return audit_segments(format_conversations(conversations))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix and its source's target."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), mix_weights, MIX_SETTINGS)
    join_cond = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mix.documents.join(F.broadcast(mix.quotas), join_cond).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.filter(~_is_holdout()))
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("lang_spans").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep per cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), label_col="label"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return cluster_documents(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )


def _is_holdout() -> Column:
    """Return a predicate for the deterministic 20% holdout split excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
