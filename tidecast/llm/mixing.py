"""Mix sources according to target weights, allowing a document to belong to several sources.

Spark aggregates word counts by membership pattern (a document's set of sources). A minimum-cost
flow over those totals allocates a word budget to each pattern, and Spark then samples whole
documents up to that budget in a seeded order.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidecast.llm.batches import sanitize_text, temp_column_name
from tidecast.llm.quotas import Source, compute_capped_targets, route_words
from tidecast.session import as_table, broadcast_if_small, create_literal_df

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUOTAS_SCHEMA = "source string, source_size bigint, target double, routed bigint"
_ROUTES_SCHEMA = "sources array<string>, source string, words bigint"


@dataclass(frozen=True)
class MixSettings:
    """Settings for planning a source mix.

    ``volume`` is the target size as a multiple of the corpus word count, ``max_repeats`` caps the
    copies per document, and ``seed`` controls sampling. Each pattern's cumulative sum is split into
    ``2 ** range_bits`` ranges, which does not affect the result. The flow is solved in memory, so a
    corpus with more than ``max_patterns`` distinct membership patterns is rejected.
    """

    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 42
    range_bits: int = 12
    max_patterns: int = 200_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    ``documents`` holds the id, ``sources``, ``size``, ``copies`` and ``taken`` (sampled word count)
    of every input row. ``quotas`` holds each source's size, target and routed word count, which
    falls below the target only when sources compete for the same documents. ``routes`` breaks the
    routed words down by membership pattern.
    """

    documents: DataFrame
    quotas: DataFrame
    routes: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> MixPlan:
    """Compute how many copies of each document to include in the mix.

    ``source_col`` holds a source name or an array of names. ``weights`` is either a mapping from
    source to weight or a callable that builds one from the observed sources, passed in code point
    order with null last. A source without a weight contributes nothing. Each pattern's sampled word
    count matches its allocation to within half a document, and usually to within a few words.

    Null is treated as a separate source, which also covers documents with an empty array. Null or
    blank texts have size 0 and are never sampled. Rows with the same id (including null) and the
    same sources are sampled together. Empty input yields an empty mix; other columns are ignored.
    """
    word_count = F.regexp_count(sanitize_text(text_col), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = as_table(
        docs.select(id_col, _source_pattern_key(docs, source_col), word_count).toDF(
            "id", "pattern", "size"
        )
    )
    pattern_totals = (
        doc_sizes.groupBy("pattern").agg(F.sum("size")).take(settings.max_patterns + 1)
    )
    if len(pattern_totals) > settings.max_patterns:
        raise ValueError(
            f"The documents have over {settings.max_patterns} membership patterns"
        )
    patterns = {key: tuple(json.loads(key)) for key, _ in pattern_totals}
    supply = {patterns[key]: words for key, words in sorted(pattern_totals)}

    source_sizes = Counter()
    for pattern, words in supply.items():
        source_sizes.update(dict.fromkeys(pattern, words))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        weights(sources) if callable(weights) else weights,
        {source: settings.max_repeats * source_sizes[source] for source in sources},
        settings.volume * sum(supply.values()),
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = route_words(supply, quotas, settings.max_repeats)
    outflow, inflow = Counter(), Counter()
    for (pattern, source), words in flow.items():
        outflow[pattern] += words
        inflow[source] += words

    spark = docs.sparkSession
    demands = [
        (key, *divmod(outflow[pattern], supply[pattern] or 1))
        for key, pattern in patterns.items()
    ]
    demands = create_literal_df(
        spark, demands, "pattern string, passes int, remainder bigint"
    )
    documents = _sample_copies(doc_sizes, F.broadcast(demands), settings).select(
        F.col("id").alias(id_col),
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
    quota_rows = [
        (source, source_sizes[source], targets[source], inflow[source])
        for source in sources
    ]
    route_rows = [
        (list(pattern), source, words) for (pattern, source), words in flow.items()
    ]
    return MixPlan(
        documents,
        create_literal_df(spark, quota_rows, _QUOTAS_SCHEMA),
        create_literal_df(spark, route_rows, _ROUTES_SCHEMA),
    )


def apply_mix(
    docs: DataFrame, mix: MixPlan, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Replicate the rows ``mix`` was planned on by their copy counts, numbering them in ``copy``."""
    id_key = temp_column_name()
    pattern_key = temp_column_name()
    copies_col = temp_column_name()
    sampled = mix.documents.filter(F.col("copies") > 0).select(
        id_col, F.to_json("sources"), "copies"
    )
    sampled = broadcast_if_small(
        as_table(sampled.toDF(id_key, pattern_key, copies_col).distinct())
    )
    join_cond = F.col(id_col).eqNullSafe(F.col(id_key)) & (
        _source_pattern_key(docs, source_col) == F.col(pattern_key)
    )
    copy_number = F.explode(F.sequence(F.lit(1), copies_col))
    return (
        docs.join(sampled, join_cond)
        .withColumn("copy", copy_number)
        .drop(id_key, pattern_key, copies_col)
    )


def _source_pattern_key(docs: DataFrame, source_col: str) -> Column:
    """Encode a document's sorted, distinct sources as a JSON key."""
    if not isinstance(docs.select(source_col).schema[0].dataType, ArrayType):
        return F.to_json(F.array(F.col(source_col).cast("string")))
    sources = F.array_sort(F.array_distinct(F.col(source_col).cast("array<string>")))
    return F.when(F.size(sources) > 0, F.to_json(sources)).otherwise("[null]")


def _sample_copies(
    doc_sizes: DataFrame, demands: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``copies``: the pattern's full ``passes``, plus one if sampled for its ``remainder``."""
    id_sizes = (
        doc_sizes.filter(F.col("size") > 0)
        .groupBy("pattern", "id")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = as_table(_with_cumulative_size(id_sizes, ["pattern"], settings))
    cumulative = cumulative.join(demands, "pattern").filter(F.col("remainder") > 0)
    within_budget = F.col("reach") <= F.col("remainder")
    fill_docs = _select_fill_documents(cumulative.filter(~within_budget), settings)
    extra_docs = (
        cumulative.filter(within_budget).select("pattern", "id").union(fill_docs)
    )
    extra_docs = extra_docs.toDF("extra_pattern", "extra_id")
    join_cond = (F.col("pattern") == F.col("extra_pattern")) & F.col("id").eqNullSafe(
        F.col("extra_id")
    )
    copies = F.col("passes") + F.col("extra_pattern").isNotNull().cast("int")
    return (
        doc_sizes.join(extra_docs, join_cond, "left")
        .join(demands, "pattern")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    )


def _with_cumulative_size(
    df: DataFrame, keys: Sequence[str], settings: MixSettings
) -> DataFrame:
    """Add ``reach``, the inclusive cumulative sum of ``size`` per ``keys`` in seeded hash order.

    The sum is computed within hash ranges and offset by the total of the preceding ranges, so even
    a very large group is distributed across tasks.
    """
    id_hash = F.xxhash64(F.lit(settings.seed), "id")
    hashed = df.withColumns(
        {"draw": id_hash, "range": F.shiftright(id_hash, 64 - settings.range_bits)}
    )
    offset_window = Window.partitionBy(*keys).orderBy("range")
    range_offsets = (
        hashed.groupBy(*keys, "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(offset_window) - F.col("words"))
    )
    range_window = Window.partitionBy(*keys, "range").orderBy("draw", "id")
    cumulative_size = F.col("start") + F.sum("size").over(range_window)
    return hashed.join(range_offsets, [*keys, "range"]).select(
        *df.columns, cumulative_size.alias("reach")
    )


def _select_fill_documents(unsampled: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the ``pattern`` and ``id`` of documents chosen to fill each pattern's unused budget.

    Ties between documents of the same size are broken by the seeded order.
    """
    keys = ["pattern", "size"]
    candidates = as_table(
        unsampled.select(*keys, "id").join(_plan_fill_sizes(unsampled), keys)
    )
    cumulative = _with_cumulative_size(candidates, keys, settings)
    return cumulative.filter(F.col("reach") <= F.col("wanted")).select("pattern", "id")


def _plan_fill_sizes(unsampled: DataFrame) -> DataFrame:
    """Compute ``wanted``, the words to sample per ``size`` to fill each pattern's unused budget.

    Greedily selects the largest documents that fit, then adds the smallest remaining one if that
    gets closer to the budget. This needs only one total per size, and a corpus of n words has fewer
    than sqrt(2n) distinct document sizes.
    """

    def merge(acc: Column, bucket: Column) -> Column:
        words = F.least(bucket["words"], acc["gap"] - acc["gap"] % bucket["size"])
        selected = F.array_append(acc["taken"], bucket.withField("words", words))
        skipped = F.array(bucket.withField("words", bucket["size"]))
        return F.struct(
            (acc["gap"] - words).alias("gap"),
            F.when(words > 0, selected).otherwise(acc["taken"]).alias("taken"),
            F.when(words < bucket["words"], skipped)
            .otherwise(acc["passed"])
            .alias("passed"),
        )

    def finish(acc: Column) -> Column:
        round_up = F.filter(
            acc["passed"], lambda document: document["size"] < 2 * acc["gap"]
        )
        return F.concat(acc["taken"], round_up)

    by_size = unsampled.groupBy("pattern", "size").agg(
        F.max(F.col("remainder") - F.col("reach") + F.col("size")).alias("gap"),
        F.sum("size").alias("words"),
    )
    by_pattern = by_size.groupBy("pattern").agg(
        F.max("gap").alias("gap"),
        F.sort_array(F.collect_list(F.struct("size", "words")), asc=False).alias(
            "stocks"
        ),
    )
    empty_array = F.slice("stocks", 1, 0)
    initial = F.struct("gap", empty_array.alias("taken"), empty_array.alias("passed"))
    selected_sizes = by_pattern.select(
        "pattern", F.inline(F.aggregate("stocks", initial, merge, finish))
    )
    return selected_sizes.groupBy("pattern", "size").agg(F.sum("words").alias("wanted"))
