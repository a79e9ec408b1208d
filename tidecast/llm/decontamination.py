"""Find and remove benchmark passages in training text, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
every benchmark window (word n-gram) and locates the matches. Words are compared by value rather
than by hash, and the search requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.batches import (
    CHUNK_BYTES,
    add_text_columns,
    lengths_to_offsets,
    build_list_array,
    lengths_to_group_ids,
    concat_ranges,
    sanitize_text,
    temp_column_name,
)
from tidecast.llm.fm_index import FMIndex
from tidecast.llm.words import TokenizedTexts, non_punctuation
from tidecast.session import as_table

_MATCHES_SCHEMA = """
    n_words bigint, item_ids array<string>,
    passages array<struct<first_word:int,end_word:int,start:int,end:int>>"""


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    The other settings only affect performance. A shard holds ``shard_bytes`` of whole documents,
    and its index samples every ``sample_every``-th position. The benchmark is sent to tasks in
    blocks of about ``benchmark_block_bytes``. Each additional block takes another pass over the
    corpus; only its hits are kept, and all hits are joined back to the documents in a single join.
    """

    window_words: int = 10
    shard_bytes: int = CHUNK_BYTES
    sample_every: int = 8
    benchmark_block_bytes: int = 4_000_000


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    ``passages`` holds the merged window matches as end-exclusive word and code point ranges.
    ``n_hit`` is how many of the document's ``n_words`` they cover, and ``item_ids`` lists the
    matched items as sorted distinct strings. Matching ignores ASCII punctuation and ASCII case.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Items with a null id still match but are left out of ``item_ids``; duplicate items count once.
    Each document is searched in full and independently, so duplicate rows are preserved. Existing
    columns named like any of the four output columns are replaced.
    """
    blocks = _iter_benchmark_blocks(benchmark_df, settings)
    matches_df = _search(docs_df, text_col, next(blocks), settings)
    if extra_hit_dfs := [
        _hits_by_text(docs_df, text_col, windows, settings) for windows in blocks
    ]:
        matches_df = _merge_hits(
            matches_df, text_col, reduce(DataFrame.union, extra_hit_dfs)
        )
    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["end_word"] - passage["first_word"],
    )
    return matches_df.withColumns(
        {"item_ids": F.sort_array("item_ids"), "n_hit": n_hit}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving all columns unchanged."""
    aliases = [
        name if name == text_col else temp_column_name() for name in docs_df.columns
    ]
    matches_df = find_benchmark_passages(
        docs_df.toDF(*aliases), benchmark_df, settings, text_col
    )
    return (
        matches_df.filter(F.col("n_hit") == 0).select(*aliases).toDF(*docs_df.columns)
    )


def remove_passages(text: Column, passages: Column) -> Column:
    """Replace each of the ``passages`` in ``text`` with a newline. Null text stays null."""
    starts = F.array_prepend(passages["end"], 0)
    ends = F.array_append(passages["start"], F.length(text))
    pieces = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.size(passages) > 0, F.array_join(pieces, "\n")).otherwise(text)


class _BenchmarkWindows:
    """The distinct windows in one benchmark block, each mapped to its source items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks(), non_punctuation)
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
        )
        item_idx = lengths_to_group_ids(window_counts)
        word_starts = concat_ranges(words.bounds[:-1], window_counts)
        window_codes = np.full((len(item_idx), window_words), -1, np.int32)
        for offset in range(window_words):
            in_bounds = word_starts + offset < words.bounds[item_idx + 1]
            window_codes[in_bounds, offset] = words.codes[
                word_starts[in_bounds] + offset
            ]
        self.vocabulary = words.vocabulary
        self.phrases, window_idx = np.unique(window_codes, axis=0, return_inverse=True)
        self.lengths = (self.phrases >= 0).sum(axis=1)

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_idx = encoded_ids.indices.fill_null(-1).to_numpy()[item_idx]
        window_item_pairs = np.unique(
            np.stack([window_idx.ravel(), item_idx])[:, item_idx >= 0], axis=1
        )
        self._item_ids = encoded_ids.dictionary
        self._items = window_item_pairs[1]
        self._item_bounds = lengths_to_offsets(
            np.bincount(window_item_pairs[0], minlength=len(self.phrases))
        )

    def items_by_text(
        self, n_texts: int, text_idx: np.ndarray, window_idx: np.ndarray
    ) -> pa.Array:
        """Return, for each text, the ids of the items whose windows occur in it."""
        text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
        counts = self._item_bounds[window_idx + 1] - self._item_bounds[window_idx]
        item_idx = self._items[concat_ranges(self._item_bounds[window_idx], counts)]
        text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, counts), item_idx)
        return build_list_array(text_idx, n_texts, self._item_ids.take(item_idx))


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, settings: DecontaminationSettings
) -> Iterator[_BenchmarkWindows]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / settings.benchmark_block_bytes)
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        )
        yield _BenchmarkWindows(block_df.distinct().toArrow(), settings.window_words)


def _search(
    docs_df: DataFrame,
    text_col: str,
    windows: _BenchmarkWindows,
    settings: DecontaminationSettings,
) -> DataFrame:
    def search_shard(shard: pa.Array) -> list:
        words = TokenizedTexts(shard, non_punctuation)
        text_idx, word_starts, window_idx = _find_occurrences(
            words, windows, settings.sample_every
        )
        passages = _build_passages(
            words, text_idx, word_starts, word_starts + windows.lengths[window_idx]
        )
        return [
            words.counts,
            windows.items_by_text(len(shard), text_idx, window_idx),
            passages,
        ]

    return add_text_columns(
        docs_df, text_col, _MATCHES_SCHEMA, search_shard, settings.shard_bytes
    )


def _hits_by_text(
    docs_df: DataFrame,
    text_col: str,
    windows: _BenchmarkWindows,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Materialize one block's hits, with one row per matching text, keyed by its ``digest``."""
    matches_df = _search(
        docs_df.select(text_col).toDF("text"), "text", windows, settings
    )
    hits_df = matches_df.filter(F.size("passages") > 0)
    return as_table(
        hits_df.select(
            _text_digest("text").alias("digest"), "item_ids", "passages"
        ).distinct()
    )


def _merge_hits(matches_df: DataFrame, text_col: str, hits_df: DataFrame) -> DataFrame:
    """Merge hits from additional blocks (at most one per block and text) into ``matches_df``."""
    digest_col = temp_column_name()
    items_col = temp_column_name()
    passages_col = temp_column_name()
    agg_exprs = [F.flatten(F.collect_list(name)) for name in ("item_ids", "passages")]
    hits_df = as_table(
        hits_df.groupBy("digest")
        .agg(*agg_exprs)
        .toDF(digest_col, items_col, passages_col)
    )
    merged_columns = {
        "item_ids": F.coalesce(F.array_union("item_ids", items_col), "item_ids"),
        "passages": F.coalesce(
            _merge_passages(F.concat("passages", passages_col)), "passages"
        ),
    }
    joined_df = matches_df.join(
        hits_df, _text_digest(text_col) == F.col(digest_col), "left"
    )
    return joined_df.withColumns(merged_columns).drop(*hits_df.columns)


def _text_digest(text_col: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text_col), 256))


def _find_occurrences(
    words: TokenizedTexts, windows: _BenchmarkWindows, sample_every: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word and window index of each match, sorted by position."""
    # Terminate each text with sentinel symbol 1 so that no match spans two texts.
    index = FMIndex(np.insert(words.codes + 2, words.bounds[1:], 1), sample_every)
    shard_codes = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), 2
    ).fill_null(-1)
    start_rows, counts = index.search(
        shard_codes.to_numpy()[windows.phrases], windows.lengths
    )
    positions = index.locate(concat_ranges(start_rows, counts))
    order = np.argsort(positions)
    text_idx = (
        np.searchsorted(lengths_to_offsets(words.counts + 1), positions[order], "right")
        - 1
    )
    return text_idx, positions[order] - text_idx, lengths_to_group_ids(counts)[order]


def _build_passages(
    words: TokenizedTexts,
    text_idx: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of passages per text."""
    running_max_end = np.maximum.accumulate(word_ends)
    is_start = np.ones(len(text_idx), bool)
    is_start[1:] = (word_starts[1:] > running_max_end[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    text_idx = text_idx[is_start]
    word_starts = word_starts[is_start]
    word_ends = running_max_end[np.roll(is_start, -1)]
    char_starts, char_ends = words.character_spans(text_idx, word_starts, word_ends)
    text_offsets = words.bounds[text_idx]
    fields = {
        "first_word": word_starts - text_offsets,
        "end_word": word_ends - text_offsets,
        "start": char_starts,
        "end": char_ends,
    }
    return build_list_array(text_idx, len(words.counts), fields)


def _merge_passages(passages: Column) -> Column:
    """Merge overlapping or adjacent passages found by different benchmark blocks."""

    def merge_next(acc: Column, passage: Column) -> Column:
        last = extended = F.try_element_at(acc, F.lit(-1))
        for field in ("end_word", "end"):
            extended = extended.withField(
                field, F.greatest(last[field], passage[field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = last["end_word"] >= passage["first_word"]
        return F.when(can_merge, merged).otherwise(F.array_append(acc, passage))

    return F.aggregate(F.sort_array(passages), F.slice(passages, 1, 0), merge_next)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)
