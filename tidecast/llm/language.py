"""Language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using whole-word and character
n-gram features. The Viterbi algorithm then finds the label sequence with the highest total score,
applying a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.batches import (
    CHUNK_BYTES,
    add_text_columns,
    lengths_to_offsets,
    chunks,
    build_list_array,
    lengths_to_group_ids,
    concat_ranges,
    sanitize_text,
    temp_column_name,
)
from tidecast.llm.words import (
    TokenizedTexts,
    hash_char_ngrams,
    first_code_points,
    letters,
    hash_strings,
)
from tidecast.session import as_table

UNDETERMINED = "und"

# Unicode ranges as (first code point, script). Each range ends where the next one starts.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD800, "other"),
    (0x20000, "Han"),
)
_SCRIPTS = tuple(dict.fromkeys(name for _, name in _SCRIPT_RANGES))

# Layout of each language's feature vector: hashed n-grams, then hashed words, then scripts.
_ORDERS, _BITS = (2, 3, 4), 17
_FIRST_WORD = 1 << _BITS
_FIRST_SCRIPT = 2 << _BITS
_N_FEATURES = _FIRST_SCRIPT + len(_SCRIPTS)
# Each character appears in sum(_ORDERS) n-grams, so down-weight them to count it only once.
_NGRAM_WEIGHT = 1 / sum(_ORDERS)
_EXCLUDED_SCORE = np.float32(-1e4)

_PREDICTION_SCHEMA = """
    lang_pred string, score double, lang_spans array<struct<lang:string,start:int,end:int>>"""


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for training and inference.

    A language is a candidate for each script used by at least ``min_script_share`` of its words.
    ``smoothing`` is the weight of the cross-language mean in each language's feature frequencies.
    ``max_word_evidence`` caps how much one word can count against a language, and
    ``switch_penalty`` is the cost of a language switch, both in natural log units. A model takes
    1 MB per language and holds at most ``max_languages``.
    """

    min_script_share: float = 0.01
    smoothing: float = 0.02
    max_word_evidence: float = 6.0
    switch_penalty: float = 10.0
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """Feature log frequencies and script usage per language, most common language first."""

    languages: tuple[str, ...]
    log_frequencies: np.ndarray
    uses_script: np.ndarray
    settings: LanguageSettings


def train_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model by aggregating feature counts per language into fixed-size tables.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Empty input gives a model with no languages.
    """
    labeled = docs.select(F.col(lang_col).cast("string"), sanitize_text(text_col)).toDF(
        "lang", "text"
    )
    counts = as_table(
        labeled.filter(F.col("lang").isNotNull())
        .mapInArrow(_count_features, "lang string, feature int, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("feature", "n")).alias("counts"),
            F.sum("n").alias("total"),
        )
    )
    if counts.count() > settings.max_languages:
        raise ValueError(
            f"The documents have more than {settings.max_languages} languages"
        )
    rows = counts.toArrow().sort_by([("total", "descending"), ("lang", "ascending")])
    count_matrix = np.zeros((len(rows), _N_FEATURES))
    for row, entries in zip(count_matrix, rows["counts"], strict=True):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "n"
        ).to_numpy()
    ngrams, words, scripts = np.split(
        count_matrix, [_FIRST_WORD, _FIRST_SCRIPT], axis=1
    )
    return LanguageModel(
        tuple(rows["lang"].to_pylist()),
        np.hstack(
            [_log_frequencies(part, settings.smoothing) for part in (ngrams, words)]
        ),
        scripts >= settings.min_script_share * scripts.sum(axis=1, keepdims=True),
        settings,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans`` (lang, start, end), the primary language ``lang_pred``, and its ``score``.

    The primary language covers the most letters; ties go to the more common language. The score is
    its share of the letters times the probability that those letters are in that language rather
    than another. Words in a script that no language uses are merged into the surrounding span but
    do not count toward any language's share.

    A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text if
    the model has no languages. Each row is labeled independently and in full, so duplicate rows are
    preserved and empty input gives empty output. Existing columns with these names are replaced.
    """
    return add_text_columns(
        docs,
        text_col,
        _PREDICTION_SCHEMA,
        lambda texts: _predict_languages(texts, model),
        _chunk_bytes_for_model(model),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose primary language scores at least ``min_score``.

    Null texts and texts without letters are always dropped. A model with no languages cannot score
    the remaining texts, so it keeps them all.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    score_col = temp_column_name()
    scored = add_text_columns(
        docs,
        text_col,
        f"{score_col} double",
        lambda texts: [_predict_languages(texts, model)[1]],
        _chunk_bytes_for_model(model),
    )
    return scored.filter((F.col(score_col) >= min_score) & (F.col(score_col) > 0)).drop(
        score_col
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of texts, returning the first word index and language of each span, in order.

    ``scores`` has one row per language and one column per word. ``word_counts`` holds the number of
    words in each text.
    """
    # Use a time-major layout, longest text first, so that each step is one contiguous slice.
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    step = concat_ranges(0, word_counts)
    step_starts = lengths_to_offsets(np.bincount(step))
    slots = step_starts[step] + np.repeat(length_rank, word_counts)
    path_scores = np.empty_like(scores)
    path_scores[:, slots] = scores
    offsets = step_starts.tolist()
    for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:], strict=False):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    path_scores = path_scores.take(slots, axis=1)

    is_switch = np.roll(path_scores - path_scores.max(axis=0) < -penalty, 1, axis=1) | (
        step == 0
    )
    backpointers = np.maximum.accumulate(
        is_switch * np.arange(len(step), dtype=np.int32), axis=1
    )
    labels = np.full(len(step), -1)
    last_word = lengths_to_offsets(word_counts)[1:][word_counts > 0] - 1
    while len(last_word):
        best_lang = path_scores[:, last_word].argmax(axis=0)
        first_word = backpointers[best_lang, last_word]
        labels[first_word] = best_lang
        last_word = first_word[step[first_word] > 0] - 1
    span_starts = np.flatnonzero(labels >= 0)
    return span_starts, labels[span_starts]


class _WordFeatures:
    """Character n-gram, whole-word hash and script features for each distinct word."""

    def __init__(self, vocabulary: pa.Array):
        lowercased = pc.utf8_lower(vocabulary)
        self.grams, self.gram_bounds = hash_char_ngrams(lowercased, _ORDERS, _BITS)
        self.spelling = _FIRST_WORD + (hash_strings(lowercased) % (1 << _BITS)).astype(
            np.int64
        )
        starts = [start for start, _ in _SCRIPT_RANGES]
        script_ids = np.array([_SCRIPTS.index(name) for _, name in _SCRIPT_RANGES])
        self.script = script_ids[
            np.searchsorted(starts, first_code_points(lowercased), "right") - 1
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_N_FEATURES, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = counts_by_lang[lang]
            for texts in chunks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                words = TokenizedTexts(texts, letters)
                features = _WordFeatures(words.vocabulary)
                word_counts = np.bincount(words.codes)
                ngram_counts = np.repeat(word_counts, np.diff(features.gram_bounds))
                for ngrams in features.grams:
                    np.add.at(counts, ngrams, ngram_counts)
                np.add.at(counts, features.spelling, word_counts)
                np.add.at(counts, _FIRST_SCRIPT + features.script, word_counts)
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "feature": seen, "n": counts[seen]}
        )


def _log_frequencies(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return log frequencies, smoothed so that a feature unseen in training favors no language."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = smoothing * frequencies.sum(axis=0) / max(len(counts), 1) + 1 / max(
        counts.sum(), 1
    )
    return np.log((1 - smoothing) * frequencies + background).astype(np.float32)


def _chunk_bytes_for_model(model: LanguageModel) -> int:
    """Return the chunk size, reduced for larger models because scores use memory per language."""
    return 8 * CHUNK_BYTES // max(len(model.languages), 8)


def _score_words(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language word scores (0 is best) and a mask of the words with a known script."""
    features = _WordFeatures(vocabulary)
    is_candidate = model.uses_script[:, features.script]
    scores = model.log_frequencies.take(features.spelling, axis=1)
    for lang_scores, log_freqs in zip(scores, model.log_frequencies, strict=True):
        position_scores = log_freqs.take(features.grams).sum(axis=0)
        lang_scores += _NGRAM_WEIGHT * np.add.reduceat(
            position_scores, features.gram_bounds[:-1]
        )
    best_scores = scores.max(axis=0, where=is_candidate, initial=scores.min())
    scores = np.maximum(scores - best_scores, -model.settings.max_word_evidence)
    has_known_script = is_candidate.any(axis=0)
    return (
        np.where(is_candidate, scores, _EXCLUDED_SCORE * has_known_script),
        has_known_script,
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list:
    words = TokenizedTexts(texts, letters)
    n_texts = len(texts)
    if not model.languages or not len(words.codes):
        return [[UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts]
    scores, has_known_script = _score_words(words.vocabulary, model)
    scores = scores.take(words.codes, axis=1)
    n_letters = pc.utf8_length(words.vocabulary).to_numpy()
    span_starts, span_langs = viterbi_decode(
        scores, words.counts, model.settings.switch_penalty
    )
    text_idx = lengths_to_group_ids(words.counts)[span_starts]

    coverage = np.zeros((n_texts, len(model.languages)))
    np.add.at(
        coverage,
        (text_idx, span_langs),
        np.add.reduceat((n_letters * has_known_script)[words.codes], span_starts),
    )
    total_letters = np.bincount(
        text_idx, np.add.reduceat(n_letters[words.codes], span_starts), n_texts
    )
    primary_lang = coverage.argmax(axis=1)
    logits = np.zeros_like(coverage)
    is_primary = span_langs == primary_lang[text_idx]
    np.add.at(
        logits,
        text_idx[is_primary],
        np.add.reduceat(scores, span_starts, axis=1).T[is_primary],
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = odds[np.arange(n_texts), primary_lang] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    starts, ends = words.character_spans(
        text_idx, span_starts, np.append(span_starts[1:], len(words.codes))
    )
    return [
        lang_names.take(np.where(words.counts > 0, primary_lang, len(model.languages))),
        probability * coverage.max(axis=1) / np.maximum(total_letters, 1),
        build_list_array(
            text_idx,
            n_texts,
            {"lang": lang_names.take(span_langs), "start": starts, "end": ends},
        ),
    ]
