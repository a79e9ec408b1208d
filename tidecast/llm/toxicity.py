"""Toxicity scoring with a bidirectional GRU over overlapping word windows.

Each word has two representations: the word itself, and its character n-grams, which generalize to
out-of-vocabulary forms. Each consists of a learned embedding plus one count-based feature, the
evidence score computed from the training documents. A text's score is its maximum window score.

Labels are document-level, so training reselects its windows every epoch: the highest-scoring
windows of toxic and clean documents, plus random windows of clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm import recurrent
from tidecast.llm.batches import (
    add_text_columns,
    lengths_to_offsets,
    chunks,
    lengths_to_group_ids,
    concat_ranges,
    sanitize_text,
)
from tidecast.llm.words import (
    TokenizedTexts,
    hash_char_ngrams,
    letters_and_digits,
    hash_strings,
)
from tidecast.session import as_table

_ORDERS, _GRAM_BITS = (4, 6, 8), 31
# Only the shortest n-grams have embeddings, in shared buckets; evidence is stored per n-gram.
_NGRAM_TABLE_ROWS = 1 << 14
_MIN_WORD_USES, _MIN_GRAM_USES = 3, 2
_DISCOUNT_POWER = 3
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """Network, windowing and training hyperparameters.

    Training uses a seeded sample of at most ``sample_documents`` whole documents and
    ``sample_bytes`` of text per label. Scoring covers every window of every text. To tolerate label
    noise, each epoch skips the lowest-scoring ``doubtful_share`` of toxic documents. Hard negatives
    are the ``hard_windows`` highest-scoring clean windows, at most one per document.
    """

    window_words: int = 32
    stride_words: int = 24
    embedding_size: int = 4
    hidden_size: int = 8
    sample_documents: int = 2500
    sample_bytes: int = 10_000_000
    epochs: int = 5
    steps_per_epoch: int = 60
    batch_windows: int = 96
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    word_dropout: float = 0.25
    embedding_noise: float = 0.2
    doubtful_share: float = 0.05
    hard_windows: int = 400
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "The stride must be positive and leave no gap between windows"
            )


class Vocabulary(NamedTuple):
    """Hashes of a model's in-vocabulary words and n-grams."""

    words: pa.Array
    grams: pa.Array


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Index 0 of each lookup table is the out-of-vocabulary entry."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    word_evidence: np.ndarray
    gram_evidence: np.ndarray
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray
    weights: recurrent.Weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the network on a bounded sample of the ``docs`` labeled 0 or 1 in ``labels``.

    Null ids, other labels and texts without words are ignored. Exact and near duplicates count
    once, and an id with both labels is toxic. Without toxic examples, every text scores near 0.
    """
    texts_df = docs.select(id_col, sanitize_text(text_col)).toDF("id", "text")
    labels_df = labels.select(id_col, F.col(label_col).cast("int")).toDF("id", "label")
    return fit(*_sample(texts_df, labels_df, settings), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum window probability, and the span of that window.

    ``worst_start`` and ``worst_end`` are code point offsets; ties go to the first window. A text
    that is null or has no words scores 0 and has a null span. Rows are scored in full and
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with these three names are overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        encoded = _EncodedTexts(
            TokenizedTexts(texts, letters_and_digits), model.vocabulary, model.settings
        )
        text_ids, window_ids, logits = encoded.worst(encoded.logits(model))
        scores = np.zeros(len(texts))
        spans = np.zeros((2, len(texts)), np.int32)
        scores[text_ids] = recurrent.sigmoid(logits.astype(np.float64))
        spans[:, text_ids] = encoded.words.character_spans(
            text_ids, encoded.first[window_ids], encoded.end[window_ids]
        )
        return [
            scores,
            *(pa.array(offsets, mask=encoded.words.counts == 0) for offsets in spans),
        ]

    return add_text_columns(
        docs, text_col, "score double, worst_start int, worst_end int", score_batch
    )


def fit(
    clean_texts: pa.Array, toxic_texts: pa.Array, settings: ToxicitySettings
) -> ToxicityModel:
    """Train a model on in-memory clean and toxic texts."""
    rng = np.random.default_rng(settings.seed)
    samples = [
        TokenizedTexts(_drop_near_duplicate_texts(texts), letters_and_digits)
        for texts in (clean_texts, toxic_texts)
    ]
    vocabulary = _build_vocabulary(*samples)
    encoded_by_label = [_EncodedTexts(words, vocabulary, settings) for words in samples]
    *evidence, inference_evidence = _compute_evidence(encoded_by_label, vocabulary)
    model = ToxicityModel(
        settings,
        vocabulary,
        *inference_evidence,
        np.zeros((settings.embedding_size, 1 + len(vocabulary.words)), np.float32),
        np.zeros((settings.embedding_size, _NGRAM_TABLE_ROWS), np.float32),
        recurrent.init_weights(
            2 * (1 + settings.embedding_size), settings.hidden_size, rng
        ),
    )
    if not len(encoded_by_label[1].first):
        model.weights["output"][:], model.weights["output_bias"][:] = 0, -10
        return model

    optimizer = recurrent.Adam(model.weights)
    for epoch in range(settings.epochs):
        pools = [(0, np.arange(len(encoded_by_label[0].first)))]
        for label, encoded in enumerate(encoded_by_label):
            score_windows = encoded.logits if epoch else encoded.strongest_evidence
            _, windows, scores = encoded.worst(score_windows(model, evidence[label]))
            start = (
                int(settings.doubtful_share * len(windows))
                if label
                else -settings.hard_windows
            )
            pools.append((label, windows[np.argsort(scores, kind="stable")[start:]]))
        pools = [(label, windows) for label, windows in pools if len(windows)]
        windows_per_pool = settings.batch_windows // len(pools)
        decay = 1 - epoch / settings.epochs
        for _ in range(settings.steps_per_epoch):
            sampled = [
                (label, rng.choice(pool, windows_per_pool)) for label, pool in pools
            ]
            batches = [
                _TrainingExamples(
                    encoded_by_label[label], windows, model, evidence[label], rng
                )
                for label, windows in sampled
            ]
            grads, d_inputs = recurrent.compute_gradients(
                model.weights,
                np.concatenate([batch.inputs for batch in batches], axis=1),
                np.concatenate([batch.present for batch in batches], axis=1),
                np.repeat([label for label, _ in pools], windows_per_pool),
            )
            optimizer.step(grads, decay * settings.learning_rate)
            for batch, d_batch in zip(
                batches, np.split(d_inputs, len(batches), axis=1), strict=True
            ):
                batch.update_embeddings(
                    model, decay * settings.embedding_rate * d_batch
                )
    return model


# A pair of arrays: per-word and per-n-gram evidence scores.
_Evidence = Sequence[np.ndarray]


class _EncodedTexts:
    """Texts encoded for the network: distinct words with their n-grams, and word windows."""

    def __init__(
        self, words: TokenizedTexts, vocabulary: Vocabulary, settings: ToxicitySettings
    ):
        self.words = words
        lowercased = pc.utf8_lower(words.vocabulary)
        grams, self._gram_bounds = hash_char_ngrams(lowercased, _ORDERS, _GRAM_BITS)
        self.rows = _lookup_vocab_ids(vocabulary.words, hash_strings(lowercased))
        self._grams = np.stack(
            [_lookup_vocab_ids(vocabulary.grams, hashes) for hashes in grams]
        )
        self._width = settings.window_words
        remaining_words = np.maximum(words.counts - settings.window_words, 0)
        n_windows = (words.counts > 0) - (-remaining_words // settings.stride_words)
        self._text = lengths_to_group_ids(n_windows)
        self.first = (
            words.bounds[self._text]
            + concat_ranges(0, n_windows) * settings.stride_words
        )
        self.end = np.minimum(self.first + self._width, words.bounds[self._text + 1])

    def codes(self, windows: np.ndarray | slice) -> np.ndarray:
        """Return word codes with shape (steps, windows), padded with -1 past the end of a text."""
        positions = self.first[windows] + np.arange(self._width)[:, None]
        codes = self.words.codes.take(positions, mode="clip")
        return np.where(positions < self.end[windows], codes, -1)

    def grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' n-gram ids, one row per order, and the column count of each word."""
        lengths = self._gram_bounds[codes + 1] - self._gram_bounds[codes]
        return (
            self._grams.take(concat_ranges(self._gram_bounds[codes], lengths), axis=1),
            lengths,
        )

    def features_by_text(self, gram_offset: int) -> Iterator[np.ndarray]:
        """Yield each text's word ids, followed by its n-gram ids shifted by ``gram_offset``."""
        for codes in np.split(self.words.codes, self.words.bounds[1:-1]):
            yield np.append(self.rows[codes], gram_offset + self.grams(codes)[0])

    def vectors(
        self, codes: np.ndarray, model: ToxicityModel, evidence: _Evidence
    ) -> np.ndarray:
        """Build input vectors: the evidence and embedding of each word, then of its n-grams."""
        word_ids, (grams, lengths) = self.rows[codes], self.grams(codes)
        starts = lengths_to_offsets(lengths)[:-1]
        buckets = (grams[0] & (_NGRAM_TABLE_ROWS - 1)).astype(np.intp)
        max_gram_evidence = np.maximum.reduceat(
            evidence[1].take(grams).max(axis=0), starts
        )
        gram_sums = [
            np.add.reduceat(table.take(buckets), starts)
            for table in model.gram_embeddings
        ]
        word_features = [evidence[0][word_ids], *model.word_embeddings[:, word_ids]]
        return np.stack(
            [*word_features, max_gram_evidence, *np.tanh(gram_sums)], axis=1
        )

    def logits(
        self, model: ToxicityModel, evidence: _Evidence | None = None
    ) -> np.ndarray:
        """Return the logit of every window."""
        vectors = self._all_vectors(
            model, evidence or (model.word_evidence, model.gram_evidence)
        )
        result = np.empty(len(self.first), np.float32)
        for start in range(0, len(result), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            codes = self.codes(batch)
            result[batch] = recurrent.logits(
                model.weights, vectors.take(codes, axis=0), codes >= 0
            )
        return result

    def strongest_evidence(
        self, model: ToxicityModel, evidence: _Evidence
    ) -> np.ndarray:
        """Score each window by its highest-evidence word, which requires no trained network."""
        word_features, gram_features = np.split(
            self._all_vectors(model, evidence), 2, axis=1
        )
        return (word_features[:, 0] + gram_features[:, 0])[self.codes(slice(None))].max(
            axis=0
        )

    def worst(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, highest-scoring window and maximum score of each text with words."""
        order = np.lexsort((-scores, self._text))
        text_ids, starts = np.unique(self._text, return_index=True)
        return text_ids, order[starts], scores[order[starts]]

    def _all_vectors(self, model: ToxicityModel, evidence: _Evidence) -> np.ndarray:
        """Return input vectors for all distinct words, plus a zero row for the padding code -1."""
        return np.pad(
            self.vectors(np.arange(len(self.rows)), model, evidence), ((0, 1), (0, 0))
        )


class _TrainingExamples:
    """A batch of training windows.

    Word dropout leaves some words with only their n-gram features, simulating out-of-vocabulary
    words. Embedding noise keeps the network from memorizing documents by their rare words.
    """

    def __init__(
        self,
        encoded: _EncodedTexts,
        windows: np.ndarray,
        model: ToxicityModel,
        evidence: _Evidence,
        rng: np.random.Generator,
    ):
        codes = encoded.codes(windows)
        self.present = codes >= 0
        self._reading, self._codes = encoded, codes[self.present]
        self._shown = rng.random((len(self._codes), 1)) >= model.settings.word_dropout
        word_features, self._of_grams = np.split(
            encoded.vectors(self._codes, model, evidence), 2, axis=1
        )
        self.inputs = np.zeros((*codes.shape, 2 * word_features.shape[1]), np.float32)
        noise = rng.normal(0, model.settings.embedding_noise, (2, *word_features.shape))
        noise[..., 0] = 0
        self.inputs[self.present] = np.hstack(
            noise + [word_features * self._shown, self._of_grams]
        )

    def update_embeddings(self, model: ToxicityModel, scaled_grads: np.ndarray) -> None:
        """Backpropagate the scaled input gradients and apply an SGD step to the embeddings."""
        d_word, d_grams = np.split(scaled_grads[self.present], 2, axis=1)
        d_grams = d_grams * (1 - self._of_grams**2)
        word_ids = self._reading.rows[self._codes]
        grams, lengths = self._reading.grams(self._codes)
        for table, step in zip(
            model.word_embeddings, (d_word * self._shown).T[1:], strict=True
        ):
            np.subtract.at(table, word_ids, step)
        for table, step in zip(model.gram_embeddings, d_grams.T[1:], strict=True):
            np.subtract.at(
                table, grams[0] & (_NGRAM_TABLE_ROWS - 1), np.repeat(step, lengths)
            )
        # Keep the out-of-vocabulary embeddings at zero so that they carry no signal.
        model.word_embeddings[:, 0] = model.gram_embeddings[:, 0] = 0


def _lookup_vocab_ids(vocab_hashes: pa.Array, hashes: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, vocab_hashes).fill_null(-1).to_numpy() + 1


def _sample(
    texts_df: DataFrame, labels_df: DataFrame, settings: ToxicitySettings
) -> list[pa.Array]:
    """Sample clean and toxic training texts, selecting ids first to avoid shuffling the corpus."""
    labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labels_df = labels_df.join(texts_df.select("id"), "id", "left_semi")
    labels_df = labels_df.withColumn("draw", F.xxhash64(F.lit(settings.seed), "id"))
    clean_df, toxic_df = (
        labels_df.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(settings.sample_documents)
        for label in (0, 1)
    )
    sampled_df = texts_df.join(
        F.broadcast(as_table(clean_df.union(toxic_df))), "id"
    ).distinct()
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample = (
        sampled_df.filter(F.octet_length("text") <= settings.sample_bytes)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= settings.sample_bytes)
        .toArrow()
        .sort_by("so_far")
    )
    return [
        sample.filter(pc.field("label") == label)["text"].combine_chunks()
        for label in (0, 1)
    ]


def _drop_near_duplicate_texts(texts: pa.Array) -> pa.Array:
    """Deduplicate by minimum shingle hash so that repeated texts do not inflate word evidence."""
    min_hashes = [np.zeros(0, np.uint64)]
    for chunk in chunks(texts):
        hashes, counts = TokenizedTexts(chunk, letters_and_digits).shingles(5)
        min_hashes.append(np.zeros(len(chunk), np.uint64))
        min_hashes[-1][counts > 0] = np.minimum.reduceat(
            hashes, lengths_to_offsets(counts)[:-1][counts > 0]
        )
    return texts.take(
        np.sort(np.unique(np.concatenate(min_hashes), return_index=True)[1])
    )


def _build_vocabulary(clean: TokenizedTexts, toxic: TokenizedTexts) -> Vocabulary:
    """Build a vocabulary of words frequent in the sample and n-grams frequent in toxic texts."""

    def filter_by_count(
        hashes: np.ndarray, counts: np.ndarray, min_count: int
    ) -> np.ndarray:
        distinct, inverse = np.unique(hashes, return_inverse=True)
        return distinct[np.bincount(inverse, counts) >= min_count]

    lowercased = [pc.utf8_lower(words.vocabulary) for words in (clean, toxic)]
    word_counts = [np.bincount(words.codes) for words in (clean, toxic)]
    words = filter_by_count(
        hash_strings(pa.concat_arrays(lowercased)),
        np.hstack(word_counts),
        _MIN_WORD_USES,
    )
    hashes_by_order, bounds = hash_char_ngrams(lowercased[1], _ORDERS, _GRAM_BITS)
    gram_counts = np.repeat(word_counts[1], np.diff(bounds))
    grams = np.hstack(
        [
            filter_by_count(hashes, gram_counts, _MIN_GRAM_USES)
            for hashes in hashes_by_order
        ]
    )
    return Vocabulary(pa.array(words), pa.array(grams))


def _compute_evidence(
    encoded_by_label: list[_EncodedTexts], vocabulary: Vocabulary
) -> list[_Evidence]:
    """Compute word and n-gram evidence scores for clean, toxic and unseen texts, in that order.

    Evidence is the toxic fraction of the texts containing a feature, reweighted to a 9:1 ratio of
    clean to toxic texts. Training texts use leave-one-out counts, to match unseen texts. A feature
    is discounted if its toxic texts all contain a much stronger feature that explains their label.
    """
    gram_offset = 1 + len(vocabulary.words)
    doc_counts = np.zeros((2, gram_offset + 1 + len(vocabulary.grams)), np.float32)
    for label_counts, encoded in zip(doc_counts, encoded_by_label, strict=True):
        for features in encoded.features_by_text(gram_offset):
            # Fancy indexing increments a repeated index only once, giving document frequencies.
            label_counts[features] += 1
    doc_counts[:, [0, gram_offset]] = 0
    n_clean, n_toxic = (
        max(len(encoded.words.counts), 1) for encoded in encoded_by_label
    )

    def compute_toxic_rate(held_out_label: int | None) -> np.ndarray:
        clean = np.maximum(doc_counts[0] - (held_out_label == 0), 0) * (
            9 * n_toxic / n_clean
        )
        toxic = np.maximum(doc_counts[1] - (held_out_label == 1) - 1, 0)
        return toxic / (toxic + clean + 2)

    raw_rates = compute_toxic_rate(None)
    max_rate_sums = np.zeros_like(doc_counts[1])
    for features in encoded_by_label[1].features_by_text(gram_offset):
        max_rate_sums[features] += raw_rates[features].max(initial=0)
    discount = (
        raw_rates * doc_counts[1] / np.maximum(max_rate_sums, 1e-9)
    ) ** _DISCOUNT_POWER
    return [
        np.split(discount * compute_toxic_rate(label), [gram_offset])
        for label in (0, 1, None)
    ]
