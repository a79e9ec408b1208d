"""Test the recurrent network's gradients and held-out accuracy. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    BLANK_TEXTS,
    documents,
    collect_sorted,
    random_text,
)
from tidecast.llm import recurrent
from tidecast.llm.toxicity import (
    ToxicitySettings,
    fit,
    score_toxicity,
    train_toxicity_model,
)

FAST_SETTINGS = ToxicitySettings(epochs=2, steps_per_epoch=40)


def text_with_insult(seed, insult):
    return f"{random_text(seed, seed % 70)} {insult} {random_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model():
    clean = [random_text(seed, 80) for seed in range(1000, 1200)]
    toxic = [text_with_insult(seed, "grumbl" + "aeio"[seed % 4]) for seed in range(40)]
    return fit(pa.array(clean), pa.array(toxic), FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v + np.float64(0.1) for k, v in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    sequence_mask = np.arange(5)[:, None] < [5, 3, 1, 4]

    def compute_loss():
        logits = recurrent.logits(weights, inputs, sequence_mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    grads, d_inputs = recurrent.compute_gradients(
        weights, inputs, sequence_mask, labels
    )
    for values, expected in [
        *((weights[name], grads[name]) for name in grads),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                expected[index], abs=1e-5
            )


def test_detects_unseen_insult_variant_at_every_position(spark, model):
    texts = [text_with_insult(seed, "GRUMBLING") for seed in range(100, 170)]
    texts += [random_text(seed, 100) for seed in range(70)]
    rows = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in rows] == [True] * 70 + [False] * 70
    assert all(
        "GRUMBLING" in row.text[row.worst_start : row.worst_end] for row in rows[:70]
    )


def test_model_learns_word_order(spark):
    def make_texts(phrase, seeds):
        return [f"{random_text(n, n % 7)} {phrase} {random_text(-n, 3)}" for n in seeds]

    clean = make_texts("not grumble", range(300))
    toxic = make_texts("grumble not", range(300, 600))
    model = fit(pa.array(clean), pa.array(toxic), ToxicitySettings())
    texts = make_texts("not grumble", range(600, 650)) + make_texts(
        "grumble not", range(600, 650)
    )
    rows = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in rows] == [False] * 50 + [True] * 50


def test_handles_edge_case_rows(spark, model):
    long_text = f"{random_text(1, 400_000)} grumble"
    rows = [*enumerate([*BLANK_TEXTS, long_text]), *[(None, "ka lo")] * 2]
    docs = spark.createDataFrame(
        [(*row, "extra") for row in rows], f"{DOCS_SCHEMA}, score string"
    )
    scores = [row.score for row in collect_sorted(score_toxicity(docs, model))]
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.5 > scores[4] == pytest.approx(
        scores[5]
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)]]
)
def test_scores_are_near_zero_without_toxic_training_text(spark, marks):
    docs = documents(spark, [*BLANK_TEXTS, "ka lo mi"])
    labels_df = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, labels_df, FAST_SETTINGS)
    )
    assert all(0 <= row.score < 0.01 for row in scored_df.collect())
