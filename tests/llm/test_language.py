"""Tests for the GRU language identifier: gradients, held-out accuracy and predictions on two synthetic languages."""

from random import Random
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from forecourt.llm import gru
from forecourt.llm.language import (
    fit_language_model,
    identify_languages,
    label_language_spans,
)
from forecourt.llm.queries import predicted_languages
from tests.llm.support import (
    assert_keeps_columns,
    collect_sorted_by_id,
    query_duckdb,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, to_records

# Both languages have the same character frequencies, so only character order distinguishes them.
VOCABULARIES = {"up": ["abc", "bcd", "abcd"], "down": ["cba", "dcb", "dcba"]}


def generate_text(language, n_words, seed=0):
    return " ".join(Random(seed).choices(VOCABULARIES[language], k=n_words))


def create_labelled_df(spark, rows):
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 5 + seed, seed), language)
        for language in VOCABULARIES
        for seed in range(60)
    ]
    return fit_language_model(
        create_labelled_df(
            spark, [*rows, (None, "void"), ("123", "void"), ("abc", None)]
        ),
        steps=120,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(array.astype(float) for array in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(4, size=(2, 7))
    labels = rng.integers(3, size=(2, 7))
    windows[1, 5:] = gru.PADDING_ID

    def compute_loss(perturbed_weights):
        label_probs = np.take_along_axis(
            gru.probabilities(perturbed_weights, windows), labels.T[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows.T != gru.PADDING_ID]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        if name == "inputs":
            perturbation[:, gru.PADDING_ID :: gru.VOCAB_SIZE] = 0
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_padding_does_not_change_predictions():
    weights = gru.init_weights(3, 4, np.random.default_rng(0))
    padded_probs = gru.probabilities(
        weights, np.array([[1, 2, 3, gru.PADDING_ID, gru.PADDING_ID]])
    )
    assert np.allclose(
        padded_probs[:3], gru.probabilities(weights, np.array([[1, 2, 3]]))
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(
        to_records(query_duckdb(sample_dir, "SELECT doc_id, lang FROM documents"))
    )
    predictions = predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: crc32(str(i).encode()) % 3 == 1 for i in true_labels
    }
    assert (
        mean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_text("up", 9),
        generate_text("down", 9).upper(),
        f"{generate_text('up', 50_000)} {generate_text('down', 150_000)}",
    ]
    predictions = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert [row.lang_pred for row in predictions] == ["up", "down", "down"]
    assert predictions[2].lang_scores == pytest.approx(
        {"up": 0.25, "down": 0.75}, abs=0.03
    )


def test_spans_split_at_language_boundary(spark, model):
    up_text = generate_text("up", 30)
    down_text = generate_text("down", 40)
    mixed_row, null_row = collect_sorted_by_id(
        label_language_spans(
            documents(spark, [f"{up_text} {down_text}", None]).coalesce(1), model
        )
    )
    up_span, down_span = mixed_row.lang_spans
    assert (up_span.lang, up_span.start, down_span.lang, down_span.end) == (
        "up",
        0,
        "down",
        len(mixed_row.text),
    )
    assert up_span.end == down_span.start == pytest.approx(len(up_text), abs=8)
    assert null_row.lang_spans == []


def test_text_without_letters_is_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, [None, "", " 12 ?! 😀"]), model
    ).collect()
    assert {(row.lang_pred, row.score, row.lang_scores) for row in predictions} == {
        ("und", 0.0, None)
    }
    assert (
        identify_languages(documents(spark, ["語"]), model).first().lang_pred
        in VOCABULARIES
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert identify_languages(documents(spark, ["abc"]), empty_model).first()[2:4] == (
        "und",
        0.0,
    )


def test_preserves_columns_and_handles_null_ids_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["abc", "abc", None], [1, 1, None])
    )
    assert_keeps_columns(identify_languages(docs, model), docs)
    assert identify_languages(documents(spark, []), model).collect() == []
