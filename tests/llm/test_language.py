"""Test language identification on held-out texts."""

from random import Random

import numpy as np
import pytest

from ledgerloom.llm import gru, queries
from ledgerloom.llm.language import (
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_prose
from tests.support.tables import read_rows, collect_sorted_tuples

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": "abc bcd cde", "down": "cba dcb edc", "far": "да не ту"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (n, generate_prose(rng, 3, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["up", "down"] * 150 + ["far"] * 6)
    ]
    return fit_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (1, "123", "digits")]),
        max_examples=60,
        steps=120,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.init_weights(3, 4, rng))
    )
    sequences, _ = gru.build_padded_sequences(
        rng.integers(97, 100, 100, dtype=np.uint8), np.array([70, 30])
    )
    classes = np.array([0, 2, 1])

    def compute_loss(candidate_weights):
        true_class_probs = gru.predict_position_probabilities(
            candidate_weights, sequences
        )[:, classes, np.arange(3)]
        return -np.log(true_class_probs[sequences != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, sequences, classes)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_model_learns_byte_order_and_rare_language(spark, model):
    rng = Random(1)
    rows = [
        (n, generate_prose(rng, 1, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    mislabelled_rows = [(doc_id, text, "up") for doc_id, text, _ in rows]
    predictions_df = identify_languages(documents(spark, mislabelled_rows), model)
    assert model.languages == ("down", "far", "up")
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_duplicate_and_non_alphabetic_rows_do_not_affect_training(spark):
    rng = Random(4)
    rows = [
        (n, generate_prose(rng, 2, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]
    noisy_rows = [*rows, *[rows[0]] * 3000, *((n, str(n), "far") for n in range(3000))]
    baseline_model, noisy_model = (
        fit_language_model(documents(spark, train_rows), max_examples=24, steps=2)
        for train_rows in (rows, noisy_rows)
    )
    assert noisy_model.languages == ("down", "far", "up")
    assert all(map(np.array_equal, noisy_model.weights, baseline_model.weights))


def test_long_text_is_classified_in_full_and_split_into_language_spans(spark, model):
    prefix = generate_prose(Random(2), 4_000, SYLLABLES["up"])
    suffix = generate_prose(Random(3), 12_000, SYLLABLES["down"])
    docs = documents(spark, [(1, prefix + suffix), (2, None)])
    row = identify_languages(docs, model).filter("doc_id = 1").first()
    assert (row.lang_pred, sum(row.probabilities.values())) == (
        "down",
        pytest.approx(1),
    )
    assert row.probabilities["up"] == pytest.approx(0.25, abs=0.05)

    (_, spans), (_, null_text_spans) = collect_sorted_tuples(
        language_spans(docs, model)
    )
    assert [span.start for span in spans] + [len(prefix + suffix)] == [0] + [
        span.end for span in spans
    ]
    correct_chars = sum(
        end - start
        for lang, start, end in spans
        if lang == ["down", "up"][start + end < 2 * len(prefix)]
    )
    assert correct_chars > 0.98 * len(prefix + suffix) and null_text_spans == []


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15!")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sort_nulls_first(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_nulls_first(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_langs[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0.2 * len(true_langs)
    )
