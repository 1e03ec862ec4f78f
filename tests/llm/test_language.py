"""Tests for the recurrent network's gradients and for language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from tallylake.llm.corpus import read
from tallylake.llm.language.identify import (
    fit_language_model,
    identify_languages,
    predict_language_spans,
)
from tallylake.llm.language.network import (
    PAD,
    Weights,
    init_weights,
    label_probabilities,
    loss_and_gradients,
)
from tallylake.llm.queries import document_languages
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_test_data_dir

TRAINING_ROWS = [
    (seed, generate_text(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [
                *TRAINING_ROWS,
                (0, "1 2", "digits"),
                (1, None, "void"),
                *make_edge_case_rows(),
            ],
        ),
        steps=80,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(array.astype(float) for array in init_weights(3, 4, rng)))
    windows = rng.integers(0, 4, (5, 7)).astype(np.uint8)
    labels = rng.integers(0, 4, 5)
    windows[0, 4:] = PAD
    _, gradients = loss_and_gradients(weights, windows, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        weights_plus, weights_minus = (
            weights._replace(**{name: getattr(weights, name) + sign * perturbation})
            for sign in (1, -1)
        )
        loss_delta = (
            loss_and_gradients(weights_plus, windows, labels)[0]
            - loss_and_gradients(weights_minus, windows, labels)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context():
    weights = init_weights(4, 3, np.random.default_rng(0))
    windows = np.frombuffer(b"abc" b"xbc" b"abx", np.uint8).reshape(3, 3)
    middle_probs = label_probabilities(weights, windows)[1]
    assert (
        np.allclose(middle_probs.sum(axis=0), 1)
        and len({tuple(column) for column in middle_probs.T}) == 3
    )


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rows = [
        (0, generate_text(seed, 8, language), "wrong", language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == tuple(sorted(SYLLABLES))
    assert all(
        row.lang_pred == row.source and 0.5 < row.score <= 1 for row in predictions
    )


def test_pools_predictions_over_entire_text(spark, model):
    text = generate_text(1, 5_000, "north") + " " + generate_text(2, 20_000, "south")
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "south" and 0.7 < row.score < 0.85 and row.clarity > 0.95


def test_language_spans_cover_every_byte(spark, model):
    north_text = generate_text(1, 200, "north")
    east_text = " " + generate_text(2, 200, "east")
    docs_df = documents(spark, [(1, north_text + east_text), (2, None)]).orderBy(
        "doc_id"
    )
    [[(first_lang, start, boundary), (second_lang, _, end)]], [null_text_spans] = (
        docs_df.select(predict_language_spans(model)).collect()
    )
    assert (first_lang, second_lang, start, end, null_text_spans) == (
        "north",
        "east",
        0,
        len((north_text + east_text).encode()),
        [],
    )
    assert abs(boundary - len(north_text.encode())) < 64


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 €")]
    result_df = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows(
        result_df,
        [
            (doc_id, "north" if has_letter else "und", has_letter)
            for doc_id, has_letter in letter_flags
        ],
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert_rows(
        identify_languages(docs_df, fit_language_model(docs_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )


def test_model_is_independent_of_partitioning(spark):
    docs_df = documents(spark, TRAINING_ROWS)
    first_model, second_model = (
        fit_language_model(docs_df.repartition(n), sample_documents=30, steps=3)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_held_out_accuracy_on_sample_documents(spark):
    true_labels = dict(
        read(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = document_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
