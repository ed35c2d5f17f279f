"""Tests for language identification and the quality classifier, including evaluation on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_table_rows,
    split_words,
)
from touchline.llm import queries
from touchline.llm.language import MAX_CELLS, identify_languages, train_language_model
from touchline.llm.network import fit_temperature, fit_network
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.word_vectors import learn_word_vectors

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_identifies_languages_of_held_out_documents(spark, sample_data):
    true_langs = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_data).collect()
    assert len(rows) == len(true_langs)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_posterior_matches_naive_bayes(spark):
    examples = {"x": ["ab ba", "aab"], "y": ["bb ab"]}

    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    def compute_unnormalized_posterior(texts):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        return len(texts) * math.prod(
            0.99 * counts[g] / counts.total() + 0.01 / 2**18
            for g in extract_ngrams("ab")
        )

    rows = [(0, text, lang) for lang, texts in examples.items() for text in texts]
    model = train_language_model(
        create_df(spark, [*rows, (1, "ab ab", None)], LABELLED_DOCUMENTS_SCHEMA),
        longest_ngram=2,
    )
    x, y = map(compute_unnormalized_posterior, examples.values())
    expected = (7, "x" if x > y else "y", max(x, y) / (x + y))
    assert_rows(
        identify_languages(create_df(spark, [(7, "1. AB!")]), model),
        [expected],
        tolerance=1e-5,
    )


def test_language_identification_handles_edge_cases_and_ties(spark):
    model = train_language_model(
        create_df(
            spark, [(1, "abc", "b"), (None, "abc", "a")], LABELLED_DOCUMENTS_SCHEMA
        )
    )
    expected = [
        (
            (doc_id, "a", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(identify_languages(create_df(spark, EDGE_CASE_ROWS), model), expected)
    assert collect_rows(identify_languages(create_df(spark, []), model)) == []


def test_language_model_trains_on_empty_input_and_many_languages(spark):
    empty_model = train_language_model(create_df(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert_rows(
        identify_languages(create_df(spark, [(1, "abc")]), empty_model),
        [(1, "und", 0.0)],
    )
    rows = [(doc_id, generate_text(30, doc_id), f"l{doc_id}") for doc_id in range(40)]
    model = train_language_model(
        create_df(spark, [*rows, (40, None, "silent")], LABELLED_DOCUMENTS_SCHEMA)
    )
    assert model.log_probs.size <= MAX_CELLS
    expected = [(doc_id, lang, 1.0) for doc_id, _, lang in rows]
    assert_rows(
        identify_languages(create_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA), model),
        expected,
    )


def test_held_out_quality_predictions_are_accurate_and_calibrated(spark, sample_data):
    true_labels = dict(read_table_rows(sample_data, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, sample_data).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.03
    )


def test_words_with_same_context_get_same_vector(spark):
    rows = [(1, "red cat sat"), (2, "red dog sat"), (3, "alone"), (4, None)]
    embeddings = learn_word_vectors(create_df(spark, rows))
    vectors, counts = np.unique(
        embeddings[embeddings.any(axis=1)], axis=0, return_counts=True
    )
    assert counts.tolist() == [2, 2]
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000], hidden=16, steps=1000, seed=0)
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_quality_model_handles_edge_case_rows_and_invalid_labels(spark):
    label_rows = [
        (doc_id, index % 2) for index, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
    ]
    labels = create_df(spark, [*label_rows, (1, None), (4, 7), (999, 1)], LABELS_SCHEMA)
    model = train_quality_model(
        create_df(spark, EDGE_CASE_ROWS), labels, max_examples=12, steps=50
    )
    rows = score_quality(create_df(spark, EDGE_CASE_ROWS), model).collect()
    texts = dict(EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 < row.score <= 1 if split_words(texts[row.doc_id]) else row.score == 0
        for row in rows
    )


def test_nonempty_text_scores_one_half_without_labels(spark):
    model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows(
        score_quality(create_df(spark, [(1, "abc"), (2, "")]), model),
        [(1, 0.5, 1), (2, 0.0, 0)],
    )
    assert collect_rows(score_quality(create_df(spark, []), model)) == []
