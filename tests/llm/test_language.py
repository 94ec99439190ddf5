"""Tests for language identification, using synthetic languages with distinct letter frequencies."""

import re

import numpy as np
import pytest

from tabclass.llm.language import KernelSettings, fit_language_model, identify_languages
from tabclass.llm.spectrum import ngram_presence
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_random_text,
    with_clashing_columns,
)
from tests.support import values

LABELLED_SCHEMA = "text string, lang string"
LETTERS = {"aa": "aaabbcdefgh", "bb": "abcdefgghhh", "cc": "abcdddeeefé"}


def examples(seeds, n_words):
    return [
        (make_random_text(seed, n_words, alphabet), lang)
        for seed in seeds
        for lang, alphabet in LETTERS.items()
    ]


def grams(text):
    normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return {
        normalised[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalised) - n + 1)
    }


def kernel(left_texts, right_texts):
    left_ngrams = list(map(grams, left_texts))
    right_ngrams = list(map(grams, right_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(table):
    return fit_language_model(table(LABELLED_SCHEMA, examples(range(200), 40)))


def test_presence_matrix_product_counts_shared_ngrams():
    texts = ["Abab, abab!", "", "12 ?", "b", "ba ÉÉ 漢字", "abab abab"]
    presence = ngram_presence(texts, 4)[1].astype(int)
    expected = [[len(grams(a) & grams(b)) for b in texts] for a in texts]
    assert (presence @ presence.T).tolist() == expected


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(table):
    train_rows = examples(range(8), 12)
    test_texts = [text for text, _ in examples(range(50, 56), 4)]
    fitted_model = fit_language_model(
        table(LABELLED_SCHEMA, train_rows * 2), KernelSettings(ridge=0.5)
    )
    train_texts = [text for text, _ in train_rows]
    one_hot_labels = np.array(
        [[lang == name for name in LETTERS] for _, lang in train_rows]
    )
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)),
        one_hot_labels,
    )
    scores = (kernel(test_texts, train_texts) @ dual_coef).clip(min=0)
    predictions_df = identify_languages(table("text string", test_texts), fitted_model)
    assert values(predictions_df, "lang_pred") == [
        list(LETTERS)[i] for i in scores.argmax(axis=1)
    ]
    assert values(predictions_df, "score") == pytest.approx(
        scores.max(1) / scores.sum(1), abs=1e-4
    )


def test_held_out_accuracy(table, model):
    rows = identify_languages(
        table(LABELLED_SCHEMA, examples(range(500, 700), 20)), model
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97


def test_sampling_retains_rare_languages_regardless_of_partitioning(table):
    rows = [
        *examples(range(100), 30),
        *[(make_random_text(1, 30, "xyzw"), "dd")] * 500,
        ("ζηθ ικλ", "ee"),
    ]
    settings = KernelSettings(max_examples=20)
    train_df = table(LABELLED_SCHEMA, rows)
    fitted_model = fit_language_model(train_df, settings)
    predictions_df = identify_languages(
        table("text string", ["wyz xxy", "θηζ", "? " * 9000 + "ικ"]), fitted_model
    )
    assert values(predictions_df, "lang_pred") == ["dd", "ee", "ee"]
    refitted_model = fit_language_model(train_df.repartition(5), settings)
    assert refitted_model.weights == pytest.approx(fitted_model.weights, abs=1e-5)


def test_handles_edge_cases_column_collisions_and_empty_input(
    table, odd_docs, no_docs, model
):
    docs_df = odd_docs.union(table(DOCS_SCHEMA, [(8, "12 + 3 😀")]))
    predictions_df = identify_languages(with_clashing_columns(docs_df, "Score"), model)
    assert_extra_columns_preserved(predictions_df)
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(no_docs, model).collect() == []


@pytest.mark.parametrize("rows", [[], [(None, "aa"), ("abc", None), ("123", "aa")]])
def test_predicts_undetermined_without_valid_training_data(table, odd_docs, rows):
    predictions_df = identify_languages(
        odd_docs, fit_language_model(table(LABELLED_SCHEMA, rows))
    )
    assert set(values(predictions_df, "lang_pred")) == {"und"}
