"""Tests that logistic regression on packed chunks, used for tall, narrow data, matches MLlib."""

import pytest
from pyspark.ml import classification

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import RawNumber
from tabclass.models import backpropagation, logistic
from tabclass.models.examples import encode_examples
from tabclass.models.logistic import LogisticRegression


@pytest.fixture(scope="module")
def rows(spark):
    """Return noisy three-class data with large-offset, indicator, constant and noise features."""
    return spark.range(3000).selectExpr(
        "array('a', 'c', 'd')[int(if(id % 7 = 0, id % 2, id % 3))] AS label",
        "-141 + id % 3 / 50 + sin(id) / 40 AS far",
        "double(id % 6 = 1) AS flag",
        "2.5D AS constant",
        "cos(id * id) AS noise",
    )


def encode_rows(df):
    encoder = FeatureEncoder(tuple(map(RawNumber, df.columns[1:])))
    return encode_examples(df, encoder, "abcde", n_partitions=3)


@pytest.mark.parametrize(
    "learner, task_rows",
    [
        (LogisticRegression(iterations=8), 1000),
        (LogisticRegression(l1_share=0.1, iterations=50, tolerance=1e-4), 10**6),
    ],
)
def test_packed_trainer_weights_match_mllib(
    spark, rows, monkeypatch, tmp_path, learner, task_rows
):
    examples = encode_rows(rows)
    mllib_model = learner.fit(examples)
    monkeypatch.setattr(logistic, "_MIN_PACKED_ROWS", examples.n_rows)
    monkeypatch.setattr(backpropagation, "_MIN_TASK_ROWS", task_rows)
    monkeypatch.setattr(classification.LogisticRegression, "fit", None)
    learner.fit(examples).save(spark, f"{tmp_path}/model")
    packed_model = learner.load(spark, f"{tmp_path}/model")
    assert packed_model.weights() == pytest.approx(
        mllib_model.weights(), rel=1e-5, abs=1e-6
    )
    assert packed_model.intercepts() == pytest.approx(
        mllib_model.intercepts(), rel=1e-5
    )
    assert (packed_model.settings, packed_model.size) == (
        mllib_model.settings,
        mllib_model.size,
    )
    actual, expected = (
        m.add_probabilities(examples.rows, "p").first()
        for m in (packed_model, mllib_model)
    )
    assert actual.asDict().keys() == expected.asDict().keys()
    assert actual.p == pytest.approx(expected.p, abs=1e-6)


def test_single_class_input_learns_no_weights(rows, monkeypatch):
    monkeypatch.setattr(logistic, "_MIN_PACKED_ROWS", 1)
    model = LogisticRegression().fit(encode_rows(rows.filter("label = 'c'")))
    assert (model.size, model.intercepts().argmax()) == (0, 2)
