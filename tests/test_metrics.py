"""Tests for metrics against known values and Spark's built-in evaluator."""

import dataclasses

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tabclass.functions.columns import literal_array
from tabclass.operators.labels import label_index
from tabclass.operators.metrics import Metrics, compute_class_metrics, evaluate
from tabclass.operators.predictions import decode_predictions, to_wide_format
from tests.support import assert_same_rows

CLASSES = ("a", "b", "c")


@pytest.fixture
def scored(table):
    """Return predictions where `c` is never predicted and has probability 0 as the true label."""
    rows = [
        ("a", [0.7, 0.2, 0.1]),
        ("a", [0.5, 0.3, 0.2]),
        ("a", [0.3, 0.6, 0.1]),
        ("b", [0.1, 0.8, 0.1]),
        ("b", [0.5, 0.4, 0.1]),
        ("c", [0.6, 0.4, 0.0]),
    ]
    raw_df = table("label string, probability array<double>", rows)
    return decode_predictions(raw_df, literal_array(CLASSES, "string"))


def test_metrics_match_known_values(scored):
    metrics = evaluate(scored)
    assert dataclasses.astuple(metrics) == pytest.approx(
        (6, 0.5, 0.452381, 6.322001, 0)
    )
    assert metrics.error == pytest.approx(0.547619)


def test_metrics_match_spark_evaluator(scored):
    indexed_df = scored.select(
        label_index(CLASSES).cast("double").alias("label"),
        col("predicted_index").cast("double").alias("prediction"),
        array_to_vector("probability").alias("probability"),
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(indexed_df)
        for name in ("accuracy", "f1", "logLoss")
    ]
    assert dataclasses.astuple(evaluate(scored))[1:] == pytest.approx([*expected, 0])


def test_never_predicted_class_scores_zero(scored):
    assert_same_rows(
        compute_class_metrics(scored).filter("class_name = 'c'"),
        [("c", 1, 0, 0, 0.0, 0.0, 0.0)],
    )


def test_empty_input_returns_empty_metrics(scored):
    assert evaluate(scored.limit(0)) == Metrics(n_rows=0)


def test_wide_format_handles_class_and_column_name_collisions(table):
    df = table(
        "key int, X double, probability array<double>", [(7, -122.4, [0.25, 0.75])]
    )
    assert to_wide_format(df, "key", ["X", "a.b"]).first().asDict() == {
        "id": 7,
        "X": 0.25,
        "a.b": 0.75,
    }
    with pytest.raises(ValueError, match="named 'id'"):
        to_wide_format(df, "key", ["X", "id"])
