"""Tests for neural network training on packed chunks, which must match MLlib's weights."""

import dataclasses
import gc

import numpy as np
import pytest

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import RawNumber
from tabclass.features.explicit import OneHotFeatures
from tabclass.models import backpropagation
from tabclass.models.examples import encode_examples
from tests.sample_data import TRIP_ROLES, prepare_labelled_trips


def encode_trips(trips_df, features_cls=OneHotFeatures):
    dataset = prepare_labelled_trips(trips_df)
    encoder = features_cls.for_roles(TRIP_ROLES).fit(dataset.rows)
    return encode_examples(dataset.rows, encoder, dataset.class_names, n_partitions=3)


@pytest.mark.parametrize(
    "value", ["1e6 + sin(id) / 100", "1e100 * id", "1e-60 * id", "2.5D"]
)
def test_float32_matches_float64_on_extreme_values(spark, value):
    df = spark.range(50).selectExpr(
        "if(id % 3 = 0, 'a', 'b') AS label", f"{value} AS x"
    )
    examples = encode_examples(df, FeatureEncoder((RawNumber("x"),)), "ab")
    mean, stddev = df.selectExpr("mean(x)", "std(x)").first()
    slope = 1 / (stddev or 1)
    weights = np.array([slope, -slope * mean, 1.0, -2.0, 0.3, 0.1])
    float64_result, float32_result = (
        backpropagation.train_network(
            examples, [1, 1, 2], 8, lambda f: f(weights), use_float32
        )
        for use_float32 in (False, True)
    )
    assert np.append(*float32_result) == pytest.approx(
        np.append(*float64_result), rel=1e-4, abs=0
    )


def test_worker_gc_does_not_scan_modules_after_each_iteration(trips, monkeypatch):
    def count_gc_objects(chunks, weights, layers):
        return np.array([1, len(gc.get_objects()), sum(1 for _ in chunks)])

    monkeypatch.setattr(backpropagation, "_MIN_TASK_ROWS", 10)
    monkeypatch.setattr(backpropagation, "_sums", count_gc_objects)
    examples = encode_trips(trips)
    mean_gc_objects, _ = backpropagation.train_network(
        examples, [examples.encoder.width], 1, lambda f: f(0)
    )
    assert mean_gc_objects < 20_000
