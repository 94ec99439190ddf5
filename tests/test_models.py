"""Tests for training, scoring and persistence of the three model families."""

import dataclasses
import re
import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tabclass.features.explicit import TreeFeatures
from tabclass.models.candidates import (
    forest,
    build_logistic_candidate,
    build_perceptron_candidate,
    build_wide_logistic_candidate,
)
from tabclass.models.classifier import fit_candidate, fit_candidates
from tabclass.models.examples import encode_examples, get_training_partition_count
from tabclass.operators.metrics import evaluate
from tabclass.operators.splits import Holdout
from tests import brute_force
from tests.sample_data import (
    TRIP_ROLES,
    TRIP_SCHEMA,
    prepare_labelled_trips,
    make_trip_rows,
)
from tests.support import get_physical_plan, values

CANDIDATES = {
    "shallow": forest(TRIP_ROLES, trees=10),
    "deep": forest(TRIP_ROLES, trees=12, depth=12),
    "network": build_perceptron_candidate(TRIP_ROLES, iterations=60),
    "regression": build_logistic_candidate(TRIP_ROLES),
}


@pytest.fixture(scope="module")
def trip_table(trips):
    return prepare_labelled_trips(trips)


@pytest.fixture(scope="module")
def fitted(trip_table):
    return dict(
        zip(
            CANDIDATES,
            fit_candidates(trip_table, list(CANDIDATES.values())),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", CANDIDATES)
def test_holdout_predictions_are_accurate_and_consistent(fitted, trip_table, name):
    rows = fitted[name].predict(trip_table.reserved).collect()
    assert brute_force.accuracy(rows) > 0.9
    for row in rows:
        class_probs = dict(zip(trip_table.class_names, row.probability, strict=True))
        assert min(row.probability) >= 0 and sum(row.probability) == pytest.approx(1)
        assert (
            row.predicted_probability
            == class_probs[row.predicted_label]
            == max(row.probability)
        )
        assert row.label_probability == class_probs[row.label]


@pytest.mark.parametrize("name", CANDIDATES)
def test_scoring_plan_has_no_shuffle_or_python_udf(fitted, trip_table, name):
    plan = get_physical_plan(fitted[name].predict(trip_table.rows))
    assert "Exchange" not in plan and "Python" not in plan


def test_deep_forest_has_diverse_trees_and_expected_importances(fitted):
    model = fitted["deep"].model
    assert model.settings == "trees=12,depth=12,bins=40"
    distinct_trees = {
        tree.toDebugString.split("\n", 1)[1] for tree in model.forest.trees
    }
    assert len(distinct_trees) > 8
    zone, km, hour, month = model.importances()
    assert min(zone, km) > max(
        hour, month
    ) and zone + km + hour + month == pytest.approx(1)


def test_seed_determines_forest_predictions(fitted, trip_table):
    candidates = [forest(TRIP_ROLES, trees=10, seed=seed) for seed in (1234, 5)]
    same_seed, other_seed = fit_candidates(trip_table, candidates)
    scores = [
        c.predict(trip_table.reserved).collect()
        for c in (fitted["shallow"], same_seed, other_seed)
    ]
    assert scores[0] == scores[1] != scores[2]


def test_fit_with_too_few_bins_raises(trip_table):
    with pytest.raises(
        ValueError, match="'hour' needs 24 bins but the forest allows 23"
    ):
        fit_candidate(trip_table, forest(TRIP_ROLES, bins=23))


def test_holdout_features_do_not_leak_into_training(trips, fitted):
    is_holdout = Holdout(0.2).contains("trip")
    modified_df = trips.withColumns(
        {name: when(is_holdout, "999").otherwise(col(name)) for name in ("zone", "km")}
    )
    classifier = fit_candidate(
        prepare_labelled_trips(modified_df), CANDIDATES["regression"]
    )
    assert classifier.encoder == fitted["regression"].encoder
    assert classifier.model.weights() == pytest.approx(
        fitted["regression"].model.weights()
    )


@pytest.mark.parametrize("class_names", [("bus",), ("absent", "bus", "missing")])
def test_single_row_fit_outputs_probabilities_for_all_classes(table, class_names):
    raw_df = table(TRIP_SCHEMA, [(1, "bus", "2021-01-01", "hill", "5")])
    dataset = prepare_labelled_trips(raw_df, holdout_share=0)
    candidates = [
        forest(TRIP_ROLES, depth=15),
        build_perceptron_candidate(TRIP_ROLES, iterations=10),
    ]
    candidates.append(build_logistic_candidate(TRIP_ROLES, iterations=10))
    for classifier in fit_candidates(
        dataclasses.replace(dataset, class_names=class_names), candidates
    ):
        (row,) = classifier.predict(dataset.rows).collect()
        assert (row.predicted_label, len(row.probability)) == ("bus", len(class_names))
        assert sum(row.probability) == pytest.approx(1)


def test_fit_on_empty_input_raises(table):
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_candidate(
            prepare_labelled_trips(table(TRIP_SCHEMA, [])), CANDIDATES["shallow"]
        )


def test_loss_history_records_mean_loss_before_each_iteration(trip_table):
    settings = {
        "solver": "gd",
        "step_size": 0.5,
        "block_rows": trip_table.training.count(),
    }
    candidates = [
        build_perceptron_candidate(TRIP_ROLES, iterations=n, **settings) for n in (2, 3)
    ]
    two_step_classifier, three_step_classifier = fit_candidates(trip_table, candidates)
    history = three_step_classifier.model.loss_history()
    assert len(history) == 3
    loss = evaluate(two_step_classifier.predict(trip_table.training)).log_loss
    assert history[2] == pytest.approx(loss, rel=1e-9)


def test_model_is_independent_of_input_partitioning(table, trips):
    raw_df = table(TRIP_SCHEMA, make_trip_rows(20_000) * 2)
    scores = []
    for n_files in (1, 3):
        dataset = prepare_labelled_trips(raw_df.repartition(n_files))
        assert len(dataset.rows.inputFiles()) == n_files
        scores.append(
            fit_candidate(dataset, CANDIDATES["shallow"])
            .score(trips)
            .accepted.collect()
        )
    assert scores[0] == scores[1]


def test_duplicate_rows_are_partitioned_evenly_for_training(spark):
    duplicates_df = spark.range(40_002).select(
        lit("a").alias("label"), lit(1.0).alias("x")
    )
    encoder = TreeFeatures(numeric=("x",)).fit(duplicates_df)
    examples = encode_examples(duplicates_df, encoder, ["a"], n_partitions=4)
    partition_sizes = values(
        examples.rows.groupBy(spark_partition_id()).count(), "count"
    )
    assert sorted(partition_sizes) == [10_000, 10_000, 10_001, 10_001]


def test_training_partition_count_scales_with_row_count():
    partition_counts = [
        get_training_partition_count(n_rows, n_cores=4000)
        for n_rows in (1, 10**6, 10**8, 10**12)
    ]
    assert partition_counts == [1, 40, 4000, 10**6]
