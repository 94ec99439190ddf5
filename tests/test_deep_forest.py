"""Tests for deep forests on large datasets, which train subtrees in tasks using MLlib's rules."""

import dataclasses

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import NumberCategories, RawNumber
from tabclass.models import deep_forest, forest, tree_growth
from tabclass.models.base import ESTIMATOR_COLUMNS, apply_stage
from tabclass.models.examples import TARGET, VECTOR, encode_examples
from tabclass.models.forest import RandomForest

ENCODER = FeatureEncoder(
    (
        RawNumber("x"),
        NumberCategories("few", tuple(map(float, range(4)))),
        NumberCategories("many", tuple(map(float, range(9)))),
    )
)
LEARNER = RandomForest(trees=8, depth=15)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a three-class dataset whose labels depend on all predictors, with 30% randomised."""
    predictors_df = spark.range(6000).selectExpr(
        "id",
        "pmod(hash(id, 1), 500) / 7 AS x",
        "pmod(hash(id, 2), 4) AS few",
        "pmod(hash(id, 3), 9) AS many",
    )
    class_index_expr = "int(x > 30) + int(few IN (0, 2)) * int(many % 4 != 1)"
    label_expr = f"array('a', 'b', 'c')[if(id % 10 < 3, pmod(hash(id, 4), 3), {class_index_expr})] AS label"
    return predictors_df.selectExpr("*", label_expr)


@pytest.fixture(scope="module")
def examples(rows):
    return encode_examples(rows, ENCODER, "abc", n_partitions=2)


@pytest.fixture(scope="module")
def model(examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RandomForestClassifier, "fit", None)
        return LEARNER.fit(dataclasses.replace(examples, n_rows=200_000))


def predict_probabilities(model, rows):
    scored_df = model.add_probabilities(ENCODER.transform(rows, VECTOR), "p")
    return np.array([row.p for row in scored_df.select("p").collect()])


def test_large_dataset_trains_an_accurate_forest_of_distinct_trees(rows, model):
    probabilities = predict_probabilities(model, rows)
    labels = [row.label for row in rows.collect()]
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and 0 <= probabilities.min() <= probabilities.max() <= 1
    )
    assert np.mean(np.array(list("abc"))[probabilities.argmax(axis=1)] == labels) > 0.75
    assert model.settings == "trees=8,depth=15,bins=40"
    assert len({feature_indices.tobytes() for feature_indices, *_ in model.trees}) == 8
    assert sum(model.importances()) == pytest.approx(1)


def test_save_and_load_preserves_predictions_including_unseen_values(
    spark, rows, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    reloaded = LEARNER.load(spark, f"{tmp_path}/model")
    unseen_df = rows.filter("id < 200").selectExpr(
        "x * 2 - 9 AS x", "few + 1 AS few", "many - 2 AS many"
    )
    assert (
        predict_probabilities(reloaded, unseen_df)
        == predict_probabilities(model, unseen_df)
    ).all()
    assert (reloaded.settings, reloaded.size) == (model.settings, model.size)
    assert reloaded.importances() == model.importances()


def test_trees_are_independent_of_subtree_size_limit(examples, monkeypatch):
    monkeypatch.setattr(forest, "_MIN_BRANCHED_ROWS", 0)
    reference_model = LEARNER.fit(examples)
    monkeypatch.setattr(deep_forest, "_MAX_BRANCH_BYTES", 4000)
    for expected, actual in zip(
        reference_model.trees, LEARNER.fit(examples).trees, strict=True
    ):
        assert all(map(np.array_equal, expected, actual))


def test_tree_matches_mllib_without_random_sampling(examples, monkeypatch):
    def select_all_features(self, tree, nodes):
        return np.tile(np.arange(3)[:, None], len(nodes))

    params = {
        "maxDepth": 6,
        "maxBins": 40,
        "minInstancesPerNode": 40,
        **ESTIMATOR_COLUMNS,
    }
    mllib_model = DecisionTreeClassifier(**params).fit(examples.rows)
    expected = apply_stage(mllib_model, examples.rows, "p").collect()

    monkeypatch.setattr(tree_growth.SplitRules, "_considered", select_all_features)
    monkeypatch.setattr(tree_growth, "_BATCH_CELLS", 400)
    features = np.array([row[VECTOR].toArray() for row in expected])
    bins = deep_forest._apply_binning(
        features, deep_forest._fit_binning(examples, 40, 0)
    )
    samples = np.column_stack([bins, [(row[TARGET], 1) for row in expected]]).astype(
        np.uint8
    )
    split_rules = tree_growth.SplitRules((40, 4, 9), frozenset({1, 2}), 40, 3, 6, 40, 0)
    nodes = tree_growth.prune_tree(
        split_rules.branch(0, split_rules.leaves(np.array([1]), 0), samples)
    )
    counts = nodes["counts"][
        tree_growth.find_leaf_indices(*tree_growth.build_routing_arrays(nodes), bins)
    ]
    assert len(nodes) == mllib_model.numNodes
    assert deep_forest._normalize(counts) == pytest.approx(
        np.array([row.p for row in expected])
    )
