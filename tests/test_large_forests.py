"""Tests that forests with many nodes train in few tasks, as each task sends all node statistics."""

from pyspark.ml.classification import RandomForestClassifier

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import RawNumber
from tabclass.models import forest
from tabclass.models.examples import encode_examples
from tabclass.models.forest import RandomForest


def test_deep_forest_trains_on_all_rows_in_fewer_partitions(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "if(id < 100, 'a', 'b') AS label", "double(id) AS x"
    )
    examples = encode_examples(
        df, FeatureEncoder((RawNumber("x"),)), "ab", n_partitions=12
    )
    input_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, train_df):
        input_sizes.append((train_df.rdd.getNumPartitions(), train_df.count()))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    for depth in (5, 15):
        RandomForest(depth=depth).fit(examples)
    assert input_sizes == [(12, 200), (4, 200)]


def test_small_forest_on_large_input_skips_node_id_cache_without_changing_trees(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr(
        "if(id % 7 < 3, 'a', 'b') AS label", "double(id) AS x"
    )
    examples = encode_examples(df, FeatureEncoder((RawNumber("x"),)), "ab")
    with_cache = RandomForest().fit(examples).forest
    monkeypatch.setattr(forest, "_FEW_ROWS_PER_CORE", 0)
    without_cache = RandomForest().fit(examples).forest
    assert (without_cache.getCacheNodeIds(), with_cache.getCacheNodeIds()) == (
        False,
        True,
    )
    assert (
        without_cache.toDebugString.splitlines()[1:]
        == with_cache.toDebugString.splitlines()[1:]
    )
