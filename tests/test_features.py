"""Tests for feature encoders against built-in `pyspark.ml` stages and known values."""

import dataclasses
import math
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, feature
from pyspark.ml.functions import vector_to_array

from tabclass import incidents
from tabclass.features.assembly import assemble
from tabclass.features.declarations import (
    FeatureSchema,
    date_time,
    extract_features,
    free_text,
    pick_list,
    response,
)
from tabclass.features.explicit import OneHotFeatures, TreeFeatures
from tabclass.features.inspection import slot_values
from tabclass.functions.vectors import slot_attributes, vector_width
from tests.support import assert_same_rows, get_data_dir, values


def collect_feature_vectors(df):
    return values(df.select(vector_to_array("features")))


@pytest.fixture(scope="module")
def prepared(spark):
    return incidents.load_training_data(spark, get_data_dir("sf0.001"))


def make_string_indexer():
    return feature.StringIndexer(
        inputCols=["day_of_week", "pd_district"], outputCols=["w", "d"]
    )


def test_one_hot_features_match_mllib_pipeline(prepared):
    one_hot_cols = ["w_block", "d_block", "hour_block", "month_block"]
    stages = [
        make_string_indexer(),
        feature.OneHotEncoder(
            inputCols=["w", "d", "hour", "month"], outputCols=one_hot_cols
        ),
        feature.VectorAssembler(inputCols=["x", "y"], outputCol="xy"),
        feature.MinMaxScaler(inputCol="xy", outputCol="scaled"),
        feature.VectorAssembler(
            inputCols=["scaled", *one_hot_cols], outputCol="features"
        ),
    ]
    expected_df = Pipeline(stages=stages).fit(prepared).transform(prepared)
    encoded_df = (
        OneHotFeatures.for_roles(incidents.ROLES).fit(prepared).transform(prepared)
    )
    assert vector_width(encoded_df, "features") == vector_width(expected_df, "features")
    assert_same_rows(
        collect_feature_vectors(encoded_df), collect_feature_vectors(expected_df)
    )


def test_tree_features_match_mllib_pipeline(prepared):
    stages = [
        make_string_indexer(),
        feature.VectorAssembler(
            inputCols=["w", "d", "x", "y", "hour", "month"], outputCol="raw"
        ),
        feature.VectorIndexer(inputCol="raw", outputCol="features", maxCategories=40),
    ]
    expected_df = Pipeline(stages=stages).fit(prepared).transform(prepared)
    encoded_df = (
        TreeFeatures.for_roles(incidents.ROLES).fit(prepared).transform(prepared)
    )
    assert collect_feature_vectors(encoded_df) == collect_feature_vectors(expected_df)
    cardinalities = [
        slot.get("num_vals") for slot in slot_attributes(encoded_df, "features")
    ]
    assert cardinalities == [10, 14, None, None, 24, 12]


def test_one_hot_width_is_52_for_ten_districts_and_all_calendar_values(spark):
    df = spark.range(840).selectExpr(
        "id AS x",
        "id AS y",
        "id % 7 AS day_of_week",
        "id % 10 AS pd_district",
        "id % 24 AS hour",
        "id % 12 + 1 AS month",
    )
    encoder = OneHotFeatures.for_roles(incidents.ROLES).fit(df)
    assert (encoder.width, encoder.slots[-1].name) == (52, "month=11")


def test_scaling_does_not_clip_and_zero_variance_columns_add_no_signal(table):
    schema = "a double, b double, only string, n int"
    train_df = table(schema, [(0.0, 5.0, "v", 0), (4.0, 5.0, "v", 0)])
    features = OneHotFeatures(numeric=("a", "b"), categorical=("only",), ordinal=("n",))
    encoder = features.fit(train_df)
    assert collect_feature_vectors(
        encoder.transform(table(schema, [(8.0, 9.0, "w", 3)]))
    ) == [[2.0, 0.5]]


def test_scaling_extreme_range_does_not_overflow(table):
    df = table("a double", [-1e308, 0.0, 1e308])
    assert collect_feature_vectors(
        OneHotFeatures(numeric=("a",)).fit(df).transform(df)
    ) == [[0], [0.5], [1]]


def test_category_limit_is_exact_and_zero_maps_to_index_zero(spark):
    df = spark.range(41).selectExpr("least(id, 39) - 3 AS few", "id AS many")
    encoder = TreeFeatures(numeric=("few", "many")).fit(df)
    assert [slot.n_categories for slot in encoder.slots] == [40, None]
    assert [
        index for index, _ in collect_feature_vectors(encoder.transform(df))[:5]
    ] == [1, 2, 3, 0, 4]


@pytest.mark.parametrize("kind", [OneHotFeatures, TreeFeatures])
def test_encoder_keeps_skips_or_raises_on_unseen_values(table, kind):
    features = kind(categorical=("text",), ordinal=("n",))
    encoder = features.fit(table("text string, n int", [("a", 1), ("b", 2)]))
    df = table(
        "text string, n int", [("b", 2), ("new", 1), (None, 1), ("a", 3), ("a", None)]
    )
    assert len(collect_feature_vectors(encoder.transform(df))) == 5
    assert values(dataclasses.replace(encoder, on_invalid="skip").transform(df)) == [
        "b"
    ]
    with pytest.raises(SparkRuntimeException, match="null or unseen"):
        dataclasses.replace(encoder, on_invalid="error").transform(df).collect()


def test_assemble_keeps_skips_or_raises_on_null_inputs(table):
    df = table("a double, b int", [(1.0, 2), (None, 3)])
    assert collect_feature_vectors(assemble(df, ["a", "b"], "features", "skip")) == [
        [1.0, 2.0]
    ]
    assert math.isnan(
        collect_feature_vectors(assemble(df, ["a", "b"], "features", "keep"))[1][0]
    )
    with pytest.raises(Py4JJavaError, match="null"):
        collect_feature_vectors(assemble(df, ["a", "b"], "features"))


def test_slot_values_supports_dense_and_sparse_vectors(table):
    df = table("id int, a int, b int, c int, d int", [(1, 0, 2, 3, 4), (2, 0, 0, 0, 5)])
    assert_same_rows(
        slot_values(
            assemble(df, list("abcd"), "features"), "id", n_always_shown=1
        ).drop("width"),
        [(1, 0, 0.0), (1, 1, 2.0), (1, 2, 3.0), (1, 3, 4.0), (2, 0, 0.0), (2, 3, 5.0)],
    )


def test_supported_time_types_yield_the_same_epoch_millis(table):
    timestamp = datetime(2021, 3, 14, tzinfo=UTC)
    millis = int(timestamp.timestamp() * 1000)
    time_values = (
        "2021-03-14 00:00:00",
        timestamp.replace(tzinfo=None),
        timestamp,
        timestamp.date(),
        millis,
    )
    schema = "a string, b timestamp_ntz, c timestamp, d date, e bigint, f boolean"
    raw_df = table(schema, [(*time_values, True)])
    assert set(
        extract_features(raw_df, [date_time(name) for name in "abcde"]).first()
    ) == {millis}
    with pytest.raises(ValueError, match="boolean"):
        extract_features(raw_df, [date_time("f")])


@pytest.mark.parametrize(
    ("features", "message"),
    [
        ((pick_list("a"),), "exactly one response"),
        ((pick_list("a"), response("b"), response("c")), "exactly one response"),
        ((response("b"),), "at least one predictor"),
        ((pick_list("a"), free_text("a"), response("b")), "distinct names"),
        ((pick_list("b"), response("b")), "read the response"),
    ],
)
def test_feature_schema_rejects_invalid_declarations(features, message):
    with pytest.raises(ValueError, match=message):
        FeatureSchema("id", features)
