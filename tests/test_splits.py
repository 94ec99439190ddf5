"""Tests for key-based splits, fold assignment and top-label selection."""

import pytest

from tabclass.operators.labels import LabelCut, select_top_labels, index_labels
from tabclass.operators.splits import (
    Folds,
    Holdout,
    sample_by_key,
    split_by_key,
    with_content_key,
)
from tests.support import assert_same_rows, get_physical_plan, values


@pytest.mark.parametrize(
    "weights", [(9, 1), (0.5, 0.25, 0.25), (1, 1, 1), (0, 1), (1, 0)]
)
def test_split_by_key_divides_rows_by_weight(spark, weights):
    splits = [
        values(split_df)
        for split_df in split_by_key(spark.range(20_000), "id", weights)
    ]
    assert sorted(key for split in splits for key in split) == list(range(20_000))
    fractions = [weight / sum(weights) for weight in weights]
    assert [len(split) / 20_000 for split in splits] == pytest.approx(
        fractions, abs=0.01
    )


def test_holdout_assignment_is_stable_across_appends_and_repartitioning(spark):
    small_holdout = values(Holdout().split(spark.range(1000), "id")[1])
    large_holdout = values(Holdout().split(spark.range(5000).repartition(7), "id")[1])
    assert set(small_holdout) == {key for key in large_holdout if key < 1000}
    assert set(small_holdout) != set(
        values(Holdout(seed=2).split(spark.range(1000), "id")[1])
    )


def test_sample_by_key_supports_fractions_below_one_percent(spark):
    sample_df = sample_by_key(spark.range(200_000), "id", 0.0025)
    assert sample_df.count() == pytest.approx(500, rel=0.15)
    assert "Exchange" not in get_physical_plan(sample_df)


def test_folds_are_balanced_within_training_split(spark):
    train_df, _ = Holdout().split(spark.range(20_000), "id")
    fold_sizes = values(train_df.groupBy(Folds(4).number("id")).count(), "count")
    assert fold_sizes == pytest.approx([4500] * 4, rel=0.05)


def test_writes_train_and_holdout_partitions(spark, tmp_path):
    df = spark.range(500).selectExpr("id", "id * 2 AS twice")
    Holdout().write_sides(df, "id", str(tmp_path))
    for split_name, expected_df in zip(
        ("train", "holdout"), Holdout().split(df, "id"), strict=True
    ):
        assert (
            sorted(spark.read.parquet(f"{tmp_path}/side={split_name}").collect())
            == expected_df.collect()
        )


def test_duplicate_rows_have_same_content_key(table):
    keys = values(
        with_content_key(table("text string", ["a", "b", "a"]), "id", ["text"]), "id"
    )
    assert keys[0] == keys[2] != keys[1]


def test_invalid_split_settings_raise(spark):
    with pytest.raises(ValueError, match="weights"):
        sample_by_key(spark.range(1), "id", 1.5)
    with pytest.raises(ValueError, match="two folds"):
        Folds(1)


def test_select_top_labels_reports_dropped_counts(table):
    df = table("label string", [*"ccccbbaad", "", None])
    assert select_top_labels(df, max_labels=2) == LabelCut(("c", "a"), 6, 3, 4)
    assert select_top_labels(df, max_labels=None, min_share=0.2) == LabelCut(
        ("c", "a", "b"), 8, 2, 2
    )


@pytest.mark.parametrize("max_embedded", [1, 3])
def test_label_indices_match_for_array_lookup_and_join(table, max_embedded):
    indexed_df = index_labels(table("label string", [*"ccba", None]), max_embedded)
    assert indexed_df.dtypes == [("label", "string"), ("label_index", "int")]
    assert_same_rows(indexed_df, [("c", 0), ("c", 0), ("a", 1), ("b", 2)])
