"""Tests for the shared checkpoint directory, concurrent actions and settings serialization."""

import time
from types import SimpleNamespace

import pytest

from tabclass.operators.splits import Holdout
from tabclass.runtime import map_concurrently, get_shared_folder, repartition_if_small
from tabclass.serialization import from_json, to_json


def mock_cluster_session(conf):
    """Return a mock cluster session and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({})[0])


def test_map_concurrently_preserves_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = map_concurrently(
            spark,
            lambda n: (n, context.getLocalProperty("spark.jobGroup.id")),
            range(3),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(n, "nightly") for n in range(3)]


def test_failure_cancels_pending_actions_while_earlier_action_runs(spark):
    started = []

    def action(index):
        started.append(index)
        if index == 1:
            raise InterruptedError
        time.sleep(2 if index == 0 else 0.2)

    with pytest.raises(InterruptedError):
        map_concurrently(spark, action, range(8), limit=2)
    assert len(started) <= 3


def test_repartitions_only_tables_with_too_few_splits(spark):
    tiny_df, small_df, large_df = (
        spark.range(n_rows) for n_rows in (10, 200_000, 10**10)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    assert (repartition_if_small(small_df) is small_df) == (
        spark.sparkContext.defaultParallelism <= 2
    )


def test_only_registered_classes_round_trip_through_json():
    assert from_json(to_json({"split": Holdout(0.2, 7)})) == {"split": Holdout(0.2, 7)}
    with pytest.raises(TypeError, match="storable"):
        to_json(SimpleNamespace())
    with pytest.raises(ValueError, match="unknown type"):
        from_json('{"@type": "Path"}')
