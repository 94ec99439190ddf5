"""Tests for upserts into a keyed table."""

import dataclasses
import random

import pytest
from pyspark.sql import DataFrameWriter

from tabclass.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, get_physical_plan, session_settings

SCHEMA = "key int, version int, text string"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ("key",), ("version",), max_pending_upserts=3
    )


@pytest.mark.parametrize("max_change_share", [0, 1000])
def test_upsert_keeps_latest_version_across_compactions(keyed, table, max_change_share):
    keyed = dataclasses.replace(keyed, max_change_share=max_change_share)
    rng = random.Random(1)
    changes = [
        (rng.randrange(12), n, rng.choice([None, f"v{n}"]), n % 5 == 0)
        for n in range(60)
    ]
    rng.shuffle(changes)
    expected = {key: (key, None, "first", False) for key in range(8, 16)}
    keyed.replace(table(SCHEMA, [row[:3] for row in expected.values()]))
    for start in (0, 10, 20, 30, 40, 50, 10):
        keyed.upsert(table(f"{SCHEMA}, _removed boolean", changes[start : start + 10]))
    expected |= {row[0]: row for row in sorted(changes, key=lambda row: row[1])}
    assert_same_rows(keyed.read(), [row[:3] for row in expected.values() if not row[3]])
    superseded = keyed.superseded_folders()
    assert superseded[0].endswith("upsert" if max_change_share else "snapshot")
    assert not any(
        folder in path for folder in superseded for path in keyed.read().inputFiles()
    )


def test_deleted_key_is_reinserted_only_by_newer_version(keyed, table):
    keyed.upsert(
        table(f"{SCHEMA}, _removed boolean", [(1, 5, None, True), (2, 5, None, True)])
    )
    keyed.upsert(table(SCHEMA, []))
    keyed.compact()
    keyed.upsert(table(SCHEMA, [(1, 4, "late"), (2, 6, "new")]))
    assert_same_rows(keyed.read(), [(2, 6, "new")])


def test_uncommitted_write_is_ignored_and_does_not_block_next_upsert(
    keyed, table, tmp_path
):
    keyed.replace(table(SCHEMA, [(1, 1, "kept")]))
    table(SCHEMA, [(1, 9, "unfinished")]).write.parquet(f"{tmp_path}/{1:012d}-upsert")
    assert_same_rows(keyed.read(), [(1, 1, "kept")])
    keyed.upsert(table(SCHEMA, [(2, 1, "added")]))
    assert_same_rows(keyed.read(), [(1, 1, "kept"), (2, 1, "added")])


def test_upsert_ignores_older_and_equal_versions(keyed, table):
    keyed.replace(table(SCHEMA, [(1, 5, "first"), (2, 5, "first")]))
    keyed.upsert(table(SCHEMA, [(1, 4, "older"), (2, 5, "equal"), (3, 5, "first")]))
    keyed.upsert(table(SCHEMA, [(3, 5, "equal")]))
    assert_same_rows(keyed.read(), [(key, 5, "first") for key in (1, 2, 3)])


def test_small_batch_does_not_shuffle_snapshot(spark, keyed, table, monkeypatch):
    keyed.replace(table(SCHEMA, [(key, 1, "old") for key in range(100)]))
    snapshot_files = set(keyed.read().inputFiles())
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        if snapshot_files & set(writer._df.inputFiles()):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    batch_df = table(SCHEMA, [(1, 2, "new"), (2, 1, "repeated")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(keyed.newer(batch_df), [(1, 2, "new")])
        assert len(plans) == 1 and "hashpartitioning" not in plans.pop()
        keyed.upsert(batch_df)
        assert not plans and snapshot_files < set(keyed.read().inputFiles())
        assert "SortMergeJoin" not in get_physical_plan(keyed.read())


def test_read_missing_table_raises(keyed):
    assert not keyed.exists()
    with pytest.raises(FileNotFoundError, match="no table"):
        keyed.read()
