"""Tests for shard assignment that minimises the maximum shard size."""

import functools
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from tabclass.llm import sharding
from tabclass.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_settings


def shard(docs_df, n_shards):
    return assign_shards(docs_df, n_shards, length("text"), col("text"), col("doc_id"))


def optimal_shard_capacity(group_sizes, n_shards):
    prefix_sums = [0, *itertools.accumulate(group_sizes)]

    @functools.cache
    def min_capacity(start, n):
        if n == 1:
            return prefix_sums[-1] - prefix_sums[start]
        splits = range(start, len(prefix_sums))
        return min(
            max(prefix_sums[split] - prefix_sums[start], min_capacity(split, n - 1))
            for split in splits
        )

    return min_capacity(0, n_shards)


def assert_optimal(sharded_df, n_shards):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    shard_sizes = Counter()
    group_sizes = []
    assert [(r.shard, r.slot) for r in rows] == [
        (s, i) for s in counts for i in range(counts[s])
    ]
    assert list(counts) == list(range(len(counts))) and len(counts) <= n_shards
    for text, group_rows in itertools.groupby(rows, lambda row: row.text):
        shard_ids = [row.shard for row in group_rows]
        assert len(set(shard_ids)) == 1
        group_sizes.append(len(shard_ids) * max(len(text or ""), 1))
        shard_sizes[shard_ids[0]] += group_sizes[-1]
    assert len(group_sizes) == len({row.text for row in rows})
    assert max(shard_sizes.values()) == optimal_shard_capacity(group_sizes, n_shards)
    return shard_sizes


def make_skewed_documents(seed):
    rng = random.Random(seed)
    texts = [f"{i}" + "x" * int(rng.paretovariate(1.5) * 20) for i in range(150)]
    return list(enumerate(texts + rng.choices(texts, k=100)))


@pytest.mark.parametrize("n_shards", [1, 3, 16])
def test_minimises_max_shard_size_for_the_group_order(table, n_shards):
    assert_optimal(
        shard(table(DOCS_SCHEMA, make_skewed_documents(n_shards)), n_shards), n_shards
    )


def test_boundary_search_is_exact_with_small_group_limits(table, monkeypatch):
    monkeypatch.setattr(sharding, "_GROUPS_AROUND_A_CUT", 2)
    monkeypatch.setattr(sharding, "_MAX_KNOWN_GROUPS", 24)
    assert_optimal(shard(table(DOCS_SCHEMA, make_skewed_documents(7)), 4), 4)


def test_spare_capacity_is_balanced_across_shards(table):
    shard_sizes = assert_optimal(
        shard(table(DOCS_SCHEMA, [(i, f"{i:03}") for i in range(33)]), 16), 16
    )
    assert sorted(shard_sizes.values()) == [6] * 15 + [9]


def test_hot_key_stays_in_one_shard_regardless_of_partitioning(table):
    docs_df = table(
        DOCS_SCHEMA, [(i, "hot" if i % 3 == 0 else f"t{i % 200}") for i in range(3000)]
    )
    sharded_df = shard(docs_df, 4)
    assert_optimal(sharded_df, 4)
    assert_same_rows(shard(docs_df.repartition(5), 4), sharded_df)


def test_numbering_of_duplicate_rows_is_distributed_across_tasks(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sharding, "_MAX_TIED_ROWS", 100)
    distinct_rows = [(i, "hot" if i % 2 else f"t{i}") for i in range(100)]
    docs_df = table(
        DOCS_SCHEMA, [*distinct_rows, *[(7, "hot")] * 3000, *[(None, "hot")] * 500]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = shard(docs_df, 4)
        numbered_rows = sharded_df.select(
            spark_partition_id().alias("task"), "slot"
        ).collect()
    assert max(Counter(row.task for row in numbered_rows).values()) < 1000
    assert_optimal(sharded_df, 4)
    assert_same_rows(sharded_df.select("doc_id", "text"), docs_df)


def test_handles_edge_case_rows_column_name_collisions_and_excess_shards(
    odd_docs, no_docs
):
    sharded_df = shard(with_clashing_columns(odd_docs, "Shard", "slot"), 16)
    assert_optimal(sharded_df, 16)
    assert_extra_columns_preserved(sharded_df)
    assert_same_rows(sharded_df.select("doc_id", "text"), odd_docs)
    assert shard(no_docs, 16).collect() == []


def test_output_is_partitioned_by_shard(spark, table, tmp_path):
    sharded_df = shard(table(DOCS_SCHEMA, [(i, f"{i:03}") for i in range(30)]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns), sharded_df
    )
