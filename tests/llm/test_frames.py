"""Tests for joins that use a Bloom filter to shuffle only potentially matching rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tabclass.llm import frames
from tabclass.llm.frames import bloom_inner_join, bloom_anti_join
from tabclass.runtime import stored
from tests.support import assert_same_rows


@pytest.mark.parametrize("max_filter_words", [1, 2**10])
def test_inner_and_anti_joins_are_complementary(
    table, either_join, monkeypatch, max_filter_words
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", max_filter_words)
    lookup_keys = range(0, 4000, 10)
    rows = list(enumerate([None, None, *range(3000), *[20] * 500, *[21] * 500]))
    join_args = (
        table("number long, key long", rows),
        stored(table("key long", lookup_keys)),
        "key",
    )
    matched_df = bloom_inner_join(*join_args).select("number", "key")
    unmatched_df = bloom_anti_join(*join_args)
    assert_same_rows(matched_df, [row for row in rows if row[1] in lookup_keys])
    assert_same_rows(unmatched_df, [row for row in rows if row[1] not in lookup_keys])


def test_bloom_filter_prunes_most_unmatched_rows_before_join(spark, monkeypatch):
    original_lookup, join_inputs = frames.lookup, []
    monkeypatch.setattr(frames, "is_broadcastable", lambda df: False)
    monkeypatch.setattr(
        frames,
        "lookup",
        lambda *args: join_inputs.append(args[0]) or original_lookup(*args),
    )
    input_df = spark.range(20_000)
    assert (
        bloom_anti_join(
            input_df, stored(input_df.filter(col("id") < 1000)), "id"
        ).count()
        == 19_000
    )
    assert join_inputs[0].count() < 2000


def test_bloom_filter_broadcasts_few_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    original_broadcast = broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    candidates = frames.bloom_prefilter(
        spark.range(60_000), spark.range(6000), "id", 6000
    ).collect()
    assert set(range(6000)) <= {row.id for row in candidates} and len(candidates) < 7500
    assert broadcast_dfs[0].count() < 100
