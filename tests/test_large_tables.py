"""Tests for operators that must handle high cardinality and key skew."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, spark_partition_id

from tabclass.features.summary import summarize
from tabclass.operators import dictionaries, sketches
from tabclass.operators.joins import lookup
from tabclass.operators.ordering import get_top_n_rows
from tabclass.operators.profiling import compute_drift
from tabclass.runtime import stored
from tests.sample_data import ASTRAL_LETTER, LATE_BASIC_LETTER
from tests.support import assert_same_rows, get_physical_plan, session_settings, values


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and one third distinct."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 24_000, numPartitions=8).selectExpr("id", key_expr)


def test_shuffle_lookup_matches_left_join_without_skew(spark, skewed):
    lookup_df = stored(
        spark.range(0, 24_000, 2).selectExpr("id AS key", "-id AS found")
    )
    joined_df = lookup(skewed, lookup_df, ["key"], max_broadcast_bytes=0)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_sizes = Counter(values(joined_df.select(spark_partition_id(), "found")))
    assert max(partition_sizes.values()) < 24_000 / 4


def test_lookup_without_hot_keys(spark):
    lookup_df = spark.range(3).withColumn("found", lit(True))
    joined_df = lookup(spark.range(5000), lookup_df, ["id"], max_broadcast_bytes=0)
    assert (joined_df.count(), joined_df.filter("found").count()) == (5000, 3)


def test_salted_stream_static_lookup_matches_left_join(spark, skewed, tmp_path):
    lookup_df = stored(
        spark.range(0, 24_000, 2).selectExpr("id AS key", "-id AS found")
    )
    skewed.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id long, key long").parquet(f"{tmp_path}/in")
    writer = lookup(stream_df, lookup_df, ["key"], max_broadcast_bytes=0).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), skewed.join(lookup_df, "key", "left")
    )


def test_lookup_broadcasts_small_table(spark, skewed):
    plan = get_physical_plan(
        lookup(skewed, stored(spark.range(5).toDF("key")), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_numeric_drift_equals_exact_ks_statistic_across_ranges(table):
    rng = random.Random(3)
    baseline = [rng.gauss(0, 1) for _ in range(600)] + [0.0] * 300
    current = [round(rng.gauss(0.2, 2), 1) for _ in range(500)]
    expected = max(
        abs(
            sum(x <= t for x in baseline) / len(baseline)
            - sum(x <= t for x in current) / len(current)
        )
        for t in baseline + current
    )
    drift_df = compute_drift(
        table("x double", baseline), table("x double", current), [], ["x"]
    )
    assert_same_rows(drift_df, [("x", 900, 500, expected)])
    assert "SinglePartition" not in get_physical_plan(drift_df)


@pytest.mark.parametrize("n", [0, 1, 40, 400, 5000])
def test_top_n_rows_match_full_sort(table, n):
    rng = random.Random(n)
    rows = [(rng.randrange(1000), rng.choice([None, "a", "b"])) for _ in range(1500)]
    unsorted_df = table("key bigint, text string", [*rows, (None, "z")])
    expected = unsorted_df.orderBy("key", "text").collect()[:n]
    assert get_top_n_rows(unsorted_df, n, ["key", "text"]).collect() == expected


def test_all_dictionary_builders_break_ties_by_code_point(table):
    expected = ("z", "", "Z", "a", LATE_BASIC_LETTER, ASTRAL_LETTER)
    df = table("v string", [None, None, None, "z", *reversed(expected)])
    dictionary_df = dictionaries.build_dictionaries(df, ["v"]).orderBy("value_index")
    assert tuple(values(dictionary_df, "column_value")) == expected
    assert summarize(df, ["v"], []).dictionaries == {"v": expected}
    assert dictionaries.get_most_frequent_values(df, ["v"], top_k=5) == {
        "v": expected[:5]
    }
    assert dictionaries.get_most_frequent_values(df, ["v"], top_k=5, min_count=2) == {
        "v": ("z",)
    }


def test_large_dictionary_has_contiguous_indices_and_stays_distributed(spark, skewed):
    dictionary_df = dictionaries.build_dictionaries(skewed, ["id", "key"]).filter(
        "column_name = 'key'"
    )
    expected = ["0", *sorted(map(str, range(2, 24_000, 3)))]
    assert_same_rows(
        dictionary_df.select("value_index", "column_value"), enumerate(expected)
    )
    summarized = summarize(skewed, ["key"], []).dictionaries["key"]
    assert len(summarized) == len(expected)
    assert_same_rows(
        summarized.read(spark), dictionary_df.select("column_value", "value_index")
    )


def test_null_and_unseen_values_follow_on_invalid_mode(table):
    dictionary_df = dictionaries.build_dictionaries(
        table("v string", ["a", "b", "b"]), ["v"]
    )
    df = table("v string", ["a", "new", None])
    assert_same_rows(
        dictionaries.apply_dictionary(df, dictionary_df, "v", "keep"),
        [("a", 1, True), ("new", 2, False), (None, 2, False)],
    )
    assert_same_rows(
        dictionaries.apply_dictionary(df, dictionary_df, "v", "skip"), [("a", 1, True)]
    )
    with pytest.raises(SparkRuntimeException, match="unseen v"):
        dictionaries.apply_dictionary(df, dictionary_df, "v", "error").collect()
    with pytest.raises(ValueError, match="on_invalid"):
        dictionaries.apply_dictionary(df, dictionary_df, "v", "ignore")


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(400_000).selectExpr(value_expr)
    (estimate,) = sketches.estimate_frequent_values(
        df, col("value"), 0.005, 0.001
    ).collect()
    assert (estimate.value, estimate.n_total) == (-1, 400_000)
    assert estimate.approx_rows == pytest.approx(2000, abs=400)
