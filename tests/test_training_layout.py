"""Tests for training partition sizing."""

import pytest

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import RawNumber, TokenCounts
from tabclass.models import examples


@pytest.mark.parametrize("width", [6, 570])
@pytest.mark.parametrize("n_rows", [10**6, 10**7, 10**9])
def test_partition_size_is_bounded_for_any_row_count_and_width(n_rows, width):
    encoder = FeatureEncoder((TokenCounts("text", width),))
    n_partitions = examples.get_cache_aware_partition_count(n_rows, 12, encoder)
    assert n_rows / n_partitions * (512 + 4 * width) <= 128 * 1024**2


def test_examples_are_repartitioned_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(examples, "_MAX_PARTITION_BYTES", 100_000)
    df = spark.range(1000).selectExpr("'a' AS label", "double(id) AS x")
    encoded_df = examples.encode_examples(
        df, FeatureEncoder((RawNumber("x"),)), ["a"]
    ).rows
    assert encoded_df.count() == 1000 and encoded_df.rdd.getNumPartitions() >= 6
