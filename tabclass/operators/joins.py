"""A lookup join that handles skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tabclass.functions.columns import column, temp_column_name
from tabclass.operators.sketches import estimate_frequent_values
from tabclass.runtime import get_shuffle_partitions, size_in_bytes

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
HOT_KEY_SHARE = 0.002
_STREAM_SALTS = 8


def is_broadcastable(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return size_in_bytes(table) <= max_bytes


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `rows` to a lookup `table` that has at most one row per join key.

    The table is broadcast only if it fits within `max_broadcast_bytes`. Pass a materialized table,
    whose size is known from its files; for a derived one Spark assumes the size of its input.
    Larger tables use a shuffle join, salting the hot keys of `rows` to spread them across tasks.
    """
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != table.schema[key].dataType.simpleString()
        ):
            raise ValueError(f"the key {key!r} has different types on the two sides")
    if is_broadcastable(table, max_broadcast_bytes):
        return rows.join(broadcast(table), list(keys), "left")
    if rows.isStreaming:
        # A stream cannot be sampled in advance, so treat every key as hot.
        return _salted_lookup(rows, table, keys, lit(True), _STREAM_SALTS)
    key_hash = xxhash64(*map(column, keys))
    # Safe to collect: at most 2 / HOT_KEY_SHARE hashes can pass this threshold.
    hot_keys = estimate_frequent_values(
        rows, key_hash, HOT_KEY_SHARE, HOT_KEY_SHARE / 2
    ).collect()
    is_hot = key_hash.isin([entry.value for entry in hot_keys])
    return _salted_lookup(
        rows, table, keys, is_hot, get_shuffle_partitions(rows.sparkSession)
    )


def _salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], is_hot: Column, n_salts: int
) -> DataFrame:
    """Left-join with hot-key lookup rows replicated once per salt. Null keys can also be hot."""
    # Salting by input partition ID also spreads duplicate rows and is stable across retries.
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    salt_column = temp_column_name()
    replicated_df = table.withColumn(salt_column, explode(all_salts))
    # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast.
    return (
        rows.withColumn(salt_column, salt)
        .join(replicated_df.hint("merge"), [*keys, salt_column], "left")
        .drop(salt_column)
    )
