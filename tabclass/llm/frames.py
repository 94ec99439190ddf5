"""Helpers for joining results to large DataFrames while preserving the caller's other columns."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tabclass.functions.columns import column, temp_column_name
from tabclass.operators.joins import is_broadcastable, lookup
from tabclass.runtime import stored

# These settings cap the Bloom filter at 16 MB with a false positive rate of about 2%.
_MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
# Broadcast the words in blocks, since each broadcast row adds several words of overhead.
_BLOCK_WORDS = 16

MAX_SIFTED_KEYS = _MAX_FILTER_WORDS * _KEYS_PER_WORD - 1


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that identifies a document and sorts by id, with null ids last."""
    return struct(
        column(id_column).isNull().alias("anonymous"),
        column(id_column).alias("id"),
        xxhash64(column(text_column)).alias("digest"),
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add one column per struct field, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Look up each row's `value` by `key` and add the fields of `build_struct(value)` as columns.

    `lookup_df` must be materialized and have at most one row per key. Unmatched keys get a null
    value.
    """
    key_name = temp_column_name()
    value_name = temp_column_name()
    renamed = lookup_df.select(
        col("key").alias(key_name), col("value").alias(value_name)
    )
    keyed = df.withColumn(key_name, key.cast(lookup_df.schema["key"].dataType))
    joined = lookup(keyed, renamed, [key_name]).drop(key_name)
    return with_struct_fields(joined, build_struct(col(value_name))).drop(value_name)


def sparse_lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Like `lookup_join`, but for low match rates. Limits the shuffle as `bloom_inner_join` does."""
    keyed = df.select(key.cast(lookup_df.schema["key"].dataType), struct("*")).toDF(
        "key", "row"
    )
    (candidates, unmatched), value_name = (
        _split_lookup_candidates(keyed, lookup_df, "key"),
        temp_column_name(),
    )
    null_value = lit(None).cast(lookup_df.schema["value"].dataType)
    joined = lookup(candidates, lookup_df, ["key"]).unionByName(
        unmatched.withColumn("value", null_value)
    )
    unpacked = joined.select("row.*", col("value").alias(value_name))
    return with_struct_fields(unpacked, build_struct(col(value_name))).drop(value_name)


def bloom_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join to a materialized lookup table with unique keys, optimized for low match rates.

    If the table is too large to broadcast, a bounded-size Bloom filter drops most non-matching rows
    before the shuffle. If the key count exceeds the filter's capacity, all rows are shuffled.
    """
    (candidates, _), match_flag = (
        _split_lookup_candidates(df, lookup_df, key),
        temp_column_name(),
    )
    joined = lookup(candidates, lookup_df.withColumn(match_flag, lit(True)), [key])
    return joined.filter(col(match_flag)).drop(match_flag)


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return rows with no match in `lookup_df`. Rows the Bloom filter rejects are not shuffled."""
    (candidates, unmatched), match_flag = (
        _split_lookup_candidates(df, lookup_df, key),
        temp_column_name(),
    )
    joined = lookup(
        candidates, lookup_df.select(key, lit(True).alias(match_flag)), [key]
    )
    return unmatched.unionByName(
        joined.filter(col(match_flag).isNull()).drop(match_flag)
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Keep rows whose key is in `lookup_df`, plus some false positives, without shuffling `df`.

    `n_keys` is the approximate number of lookup keys, used to size the Bloom filter.
    """
    return _split_by_bloom_filter(
        df, lookup_df, key, min(n_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    )[0]


def _split_lookup_candidates(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into lookup candidates and definite non-matches ruled out by a Bloom filter."""
    n_words = (
        0 if is_broadcastable(lookup_df) else lookup_df.count() // _KEYS_PER_WORD + 1
    )
    if not 0 < n_words <= _MAX_FILTER_WORDS:
        return df, df.filter(lit(False))
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df, key, n_words)
    return stored(candidates), unmatched


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass a Bloom filter of the lookup keys and those that do not."""
    hash_name = temp_column_name()
    block_name = temp_column_name()
    words_name = temp_column_name()
    n_blocks = math.ceil(n_words / _BLOCK_WORDS)
    block_index, word_index, mask = _bloom_position(col(hash_name), n_blocks)
    bloom_filter = _build_bloom_filter(lookup_df, key, n_blocks).toDF(
        block_name, words_name
    )
    hashed = df.withColumn(hash_name, xxhash64(key)).withColumn(block_name, block_index)
    probed = hashed.join(broadcast(bloom_filter), block_name, "left")
    might_match = get(words_name, word_index).bitwiseAND(mask).eqNullSafe(mask)
    temp_columns = (hash_name, block_name, words_name)
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)


def _build_bloom_filter(lookup_df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter of the lookup keys, with one array of words per non-empty block."""
    block_index, word_index, mask = _bloom_position(col("digest"), n_blocks)
    words = [bit_or(when(col("word") == i, col("bits"))) for i in range(_BLOCK_WORDS)]
    return (
        lookup_df.select(xxhash64(key).alias("digest"))
        .groupBy(block_index.alias("block"), word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .repartition("block")
        .groupBy("block")
        .agg(array(*words))
    )


def _bloom_position(key_hash: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive the block index, word index and bit mask from separate parts of the hash."""
    one, mask = lit(1).cast("long"), lit(0)
    for i in range(1, _BITS_PER_KEY + 1):
        bit_index = shiftright(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    block_index = shiftright(key_hash.bitwiseAND(2**32 - 1) * n_blocks, 32)
    return (
        block_index,
        shiftright(key_hash, 32).bitwiseAND(_BLOCK_WORDS - 1).cast("int"),
        mask,
    )
