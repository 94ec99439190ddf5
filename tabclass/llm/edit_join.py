"""Verify candidate lines that share a segment index bucket, without materializing pairs."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tabclass.llm.edit_distance import is_within_distance
from tabclass.llm.expressions import utf32_length, utf32_slice, quotient
from tabclass.llm.segments import EditThreshold, split_crowds
from tabclass.operators.joins import lookup
from tabclass.runtime import get_shuffle_partitions, stored

_TILE = 256
_FIRST_WAVE = 32
_WAVE_GROWTH = 64
_CROWD = 2048
_BIGRAMS_PER_EDIT = 4


def bigram_parity(code: Column) -> Column:
    """Compute a 64-bit signature in which each bigram flips one bit, so an edit flips at most 4."""

    def flip_bit(signature: Column, position: Column) -> Column:
        bit = F.hash(utf32_slice(code, position, 2))
        return signature.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit)
        )

    return aggregate(
        sequence(lit(0), utf32_length(code) - 2), lit(0).cast("long"), flip_bit
    )


def find_similar_lines(members: DataFrame, threshold: EditThreshold) -> list[DataFrame]:
    """Return disjoint DataFrames with the `place` of every line that is similar to an earlier one.

    `members` has one row per line and `bucket`, with the bucket's `size`, whether the row is an
    indexed segment (`is_segment`) or only a probe, and the line's `content`, `length` and `bigrams`.

    A single match resolves a line, so each bucket is searched in rounds of increasing size and only
    unresolved lines continue. A large bucket of near-duplicates finishes in the first small rounds.
    A large bucket of dissimilar lines is then split into smaller buckets, and is only searched
    exhaustively where splitting does not help.
    """
    matched_dfs = []

    def search_buckets(buckets: DataFrame, low: int, end: int) -> None:
        while low < end:
            high = min(max(low * _WAVE_GROWTH, _FIRST_WAVE), end)
            active_buckets = _with_unresolved_flags(
                buckets.filter(col("size") > low), matched_dfs
            )
            matched_dfs.append(
                stored(_match_rank_range(active_buckets, low, high, threshold))
            )
            low = high

    while (max_size := _max_bucket_size(members)) > _CROWD:
        search_buckets(members, 0, _CROWD)
        oversized = _with_unresolved_flags(
            members.filter(col("size") > _CROWD), matched_dfs
        ).drop("n_open")
        members, unsplit = split_crowds(oversized, threshold)
        search_buckets(unsplit, _CROWD, _max_bucket_size(unsplit))
    search_buckets(members, 0, max_size)
    return matched_dfs


def _max_bucket_size(members: DataFrame) -> int:
    return members.agg(F.max("size")).first()[0] or 0


def _with_unresolved_flags(
    members: DataFrame, matched_dfs: list[DataFrame]
) -> DataFrame:
    """Flag unresolved lines (`is_open`), count them per bucket (`n_open`), drop resolved buckets."""
    if not matched_dfs:
        return members.withColumns({"is_open": lit(True), "n_open": col("size")})
    resolved = functools.reduce(DataFrame.union, matched_dfs).withColumn(
        "is_open", lit(False)
    )
    flagged = stored(
        lookup(members.drop("is_open"), resolved, ["place"]).fillna({"is_open": True})
    )
    counts = stored(
        flagged.filter("is_open").groupBy("bucket").agg(count("*").alias("n_open"))
    )
    return lookup(flagged, counts, ["bucket"]).filter(col("n_open").isNotNull())


def _match_rank_range(
    members: DataFrame, low: int, high: int, threshold: EditThreshold
) -> DataFrame:
    """Return unresolved lines that match an earlier member of their bucket ranked in [low, high).

    Both sides are split into tiles to spread a skewed bucket across many tasks. The semi-join
    stops at each line's first match and does not materialize pairs.
    """
    row_hash = xxhash64("place", "bucket")
    join_keys = ["bucket", "line_tile", "other_tile"]
    rank = pmod(row_hash, col("size"))
    n_line_tiles = quotient(col("n_open") - 1, _TILE) + 1
    last_other_tile = quotient(least("size", lit(high)) - 1, _TILE)

    def partition_by_tile(
        df: DataFrame, alias: str, line_tile: Column, other_tile: Column
    ) -> DataFrame:
        edits = threshold.edits(threshold.length_class(col("length"))).alias("edits")
        value_columns = ("place", "content", "length", "bigrams", "is_segment", edits)
        key_columns = (
            "bucket",
            line_tile.alias("line_tile"),
            other_tile.alias("other_tile"),
        )
        # Tiles are small but compute-heavy, so prevent broadcast joins and partition coalescing.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return (
            df.select(*key_columns, *value_columns)
            .repartition(n_partitions, *join_keys)
            .hint("merge")
            .alias(alias)
        )

    lines = partition_by_tile(
        members.filter("is_open"),
        "line",
        pmod(row_hash, n_line_tiles),
        explode(sequence(lit(low // _TILE), last_other_tile)),
    )
    candidates = partition_by_tile(
        members.filter(rank.between(low, high - 1)),
        "other",
        explode(sequence(lit(0), n_line_tiles - 1)),
        quotient(rank, _TILE),
    )
    max_edits = least("line.edits", "other.edits")
    is_candidate = (
        (
            expr("bit_count(line.bigrams ^ other.bigrams)")
            <= _BIGRAMS_PER_EDIT * max_edits
        )
        & (expr("abs(line.length - other.length)") <= max_edits)
        & expr("(line.is_segment OR other.is_segment) AND other.place < line.place")
    )
    is_similar = is_within_distance(
        col("line.content"), col("other.content"), max_edits
    )
    key_conditions = [col(f"line.{key}") == col(f"other.{key}") for key in join_keys]
    is_match = when(is_candidate, is_similar)
    return (
        lines.join(candidates, [*key_conditions, is_match], "left_semi")
        .select("place")
        .distinct()
    )
