"""Size-balanced sharding that keeps groups intact and minimizes the largest shard.

Groups are ordered by hash and assigned contiguous offset ranges. A binary search finds the minimum
capacity at which greedy packing, in that order, fits them into the given number of shards. Split
points are then chosen for that capacity. The groups stay in Spark: each greedy pass collects only
the boundaries near its split points.
"""

import bisect
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tabclass.functions.columns import temp_column_name
from tabclass.llm.frames import with_struct_fields
from tabclass.operators.joins import lookup
from tabclass.runtime import stored

_BLOCK_BITS = 12
_PREFETCH_SPLITS = 64
_GROUPS_AROUND_A_CUT = 512
_MAX_KNOWN_GROUPS = 200_000
_MAX_TIED_ROWS = 100_000


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    identity: Column,
    n_salts: int = 256,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, both contiguous from 0.

    Rows with the same `group`, including null, get consecutive slots in one shard. Their order is
    determined by `identity`, whose hash also salts large groups across `n_salts` tasks. Rows with
    a duplicate identity still get unique slots, and heavily skewed identities are salted too.
    A `size` that is null or below 1 counts as 1. Trailing shards are empty if there are too few
    groups to fill them.
    """
    if n_shards < 1:
        raise ValueError("expected at least one shard")
    keyed_df = df.select(
        struct("*").alias("row"),
        xxhash64(group).alias("group"),
        pmod(xxhash64(identity), lit(n_salts)).alias("salt"),
        identity.alias("identity"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    sizes_df = _salted_group_sizes(keyed_df)
    if not sizes_df.filter(col("n_rows") > _MAX_TIED_ROWS).isEmpty():
        keyed_df = _salt_skewed_keys(keyed_df, n_salts)
        sizes_df = _salted_group_sizes(keyed_df)
    offsets_df = _with_group_offsets(sizes_df)
    boundaries = GroupBoundaries(
        offsets_df.filter("opens_group").select("start", "end")
    )
    splits = choose_split_points(
        boundaries, n_shards, find_min_capacity(boundaries, n_shards)
    )

    sharded_df = offsets_df.withColumn("shard", _bisect_right(splits, col("start")))
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("first_row").alias("origin")
    )
    slots_df = sharded_df.join(broadcast(shard_starts_df), "shard").select(
        "group", "salt", "shard", (col("first_row") - col("origin")).alias("first_slot")
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "salt").orderBy("identity")
    )
    position = struct("shard", (col("first_slot") + row_number - 1).alias("slot"))
    temp_col = temp_column_name()
    result_df = keyed_df.join(slots_df, ["group", "salt"]).select(
        "row.*", position.alias(temp_col)
    )
    return with_struct_fields(result_df, col(temp_col)).drop(temp_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with consecutive slots in each file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class GroupBoundaries:
    """Looks up a group's `start` and `end` by offset, using a bounded driver-side cache."""

    def __init__(self, groups: DataFrame):
        size = col("end") - col("start")
        n_groups, total, largest = groups.agg(
            count("*"), F.max("end"), F.max(size)
        ).first()
        self.total = total or 0
        self.largest = largest or 0
        self._groups = groups
        self._radius = _GROUPS_AROUND_A_CUT * self.total // max(n_groups, 1)
        self._known: list[tuple[int, int]] = []

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the start and end of the group containing `offset`.

        For an out-of-range offset, both values are the nearest bound (0 or `total`). `stride` is
        the expected step between upcoming offsets, so one Spark job can prefetch many lookups.
        """
        if not 0 <= offset < self.total:
            bound = 0 if offset < 0 else self.total
            return bound, bound
        index = bisect.bisect(self._known, offset, key=operator.itemgetter(0)) - 1
        if index >= 0 and offset < self._known[index][1]:
            return self._known[index]
        self._fetch(offset, stride)
        return self.around(offset, stride)

    def _fetch(self, offset: int, stride: int) -> None:
        start, end = col("start"), col("end")
        centers = [offset + step * stride for step in range(_PREFETCH_SPLITS)]
        range_filters = [
            (start <= center + self._radius) & (end > center - self._radius)
            for center in centers
            if 0 <= center < self.total
        ]
        candidates_df = self._groups.filter(
            functools.reduce(operator.or_, range_filters)
        )
        nearest_df = candidates_df.orderBy(greatest(start - offset, offset + 1 - end))
        fetched = {tuple(group) for group in nearest_df.take(_MAX_KNOWN_GROUPS // 2)}
        fits_in_cache = len(self._known) + len(fetched) <= _MAX_KNOWN_GROUPS
        self._known = sorted(fetched.union(self._known) if fits_in_cache else fetched)


def find_min_capacity(boundaries: GroupBoundaries, n_shards: int) -> int:
    """Return the minimum shard capacity that fits all groups, whole and in order, in `n_shards`."""

    def is_feasible(capacity: int) -> bool:
        split = 0
        for _ in range(n_shards):
            split = boundaries.around(split + capacity, capacity)[0]
        return split == boundaries.total

    # Exponential search from the lower bound keeps the passes close, so they hit cached groups.
    lower = max(boundaries.largest, -(-boundaries.total // n_shards))
    step = 1
    while not is_feasible(lower + step):
        step *= 2
    return lower + bisect.bisect_left(range(lower, lower + step), True, key=is_feasible)


def choose_split_points(
    boundaries: GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard after the first, keeping all shards within `capacity`.

    Forward and backward greedy passes give the valid range for each split point. Within that
    range, the split balances shard sizes so that the last shard does not get all the slack.
    """
    lower_bounds = [boundaries.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(
            boundaries.around(lower_bounds[-1] - capacity - 1, -capacity)[1]
        )
    splits, split = [], 0
    for n_remaining in range(n_shards - 1, 0, -1):
        target_size = (boundaries.total - split) // (n_remaining + 1)
        start, end = boundaries.around(split + target_size, target_size)
        nearest = (
            start if start > split and 2 * (split + target_size) <= start + end else end
        )
        upper_bound = boundaries.around(split + capacity, capacity)[0]
        split = min(max(nearest, lower_bounds[n_remaining]), upper_bound)
        splits.append(split)
    return splits


def _salted_group_sizes(keyed_df: DataFrame) -> DataFrame:
    """Aggregate `n_rows` and total `size` by `group` and `salt`, and add the group's `block`."""
    aggregations = [count("*").alias("n_rows"), F.sum("size").alias("size")]
    sizes_df = keyed_df.groupBy("group", "salt").agg(*aggregations)
    return stored(sizes_df.withColumn("block", shiftright("group", 64 - _BLOCK_BITS)))


def _salt_skewed_keys(df: DataFrame, n_salts: int) -> DataFrame:
    """Spread the rows of heavily skewed (group, identity) keys across additional salts.

    Only input position distinguishes these rows, so the result is materialized to keep it stable.
    """
    hashed_df = df.withColumn("tie", xxhash64("group", "identity"))
    skewed_df = stored(
        hashed_df.groupBy("tie").count().filter(col("count") > _MAX_TIED_ROWS)
    )
    extra_salt = n_salts + pmod(xxhash64(monotonically_increasing_id()), lit(n_salts))
    salt = when(col("count").isNull(), col("salt")).otherwise(extra_salt)
    return stored(
        lookup(hashed_df, skewed_df, ["tie"])
        .withColumn("salt", salt)
        .select(df.columns)
    )


def _with_group_offsets(df: DataFrame) -> DataFrame:
    """Return the group's `start` and `end` and the row offset `first_row`, per group and salt.

    Running totals are computed within hash-prefix blocks, then added to the totals of the
    preceding blocks. The number of blocks is fixed, so the unpartitioned window stays small.
    """

    def exclusive_sum(name: str, window) -> Column:
        return F.sum(name).over(window) - col(name)

    blocks_df = df.groupBy("block").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "size")]
    )
    block_offsets_df = blocks_df.select(
        "block",
        exclusive_sum("n_rows", Window.orderBy("block")).alias("rows_before"),
        exclusive_sum("size", Window.orderBy("block")).alias("size_before"),
    )
    block_window = Window.partitionBy("block").orderBy("group", "salt")
    group_window = Window.partitionBy("block", "group")
    offset = col("offset")
    return (
        df.join(broadcast(block_offsets_df), "block")
        .withColumn("offset", col("size_before") + exclusive_sum("size", block_window))
        .withColumn(
            "first_row", col("rows_before") + exclusive_sum("n_rows", block_window)
        )
        .withColumn("start", F.min(offset).over(group_window))
        .withColumn("end", F.max(offset + col("size")).over(group_window))
        .withColumn("opens_group", offset == col("start"))
        .select("group", "salt", "first_row", "start", "end", "opens_group")
        .transform(stored)
    )


def _bisect_right(sorted_values: Sequence[int], value: Column, base: int = 0) -> Column:
    """Build a binary search expression for `base` plus the number of entries <= `value`."""
    if not sorted_values:
        return lit(base)
    middle = len(sorted_values) // 2
    left = _bisect_right(sorted_values[:middle], value, base)
    right = _bisect_right(sorted_values[middle + 1 :], value, base + middle + 1)
    return when(value < sorted_values[middle], left).otherwise(right)
