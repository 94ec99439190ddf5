"""Deterministic samples, splits and folds based on a hash of each row's key.

A seeded random split depends on partitioning and can assign a row to both splits when a task is
retried. A hash-based split needs no shuffle, stays stable as the table grows, and keeps rows with
the same key together, so duplicates cannot leak from training into evaluation.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when, xxhash64

from tabclass.functions.columns import column
from tabclass.functions.hashing import key_bucket
from tabclass.serialization import storable

logger = logging.getLogger(__name__)

TRAIN, HOLDOUT = "train", "holdout"

# Candidate hash bucket counts. The smallest that can represent the requested fractions is used.
_RESOLUTIONS = (100, 10_000, 1_000_000)


def with_content_key(
    df: DataFrame, key_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add `key_col`, if missing, as a hash of `columns` (default: all) to use as the split key."""
    if key_col in df.columns:
        return df
    logger.info("there is no column %r; rows are split by their content", key_col)
    return df.withColumn(key_col, xxhash64(*map(column, columns or df.columns)))


def assign_split_index(
    key: Column, weights: Sequence[float], seed: str | int
) -> Column:
    """Return a key's zero-based split index, with split sizes proportional to `weights`."""
    if any(weight < 0 for weight in weights) or sum(weights) <= 0:
        raise ValueError(f"weights must not be negative or all zero: {tuple(weights)}")
    bounds = [
        cumulative_weight / sum(weights) for cumulative_weight in accumulate(weights)
    ]
    n_buckets = next(
        (
            n
            for n in _RESOLUTIONS
            if all(math.isclose(bound * n, round(bound * n)) for bound in bounds)
        ),
        _RESOLUTIONS[-1],
    )
    bucket = key_bucket(key, seed, n_buckets)
    bound_indicators = [
        (bucket >= round(bound * n_buckets)).cast("int")
        for bound in bounds[:-1]
        if bound < 1
    ]
    return sum(bound_indicators, lit(0))


def split_by_key(
    df: DataFrame, key_col: str, weights: Sequence[float], seed: str | int = "split"
) -> list[DataFrame]:
    """Split the input into disjoint DataFrames, one per weight, preserving all rows and columns."""
    split_index = assign_split_index(column(key_col), weights, seed)
    return [df.filter(split_index == index) for index in range(len(weights))]


def sample_by_key(
    df: DataFrame, key_col: str, fraction: float, seed: str | int = "sample"
) -> DataFrame:
    """Sample about `fraction` of the keys without replacement and return all their rows."""
    return split_by_key(df, key_col, (fraction, 1 - fraction), seed)[0]


@storable
@dataclass(frozen=True)
class Holdout:
    """Holds out a fraction of the keys for the final evaluation."""

    share: float = 0.1
    seed: str | int = "split"

    def contains(self, key_col: str) -> Column:
        """Return whether a row belongs to the holdout set."""
        return (
            assign_split_index(column(key_col), (1 - self.share, self.share), self.seed)
            == 1
        )

    def side(self, key_col: str) -> Column:
        """Return a row's split name: `holdout` or `train`."""
        return when(self.contains(key_col), HOLDOUT).otherwise(TRAIN)

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split the input into training and holdout DataFrames."""
        training_df, holdout_df = split_by_key(
            df, key_col, (1 - self.share, self.share), self.seed
        )
        return training_df, holdout_df

    def write_sides(self, df: DataFrame, key_col: str, path: str) -> DataFrame:
        """Write the partitions `<path>/side=train` and `<path>/side=holdout` in one pass.

        Overwrites any previous output and returns both splits as one DataFrame with a `side` column.
        """
        split_df = df.withColumn("side", self.side(key_col))
        writer = split_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy="side")
        return df.sparkSession.read.schema(split_df.schema).parquet(path)


@storable
@dataclass(frozen=True)
class Folds:
    """Assigns keys to `k` cross-validation folds. The seed should differ from the holdout seed."""

    k: int = 3
    seed: str | int = "fold"

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError("cross-validation needs at least two folds")

    def number(self, key_col: str) -> Column:
        """Return the zero-based index of a row's validation fold."""
        return key_bucket(column(key_col), self.seed, self.k).cast("int")
