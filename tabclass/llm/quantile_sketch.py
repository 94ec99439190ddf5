"""Mergeable quantile sketches as tables of logarithmic buckets (Masson et al., DDSketch).

A sketch is a set of (`bucket`, `n_values`) rows. Merging sums the counts, so unlike a
sampling-based sketch it gives the same quantiles regardless of partitioning, row order or retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01
MIN_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of a non-negative column per key, clamping values below `MIN_VALUE`."""
    bucket = ceil(log(greatest(value, lit(MIN_VALUE))) / math.log(_GAMMA))
    non_null_df = df.filter(value.isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("n_values")
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key. Equivalent to building a sketch from their combined input values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n_values").alias("n_values"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return `n_values` and the named quantiles per key, accurate to within `RELATIVE_ERROR`."""

    def estimate_quantile(probability: float) -> Column:
        def step(acc: Column, entry: Column) -> Column:
            n_left = acc.n_left - entry.n_values
            updated = struct(n_left.alias("n_left"), entry.bucket.alias("bucket"))
            return when(acc.bucket.isNull() | (acc.n_left > 0), updated).otherwise(acc)

        target_rank = probability * col("n_values")
        null_bucket = lit(None).cast("long")
        initial = struct(target_rank.alias("n_left"), null_bucket.alias("bucket"))
        return (
            2
            * F.pow(lit(_GAMMA), aggregate("entries", initial, step).bucket)
            / (_GAMMA + 1)
        )

    # The collected list stays small: a sketch has at most 116 buckets per order of magnitude.
    entries = sort_array(collect_list(struct("bucket", "n_values"))).alias("entries")
    histograms = sketches.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"), entries
    )
    quantiles = {name: estimate_quantile(p) for name, p in probabilities.items()}
    return histograms.withColumns(quantiles).drop("entries")
