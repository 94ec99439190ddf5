"""Single-pass, fixed-memory sketches for cases where approximate results are sufficient."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tabclass.functions.columns import column, evaluate_once, literal_array

# A frequent-items sketch tracking m values over n rows has a count error below this factor * n / m.
_FREQUENCY_ERROR_FACTOR = 4


def estimate_cardinalities(
    df: DataFrame, columns: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Return the exact non-null count `n_filled` and HyperLogLog `approx_distinct` per `column_name`.

    The relative standard error is about 1 / sqrt(2 ** precision_bits), or 0.8% by default.
    """
    estimates = []
    for name in columns:
        # Hash the values first because the sketch ignores empty strings.
        value_hash = when(column(name).isNotNull(), xxhash64(column(name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, precision_bits))
        estimates.append(
            struct(
                lit(name).alias("column_name"),
                count(column(name)).alias("n_filled"),
                estimate.alias("approx_distinct"),
            )
        )
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))


def estimate_quantile_thresholds(
    df: DataFrame,
    numeric_exprs: Mapping[str, Column],
    n_bins: int,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate equal-frequency bin boundaries, with one `threshold` per `column_name` and `cut_no`.

    Each threshold is a value from the column, with a rank error of at most `rank_error * n_values`.
    """
    quantiles = literal_array([i / n_bins for i in range(1, n_bins)], "double")
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            percentile_approx(column(name), quantiles, accuracy).alias("thresholds"),
            count(column(name)).alias("n_values"),
        )
        for name in numeric_exprs
    ]
    return (
        df.select(
            evaluate_once(*[expr.alias(name) for name, expr in numeric_exprs.items()])
        )
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode("thresholds").alias("place", "threshold"))
        .select(
            "column_name", (col("place") + 1).alias("cut_no"), "threshold", "n_values"
        )
    )


def estimate_frequent_values(
    df: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Return each `value` with a frequency of at least `min_share`, with `approx_rows` and `n_total`.

    Nulls are ignored. Counts are accurate to within `error * n_total`, and values with a frequency
    below `min_share - error` are never returned.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("expected 0 < error < min_share <= 1")
    n_reported = math.ceil(1 / (min_share - error))
    n_tracked = max(n_reported, math.ceil(2 * _FREQUENCY_ERROR_FACTOR / error))
    top_k = call_function("approx_top_k", col("value"), lit(n_reported), lit(n_tracked))
    return (
        df.select(value.alias("value"))
        .filter(col("value").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("value", "approx_rows"), "n_total")
        .filter(col("approx_rows") >= (min_share - error / 2) * col("n_total"))
    )
