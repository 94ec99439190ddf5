"""Encoded training data, partitioned for iterative algorithms that scan it hundreds of times."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabclass.features.encoder import MAX_NARROW_SLOTS, FeatureEncoder
from tabclass.features.encodings import IndicatorEncoding
from tabclass.functions.columns import column
from tabclass.operators.labels import label_index
from tabclass.runtime import checkpoint_rows

TARGET = "_target"
VECTOR = "_features"

# Below the minimum, merging a task's result costs more than processing its rows.
# Above the maximum, a partition no longer fits in task memory.
_MIN_PARTITION_ROWS = 25_000
_MAX_PARTITION_ROWS = 1_000_000
# Sized for forests, which cache the most per row: a bootstrap count and node ID for every tree,
# and a bin index for every feature.
_CACHED_ROW_BYTES = 512
_CACHED_SLOT_BYTES = 4
_MAX_PARTITION_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Examples:
    """Class indices and feature vectors, with the dataset dimensions that learners need."""

    rows: DataFrame
    encoder: FeatureEncoder
    n_classes: int
    n_rows: int


def get_training_partition_count(n_rows: int, n_cores: int) -> int:
    """Return one partition per core, adjusted to respect the per-partition row limits."""
    parallelism = min(n_cores, math.ceil(n_rows / _MIN_PARTITION_ROWS))
    return max(parallelism, math.ceil(n_rows / _MAX_PARTITION_ROWS))


def get_cache_aware_partition_count(
    n_rows: int, n_cores: int, encoder: FeatureEncoder
) -> int:
    """Return `get_training_partition_count`, increased if cached partitions would be too large.

    An increased count is rounded up to a multiple of `n_cores`. A wide indicator encoding counts
    as one feature because it is intended for linear models, which store only the active entry.
    """
    n_slots = sum(
        (
            1
            if isinstance(e, IndicatorEncoding) and e.n_slots > MAX_NARROW_SLOTS
            else e.n_slots
        )
        for e in encoder.encodings
    )
    n_by_size = (
        n_rows
        * (_CACHED_ROW_BYTES + _CACHED_SLOT_BYTES * n_slots)
        / _MAX_PARTITION_BYTES
    )
    n_by_rows = get_training_partition_count(n_rows, n_cores)
    return (
        n_by_rows
        if n_by_size <= n_by_rows
        else math.ceil(n_by_size / n_cores) * n_cores
    )


def encode_examples(
    df: DataFrame,
    encoder: FeatureEncoder,
    class_names: Sequence[str],
    n_rows: int | None = None,
    n_partitions: int | None = None,
) -> Examples:
    """Repartition labelled rows evenly, encode them and checkpoint the result.

    Bootstrap samples depend on row order, which here is determined only by row content and
    `n_partitions`; set it explicitly to get the same model on any cluster. Checkpointing allows
    partitions to be recovered after executor loss and truncates the query plan for every iteration.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    df = df.select(
        label_index(class_names).alias(TARGET), *map(column, encoder.sources)
    )
    n_partitions = n_partitions or get_cache_aware_partition_count(
        n_rows, n_cores, encoder
    )
    repartitioned_df = _repartition_by_salted_hash(
        encoder.with_indices(df), n_partitions
    )
    # Declare the class count so that classes missing from these rows still get an output.
    # Learners require at least two classes.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(class_names))}
    }
    encoded_df = encoder.transform(repartitioned_df, VECTOR).select(
        col(TARGET).cast("double").alias(TARGET, metadata=label_metadata), VECTOR
    )
    return Examples(checkpoint_rows(encoded_df), encoder, len(class_names), n_rows)


def _repartition_by_salted_hash(df: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition rows, distributing duplicates round-robin to avoid skew."""
    n_copies = col("n_copies")
    salt = col("turn")
    row_hash = xxhash64("row")
    partition_id = pmod(pmod(row_hash, n_partitions) + salt, n_partitions).cast("int")
    return (
        df.groupBy(*map(column, df.columns))
        .agg(count("*").alias("_n_copies"))
        .select(struct(*map(column, df.columns)), "_n_copies")
        .toDF("row", "n_copies")
        .withColumn(
            "turn", explode(sequence(lit(1), least(n_copies, lit(n_partitions))))
        )
        .repartitionById(n_partitions, partition_id)
        .withColumn("copy", explode(sequence(salt, n_copies, lit(n_partitions))))
        .sortWithinPartitions(xxhash64("row", "copy"))
        .select("row.*")
    )
