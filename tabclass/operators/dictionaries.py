"""Dictionary encoding: index values from 0 by descending frequency, breaking ties by code point.

A dictionary table has no size limit and is applied with a join. A dictionary with at most
`MAX_EMBEDDED_VALUES` values can instead be a literal in the query plan, giving the same indices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from tabclass.functions.columns import column, temp_column_name
from tabclass.operators.joins import lookup
from tabclass.runtime import (
    checkpoint_rows,
    new_work_folder,
    create_report_table,
    stored,
)
from tabclass.serialization import storable

MAX_EMBEDDED_VALUES = 64
INVALID_POLICIES = ("error", "skip", "keep")


@storable
@dataclass(frozen=True)
class StoredDictionary:
    """The path and cardinality of one column's persisted dictionary table."""

    path: str
    size: int

    @classmethod
    def build(cls, df: DataFrame, column_name: str) -> "StoredDictionary":
        """Build a column's dictionary and write it to the shared work directory."""
        path = new_work_folder(df.sparkSession, "dictionary")
        return cls(path, build_dictionaries(df, [column_name], path).count())

    def __len__(self) -> int:
        return self.size

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dictionary as a DataFrame of `column_value` and `value_index`."""
        return spark.read.schema("column_value string, value_index bigint").parquet(
            self.path
        )


Dictionary = tuple[str, ...] | StoredDictionary


def check_policy(on_invalid: str) -> None:
    """Validate the policy for handling null and unseen values."""
    if on_invalid not in INVALID_POLICIES:
        raise ValueError(
            f"on_invalid must be one of {INVALID_POLICIES}, not {on_invalid!r}"
        )


def stack_as_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to `column_name` and `column_value` strings, so one scan can count them all."""
    string_columns = [column(name).cast("string").alias(name) for name in columns]
    return df.unpivot(
        [*map(column, id_columns)], string_columns, "column_name", "column_value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and `column_value`, including nulls."""
    unpivoted_df = stack_as_text(df, columns)
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("n_rows")
    )


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `n_distinct` and `n_null` per `column_name`, even for empty input."""
    placeholder_df = create_report_table(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, column_value string, n_rows bigint",
    )
    counts_df = value_counts(df, columns).unionByName(placeholder_df)
    return counts_df.groupBy("column_name").agg(
        count("column_value").alias("n_distinct"),
        F.sum(when(col("column_value").isNull(), col("n_rows"))).alias("n_null"),
    )


def build_dictionaries(
    df: DataFrame, columns: Sequence[str], path: str | None = None
) -> DataFrame:
    """Write and return a table of `column_name`, `column_value`, `value_index` and `n_rows`."""
    return assign_value_indices(value_counts(df, columns), path)


def assign_value_indices(counts_df: DataFrame, path: str | None = None) -> DataFrame:
    """Build the `build_dictionaries` table from a DataFrame with the `value_counts` schema.

    A window would sort each column's values in a single task. Instead, values are range-partitioned
    and indexed within each partition, then offset by the sizes of the preceding partitions.
    """
    sort_keys = [col("column_name"), desc("n_rows"), col("column_value")]
    partitioned_df = checkpoint_rows(
        counts_df.filter(col("column_value").isNotNull())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("range")
    n_preceding = F.sum("n_values").over(cumulative_window) - col("n_values")
    offsets_df = (
        partitioned_df.groupBy("column_name", "range")
        .agg(count("*").alias("n_values"), F.min("serial").alias("first_serial"))
        .select(
            "column_name", "range", (n_preceding - col("first_serial")).alias("offset")
        )
    )
    # Safe to broadcast: there are fewer offsets than shuffle partitions plus columns.
    joined_df = partitioned_df.join(broadcast(offsets_df), ["column_name", "range"])
    index = (col("serial") + col("offset")).alias("value_index")
    return stored(
        joined_df.select("column_name", "column_value", index, "n_rows"), path
    )


def apply_dictionary(
    df: DataFrame,
    dictionaries_df: DataFrame,
    column_name: str,
    on_invalid: str = "error",
) -> DataFrame:
    """Add `<column_name>_index` and `<column_name>_known` using a `build_dictionaries` table.

    Depending on `on_invalid`, a row with a null or unseen value fails the job (`error`), is
    dropped (`skip`), or gets the dictionary size as its index (`keep`).
    """
    check_policy(on_invalid)
    dictionary_df = dictionaries_df.filter(col("column_name") == column_name)
    temp_index_column = temp_column_name()
    joined_df = with_index(df, dictionary_df, column_name, temp_index_column)
    index = col(temp_index_column)
    is_known = col(temp_index_column).isNotNull()
    if on_invalid == "skip":
        joined_df = joined_df.filter(is_known)
    elif on_invalid == "keep":
        index = coalesce(index, lit(dictionary_df.count()))
    else:
        value = coalesce(column(column_name).cast("string"), lit("null"))
        index = coalesce(
            index, raise_error(concat(lit(f"unseen {column_name}: "), value))
        )
    return joined_df.withColumns(
        {f"{column_name}_index": index, f"{column_name}_known": is_known}
    ).drop(temp_index_column)


def with_index(
    df: DataFrame, dictionary_df: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    """Add the dictionary's `value_index` for `input_column` as `output_column`; null if unmatched."""
    join_key = temp_column_name()
    dictionary_df = dictionary_df.select(
        col("column_value").alias(join_key), col("value_index").alias(output_column)
    )
    return lookup(
        df.withColumn(join_key, column(input_column).cast("string")),
        dictionary_df,
        [join_key],
    ).drop(join_key)


def get_most_frequent_values(
    df: DataFrame, columns: Sequence[str], top_k: int, min_count: int = 1
) -> dict[str, tuple[str, ...]]:
    """Return each column's `top_k` most frequent non-null values with at least `min_count` rows."""
    if not columns:
        return {}
    top_value_dfs = [
        df.groupBy(column(name).cast("string").alias("value"))
        .agg(count("*").alias("n_rows"))
        .filter(col("value").isNotNull() & (col("n_rows") >= min_count))
        .orderBy(desc("n_rows"), "value")
        .limit(top_k)
        .withColumn("name", lit(name))
        for name in columns
    ]
    entries = reduce(DataFrame.unionByName, top_value_dfs).collect()
    entries.sort(key=lambda entry: (-entry.n_rows, entry.value))
    return {
        name: tuple(entry.value for entry in entries if entry.name == name)
        for name in columns
    }
