"""Column statistics needed to fit the explicit encoders, computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from tabclass.functions.columns import column
from tabclass.operators.dictionaries import (
    MAX_EMBEDDED_VALUES,
    Dictionary,
    StoredDictionary,
    stack_as_text,
)

_GLOBAL_GROUP = "_whole_table"


class NumericSummary(NamedTuple):
    """A numeric column's range and a lower bound (capped at 64) on its distinct count."""

    low: float | None = None
    high: float | None = None
    min_distinct: int = 0


@dataclass(frozen=True)
class TableSummary:
    """Per-column dictionaries (string values, most frequent first) and numeric summaries."""

    dictionaries: dict[str, Dictionary]
    numbers: dict[str, NumericSummary]


def summarize(
    df: DataFrame,
    counted: Sequence[str],
    measured: Sequence[str],
    max_embedded: int = MAX_EMBEDDED_VALUES,
) -> TableSummary:
    """Build dictionaries for the `counted` columns and numeric summaries for the `measured` ones.

    A `counted` column with more than `max_embedded` distinct values needs an extra scan to build a
    dictionary table. Distinct values of a `measured` column are never shuffled: each is hashed to
    one bit of a 64-bit mask.
    """
    partial_aggs, final_aggs = [], []
    for name in measured:
        # Adding 0.0 normalizes -0.0 to 0.0.
        number = column(name).cast("double") + 0.0
        bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash(number))
        mask = when(number.isNotNull(), bit)
        for agg_func, value in ((F.min, number), (F.max, number), (bit_or, mask)):
            partial_aggs.append(agg_func(value).alias(f"_measure_{len(final_aggs)}"))
            final_aggs.append(agg_func(f"_measure_{len(final_aggs)}"))

    grouped_df = df.groupBy(*map(column, counted)).agg(
        count("*").alias("_n"), *partial_aggs
    )
    agg_columns = grouped_df.columns[len(counted) :]
    with_global_df = grouped_df.withColumn(_GLOBAL_GROUP, lit(""))
    # Spark pushes the rank limit into each task, before shuffling by column name.
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "column_value"
    )
    entries = (
        stack_as_text(with_global_df, [*counted, _GLOBAL_GROUP], agg_columns)
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(F.sum("_n").alias("n_rows"), *final_aggs)
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= max_embedded + 1)
        .collect()
    )
    entries.sort(key=lambda entry: entry.rank)

    dictionaries = {}
    for name in counted:
        top_values = tuple(
            entry.column_value for entry in entries if entry.column_name == name
        )
        can_embed = len(top_values) <= max_embedded
        dictionaries[name] = (
            top_values if can_embed else StoredDictionary.build(df, name)
        )
    stats = next(
        (entry[3:] for entry in entries if entry.column_name == _GLOBAL_GROUP), ()
    )
    summaries = {
        name: _build_numeric_summary(*stats[3 * i : 3 * i + 3])
        for i, name in enumerate(measured)
    }
    return TableSummary(dictionaries, summaries)


def _build_numeric_summary(low=None, high=None, mask=None) -> NumericSummary:
    return NumericSummary(low, high, ((mask or 0) % 2**64).bit_count())
