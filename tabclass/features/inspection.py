"""Expose encoders and feature vectors as flat DataFrames for inspection and non-vector tools."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    posexplode_outer,
    struct,
    unwrap_udt,
)

from tabclass.features.encoder import FEATURES, FeatureEncoder
from tabclass.features.encodings import (
    IndicatorEncoding,
    NumberCategories,
    ScalarEncoding,
    TextIndicators,
)
from tabclass.functions.columns import column
from tabclass.functions.vectors import slot_value, active_entries, vector_width
from tabclass.runtime import create_report_table


def slot_table(spark: SparkSession, encoder: FeatureEncoder) -> DataFrame:
    """Return one row per `slot` with its `source_column`, `source_value` and the vector `width`."""
    records, dictionary_dfs, offset = [], [], 0
    for encoding in encoder.encodings:
        if isinstance(encoding, TextIndicators) and encoding.is_joined:
            entries_df = encoding.dictionary.read(spark).filter(
                col("value_index") < encoding.n_slots
            )
            slot_index = (col("value_index") + offset).cast("int")
            dictionary_dfs.append(
                entries_df.select(slot_index, lit(encoding.source), "column_value")
            )
        else:
            indexed_slots = enumerate(encoding.slots(), offset)
            records += [
                (i, slot.source_column, slot.source_value) for i, slot in indexed_slots
            ]
        offset += encoding.n_slots
    slots_df = create_report_table(
        spark, records, "slot int, source_column string, source_value string"
    )
    return reduce(DataFrame.union, dictionary_dfs, slots_df).withColumn(
        "width", lit(offset)
    )


def category_table(spark: SparkSession, encoder: FeatureEncoder) -> DataFrame:
    """Return one row per category of each categorical slot; other slots get one row with index -1.

    The `raw_value` of a text category is its dictionary index.
    """
    encoding_slots = [
        (encoding, slot) for encoding in encoder.encodings for slot in encoding.slots()
    ]
    records = []
    for slot_index, (encoding, slot) in enumerate(encoding_slots):
        if slot.n_categories is None:
            records.append((slot_index, False, -1, None))
            continue
        is_numeric = isinstance(encoding, NumberCategories)
        raw_values = encoding.numbers if is_numeric else range(slot.n_categories)
        records += [
            (slot_index, True, index, float(raw))
            for index, raw in enumerate(raw_values)
        ]
    return create_report_table(
        spark,
        records,
        "slot int, categorical boolean, category_index int, raw_value double",
    )


def scalar_columns(encodings: Sequence[ScalarEncoding]) -> list[Column]:
    """Return one column per scalar encoding slot, named after its source value or column."""
    return [
        value.alias(slot.source_value or slot.source_column)
        for encoding in encodings
        for slot, value in zip(encoding.slots(), encoding.values(), strict=True)
    ]


def active_slots(df: DataFrame, key: str, encoder: FeatureEncoder) -> DataFrame:
    """Return the `column_name`, `width` and active `hot_slot` per row and indicator encoding."""
    indicator_structs = [
        struct(
            lit(encoding.source).alias("column_name"),
            lit(encoding.n_slots).alias("width"),
            encoding.hot_slot().alias("hot_slot"),
        )
        for encoding in encoder.encodings
        if isinstance(encoding, IndicatorEncoding)
    ]
    return encoder.with_indices(df).select(
        column(key), inline(array(*indicator_structs))
    )


def slot_values(encoded_df: DataFrame, key: str, n_always_shown: int = 0) -> DataFrame:
    """Explode vectors into one row per non-zero `slot`, with `slot_value` and the vector `width`.

    The first `n_always_shown` slots are included even when they are zero.
    """
    vector = col("_vector")
    leading_entries = [
        struct(lit(slot).alias("slot"), slot_value(vector, slot).alias("slot_value"))
        for slot in range(n_always_shown)
    ]
    entries = concat(array(*leading_entries), active_entries(vector))
    is_shown = (col("place") < n_always_shown) | (
        (col("entry.slot") >= n_always_shown) & (col("entry.slot_value") != 0)
    )
    return (
        encoded_df.select(column(key), unwrap_udt(FEATURES).alias("_vector"))
        .select(column(key), posexplode_outer(entries).alias("place", "entry"))
        .filter(is_shown)
        .select(
            column(key),
            "entry.*",
            lit(vector_width(encoded_df, FEATURES)).alias("width"),
        )
    )
