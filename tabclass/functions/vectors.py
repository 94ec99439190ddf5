"""Reading and building `pyspark.ml` vectors in SQL."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

ENTRIES_TYPE = "array<struct<slot: int, slot_value: double>>"


def active_entries(unwrapped: Column) -> Column:
    """The (`slot`, `slot_value`) pairs that a vector stores, which in a dense one include zeros.

    The argument is the result of `unwrap_udt`. A sparse vector is never expanded.
    """
    pairs = arrays_zip(_active_indices(unwrapped), unwrapped["values"])
    return pairs.cast(ENTRIES_TYPE)


def sparse_vector(width: int, entries: Column) -> Column:
    """The vector of (slot, value) pairs in any order, without those whose slot is null.

    Unlike the stages of `pyspark.ml`, this describes no slot, so its cost ignores the width.
    """
    kept = F.filter(
        entries.cast(ENTRIES_TYPE), lambda e: e.slot.isNotNull() & (e.slot_value != 0)
    )

    def fields(pairs: Column) -> Column:
        shape = lit(0).alias("type"), lit(width).alias("size")
        return struct(
            *shape, pairs.slot.alias("indices"), pairs.slot_value.alias("values")
        )

    # No cast leads from a struct to a vector, but JSON does, and it keeps every double exactly.
    text = to_json(
        struct(transform(array(sort_array(kept)), fields)[0].alias("vector"))
    )
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]


def slot_value(unwrapped: Column, slot: int) -> Column:
    """The value in one slot of an unwrapped vector."""
    place = array_position(_active_indices(unwrapped), slot).cast("int") - 1
    return coalesce(get(unwrapped["values"], place), lit(0.0))


def vector_width(rows: DataFrame, name: str) -> int:
    """The length of a vector column, from its metadata; no job runs."""
    return rows.schema[name].metadata["ml_attr"]["num_attrs"]


def slot_attributes(rows: DataFrame, name: str) -> list[dict]:
    """What a vector column's metadata says of each slot, with its kind under `type`."""
    attributes = [{"type": "numeric"} for _ in range(vector_width(rows, name))]
    for kind, described in (
        rows.schema[name].metadata["ml_attr"].get("attrs", {}).items()
    ):
        for attribute in described:
            attributes[attribute["idx"]] = {**attribute, "type": kind}
    return attributes


def _active_indices(unwrapped: Column) -> Column:
    every_slot = sequence(lit(0), size(unwrapped["values"]) - 1)
    return coalesce(unwrapped["indices"], every_slot)
