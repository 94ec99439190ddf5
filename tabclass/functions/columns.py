"""Helpers for building columns and literals from data-driven names and values."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    from_json,
    inline,
    lit,
    nullif,
    struct,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to `name` until it is not in `existing_names` (case-insensitive)."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (`F.lit` makes one per element)."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in(values: Column, value: Column) -> Column:
    """Return the zero-based index of `value` in an array, or null if it is null or not found."""
    return nullif(array_position(values, value), lit(0)).cast("int") - 1


def evaluate_once(*columns: Column) -> Column:
    """Evaluate the columns once per row, even if a downstream filter references them.

    Predicate pushdown inlines a projection's expressions into the filter, which doubles the
    cost of parsing. Wrapping them in a generator blocks the pushdown.
    """
    return inline(array(struct(*columns)))
