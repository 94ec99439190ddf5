"""Helpers for running NumPy and Arrow code over a partition in size-limited chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def apply_per_chunk(
    func: Callable[..., Sequence],
    schema_ddl: str,
    *columns: Column,
    max_size: int = 2**20,
    max_rows: int = 4096,
) -> Column:
    """Apply `func` to chunks of `columns` and return its outputs as a struct matching `schema_ddl`.

    `func` receives one Arrow array per column. The first column must be binary or an array. Each
    chunk has at most `max_size` bytes or elements of that column, unless it is a single row.
    """
    output_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in bounded_slices(
                value_lengths(batch.field(0)), max_size, max_rows
            ):
                outputs = zip(
                    func(*batch[chunk_slice].flatten()), arrow_fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = struct(*[value.alias(f"input_{i}") for i, value in enumerate(columns)])
    # The UDF is deterministic; the flag stops Spark from duplicating it in downstream filters.
    return arrow_udf(process_batches, output_schema).asNondeterministic()(inputs)


def apply_per_text(
    func: Callable[[bytes], tuple], schema_ddl: str, text: Column
) -> Column:
    """Apply `func` to each text's UTF-8 bytes (empty for null) and return the result as a struct."""

    def process_chunk(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(func, as_bytes(texts)), strict=True))

    return apply_per_chunk(process_chunk, schema_ddl, text.cast("binary"))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, replacing nulls with empty bytes."""
    return texts.fill_null(b"").to_pylist()


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each binary value or list, or 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_slices(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An item over `max_size` gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        size_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = min(max(size_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end
