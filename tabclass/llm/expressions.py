"""Column expressions that process long strings and arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CODE_POINT_BYTES = 4

_BLOCK = 128
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def exclusive_scan(
    values: Column, zero: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the aggregate of all preceding elements at each index. `combine` must be associative.

    Appending to or slicing an array copies the whole array, so the scan runs in small blocks.
    """

    def compute_prefixes(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(aggregate(items, array(initial), append_prefix), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        def get_block(offset: Column) -> Column:
            indices = sequence(offset, least(offset + _BLOCK, size(items)) - 1)
            return transform(indices, lambda index: items[index])

        offsets = sequence(lit(0), size(items) - 1, lit(_BLOCK))
        return when(size(items) > 0, transform(offsets, get_block)).otherwise(array())

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, zero, combine))
        block_prefixes = bind(totals, lambda bound: compute_prefixes(bound, zero))
        return flatten(zip_with(blocks, block_prefixes, compute_prefixes))

    return bind(bind(values, split_into_blocks), scan_blocks)


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so the cost of a slice depends only on its length."""
    return encode(text, "UTF-32")


def utf32_length(encoded: Column) -> Column:
    """Return the number of code points in a value produced by `encode_utf32`."""
    return quotient(F.length(encoded), CODE_POINT_BYTES).cast("int")


def utf32_slice(encoded: Column, start: Column | int, length: Column | int) -> Column:
    """Return up to `length` code points from the zero-based offset `start`."""
    start_byte = (lit(start) * CODE_POINT_BYTES + 1).cast("int")
    return substring(encoded, start_byte, (lit(length) * CODE_POINT_BYTES).cast("int"))


def decode_utf32(encoded: Column) -> Column:
    """Decode the output of `encode_utf32`, prepending a BOM to preserve any leading U+FEFF."""
    return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each regex match.

    Offsets are zero-based and count code points; `end` is exclusive. The pattern must not produce
    empty matches.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = bind(
            strides,
            lambda bound: zip_with(exclusive_scan(bound, lit(0), _add), bound, _add),
        )
        return when(size(matches) > 0, zip_with(matches, ends, _match_span)).otherwise(
            array()
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), compute_spans)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _match_span(match: Column, end: Column) -> Column:
    return struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")
    )
