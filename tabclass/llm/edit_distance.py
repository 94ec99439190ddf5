"""Bounded Levenshtein distance in Spark SQL, using Hyyrö's banded Myers algorithm."""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    call_function,
    concat,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tabclass.llm.expressions import (
    CODE_POINT_BYTES,
    bind,
    utf32_length,
    encode_utf32,
    utf32_slice,
    decode_utf32,
)

MAX_LIMIT = 30

_PADDING_CHAR = b"\xff" * CODE_POINT_BYTES
_NARROW_BAND_LIMIT = 3
_TRIM_THRESHOLD_BYTES = 1000
_LARGE_TEXT_BYTES = 10_000


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance over code points, capped at `limit + 1`.

    The common prefix and suffix are stripped first. Only the `2 * limit + 1` diagonals around the
    main diagonal are computed, packed into a bit vector. Returns null if either input is null.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"expected a limit between 0 and {MAX_LIMIT}")

    def compute_distance(pair: Column) -> Column:
        length_diff = F.abs(utf32_length(pair.left) - utf32_length(pair.right))
        distance = bind(
            _strip_common_affixes(pair),
            lambda trimmed: _banded_distance(trimmed, limit),
        )
        return when(length_diff > limit, limit + 1).when(length_diff <= limit, distance)

    return bind(_pair(encode_utf32(left), encode_utf32(right)), compute_distance)


def is_within_distance(left: Column, right: Column, limit: Column) -> Column:
    """Check whether two strings are at most `limit` edits apart, with no upper bound on `limit`.

    Small limits use the bit-parallel algorithm and larger ones use Spark's banded `levenshtein`.
    The latter takes quadratic time, so long strings have their common prefix and suffix stripped,
    and very long strings try the bit-parallel algorithm first.
    """

    def check_levenshtein(first: Column, second: Column) -> Column:
        return call_function("levenshtein", first, second, limit) >= 0

    is_narrow = limit <= _NARROW_BAND_LIMIT
    n_bytes = octet_length(left)
    narrow_distance = when(
        is_narrow | (n_bytes > _LARGE_TEXT_BYTES),
        edit_distance(left, right, _NARROW_BAND_LIMIT),
    )
    trimmed = bind(
        _pair(encode_utf32(left), encode_utf32(right)), _strip_common_affixes
    )
    is_trimmed_match = bind(
        trimmed,
        lambda pair: check_levenshtein(
            decode_utf32(pair.left), decode_utf32(pair.right)
        ),
    )
    return (
        when(narrow_distance <= least(limit, lit(_NARROW_BAND_LIMIT)), True)
        .when(is_narrow, False)
        .when(n_bytes > _TRIM_THRESHOLD_BYTES, is_trimmed_match)
        .otherwise(check_levenshtein(left, right))
    )


def _pair(left: Column, right: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"))


def _strip_common_affixes(pair: Column) -> Column:
    def get_prefix(encoded: Column, n: Column) -> Column:
        return utf32_slice(encoded, 0, n)

    def get_suffix(encoded: Column, n: Column) -> Column:
        return utf32_slice(encoded, utf32_length(encoded) - n, n)

    return bind(
        _strip_common_end(pair, get_prefix, get_suffix),
        lambda rest: _strip_common_end(rest, get_suffix, get_prefix),
    )


def _strip_common_end(pair: Column, get_affix, get_remainder) -> Column:
    """Strip the common prefix or suffix from both strings, finding its length by binary search."""
    max_affix_length = least(utf32_length(pair.left), utf32_length(pair.right))

    def extend_affix(affix_length: Column, bit: Column) -> Column:
        n = affix_length + call_function("shiftleft", lit(1), bit)
        is_shared = (n <= max_affix_length) & (
            get_affix(pair.left, n) == get_affix(pair.right, n)
        )
        return when(is_shared, n).otherwise(affix_length)

    def strip_affix(affix_length: Column) -> Column:
        sides = (pair.left, pair.right)
        return _pair(
            *[
                get_remainder(encoded, utf32_length(encoded) - affix_length)
                for encoded in sides
            ]
        )

    bits = sequence(log2(max_affix_length + 1).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), extend_affix, strip_affix)


def _banded_distance(pair: Column, limit: int) -> Column:
    """Compute the banded edit distance, one matrix column per character of `right`.

    In column j, bit t of a vector represents row j - limit + t of `left`. `rises` and `falls` are
    the +1 and -1 vertical deltas (VP and VN in Myers' algorithm). The distance is tracked along the
    diagonal that ends in the last cell, on which it never decreases.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    padding_mask = (1 << limit) - 1
    n_columns = utf32_length(pair.right)
    diagonal = utf32_length(pair.left) - n_columns

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        vp = vp.cast("long").alias("rises")
        vn = vn.cast("long").alias("falls")
        return struct(vp, vn, distance.cast("int").alias("distance"))

    def bitwise_nor(first: Column, second: Column) -> Column:
        return first.bitwiseOR(second).bitwiseXOR(band_mask)

    def compute_diagonal_zeros(state: Column, match_mask: Column) -> Column:
        carried = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carried.bitwiseOR(match_mask).bitwiseOR(state.falls).bitwiseAND(band_mask)
        )

    def advance_state(state: Column, diagonal_zeros: Column) -> Column:
        hp = state.falls.bitwiseOR(bitwise_nor(diagonal_zeros, state.rises))
        hn = diagonal_zeros.bitwiseAND(state.rises)
        shifted_zeros = shiftright(diagonal_zeros, 1)
        distance = state.distance + 1 - bit_get(diagonal_zeros, diagonal + limit)
        vp = hn.bitwiseOR(bitwise_nor(shifted_zeros, hp))
        return make_state(vp, shifted_zeros.bitwiseAND(hp), distance)

    def scan_columns(padded: Column) -> Column:
        def build_match_mask(position: Column, character: Column) -> Column:
            bits = [
                shiftleft(
                    (utf32_slice(padded, position + t, 1) == character).cast("long"), t
                )
                for t in range(2 * limit + 1)
            ]
            return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

        def step(state: Column, position: Column) -> Column:
            match_mask = bind(
                utf32_slice(pair.right, position, 1),
                lambda c: build_match_mask(position, c),
            )
            diagonal_zeros = bind(
                match_mask, lambda bits: compute_diagonal_zeros(state, bits)
            )
            next_state = bind(diagonal_zeros, lambda bits: advance_state(state, bits))
            return when(state.distance > limit, state).otherwise(next_state)

        initial_state = make_state(
            lit(band_mask ^ padding_mask), lit(padding_mask), F.abs(diagonal)
        )
        return aggregate(sequence(lit(0), n_columns - 1), initial_state, step).distance

    padded = concat(lit(_PADDING_CHAR * limit), pair.left)
    return when(n_columns == 0, diagonal).otherwise(bind(padded, scan_columns))
