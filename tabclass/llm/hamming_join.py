"""Link 64-bit fingerprints within Hamming distance d, using a grid join on segment bit counts.

Each fingerprint is embedded as the number of set bits in each of its segments. A differing bit
changes one count by at most one, so the Manhattan distance between embeddings is a lower bound on
the Hamming distance. The coordinates are partitioned across d // 2 + 1 grids of unit cells, so
points within d fall in the same or adjacent cells of at least one grid. These candidate pairs are
filtered by the lower bound and then verified exactly. Skewed cells are first split by finer grids.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tabclass.llm.batches import bounded_slices, value_lengths, lengths_to_offsets
from tabclass.llm.components import spanning_forest_edges
from tabclass.llm.expressions import quotient
from tabclass.llm.frames import bloom_inner_join
from tabclass.runtime import stored

FINGERPRINT_BITS = 64

_TILE = 256
_CROWD = 512
_COMPARISONS_PER_BATCH = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return edges (`left`, `right`) spanning each connected component of similar `fingerprint`s.

    Each task reduces its matches to a spanning forest, which avoids emitting every pair in a large
    cluster of near-duplicates. Wider segments give fewer, larger cells and the same result.
    """
    n_grids = max_distance // 2 + 1
    if (
        segment_bits not in (2, 4, 8, 16)
        or not 1 <= n_grids <= FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError(
            "expected segments of 2, 4, 8 or 16 bits, and a distance that they cover"
        )
    points = fingerprints.select("fingerprint").distinct()
    points = stored(
        points.withColumn("counts", _unary_embedding(col("fingerprint"), segment_bits))
    )
    tiles = _tiles(
        _filter_colliding_probes(
            _generate_probes(points, n_grids, segment_bits), max_distance
        )
    )
    find_edges = functools.partial(_find_tile_edges, max_distance=max_distance)
    return tiles.mapInArrow(find_edges, "left long, right long")


def _unary_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its bit count.

    The Manhattan distance between two embeddings is then the bit count of their XOR.
    """
    one, segments = lit(1).cast("long"), []
    for offset in range(0, FINGERPRINT_BITS, segment_bits):
        count = bit_count(
            shiftright(fingerprint, offset).bitwiseAND(2**segment_bits - 1)
        )
        segments.append(shiftleft(call_function("shiftleft", one, count) - 1, offset))
    return functools.reduce(lambda acc, segment: acc.bitwiseOR(segment), segments)


def _generate_probes(points: DataFrame, n_grids: int, segment_bits: int) -> DataFrame:
    """Emit each `point` for its own `cell` and the next cell along each axis, in every grid.

    Probing in one direction is enough, since the lower of two adjacent points probes the higher.
    """
    offsets = range(0, FINGERPRINT_BITS, segment_bits)
    segment_mask = 2**segment_bits - 1
    probe_masks = []
    for grid in range(n_grids):
        axes = _signed_long_literal(
            sum(segment_mask << offset for offset in offsets[grid::n_grids])
        )
        for axis in (0, *(segment_mask << offset for offset in offsets[grid::n_grids])):
            probe_masks.append(
                struct(axes.alias("axes"), _signed_long_literal(axis).alias("axis"))
            )

    counts, axis = col("counts"), col("axis")
    lowest_bit = axis.bitwiseAND(bitwise_not(shiftleft(axis, 1)))
    incremented = counts.bitwiseOR(
        shiftleft(counts, 1).bitwiseOR(lowest_bit).bitwiseAND(axis)
    )
    return (
        points.select("*", inline(array(*probe_masks)))
        .filter((axis == 0) | (incremented != counts))
        .select(
            struct("fingerprint", "counts").alias("point"),
            xxhash64("axes", incremented.bitwiseAND(col("axes"))).alias("cell"),
            (axis == 0).alias("is_home"),
        )
    )


def _filter_colliding_probes(visits: DataFrame, max_distance: int) -> DataFrame:
    """Keep probes that hit another point, adding their cell's `n_residents` and `n_visitors`."""
    cells = _shared_cells(visits)
    is_skewed = col("n_residents").cast("double") * col("n_visitors") > _CROWD**2
    collisions = bloom_inner_join(visits, cells, "cell")
    if cells.filter(is_skewed).isEmpty():
        return collisions
    refined = stored(_refine_probes(collisions.filter(is_skewed), max_distance))
    return collisions.filter(~is_skewed).unionByName(
        bloom_inner_join(refined, _shared_cells(refined), "cell")
    )


def _shared_cells(visits: DataFrame) -> DataFrame:
    return stored(
        visits.groupBy("cell")
        .agg(count_if("is_home").alias("n_residents"), F.count("*").alias("n_visitors"))
        .filter("n_residents > 0 AND n_visitors > 1")
    )


def _refine_probes(visits: DataFrame, max_distance: int) -> DataFrame:
    """Assign each probe to a subcell in each of d + 1 grids with single-bit segments.

    The grids use disjoint bits, so points within distance d match exactly in at least one. Bits are
    assigned round-robin with a rotating offset, so every grid gets some bits that the coarse cell
    does not constrain.
    """
    n_grids = max_distance + 1
    grid_masks = [0] * n_grids
    for bit in range(FINGERPRINT_BITS):
        grid_masks[sum(divmod(bit, n_grids)) % n_grids] |= 1 << bit
    subcell = xxhash64("cell", "axes", col("point.fingerprint").bitwiseAND(col("axes")))
    exploded = visits.withColumn(
        "axes", explode(array(*map(_signed_long_literal, grid_masks)))
    )
    return exploded.select("point", subcell.alias("cell"), "is_home")


def _signed_long_literal(bits: int) -> Column:
    return lit(int(np.uint64(bits).astype(np.int64))).cast("long")


def _tiles(visits: DataFrame) -> DataFrame:
    """Split each cell into small tiles of its own points (`residents`) and probes (`visitors`)."""

    def get_assigned_tile(count_column: str) -> Column:
        return array(
            pmod(xxhash64("point"), quotient(col(count_column) - 1, _TILE) + 1)
        )

    def get_all_tiles(count_column: str) -> Column:
        return sequence(lit(0), quotient(col(count_column) - 1, _TILE))

    is_build_side = col("as_resident")
    tile_rows = when(is_build_side, get_assigned_tile("n_residents")).otherwise(
        get_all_tiles("n_residents")
    )
    tile_columns = when(is_build_side, get_all_tiles("n_visitors")).otherwise(
        get_assigned_tile("n_visitors")
    )
    join_sides = array_distinct(array(lit(False), "is_home"))
    return (
        visits.withColumn("as_resident", explode(join_sides))
        .withColumn("row", explode(tile_rows))
        .withColumn("column", explode(tile_columns))
        .groupBy("cell", "row", "column")
        .agg(
            collect_list(when(is_build_side, col("point"))).alias("residents"),
            collect_list(when(~is_build_side, col("point"))).alias("visitors"),
        )
        .select("residents", "visitors")
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = value_lengths(batch["residents"]) * value_lengths(
            batch["visitors"]
        )
        for chunk in bounded_slices(pair_counts, _COMPARISONS_PER_BATCH, len(batch)):
            pairs = _find_close_pairs(
                batch["residents"][chunk], batch["visitors"][chunk], max_distance
            )
            yield pa.record_batch(
                list(spanning_forest_edges(*pairs)), names=["left", "right"]
            )


def _find_close_pairs(
    build_points: pa.Array, probe_points: pa.Array, max_distance: int
) -> tuple:
    heights = value_lengths(build_points)
    widths = value_lengths(probe_points)
    tile_ids = np.repeat(np.arange(len(heights)), heights * widths)
    row, column = np.divmod(
        np.arange(len(tile_ids)) - lengths_to_offsets(heights * widths)[tile_ids],
        widths[tile_ids],
    )
    row = row + lengths_to_offsets(heights)[tile_ids]
    column = column + lengths_to_offsets(widths)[tile_ids]
    # Prefilter by the embeddings' Manhattan distance, then verify the exact Hamming distance.
    for field in ("counts", "fingerprint"):
        left = build_points.flatten().field(field).to_numpy()[row]
        right = probe_points.flatten().field(field).to_numpy()[column]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        row, column = row[is_close], column[is_close]
    return left[is_close], right[is_close]
