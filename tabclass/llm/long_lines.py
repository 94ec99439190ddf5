"""Edit-distance join for long lines, whose high thresholds make probing by segment number costly.

A line with an edit threshold of t is split into more than t fixed-width segments, and the t + k
rarest are indexed. Any line within t edits contains k of them unchanged, at nearly the same offset
from its midpoint. Probing every substring of that width therefore finds all matches, at a cost
linear in the line length. The index stores hashes; text is fetched only for pairs with k hits.

The full index would be several times the size of the text, so it is built and probed in partitions
by line length. Each partition fits in a Bloom filter and reuses the previous one's disk space.
Lines that share a passage would collide on each of its segments, so those buckets are merged. Hit
counts cannot filter such lines, so they are compared tile by tile without materialising pairs.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabclass.llm.edit_distance import is_within_distance
from tabclass.llm.expressions import encode_utf32, utf32_slice, quotient
from tabclass.llm.frames import MAX_SIFTED_KEYS, bloom_prefilter, bloom_inner_join
from tabclass.llm.segments import EditThreshold
from tabclass.operators.joins import is_broadcastable, lookup
from tabclass.runtime import new_work_folder, get_shuffle_partitions, stored

_BAND_RATIO = 1.01
_SAMPLED_SEGMENTS = 2_000_000
_MAX_AVOIDED_SEGMENTS = 1024
_MIN_PART_KEYS = 3_200_000
_PART_SHARE = 0.15
_MIN_BATCH_HITS = 3_000_000
# Searching one hit uses about as much disk space as indexing this many keys.
_KEYS_PER_HIT = 3
_SPARE_SEGMENTS_FOR_TWO_HITS = 4
_ZONES = 4
# Tables of hashes grow to about ten times their on-disk size when broadcast.
_MAX_BROADCAST_BYTES = 2 * 1024**2
_CROWD = 16
_PASSAGE_SUBSTRINGS = 12
_TILE = 64
_TEXT_TILE = 512
_FIRST_WAVE = 8
_WAVE_GROWTH = 32


class _LengthPartition(NamedTuple):
    """A range of line lengths, or one of its `n_shares` shards, and its indexed segment count."""

    shortest: int
    longest: int
    n_keys: int
    share: int = 0
    n_shares: int = 1


def find_similar_long_lines(
    occurrences: DataFrame, first_occurrences: DataFrame, threshold: EditThreshold
) -> list[DataFrame]:
    """Return DataFrames whose union has the first `place` of each line similar to an earlier one.

    `occurrences` has the hash `line`, `place` and `content` of lines with at least
    `threshold.long_chars` characters. `first_occurrences` has the first `place` of each `line`.
    """
    n_chars = occurrences.agg(F.sum(F.length("content"))).first()[0]
    if not n_chars:
        return []
    # IDs increase with corpus position, so the index alone determines which line comes first.
    ids = first_occurrences.orderBy("place").select(
        "line", monotonically_increasing_id().alias("id")
    )
    lines = _distinct_lines(occurrences, n_chars, threshold)
    lines = stored(lines.join(stored(ids).hint("merge"), "line").drop("line"))
    folder = new_work_folder(lines.sparkSession, "search")
    return [
        matches
        for hits in _hit_batches(lines, threshold)
        for matches in _search(hits, lines, threshold, folder)
    ]


def _max_edits(length: Column, threshold: EditThreshold) -> Column:
    return threshold.edits(threshold.length_class(length))


def _required_hits(length: Column, threshold: EditThreshold) -> Column:
    """Return how many indexed segments a match must contain. Two rule out most false positives."""
    n_spare = quotient(length, threshold.long_width) - _max_edits(length, threshold)
    return when(n_spare >= _SPARE_SEGMENTS_FOR_TWO_HITS, 2).otherwise(1)


def _n_indexed_segments(threshold: EditThreshold) -> Column:
    return _max_edits(col("length"), threshold) + _required_hits(
        col("length"), threshold
    )


def _explode_substrings(lines: DataFrame, width: int, step: int) -> DataFrame:
    """Return one row per substring with its `start` and hash `gram`, dropping the line content."""
    starts = explode(sequence(lit(0), col("length") - width, lit(step)))
    return (
        lines.withColumn("code", encode_utf32(col("content")))
        .withColumn("start", starts)
        .withColumn("gram", xxhash64(utf32_slice(col("code"), col("start"), width)))
        .drop("content", "code")
    )


def _distinct_lines(
    occurrences: DataFrame, n_chars: int, threshold: EditThreshold
) -> DataFrame:
    """Deduplicate lines and choose which of their segments to index.

    Segments before `end` are indexed, except for the frequent ones listed in `avoided`. Any choice
    of segments finds every match, so it is safe to estimate frequencies from a sample.
    """
    width = threshold.long_width
    length = col("length")
    lines = (
        occurrences.groupBy("line")
        .agg(F.min(struct("place", "content")).alias("first"))
        .select("line", "first.*", F.length("first.content").alias("length"))
    )
    stride = math.ceil(n_chars / width / _SAMPLED_SEGMENTS)
    sample = lines.filter(pmod(xxhash64("line"), stride) == 0)
    frequent_grams = stored(
        _explode_substrings(sample, width, width)
        .groupBy("gram")
        .count()
        .filter("count > 1")
    )
    frequent_by_line = (
        _explode_substrings(lines, width, width)
        .join(broadcast(frequent_grams), "gram")
        .groupBy("line")
        .agg(
            sort_array(collect_list(struct("count", "start")), asc=False).alias(
                "common"
            )
        )
    )
    n_spare = least(
        quotient(length, width) - _n_indexed_segments(threshold),
        lit(_MAX_AVOIDED_SEGMENTS),
    )
    excluded_starts = coalesce(F.slice("common.start", 1, n_spare.cast("int")), array())
    return (
        lines.join(frequent_by_line.hint("merge"), "line", "left")
        .select("line", "place", "content", "length", excluded_starts.alias("avoided"))
        .withColumn("end", (_n_indexed_segments(threshold) + F.size("avoided")) * width)
    )


def _plan_partitions(
    bands: list[_LengthPartition], max_keys: int
) -> list[_LengthPartition]:
    """Merge adjacent length bands and split oversized ones into partitions of about `max_keys`."""
    merged = bands[:1]
    for band in bands[1:]:
        n_keys = merged[-1].n_keys + band.n_keys
        if n_keys <= max_keys:
            merged[-1] = _LengthPartition(merged[-1].shortest, band.longest, n_keys)
        else:
            merged.append(band)
    partitions = []
    for band in merged:
        n = math.ceil(band.n_keys / max_keys)
        partitions += [
            _LengthPartition(band.shortest, band.longest, band.n_keys // n, i, n)
            for i in range(n)
        ]
    return partitions


def _hit_batches(lines: DataFrame, threshold: EditThreshold) -> Iterator[DataFrame]:
    """Yield all hits in roughly partition-sized batches. Each batch overwrites the previous one."""
    by_band = lines.groupBy(floor(log(_BAND_RATIO, "length")))
    band_stats = by_band.agg(
        F.min("length"), F.max("length"), F.sum(_n_indexed_segments(threshold))
    )
    bands = sorted(_LengthPartition(*row[1:]) for row in band_stats.collect())
    target_keys = int(sum(band.n_keys for band in bands) * _PART_SHARE)
    max_keys = min(MAX_SIFTED_KEYS, max(_MIN_PART_KEYS, target_keys))
    folder = new_work_folder(lines.sparkSession, "index")
    batch = []
    n_hits = 0
    partitions = _plan_partitions(bands, max_keys)
    for part in partitions:
        batch.append(
            stored(_hits(lines, part, threshold, folder), f"{folder}/hits-{len(batch)}")
        )
        n_hits += batch[-1].count()
        if (
            n_hits > max(_MIN_BATCH_HITS, max_keys // _KEYS_PER_HIT)
            or part == partitions[-1]
        ):
            yield functools.reduce(DataFrame.union, batch)
            batch, n_hits = [], 0


def _hits(
    lines: DataFrame, part: _LengthPartition, threshold: EditThreshold, folder: str
) -> DataFrame:
    """Return the `first` and `last` offset and `n_segments` for each line and shared `bucket`.

    Offsets are in half characters from the line's midpoint, so an edit shifts them by at most 1.
    A bucket's `size` is the number of segments indexed in it for this partition; a merged bucket
    takes the size of its largest source. `n_substrings` also counts the line's probes. See
    `_with_primary_buckets` for the other columns.
    """
    width = threshold.long_width
    length = col("length")
    start = col("start")
    shortest = lit(part.shortest)
    longest = lit(part.longest)
    in_partition = length.between(shortest, longest)
    in_partition &= pmod(xxhash64("id", "length"), part.n_shares) == part.share
    length_bounds = shortest - _max_edits(shortest, threshold), longest + _max_edits(
        longest, threshold
    )
    probe_lines = lines.filter(length.between(*length_bounds))
    probe_lines = probe_lines.withColumn(
        "end", when(in_partition, col("end")).otherwise(0)
    )
    is_segment = (
        (start % width == 0) & (start < col("end")) & ~array_contains("avoided", start)
    )
    segments = _explode_substrings(lines.filter(in_partition), width, width).filter(
        is_segment
    )
    probes = _filter_by_position(
        _explode_substrings(probe_lines, width, 1), segments, part.n_keys, threshold
    )
    entry_columns = (2 * start - length).alias("offset"), is_segment.alias("is_segment")
    entries = stored(
        probes.select("id", "length", "gram", *entry_columns), f"{folder}/entries"
    )

    shared_grams = stored(_shared_grams(entries, threshold), f"{folder}/shared")
    if not is_broadcastable(shared_grams, _MAX_BROADCAST_BYTES):
        entries = stored(
            bloom_prefilter(entries, shared_grams, "gram", shared_grams.count()),
            f"{folder}/sifted",
        )
    matched_entries = (
        _join_bucket_sizes(entries, shared_grams, "gram")
        .filter("offset BETWEEN min_offset AND max_offset")
        .filter("length BETWEEN min_length AND max_length AND id >= earliest")
    )
    bucket = xxhash64("gram", shortest, lit(part.share)).alias("bucket")
    return _with_primary_buckets(
        _merge_hot_grams(matched_entries, entries, shared_grams, folder)
        .repartition("id")
        .groupBy("id", "length", bucket, "size")
        .agg(
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
            count_if("is_segment").alias("n_segments"),
            count("*").alias("n_substrings"),
        ),
        threshold,
    )


def _shared_grams(entries: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return each `gram` that a later line may contain within range of one of its `size` segments.

    The other columns give those segments' offset and length bounds and their `earliest` line.
    Most substrings that two lines share by chance fail one of these three bounds.
    """
    is_segment = col("is_segment")
    size = count_if("is_segment")
    edits = _max_edits(col("length"), threshold)
    earliest = F.min(when(is_segment, col("id")))
    tolerance = F.max(when(is_segment, edits))
    bounds = []
    probes_in_range = lit(True)
    segments_in_range = size == 2
    for name in ("offset", "length"):
        indexed = when(is_segment, col(name))
        probed = when(~is_segment, col(name))
        low = F.min(indexed) - tolerance
        high = F.max(indexed) + tolerance
        bounds += [low.alias(f"min_{name}"), high.alias(f"max_{name}")]
        probes_in_range &= (F.max(probed) >= low) & (F.min(probed) <= high)
        segments_in_range &= F.max(indexed) - F.min(indexed) <= tolerance
    is_shared = (earliest < F.max("id")) & (
        (size > 2) | segments_in_range | probes_in_range
    )
    return (
        entries.groupBy("gram")
        .agg(
            size.alias("size"),
            earliest.alias("earliest"),
            *bounds,
            is_shared.alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )


def _with_primary_buckets(hits: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Add each line's primary bucket as `home`: its hit in its largest hot passage bucket, if any.

    `is_resident` is true if hot passages alone give the line the hits required for a match.
    """
    is_hot_passage = (col("size") > _CROWD) & (
        col("n_substrings") >= _PASSAGE_SUBSTRINGS
    )
    line_window = Window.partitionBy("id")
    primary_bucket = F.max(
        when(is_hot_passage, struct("size", "bucket", "first", "last"))
    ).over(line_window)
    n_segments = F.sum(when(is_hot_passage, col("n_segments")).otherwise(0)).over(
        line_window
    )
    has_required_hits = n_segments >= _required_hits(col("length"), threshold)
    return hits.withColumns({"home": primary_bucket, "is_resident": has_required_hits})


def _merge_hot_grams(
    matched_entries: DataFrame, entries: DataFrame, shared_grams: DataFrame, folder: str
) -> DataFrame:
    """Assign a common `gram` and `size` to hot substrings that occur in nearly the same lines.

    Substrings are clustered by two MinHashes of their line IDs. Offsets are rebased on each
    substring's position in a reference line, making them equal along a passage. Merging never
    drops a hit.
    """
    hot_grams = shared_grams.filter(col("size") > _CROWD).select("gram", "size")
    if hot_grams.isEmpty():
        return matched_entries
    packed_hash_offset = (
        shiftleft(F.hash("id").cast("long"), 32) + 2**31 + col("offset")
    )
    cluster_id = xxhash64(
        shiftright(F.min(packed_hash_offset), 32), F.min(xxhash64("id"))
    )
    base_offset = pmod(F.min(packed_hash_offset), 2**32) - 2**31
    clusters = (
        _join_bucket_sizes(entries, stored(hot_grams, f"{folder}/crowded"), "gram")
        .groupBy("gram", "size")
        .agg(cluster_id.alias("crowd"), base_offset.alias("origin"))
        .withColumn("largest", F.max("size").over(Window.partitionBy("crowd")))
        .drop("size")
    )
    merged_columns = {
        "gram": coalesce("crowd", "gram"),
        "size": coalesce("largest", "size"),
        "offset": col("offset") - zeroifnull("origin"),
    }
    clusters = stored(clusters, f"{folder}/crowds")
    return lookup(
        matched_entries, clusters, ["gram"], _MAX_BROADCAST_BYTES
    ).withColumns(merged_columns)


def _filter_by_position(
    substrings: DataFrame,
    segments: DataFrame,
    n_segments: int,
    threshold: EditThreshold,
) -> DataFrame:
    """Keep substrings equal to a segment that edits could shift into their zone.

    The Bloom filter also admits a few false positives. Zones are equal fractions of a line. A
    segment shifts farthest when the edits are all insertions or all deletions on one side of it,
    and even then it rarely spans more than two zones.
    """
    start = col("start").cast("long")
    length = col("length")
    edits = _max_edits(length, threshold)

    def get_zone(before: Column | int = 0, after: Column | int = 0) -> Column:
        return quotient(_ZONES * (start + before), length + before + after)

    shifted = (
        get_zone(before=edits),
        get_zone(before=-edits),
        get_zone(after=edits),
        get_zone(after=-edits),
    )
    zones = sequence(least(*shifted), least(greatest(*shifted), lit(_ZONES - 1)))
    key = col("gram").bitwiseXOR(col("zone"))
    keyed_segments = segments.withColumn("zone", explode(zones)).withColumn("key", key)
    keyed_substrings = substrings.withColumn("zone", get_zone()).withColumn("key", key)
    return bloom_prefilter(
        keyed_substrings, keyed_segments, "key", 2 * n_segments
    ).drop("zone", "key")


def _join_bucket_sizes(df: DataFrame, buckets: DataFrame, key: str) -> DataFrame:
    """Inner-join to stored buckets. Most rows match, so a prefiltered copy would waste disk."""
    return lookup(df, buckets, [key], _MAX_BROADCAST_BYTES).filter("size IS NOT NULL")


def _search(
    hits: DataFrame, lines: DataFrame, threshold: EditThreshold, folder: str
) -> list[DataFrame]:
    """Return DataFrames with the `place` of each line that matches an earlier one in these buckets.

    One match per line is enough, so each round searches a growing number of bucket members, and
    large near-duplicate clusters finish early. Each round reuses the previous one's disk space.
    """
    index = hits.filter("n_segments > 0").withColumn(
        "home", expr("if(is_resident, home, NULL)")
    )
    index = index.drop("size", "n_substrings", "is_resident")
    probes = hits.filter(col("size") > least("n_segments", lit(_CROWD)))
    probes = probes.drop("n_segments", "is_resident")
    is_close = is_within_distance(
        col("line.content"), col("other.content"), _max_pair_edits(threshold)
    )
    pending = probes.groupBy("id").agg(F.max("size").alias("largest"))
    results, active_probes, low = [], probes, 0
    while not pending.isEmpty():
        high = max(low * _WAVE_GROWTH, _FIRST_WAVE)
        pairs = stored(
            _find_candidate_pairs(active_probes, index, low, high, threshold, folder),
            f"{folder}/pairs",
        )
        matched = stored(_verified(pairs, lines, is_close, folder))
        members = hits.filter(
            col("is_resident") & _hash_rank("home.size").between(low, high - 1)
        )
        if not members.isEmpty():
            is_match = when(
                _is_primary_bucket_pair(threshold) & _is_candidate_pair(threshold),
                is_close,
            )
            primary_matches = _verify_in_primary_buckets(
                active_probes, members, lines, is_match, folder
            )
            matched = matched.union(stored(primary_matches))
        results.append(matched.select("place"))
        pending = stored(
            pending.filter(col("largest") > high).join(matched, "id", "left_anti")
        )
        active_probes = bloom_inner_join(probes, pending.select("id"), "id")
        low = high
    return results


def _max_pair_edits(threshold: EditThreshold) -> Column:
    return _max_edits(least("line.length", "other.length"), threshold)


def _is_candidate_pair(threshold: EditThreshold) -> Column:
    length_diff = expr("abs(line.length - other.length)")
    return expr("other.id < line.id") & (length_diff <= _max_pair_edits(threshold))


def _offset_gap(line: str, other: str) -> Column:
    return expr(f"greatest({line}.first - {other}.last, {other}.first - {line}.last)")


def _is_primary_bucket_pair(threshold: EditThreshold) -> Column:
    """Check whether a pair goes to `_verify_in_primary_buckets`, not `_find_candidate_pairs`."""
    is_aligned = _offset_gap("line.home", "other.home") <= _max_pair_edits(threshold)
    return coalesce(
        expr("line.home.bucket = other.home.bucket") & is_aligned, lit(False)
    )


def _hash_rank(size: str) -> Column:
    return floor(pmod(xxhash64("id"), 2**32) / 2**32 * col(size))


def _find_candidate_pairs(
    hits: DataFrame,
    index: DataFrame,
    low: int,
    high: int,
    threshold: EditThreshold,
    folder: str,
) -> DataFrame:
    """Return new candidate pairs of probe line `seeker` and indexed line `id` ranked below `high`.

    A pair is skipped if ranks below `low` already gave it the required hits. A line has the same
    hash rank in all buckets of equal size, so near-duplicates pair with few distinct lines.
    """
    n_tiles = (quotient(count("*") - 1, _TILE) + 1).alias("n_tiles")
    tiles = stored(hits.groupBy("bucket", "size").agg(n_tiles), f"{folder}/tiles")
    rank = _hash_rank("size")
    probes = _join_bucket_sizes(hits.drop("size"), tiles, "bucket")
    probes = probes.withColumn("tile", pmod(xxhash64("id", "bucket"), col("n_tiles")))
    members = _join_bucket_sizes(index, tiles, "bucket").filter(rank < high)
    members = members.withColumn(
        "n_old", when(rank < low, col("n_segments")).otherwise(0)
    )
    members = members.withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))
    join_keys = ["bucket", "tile"]
    is_aligned = _offset_gap("line", "other") <= _max_pair_edits(threshold)
    required_hits = _required_hits(col("other.length"), threshold).alias("needed")
    return (
        _repartition_for_join(probes, join_keys, "line")
        .join(_repartition_for_join(members, join_keys, "other"), join_keys)
        .filter(
            _is_candidate_pair(threshold)
            & is_aligned
            & ~_is_primary_bucket_pair(threshold)
        )
        .groupBy(col("line.id").alias("seeker"), "other.id", required_hits)
        .agg(
            F.sum(least("n_segments", "n_substrings")).alias("n_met"),
            F.sum(least("n_old", "n_substrings")).alias("n_old"),
        )
        .filter("n_met >= needed AND n_old < needed")
        .select("seeker", "id")
    )


def _fetch_lines(line_ids: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Fetch and materialise lines by `id`, overwriting the previous call's output."""
    texts = lines.select("id", "place", "content", "length")
    distinct_ids = line_ids.select("id").distinct()
    return stored(
        bloom_inner_join(texts, stored(distinct_ids, f"{folder}/ids"), "id"),
        f"{folder}/met",
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, is_close: Column, folder: str
) -> DataFrame:
    """Return `id` and `place` of probes that match an earlier line, stopping at the first match."""
    pair_lines = _fetch_lines(
        pairs.select(explode(array("seeker", "id")).alias("id")), lines, folder
    )
    candidates = lookup(pairs, pair_lines, ["id"], _MAX_BROADCAST_BYTES)
    conditions = [col("line.id") == col("other.seeker"), is_close]
    return (
        _repartition_for_join(pair_lines, ["id"], "line")
        .join(
            _repartition_for_join(candidates, ["seeker"], "other"),
            conditions,
            "left_semi",
        )
        .select("id", "place")
    )


def _verify_in_primary_buckets(
    probes: DataFrame,
    members: DataFrame,
    lines: DataFrame,
    is_match: Column,
    folder: str,
) -> DataFrame:
    """Return the `id` and `place` of probe lines that match a member of their primary bucket.

    Both sides are split into tiles to spread a skewed bucket across many tasks. The semi-join
    stops at each line's first match and does not materialise pairs.
    """

    def select_side(hits: DataFrame, name: str) -> DataFrame:
        primary_hits = hits.filter("bucket = home.bucket")
        return primary_hits.select("id", "bucket", "home", lit(name).alias("side"))

    def count_tiles(name: str) -> Column:
        return ceil(count_if(col("side") == name) / _TEXT_TILE).alias(f"n_{name}_tiles")

    sides = select_side(probes, "line").union(select_side(members, "other"))
    tiles = sides.groupBy("bucket", "home.size").agg(
        count_tiles("line"), count_tiles("other")
    )
    tiles = stored(
        tiles.filter("n_line_tiles > 0 AND n_other_tiles > 0"), f"{folder}/home-tiles"
    )
    sides = _join_bucket_sizes(sides, tiles, "bucket")
    bucket_lines = lookup(
        sides, _fetch_lines(sides, lines, folder), ["id"], _MAX_BROADCAST_BYTES
    )
    bucket_lines, join_keys = stored(bucket_lines, f"{folder}/crowds"), [
        "bucket",
        "line_tile",
        "other_tile",
    ]

    def tile_side(name: str, opposite: str) -> DataFrame:
        salt = pmod(xxhash64("id", "bucket"), col(f"n_{name}_tiles"))
        opposite_salts = explode(sequence(lit(0), col(f"n_{opposite}_tiles") - 1))
        salted = bucket_lines.filter(col("side") == name).withColumn(
            f"{name}_tile", salt
        )
        return _repartition_for_join(
            salted.withColumn(f"{opposite}_tile", opposite_salts), join_keys, name
        )

    same_tile = [col(f"line.{key}") == col(f"other.{key}") for key in join_keys]
    return (
        tile_side("line", "other")
        .join(tile_side("other", "line"), [*same_tile, is_match], "left_semi")
        .select("id", "place")
        .distinct()
    )


def _repartition_for_join(df: DataFrame, join_keys: list[str], name: str) -> DataFrame:
    """Prevent broadcasting and partition coalescing, as the rows are few but costly to process."""
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        .hint("merge")
        .alias(name)
    )
