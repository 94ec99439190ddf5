"""Substring index for the edit-distance join.

If two lines are within edit distance t and the shorter is split into t + 1 segments, the other
contains at least one segment unchanged (Li et al., Pass-Join). For some such segment i, at most i
edits precede it and at most t - i follow it, which leaves few candidate positions. Each line
indexes its own segments in buckets by length, and probes the buckets of the substrings at those
positions. The number of positions is quadratic in t, so lines with a high edit threshold are
handled by `long_lines`.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    col,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tabclass.llm.expressions import (
    bind,
    utf32_length,
    encode_utf32,
    utf32_slice,
    quotient,
)
from tabclass.operators.joins import lookup
from tabclass.runtime import stored

_GRAM_SIZE = 3
_MAX_SHORT_EDITS = 7


@dataclass(frozen=True)
class EditThreshold:
    """An edit-distance threshold of one edit per `chars_per_edit` characters of the shorter line.

    Lines shorter than `chars_per_edit` must therefore match exactly, since a few edits can turn any
    short line into any other. The threshold grows with line length unless capped by `max_edits`.
    """

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if self.max_edits is not None and self.max_edits < 0:
            raise ValueError("expected max_edits >= 0, or None")
        if self.chars_per_edit < (1 if self.max_edits == 0 else 2):
            raise ValueError("expected more than one character per edit")

    @property
    def short_edits(self) -> int:
        """The maximum edit distance covered by the index keyed on segment number."""
        limit = min(_MAX_SHORT_EDITS, self.chars_per_edit - 1)
        return limit if self.max_edits is None else min(limit, self.max_edits)

    @property
    def long_chars(self) -> int | None:
        """The minimum line length that allows more than `short_edits` edits, or None."""
        if self.max_edits == self.short_edits:
            return None
        return (self.short_edits + 1) * self.chars_per_edit

    @property
    def long_width(self) -> int:
        """The segment width for long lines, giving about a third more segments than edits."""
        return 3 * self.chars_per_edit // 4

    def length_class(self, length: Column) -> Column:
        """Return the length class, which determines a line's edit threshold and segment layout."""
        return quotient(length, self.chars_per_edit).cast("int")

    def edits(self, length_class: Column) -> Column:
        """Return the maximum edit distance when the shorter line is in `length_class`."""
        if self.max_edits is None:
            return length_class
        return least(length_class, lit(self.max_edits))


def segments_and_probes(
    utf32: Column, threshold: EditThreshold
) -> tuple[Column, Column]:
    """Return the buckets of a line's own segments, and the others to probe for shorter matches."""
    length = utf32_length(utf32)
    line_class = threshold.length_class(length)
    # A line near the lower end of its class can also match the longest lines of the class below.
    can_match_lower = (
        threshold.length_class(length - threshold.edits(line_class - 1)) < line_class
    )
    lower_class = when(can_match_lower, line_class - 1).otherwise(0)

    def get_buckets(
        length_class: Column, shift_filter: Callable[[int], bool]
    ) -> Column:
        return bind(
            length_class,
            lambda bound: _uniform_segment_buckets(
                utf32, bound, threshold, shift_filter
            ),
        )

    probes = concat(
        get_buckets(line_class, lambda shift: shift != 0),
        get_buckets(lower_class, lambda shift: True),
    )
    return get_buckets(line_class, lambda shift: shift == 0), probes


def split_crowds(
    members: DataFrame, threshold: EditThreshold
) -> tuple[DataFrame, DataFrame]:
    """Split skewed buckets into sub-buckets where that at least halves the number of comparisons.

    Returns the re-bucketed members and the members of the buckets left unsplit.

    `members` has the columns `bucket`, `size`, `content`, `length`, `is_segment` and `is_open`
    (whether the line still needs a match). Skew arises when lines share a template. Since any
    segmentation finds every match, a skewed bucket is re-indexed using segments that each cover an
    equal share of its variable content.
    """
    length = col("length")
    shorter_length = explode(sequence(length - threshold.short_edits, length))
    splits = stored(_information_balanced_splits(members, threshold))
    entries = (
        lookup(
            members.withColumn("shorter", shorter_length), splits, ["bucket", "shorter"]
        )
        .withColumn("entry", explode(_buckets_at_splits()))
        .withColumnsRenamed({"bucket": "crowd"})
        .withColumn("bucket", col("entry.bucket"))
        .withColumn("is_segment", col("is_segment") & col("entry.is_own"))
        .drop("size")
    )
    size = F.count("*")
    cost = count_if("is_open").cast("double") * F.count("*")
    sub_buckets = stored(
        entries.groupBy("crowd", "bucket")
        .agg(
            size.alias("size"),
            cost.alias("work"),
            bool_or("is_segment").alias("is_indexed"),
        )
        .filter("size > 1 AND work > 0 AND is_indexed")
    )
    split_costs = sub_buckets.groupBy(col("crowd").alias("bucket")).agg(
        F.sum("work").alias("after")
    )
    unsplittable = stored(
        members.groupBy("bucket")
        .agg(cost.alias("before"))
        .join(split_costs, "bucket")
        .filter("2 * after > before")
    )
    new_buckets = lookup(
        sub_buckets, unsplittable.withColumnRenamed("bucket", "crowd"), ["crowd"]
    )
    new_buckets = stored(
        new_buckets.filter("before IS NULL").select("crowd", "bucket", "size")
    )
    split_df = lookup(entries, new_buckets, ["crowd", "bucket"]).filter(
        "size IS NOT NULL"
    )
    unsplit_df = lookup(members, unsplittable, ["bucket"]).filter("before IS NOT NULL")
    return stored(split_df.select(members.columns)), stored(
        unsplit_df.select(members.columns)
    )


def _uniform_segment_buckets(
    utf32: Column,
    length_class: Column,
    threshold: EditThreshold,
    shift_filter: Callable[[int], bool],
) -> Column:
    """Hash the substrings that could match a segment of a line in `length_class`.

    Only shifts accepted by `shift_filter` are included. The first half of the segments is aligned
    to the start of the line and the rest to its end, so segment i shifts by at most min(i, t - i).
    Characters beyond the class's minimum length fall between the halves. Class 0 (no edits
    allowed) and the long-line classes produce no buckets.
    """
    layouts = [
        [
            {"segment": i, "shift": shift}
            for i in range(t + 1)
            for shift in range(-min(i, t - i), min(i, t - i) + 1)
            if t > 0 and shift_filter(shift)
        ]
        for t in range(threshold.short_edits + 1)
    ]
    layouts = from_json(
        lit(json.dumps(layouts)), "array<array<struct<segment:int,shift:int>>>"
    )
    edits = threshold.edits(length_class)
    width = quotient(length_class * threshold.chars_per_edit, edits + 1)

    def to_bucket(spec: Column) -> Column:
        end_aligned_start = utf32_length(utf32) - (edits + 1 - spec.segment) * width
        start = when(2 * spec.segment <= edits, spec.segment * width).otherwise(
            end_aligned_start
        )
        return xxhash64(
            length_class, spec.segment, utf32_slice(utf32, start + spec.shift, width)
        )

    return transform(
        layouts[when(edits <= threshold.short_edits, edits).otherwise(0)], to_bucket
    )


def _information_balanced_splits(
    members: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Compute segment boundaries that give each segment equal information content.

    Returns `cuts`, the offsets from 0 to the line length, per `bucket` and line length `shorter`.

    The rarer the trigrams around a position are within the bucket, the higher its surprisal.
    Template trigrams occur in nearly every line, even when shifted by a variable-width field.
    Frequencies are averaged before taking the logarithm, so that occasional typos do not make the
    template look informative.
    """

    def hash_ngrams(utf32: Column) -> Column:
        positions = sequence(lit(0), utf32_length(utf32) - _GRAM_SIZE)
        return transform(
            positions, lambda pos: F.hash(utf32_slice(utf32, pos, _GRAM_SIZE))
        )

    padded = encode_utf32(concat(lit("\n"), "content", lit("\n")))
    keys = ["bucket", "length"]
    count = col("count")
    surprisal = col("surprise")
    frequency = F.sum(count).over(Window.partitionBy("bucket", "gram")) / col("size")
    window = Window.partitionBy(*keys)
    cum_surprisal = F.sum(surprisal).over(window.orderBy("place")) - surprisal / 2
    edits = threshold.edits(threshold.length_class(col("length")))
    segment = floor(
        (edits + 1) * try_divide(cum_surprisal, F.sum(surprisal).over(window))
    )
    starts = [count_if(col("segment") < i) for i in range(threshold.short_edits + 1)]
    splits = concat(F.slice(array(*starts), 1, edits + 1), array("length"))
    return (
        members.select(
            *keys, "size", posexplode(bind(padded, hash_ngrams)).alias("place", "gram")
        )
        .groupBy(*keys, "size", "place", "gram")
        .count()
        .withColumn("shared", count * least(frequency, lit(1.0)))
        .groupBy(*keys, "place")
        .agg(log(F.sum(count) / F.sum("shared")).alias("surprise"))
        .withColumn("segment", segment)
        .groupBy(*keys)
        .agg(splits.cast("array<int>").alias("cuts"))
        .withColumnRenamed("length", "shorter")
    )


def _buckets_at_splits() -> Column:
    """Bucket the `content` substrings that could match a segment of a line of length `shorter`."""
    splits = col("cuts")
    len_diff = col("length") - col("shorter")
    edits = array_size(splits) - 2

    def build_entries(i: Column) -> Column:
        def build_entry(shift: Column) -> Column:
            substring = F.substring(
                "content", splits[i] + shift + 1, splits[i + 1] - splits[i]
            )
            bucket = xxhash64("bucket", "shorter", i, substring)
            return struct(
                bucket.alias("bucket"), ((len_diff == 0) & (shift == 0)).alias("is_own")
            )

        shifts = sequence(
            greatest(-i, len_diff - (edits - i)), least(i, len_diff + (edits - i))
        )
        return array_distinct(transform(shifts, build_entry))

    return when(
        len_diff <= edits, flatten(transform(sequence(lit(0), edits), build_entries))
    )
