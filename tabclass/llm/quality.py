"""Quality filtering with adaptive thresholds per language and source.

Signal distributions differ between a forum and a code site, or between German and English. Each
signal is therefore sketched per language and source, and thresholds derived from the sketch's
quantiles are joined back to the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from tabclass.functions.columns import column
from tabclass.llm.frames import with_struct_fields, lookup_join
from tabclass.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tabclass.llm.text_counts import text_counts
from tabclass.runtime import stored


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two `text_counts` columns.

    High values are flagged as outliers, as are low values if `two_sided` is set. Limits are at
    least `min_margin` from the median, because a signal that is 0 in most documents has no spread
    to derive them from.
    """

    name: str
    count: str
    per: str
    min_margin: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio `count / per`, or 0 if both counts are 0."""
        return col(self.count) / greatest(col(self.per), lit(1))


STANDARD_SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.6, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.06),
    Signal("punctuation", "n_punctuation", "word_chars", 0.12),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.35),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.2),
    Signal("capitals", "n_upper_words", "n_words", 0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the global base rule and the adaptive per-signal limits.

    The base rule requires at least `min_words` words, with at most `max_repeat_percent` percent in
    repeated passages. Each limit is `reach` times as far from the median as the opposite quartile,
    which is robust to low-quality documents; 7 gives Tukey's outer fence. Groups with fewer than
    `min_group_rows` rows fall back to the limits of their parent group, formed by dropping the last
    of the `group_columns`.
    """

    signals: Sequence[Signal] = STANDARD_SIGNALS
    group_columns: Sequence[str] = ("lang", "source")
    reach: float = 7.0
    min_group_rows: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30

    def fails_base(self) -> Column:
        """Return whether a document's text counts violate the base rule."""
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def group(self) -> Column:
        """Return a document's grouping key as an array, which makes comparisons null-safe."""
        values = [column(name).cast("string") for name in self.group_columns]
        return array(*values).cast("array<string>")


def with_text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the columns computed by `text_counts`."""
    return with_struct_fields(docs, text_counts(column(text_column)))


def sketch_signals(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `group` and `signal` from the rows that pass the base rule.

    Sketches from multiple crawls can be persisted, unioned and passed to `evaluate_quality`.
    """
    signal_values = [
        struct(lit(signal.name).alias("signal"), signal.value().alias("value"))
        for signal in rules.signals
    ]
    valid_df = counts_df.filter(~rules.fails_base())
    unpivoted_df = valid_df.select(
        rules.group().alias("group"), inline(array(*signal_values))
    )
    return build_sketches(unpivoted_df, ["group", "signal"], col("value"))


def evaluate_quality(
    counts_df: DataFrame, sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, `outliers` (names of the signals outside their limits) and `kept`.

    Null or empty text fails the base rule. Limits are inclusive, and groups without a sketch have
    no outliers. Rows are not deduplicated, so every duplicate is counted.
    """

    def evaluate_row(limits: Column) -> Column:
        def flag_outlier(signal: Signal) -> Column:
            is_outlier = signal.value() > limits[signal.name].high
            if signal.two_sided:
                is_outlier |= signal.value() < limits[signal.name].low
            return when(is_outlier, signal.name)

        outliers = array_compact(array(*map(flag_outlier, rules.signals)))
        passed = ~rules.fails_base() & (size(outliers) == 0)
        return struct(
            rules.fails_base().alias("base_failed"),
            outliers.alias("outliers"),
            passed.alias("kept"),
        )

    limits_df = compute_adaptive_limits(sketches, rules).toDF("key", "value")
    return lookup_join(counts_df, rules.group(), stored(limits_df), evaluate_row)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, using sketches built from `docs`.

    Rows are returned unchanged. Text counts are computed twice, which is cheaper than persisting
    or shuffling the texts.
    """
    group_keys = {
        f"group_{i}": column(name) for i, name in enumerate(rules.group_columns)
    }
    nested_df = docs.select(
        struct("*").alias("row"),
        column(text_column).alias("text"),
        *[value.alias(name) for name, value in group_keys.items()],
    )
    counts_df, rules = with_text_counts(nested_df), replace(
        rules, group_columns=tuple(group_keys)
    )
    evaluated_df = evaluate_quality(counts_df, sketch_signals(counts_df, rules), rules)
    return evaluated_df.filter("kept").select("row.*")


def compute_adaptive_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `limits` for each sketched `group`, as a map from signal to `low` and `high`."""
    depth = len(rules.group_columns)
    keys = ["group", "signal"]
    rollup_keys = [F.slice("group", 1, n_columns) for n_columns in range(depth, -1, -1)]
    merged = merge_sketches(
        sketches.withColumn("group", explode(array(*rollup_keys))), keys
    )
    quartiles = sketch_quantiles(
        merged, keys, {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )

    margins = [
        lit(item)
        for signal in rules.signals
        for item in (signal.name, signal.min_margin)
    ]
    margin = create_map(*margins)[col("signal")]
    median = col("median")
    low = median - greatest(rules.reach * (col("upper") - median), margin)
    high = median + greatest(rules.reach * (median - col("lower")), margin)
    entry = struct("signal", struct(low.alias("low"), high.alias("high")))
    summary = struct(
        F.max("n_values").alias("n_rows"),
        map_from_entries(collect_list(entry)).alias("limits"),
    )
    rollup_df = stored(
        quartiles.groupBy(col("group").alias("key")).agg(summary.alias("value"))
    )

    def fall_back_if_small(parent_summary: Column) -> Column:
        current = struct("n_rows", "limits")
        return when(col("n_rows") < rules.min_group_rows, parent_summary).otherwise(
            current
        )

    groups = rollup_df.filter(size("key") == depth).select(
        col("key").alias("group"), "value.*"
    )
    for parent_key in rollup_keys[1:]:
        groups = lookup_join(groups, parent_key, rollup_df, fall_back_if_small)
    return groups.select("group", "limits")
