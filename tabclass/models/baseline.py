"""Frequency baseline: p(class | group) = (n(group, class) + 1) / (n(group) + n_classes).

All rows with the same group and label get the same score, so training, scoring and validation
use aggregated counts. A window over one group of those counts holds at most one row per class.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    least,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tabclass.functions.columns import column
from tabclass.operators.dictionaries import assign_value_indices
from tabclass.operators.joins import lookup
from tabclass.operators.metrics import metrics_from_cells
from tabclass.operators.preparation import LABEL
from tabclass.operators.splits import Folds, Holdout
from tabclass.runtime import checkpoint_rows, create_report_table, stored

_CELL = "_cell"
_CLASS_SIZE = "_class_size"
_CLASSES_PER_BLOCK = 4096


def build_frequency_model(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return every class's count and probability in each group, given `n_rows` by group and label.

    Classes are not collected to the driver. Tasks explode one block of them at a time per group.
    """
    totals_df = counts.groupBy(col(LABEL).alias("column_value")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    classes_df = assign_value_indices(
        totals_df.withColumn("column_name", lit(LABEL))
    ).select(
        col("column_value").alias(LABEL),
        col("value_index").cast("int").alias("class_index"),
    )
    n_classes = classes_df.count()
    block_start = col("first")
    max_index = lit(max(n_classes - 1, 0))
    indices = sequence(
        block_start, least(block_start + _CLASSES_PER_BLOCK - 1, max_index)
    )
    cells_df = counts.select(
        struct(*map(column, group_columns)).alias(_CELL), LABEL, "n_rows"
    )
    grid_df = (
        cells_df.groupBy(_CELL)
        .agg(F.sum("n_rows").alias("n_group"))
        .withColumn(
            "first", explode(sequence(lit(0), max_index, lit(_CLASSES_PER_BLOCK)))
        )
        .repartition(_CELL, "first")
        .withColumn("class_index", explode(indices))
    )
    n_rows = zeroifnull("n_rows")
    return (
        lookup(grid_df, classes_df, ["class_index"])
        .join(cells_df, [_CELL, LABEL], "left")
        .select(
            f"{_CELL}.*",
            col(LABEL).alias("class_name"),
            "class_index",
            n_rows.alias("n_rows"),
            _laplace_smooth(n_rows, col("n_group"), n_classes).alias("probability"),
        )
    )


def score_holdout(
    df: DataFrame, key: str, group_columns: Sequence[str], holdout: Holdout = Holdout()
) -> DataFrame:
    """Score the holdout rows using counts from the training rows."""
    counts = checkpoint_rows(
        df.groupBy(*map(column, group_columns), LABEL).agg(
            count("*").alias("n_rows"), count_if(~holdout.contains(key)).alias("n_fit")
        )
    )
    scores_df = _score_cells(
        counts, group_columns, _compute_class_sizes(counts, "n_rows")
    )
    # Nulls inside arrays compare as equal, so this join key is null-safe.
    join_key = array(*[column(name).cast("string") for name in (*group_columns, LABEL)])
    scores_df = stored(scores_df.withColumn(_CELL, join_key).drop(*counts.columns))
    holdout_df = df.filter(holdout.contains(key)).withColumn(_CELL, join_key)
    return lookup(holdout_df, scores_df, [_CELL]).drop(_CELL)


def compare_groupings(
    df: DataFrame,
    key: str,
    groupings: Mapping[str, Sequence[str]],
    holdout: Holdout = Holdout(),
    folds: Folds = Folds(),
) -> DataFrame:
    """Cross-validate one baseline per grouping in a single scan of the input.

    Returns `candidate`, `mean_f1`, `mean_log_loss` and `winner` (best F1, ties broken by name).
    """
    columns = list(
        dict.fromkeys(name for group in groupings.values() for name in group)
    )
    grouping_sets = {
        frozenset(group): [*map(column, group), LABEL] for group in groupings.values()
    }
    candidates = [
        when(_is_grouping_set(group, columns), name)
        for name, group in groupings.items()
    ]
    fold_counts = [count_if(col("_fold") == fold) for fold in range(folds.k)]
    counts = checkpoint_rows(
        df.withColumn("_fold", when(~holdout.contains(key), folds.number(key)))
        .groupingSets(list(grouping_sets.values()), *map(column, columns), LABEL)
        .agg(
            array(*candidates).alias("owners"),
            count("*").alias("n_all"),
            count("_fold").alias("n_training"),
            array(*fold_counts).alias("per_fold"),
        )
        .withColumn("candidate", explode(array_compact("owners")))
        .drop("owners")
    )
    cells_df = counts.select("*", posexplode("per_fold").alias("fold", "n_rows"))
    cells_df = cells_df.withColumn("n_fit", col("n_training") - col("n_rows"))
    scored_df = (
        _score_cells(
            cells_df,
            ["candidate", "fold", *columns],
            _compute_class_sizes(counts, "n_all"),
        )
        .filter(col("n_rows") > 0)
        .withColumn("loss", -col("n_rows") * log("label_probability"))
    )
    mean_metrics = (
        metrics_from_cells(scored_df, ["candidate", "fold"])
        .groupBy("candidate")
        .agg(avg("weighted_f1").alias("f1"), avg("log_loss"))
        .collect()
    )
    # Round so that floating-point summation order does not decide ties.
    mean_metrics.sort(key=lambda row: (-round(row.f1, 12), row.candidate))
    return create_report_table(
        df.sparkSession,
        [(*row, rank == 0) for rank, row in enumerate(mean_metrics)],
        "candidate string, mean_f1 double, mean_log_loss double, winner boolean",
    )


def _is_grouping_set(group_columns: Sequence[str], columns: Sequence[str]) -> Column:
    """Check whether a row of grouping sets over `columns` belongs to the `group_columns` set."""
    matches = [
        grouping(column(name)) == int(name not in group_columns) for name in columns
    ]
    return reduce(operator.and_, matches, lit(True))


def _laplace_smooth(n_rows: Column, n_group: Column, n_classes: int) -> Column:
    return (n_rows + 1) / (n_group + n_classes)


def _compute_class_sizes(counts: DataFrame, weight: str) -> DataFrame:
    return stored(
        counts.groupBy(LABEL).agg(F.sum(weight).alias(_CLASS_SIZE)).dropna(subset=LABEL)
    )


def _score_cells(
    cells_df: DataFrame, group_columns: Sequence[str], class_sizes: DataFrame
) -> DataFrame:
    """Add prediction and probability columns to the training counts (`n_fit`) by group and label.

    Ties within a group are broken by highest overall class frequency, then by class name.
    """
    tie_break = (-col(_CLASS_SIZE), LABEL)
    n_classes, majority_class = class_sizes.agg(
        count("*"), F.min(struct(*tie_break))[LABEL]
    ).first()
    group_window = Window.partitionBy(*map(column, group_columns))
    n_fit = col("n_fit")
    n_group = F.sum(n_fit).over(group_window)
    max_count = F.max(n_fit).over(group_window)
    top_class = F.min(struct(-n_fit, *tie_break)).over(group_window)[LABEL]
    score_columns = {
        # In a group with no training rows, all classes tie, including those absent from its counts.
        "predicted_label": when(n_group > 0, top_class).otherwise(majority_class),
        "predicted_probability": _laplace_smooth(max_count, n_group, n_classes),
        "label_probability": _laplace_smooth(n_fit, n_group, n_classes),
    }
    return (
        lookup(cells_df, class_sizes, [LABEL])
        .withColumns(score_columns)
        .drop(_CLASS_SIZE)
    )
