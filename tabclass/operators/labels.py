"""Class selection and indexing for the label column."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, zeroifnull

from tabclass.functions.columns import index_in, literal_array
from tabclass.operators.dictionaries import (
    MAX_EMBEDDED_VALUES,
    apply_dictionary,
    build_dictionaries,
    get_most_frequent_values,
)
from tabclass.operators.preparation import LABEL
from tabclass.operators.splits import Holdout
from tabclass.runtime import checkpoint_rows
from tabclass.serialization import storable

logger = logging.getLogger(__name__)

MAX_CLASSES = 10_000


@storable
@dataclass(frozen=True)
class LabelCut:
    """The selected classes, most frequent first, with counts of what was kept and dropped."""

    class_names: tuple[str, ...]
    n_rows_kept: int
    n_labels_cut: int
    n_rows_cut: int


def get_class_names(
    df: DataFrame,
    weight_column: str | None = None,
    max_classes: int | None = MAX_CLASSES,
) -> tuple[str, ...]:
    """Return the distinct non-null labels, most frequent first; position is the class index.

    For pre-aggregated input, `weight_column` holds the row counts. A model must keep all classes
    in memory, so exceeding `max_classes` (None for no limit) raises a ValueError.
    """
    top_labels = _collect_top_labels(
        _count_labels(df, weight_column), max_classes and max_classes + 1
    )
    if max_classes and len(top_labels) > max_classes:
        raise ValueError(
            f"more than {max_classes} classes; cut the rare ones or raise max_classes"
        )
    return tuple(label for label, _ in top_labels)


def select_top_labels(
    df: DataFrame, max_labels: int | None = 100, min_share: float = 0.0
) -> LabelCut:
    """Select the `max_labels` most frequent labels (None for no limit).

    Each selected label must cover at least `min_share` of the labelled rows.
    """
    counts_df = checkpoint_rows(_count_labels(df, None))
    n_labels, n_rows = counts_df.agg(F.count("*"), zeroifnull(F.sum("n_rows"))).first()
    top_labels = _collect_top_labels(
        counts_df.filter(col("n_rows") / n_rows >= min_share), max_labels
    )
    n_rows_kept = sum(count for _, count in top_labels)
    selection = LabelCut(
        class_names=tuple(label for label, _ in top_labels),
        n_rows_kept=n_rows_kept,
        n_labels_cut=n_labels - len(top_labels),
        n_rows_cut=n_rows - n_rows_kept,
    )
    logger.info(
        "cut %d labels with %d rows, kept %d",
        selection.n_labels_cut,
        selection.n_rows_cut,
        len(top_labels),
    )
    return selection


def select_labels_and_split(
    df: DataFrame,
    split_key: str,
    holdout: Holdout,
    max_labels: int | None = 100,
    min_share: float = 0.0,
) -> tuple[DataFrame, LabelCut]:
    """Filter to the labels from `select_top_labels` and add `label_index` and `side`.

    Return the resulting DataFrame and the label selection.
    """
    selection = select_top_labels(df, max_labels, min_share)
    new_columns = {
        "label_index": label_index(selection.class_names),
        "side": holdout.side(split_key),
    }
    return (
        filter_by_classes(df, selection.class_names).withColumns(new_columns),
        selection,
    )


def index_labels(df: DataFrame, max_embedded: int = MAX_EMBEDDED_VALUES) -> DataFrame:
    """Drop rows with a null `label` and add a `label_index` computed over all labels.

    The lookup uses an array literal for up to `max_embedded` labels, and a join otherwise.
    """
    labelled_df = df.filter(col(LABEL).isNotNull())
    top_labels = get_most_frequent_values(labelled_df, [LABEL], max_embedded + 1)[LABEL]
    if len(top_labels) <= max_embedded:
        return labelled_df.withColumn("label_index", label_index(top_labels))
    indexed_df = apply_dictionary(
        labelled_df, build_dictionaries(labelled_df, [LABEL]), LABEL
    )
    return indexed_df.withColumn("label_index", col("label_index").cast("int")).drop(
        "label_known"
    )


def label_index(class_names: Sequence[str]) -> Column:
    """Return the class index of a row's `label`, or null if it is not in `class_names`."""
    return index_in(literal_array(class_names, "string"), col(LABEL))


def filter_by_classes(df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return the rows whose `label` is in `class_names`."""
    return df.filter(array_contains(literal_array(class_names, "string"), col(LABEL)))


def _count_labels(df: DataFrame, weight_column: str | None) -> DataFrame:
    n_rows = F.sum(weight_column) if weight_column else F.count("*")
    return df.filter(col(LABEL).isNotNull()).groupBy(LABEL).agg(n_rows.alias("n_rows"))


def _collect_top_labels(counts_df: DataFrame, max_labels: int | None) -> list[Row]:
    sorted_df = counts_df.orderBy(desc("n_rows"), LABEL)
    return sorted_df.collect() if max_labels is None else sorted_df.take(max_labels)
