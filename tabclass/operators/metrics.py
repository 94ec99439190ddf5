"""Classification metrics, computed overall or per group.

A scored DataFrame has the columns `label`, `predicted_label`, `predicted_probability` and
`label_probability`. Every metric starts with a map-side partial aggregation into counts and sums
per confusion matrix cell. The input is scanned once, and a dominant model or class causes no skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tabclass.functions.probabilities import EPSILON, negative_log_likelihood
from tabclass.runtime import checkpoint_rows
from tabclass.serialization import storable


@storable
@dataclass(frozen=True)
class Metrics:
    """Evaluation results. Accuracy, weighted F1 and log loss are None if no rows were evaluated.

    `n_left_out` counts additional rows that were excluded because their label is unknown to the model.
    """

    n_rows: int
    accuracy: float | None = None
    weighted_f1: float | None = None
    log_loss: float | None = None
    n_left_out: int = 0

    def __str__(self) -> str:
        row_summary = f"{self.n_rows} rows"
        if self.n_left_out:
            row_summary += (
                f" ({self.n_left_out} more have a label that the model lacks)"
            )
        if self.accuracy is None:
            return row_summary
        return (
            f"{row_summary}, accuracy {self.accuracy:.4f}, "
            f"weighted F1 {self.weighted_f1:.4f}, log loss {self.log_loss:.4f}"
        )

    @property
    def error(self) -> float | None:
        """Return `1 - weighted_f1`. This is not the misclassification rate, `1 - accuracy`."""
        return None if self.weighted_f1 is None else 1 - self.weighted_f1


def evaluate(scored_df: DataFrame) -> Metrics:
    """Compute the overall metrics for a scored DataFrame."""
    return Metrics(**compute_metrics(scored_df).first().asDict())


def compute_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `accuracy`, `weighted_f1` and `log_loss` per group, including null keys."""
    return metrics_from_cells(aggregate_loss_cells(scored_df, group_cols), group_cols)


def aggregate_loss_cells(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `n_rows` and total `loss` per group, `label` and `predicted_label`."""
    return scored_df.groupBy(*group_cols, "label", "predicted_label").agg(
        count("*").alias("n_rows"),
        F.sum(negative_log_likelihood(col("label_probability"))).alias("loss"),
    )


def compare_models(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Compute metrics for several scored DataFrames, returning one row per `model` name."""
    model_dfs = [
        df.select(
            lit(name).alias("model"), "label", "predicted_label", "label_probability"
        )
        for name, df in scored_by_model.items()
    ]
    return compute_metrics(reduce(DataFrame.unionByName, model_dfs), ["model"])


def metrics_from_cells(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the same metrics as `compute_metrics` from the output of `aggregate_loss_cells`."""
    n_rows = F.sum("n_true")
    return (
        _count_by_class(cells_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            zeroifnull(n_rows).alias("n_rows"),
            (F.sum("n_correct") / n_rows).alias("accuracy"),
            (F.sum(_f1() * col("n_true")) / n_rows).alias("weighted_f1"),
            (F.sum("loss") / n_rows).alias("log_loss"),
        )
    )


def compute_average_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `accuracy`, `log_loss` and `n_clipped` in one aggregation, for streaming."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        _accuracy().alias("accuracy"),
        avg(negative_log_likelihood(col("label_probability"))).alias("log_loss"),
        count_if(col("label_probability") < EPSILON).alias("n_clipped"),
    )


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `n_rows` per `label` and `predicted_label`; `label_share` normalizes it by true label."""
    cells_df = scored_df.groupBy(*group_cols, "label", "predicted_label").agg(
        count("*").alias("n_rows")
    )
    label_total = F.sum("n_rows").over(Window.partitionBy(*group_cols, "label"))
    return cells_df.withColumn("label_share", col("n_rows") / label_total)


def compute_class_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    known_classes_df: DataFrame | None = None,
) -> DataFrame:
    """Compute counts, precision, recall and F1 per `class_name`. Division by zero yields 0.

    `known_classes_df` lists (`group_cols`, `class_name`) rows to include even if the class never
    occurs. This applies only to non-empty groups.
    """
    cells_df = scored_df.groupBy(*group_cols, "label", "predicted_label").agg(
        count("*").alias("n_rows")
    )
    if known_classes_df is not None:
        cells_df = checkpoint_rows(cells_df)
        class_name = col("class_name")
        classes_df = (
            known_classes_df.join(cells_df, list(group_cols), "left_semi")
            if group_cols
            else known_classes_df
        )
        cells_df = cells_df.unionByName(
            classes_df.select(
                *group_cols,
                class_name.alias("label"),
                class_name.alias("predicted_label"),
                lit(0).alias("n_rows"),
            )
        )
    return _count_by_class(cells_df.withColumn("loss", lit(0.0)), group_cols).select(
        *group_cols,
        "class_name",
        "n_true",
        "n_predicted",
        "n_correct",
        _safe_divide(col("n_correct"), col("n_predicted")).alias("class_precision"),
        _safe_divide(col("n_correct"), col("n_true")).alias("class_recall"),
        _f1().alias("f1"),
    )


def compute_top_k_accuracy(
    scored_df: DataFrame,
    label_rank: Column,
    k_values: Sequence[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_rows`, `n_hits` (true label ranked in the top k) and `accuracy` for each `k`."""
    rank = col("label_rank")
    hit_counts = [
        struct(lit(k).alias("k"), count_if(rank < k).alias("n_hits")) for k in k_values
    ]
    return (
        scored_df.select(*group_cols, label_rank.alias("label_rank"))
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), array(*hit_counts).alias("hits"))
        .select("*", inline("hits"))
        .select(
            *group_cols,
            "k",
            "n_rows",
            "n_hits",
            try_divide("n_hits", "n_rows").alias("accuracy"),
        )
    )


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean confidence and accuracy per equal-width bin of the predicted probability."""
    confidence = col("predicted_probability")
    bin_index = least(floor(confidence * n_bins), lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*group_cols, bin_index.alias("confidence_bin")).agg(
        count("*").alias("n_rows"),
        avg(confidence).alias("mean_confidence"),
        _accuracy().alias("accuracy"),
    )


def _count_by_class(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate cells by class, counting each once for its true and once for its predicted class."""
    is_true_class = col("role") == 0
    is_correct = col("label") == col("predicted_label")
    n_rows = col("n_rows")
    return (
        cells_df.select(
            "*",
            posexplode(array("label", "predicted_label")).alias("role", "class_name"),
        )
        .groupBy(*group_cols, "class_name")
        .agg(
            F.sum(when(is_true_class, n_rows).otherwise(0)).alias("n_true"),
            F.sum(when(~is_true_class, n_rows).otherwise(0)).alias("n_predicted"),
            F.sum(when(is_true_class & is_correct, n_rows).otherwise(0)).alias(
                "n_correct"
            ),
            F.sum(when(is_true_class, col("loss"))).alias("loss"),
        )
    )


def _accuracy() -> Column:
    return avg((col("label") == col("predicted_label")).cast("int"))


def _f1() -> Column:
    return _safe_divide(2 * col("n_correct"), col("n_true") + col("n_predicted"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
