"""Data quality and drift checks to run before an expensive training job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_if,
    explode,
    grouping,
    inline,
    least,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tabclass.functions.columns import column, evaluate_once
from tabclass.operators.dictionaries import stack_as_text
from tabclass.operators.preparation import ColumnRoles, build_cast_expressions
from tabclass.operators.splits import Folds
from tabclass.runtime import create_report_table, get_shuffle_partitions, stored


def count_invalid_values(
    raw_df: DataFrame,
    roles: ColumnRoles,
    *,
    labelled: bool,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Count `n_rows`, `n_null`, `n_unreadable` and `n_out_of_range` per role column in one scan."""
    cast_exprs = build_cast_expressions(raw_df, roles.types(labelled))
    ranges = ranges or {}
    column_stats = []
    for index, name in enumerate(cast_exprs):
        parsed_value = F.col(f"_value_{index}")
        is_out_of_range = (
            ~parsed_value.between(*ranges[name]) if name in ranges else lit(False)
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(column(name).isNull()).alias("n_null"),
                (count(column(name)) - count(parsed_value)).alias("n_unreadable"),
                count_if(is_out_of_range).alias("n_out_of_range"),
            )
        )
    parsed_cols = [
        expr.alias(f"_value_{index}") for index, expr in enumerate(cast_exprs.values())
    ]
    return (
        raw_df.select("*", evaluate_once(*parsed_cols))
        .agg(array(*column_stats).alias("reports"))
        .select(inline("reports"))
    )


def find_unseen_values(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Return each scoring value absent from training (`unseen_value`), with `n_rows` and `first_id`.

    Uses a union and a single aggregation instead of a join, to avoid skew on frequent values.
    """
    scoring_values_df = stack_as_text(scoring_df, columns, [key_col]).withColumn(
        "trained", lit(False)
    )
    training_values_df = stack_as_text(training_df, columns).withColumn(
        "trained", lit(True)
    )
    return (
        scoring_values_df.unionByName(training_values_df, allowMissingColumns=True)
        .filter(F.col("column_value").isNotNull())
        .groupBy("column_name", F.col("column_value").alias("unseen_value"))
        .agg(
            count("*").alias("n_rows"),
            F.min(column(key_col)).alias("first_id"),
            bool_or("trained").alias("trained"),
        )
        .filter(~F.col("trained"))
        .drop("trained")
    )


def coverage_by_fold(
    training_df: DataFrame, columns: Sequence[str], key_col: str, folds: Folds
) -> DataFrame:
    """Count each value's rows in each fold (`n_validation`) and in the remaining folds (`n_fit`).

    `unseen` flags values that are absent from the fold's training data.
    """
    fold_counts = [count_if(F.col("_fold") == fold) for fold in range(folds.k)]
    n_fit = F.col("n_rows") - F.col("n_validation")
    return (
        stack_as_text(
            training_df.withColumn("_fold", folds.number(key_col)), columns, ["_fold"]
        )
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("n_rows"), array(*fold_counts).alias("per_fold"))
        .select("*", posexplode("per_fold").alias("fold", "n_validation"))
        .select(
            "fold",
            "column_name",
            "column_value",
            n_fit.alias("n_fit"),
            "n_validation",
            (n_fit == 0).alias("unseen"),
        )
    )


def compute_drift(
    training_df: DataFrame,
    scoring_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Compute the exact `distance` between the training and scoring distributions per `predictor`.

    Uses total variation distance for categorical columns and the Kolmogorov-Smirnov statistic for
    numeric columns. The distance is in [0, 1], or null if either input is empty.
    """
    predictors = [*categorical, *numeric]
    counts_df = stored(
        _count_values_by_table(training_df, scoring_df, categorical, numeric)
    )
    n_training, n_scoring = (
        counts_df.filter(F.col("predictor") == predictors[0])
        .agg(zeroifnull(F.sum("in_training")), zeroifnull(F.sum("in_scoring")))
        .first()
    )
    if n_training and n_scoring:
        frequency_diff = (
            F.col("in_training") / n_training - F.col("in_scoring") / n_scoring
        )
        diffs_df = counts_df.select("predictor", "number", frequency_diff.alias("gap"))
        is_numeric = F.col("predictor").isin(*numeric)
        total_variation_df = (
            diffs_df.filter(~is_numeric)
            .groupBy("predictor")
            .agg(F.sum(F.abs("gap")) / 2)
        )
        distances_df = _max_cumulative_gap(diffs_df.filter(is_numeric)).union(
            total_variation_df
        )
        distances_df = distances_df.withColumn("distance", least("distance", lit(1.0)))
    else:
        null_distances = [(name, None) for name in predictors]
        distances_df = create_report_table(
            counts_df.sparkSession, null_distances, "predictor string, distance double"
        )
    return distances_df.select(
        "predictor",
        lit(n_training).cast("bigint").alias("n_training"),
        lit(n_scoring).cast("bigint").alias("n_scoring"),
        "distance",
    )


def _count_values_by_table(
    training_df: DataFrame,
    scoring_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Count each input's rows per predictor and value. Numeric values are returned in `number`."""
    predictors = [*categorical, *numeric]
    columns = [column(name) for name in predictors]
    combined_df = training_df.select(*columns, lit(True).alias("_trained")).unionByName(
        scoring_df.select(*columns, lit(False).alias("_trained"))
    )
    predictor = coalesce(
        *[when(grouping(column(name)) == 0, name) for name in predictors]
    )
    numeric_value = coalesce(*map(column, numeric), lit(None)).cast("double")
    counts_df = combined_df.groupingSets([[col] for col in columns], *columns).agg(
        predictor.alias("predictor"),
        count_if("_trained").alias("in_training"),
        count_if(~F.col("_trained")).alias("in_scoring"),
    )
    return counts_df.select(
        "predictor", numeric_value.alias("number"), "in_training", "in_scoring"
    )


def _max_cumulative_gap(diffs_df: DataFrame) -> DataFrame:
    """Return the maximum absolute cumulative sum of `gap` per predictor, ordered by `number`.

    A single window would sort all of a predictor's values in one task. Instead, each range partition
    computes its total and the min and max of its running sum, and only those aggregates are combined.
    """
    n_partitions = get_shuffle_partitions(diffs_df.sparkSession)
    partition_window = (
        Window.partitionBy("range", "predictor")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    extrema = array(F.min("running"), F.max("running"))
    partition_stats_df = (
        diffs_df.repartitionByRange(n_partitions, "number")
        .withColumn("range", spark_partition_id())
        .repartitionById(n_partitions, "range")
        .withColumn("running", F.sum("gap").over(partition_window))
        .groupBy("predictor", "range")
        .agg(F.sum("gap").alias("total"), extrema.alias("peaks"))
    )
    offset_window = Window.partitionBy("predictor").orderBy("range")
    return (
        partition_stats_df.withColumn(
            "start", F.sum("total").over(offset_window) - F.col("total")
        )
        .withColumn("peak", explode("peaks"))
        .groupBy("predictor")
        .agg(F.max(F.abs(F.col("start") + F.col("peak"))).alias("distance"))
    )
