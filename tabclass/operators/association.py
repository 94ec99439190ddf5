"""Measures of association between categorical columns and the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tabclass.operators.dictionaries import stack_as_text
from tabclass.operators.joins import lookup
from tabclass.operators.preparation import LABEL
from tabclass.runtime import create_report_table, stored


def label_association(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_values`, `n_classes`, `chi_square` and `cramers_v` per `column_name`.

    Rows with a null `label` are excluded, and null values count as a separate category. Cramer's V
    ranges from 0 (no association) to 1 (perfect association). Contributions of unobserved
    (value, class) pairs are summed per value to avoid building the full contingency table.
    """
    n_cell = col("n_cell")
    n_class = col("n_class")
    n_value = col("n_value")
    unpivoted_df = stack_as_text(df.filter(col(LABEL).isNotNull()), columns, [LABEL])
    value_keys = ["column_name", "column_value"]
    contingency_df = stored(
        unpivoted_df.groupBy(*value_keys, LABEL).agg(count("*").alias("n_cell"))
    )
    first_column_df = contingency_df.filter(col("column_name") == columns[0])
    class_counts_df = stored(
        first_column_df.groupBy(LABEL).agg(F.sum(n_cell).alias("n_class"))
    )
    n_classes, n_rows = class_counts_df.agg(
        count("*"), zeroifnull(F.sum(n_class))
    ).first()

    expected = n_value / n_rows * n_class
    unobserved_term = F.max(n_value) / n_rows * (n_rows - F.sum(n_class))
    contributions_df = (
        lookup(contingency_df, class_counts_df, [LABEL])
        .withColumn("n_value", F.sum(n_cell).over(Window.partitionBy(*value_keys)))
        .groupBy(*value_keys)
        .agg(
            (F.sum((n_cell - expected) ** 2 / expected) + unobserved_term).alias("part")
        )
        .select("column_name", "part")
    )
    placeholder_rows = [(name, None) for name in columns]
    placeholder_df = create_report_table(
        df.sparkSession, placeholder_rows, "column_name string, part double"
    )
    min_dof = least(count("part"), lit(n_classes)) - 1
    cramers_v = least(
        sqrt(try_divide(F.sum("part"), min_dof * float(n_rows))), lit(1.0)
    )
    return (
        contributions_df.unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            lit(n_rows).cast("bigint").alias("n_rows"),
            count("part").alias("n_values"),
            lit(n_classes).cast("bigint").alias("n_classes"),
            when(min_dof > 0, F.sum("part")).otherwise(0.0).alias("chi_square"),
            when(min_dof > 0, cramers_v).otherwise(0.0).alias("cramers_v"),
        )
    )
