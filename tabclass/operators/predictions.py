"""Decode class probability arrays into predicted labels and per-class columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, when

from tabclass.functions.columns import column, evaluate_once
from tabclass.functions.probabilities import (
    is_valid_probability_array,
    argmax_index,
    label_probability,
)
from tabclass.operators.joins import lookup
from tabclass.operators.preparation import LABEL

PROBABILITY = "probability"
PREDICTION_COLUMNS = ("predicted_label", "predicted_probability", PROBABILITY)
ID_HEADER = "id"


def decode_predictions(df: DataFrame, class_names: Column) -> DataFrame:
    """Add `predicted_index`, `predicted_label` and `predicted_probability` from `probability`.

    Also adds `label_probability` if the input has a `label` column.
    """
    probability = col(PROBABILITY)
    prediction_cols = {
        "predicted_index": argmax_index(probability),
        "predicted_label": get(class_names, argmax_index(probability)),
        "predicted_probability": array_max(probability),
    }
    if LABEL in df.columns:
        prediction_cols["label_probability"] = label_probability(
            col(LABEL), probability, class_names
        )
    return df.withColumns(prediction_cols)


def decode_log(log_df: DataFrame, models_df: DataFrame, model_key: str) -> DataFrame:
    """Decode a batch or streaming prediction log written by multiple models.

    `models_df` has one row per `model_key`, with its `class_names`. All log rows are preserved. Rows
    with an unknown model or an invalid `probability` have `sound` set to false and no prediction.
    """
    joined_df = lookup(log_df, models_df.select(model_key, "class_names"), [model_key])
    is_valid = is_valid_probability_array(col(PROBABILITY), col("class_names"))
    validated_df = joined_df.select("*", evaluate_once(is_valid.alias("sound")))
    validated_df = validated_df.withColumn(
        PROBABILITY, when(col("sound"), col(PROBABILITY))
    )
    return decode_predictions(validated_df, col("class_names"))


def filter_evaluable_rows(decoded_df: DataFrame) -> DataFrame:
    """Filter the output of `decode_log` to rows with valid probabilities and a non-null label."""
    return decoded_df.filter(col("sound") & col(LABEL).isNotNull())


def check_class_headers(class_names: Sequence[str]) -> None:
    """Raise ValueError if a class name collides with the id column."""
    if ID_HEADER in class_names:
        raise ValueError(
            f"a class is named {ID_HEADER!r}, like the id column; rename the class"
        )


def to_wide_format(
    df: DataFrame, key_col: str, class_names: Sequence[str]
) -> DataFrame:
    """Return `id` and one probability column per class, using the exact class names in index order.

    Values are read directly from the array, so a class may share its name with an input column.
    """
    check_class_headers(class_names)
    probability = col(PROBABILITY)
    return df.select(
        column(key_col).alias(ID_HEADER),
        *[
            get(probability, index).alias(name)
            for index, name in enumerate(class_names)
        ],
    )
