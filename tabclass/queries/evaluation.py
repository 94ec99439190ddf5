"""Evaluate deployed models using their prediction log.

Metrics use only valid predictions with a known true label. A class missing from a model is
never predicted by that model and has probability 0.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tabclass.functions.columns import index_in
from tabclass.functions.probabilities import class_rank
from tabclass.incidents import PREDICTION_LOG, SAVED_MODELS
from tabclass.operators import metrics
from tabclass.operators.predictions import (
    PROBABILITY,
    decode_log,
    filter_evaluable_rows,
)
from tabclass.operators.preparation import LABEL
from tabclass.plans.scoring import (
    export_blend,
    export_logged_probabilities,
    read_probability_cells,
)
from tabclass.runtime import map_concurrently, new_work_folder, create_report_table

MODEL_KEY = "model_id"


def index_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged prediction using its model's class names and include the true label."""
    return _read_decoded_log(spark, data_dir).select(
        "score_id", "predicted_index", "predicted_label", LABEL
    )


def probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a probability table per model, one column per class, and return all in long format."""
    paths = export_logged_probabilities(
        PREDICTION_LOG.read(spark, data_dir),
        SAVED_MODELS.read(spark, data_dir),
        key="score_id",
        model_key=MODEL_KEY,
        output_folder=new_work_folder(spark, "probabilities"),
    )

    def read_model_probabilities(model_id: int) -> DataFrame:
        return read_probability_cells(spark, paths[model_id]).withColumn(
            MODEL_KEY, lit(model_id)
        )

    schema = "id bigint, model_id bigint, class_index int, class_name string, probability double"
    model_dfs = map_concurrently(spark, read_model_probabilities, paths)
    return reduce(
        DataFrame.unionByName, model_dfs, create_report_table(spark, [], schema)
    )


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each incident's mean probabilities across models and return them in long format."""
    path = new_work_folder(spark, "blend")
    log_df = PREDICTION_LOG.read(spark, data_dir)
    models_df = SAVED_MODELS.read(spark, data_dir)
    export_blend(
        log_df, models_df, "incident_id", MODEL_KEY, ("scored_at", "score_id"), path
    )
    return read_probability_cells(spark, path).drop("class_index")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1 (the model selection metric) and test error (1 - F1)."""
    model_metrics = metrics.compute_metrics(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY]
    )
    test_error = (1 - col("weighted_f1")).alias("test_error")
    return model_metrics.select(MODEL_KEY, "n_rows", "weighted_f1", test_error)


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1, top-3 and top-5 accuracy for each model."""
    label_index = index_in(col("class_names"), col(LABEL))
    indexed_df = _read_evaluable_rows(spark, data_dir).withColumn(
        "label_index", label_index
    )
    label_rank = class_rank(col("label_index"), col(PROBABILITY))
    return metrics.compute_top_k_accuracy(
        indexed_df, label_rank, (1, 3, 5), [MODEL_KEY]
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's multiclass log loss and count its clipped probabilities."""
    return metrics.compute_average_metrics(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY]
    ).drop("accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.compute_confusion_matrix(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY]
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class, including classes never predicted."""
    models_df = SAVED_MODELS.read(spark, data_dir)
    classes_df = models_df.select(MODEL_KEY, explode("class_names").alias("class_name"))
    return metrics.compute_class_metrics(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY], classes_df
    )


def metrics_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and log loss per model and district."""
    return metrics.compute_metrics(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY, "pd_district"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean confidence with its accuracy in ten confidence bins."""
    return metrics.compute_calibration(
        _read_evaluable_rows(spark, data_dir), [MODEL_KEY]
    )


def _read_decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = PREDICTION_LOG.read(spark, data_dir).withColumnRenamed("category", LABEL)
    return decode_log(log_df, SAVED_MODELS.read(spark, data_dir), MODEL_KEY)


def _read_evaluable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_evaluable_rows(_read_decoded_log(spark, data_dir))
