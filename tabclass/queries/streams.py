"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tabclass.incidents import (
    INCIDENTS,
    PREDICTION_LOG,
    ROLES,
    SAVED_MODELS,
    SCORING_INCIDENTS,
    SCORING_UPDATES,
    TRAINING_CSV,
    TRAINING_LINES,
    UPDATE_VERSION_COLUMNS,
)
from tabclass.operators.preparation import LABEL
from tabclass.queries.scoring import save_forest
from tabclass.runtime import new_work_folder
from tabclass.sources.keyed_table import KeyedTable
from tabclass.streaming.aggregates import (
    get_daily_metrics_table,
    get_frequency_table,
    start_daily_metrics,
    start_frequency_model,
)
from tabclass.streaming.batches import read_appended
from tabclass.streaming.ingestion import start_line_ingestion, start_upserts
from tabclass.streaming.scoring import start_scoring


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed CSV lines as prepared training rows, quarantining invalid lines."""
    output_folder = new_work_folder(spark, "line-stream")
    lines_stream = TRAINING_LINES.stream(spark, data_dir)
    start_line_ingestion(
        lines_stream, TRAINING_CSV, ROLES, output_folder
    ).awaitTermination()
    return read_appended(spark, output_folder)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed incidents with a saved random forest, quarantining incomplete rows."""
    output_folder = new_work_folder(spark, "score-stream")
    incidents_stream = SCORING_INCIDENTS.stream(spark, data_dir)
    start_scoring(
        incidents_stream, save_forest(spark, data_dir), output_folder
    ).awaitTermination()
    return read_appended(spark, output_folder).select(
        "id", "predicted_label", "predicted_probability"
    )


def stream_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the class dictionary and per-district baseline from the incident stream."""
    output_folder = new_work_folder(spark, "frequency-stream")
    group_columns = ["pd_district"]
    incidents_stream = INCIDENTS.stream(spark, data_dir)
    start_frequency_model(
        incidents_stream, ROLES, group_columns, output_folder
    ).awaitTermination()
    return get_frequency_table(spark, output_folder, group_columns).read()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and log loss per deployed model, including late-arriving scores."""
    output_folder = new_work_folder(spark, "metrics-stream")
    log_stream = PREDICTION_LOG.stream(spark, data_dir).withColumnRenamed(
        "category", LABEL
    )
    models_df = SAVED_MODELS.read(spark, data_dir)
    start_daily_metrics(
        log_stream, models_df, "model_id", "scored_at", output_folder
    ).awaitTermination()
    return (
        get_daily_metrics_table(spark, output_folder, "model_id")
        .read()
        .drop("n_clipped")
    )


def stream_upsert_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incident's latest correction into the scoring table and return the result."""
    table = KeyedTable(
        spark, new_work_folder(spark, "scoring-rows"), ("id",), UPDATE_VERSION_COLUMNS
    )
    initial_df = SCORING_INCIDENTS.read(spark, data_dir)
    start_upserts(
        SCORING_UPDATES.stream(spark, data_dir), table, initial_df
    ).awaitTermination()
    return table.read().select("id", "update_id", *initial_df.columns[1:])
