"""Score the unlabelled incidents with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, struct, zip_with

from tabclass.incidents import (
    ROLES,
    SCORING_INCIDENTS,
    SCORING_UPDATES,
    UPDATE_VERSION_COLUMNS,
    load_labelled_incidents,
)
from tabclass.models.candidates import forest, build_logistic_candidate
from tabclass.models.classifier import fit_candidate
from tabclass.models.store import load_classifier, save_classifier
from tabclass.plans.rescoring import PredictionStore
from tabclass.plans.scoring import read_probability_cells, score_to_csv
from tabclass.runtime import new_work_folder
from tabclass.sources.keyed_table import with_null_version

RELOAD_TOLERANCE = 1e-12


def save_forest(spark: SparkSession, data_dir: str) -> str:
    """Fit a random forest of depth 5 on all complete incidents, save it and return its path."""
    classifier = fit_candidate(load_labelled_incidents(spark, data_dir), forest(ROLES))
    return save_classifier(spark, classifier, new_work_folder(spark, "models"))


def score_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a saved forest's class probabilities as gzip CSV and return them in long format."""
    folder = new_work_folder(spark, "scoring")
    raw_df = SCORING_INCIDENTS.read(spark, data_dir)
    score_to_csv(
        raw_df, save_forest(spark, data_dir), f"{folder}/export", f"{folder}/quarantine"
    )
    return read_probability_cells(spark, f"{folder}/export")


def saved_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a reloaded logistic regression and flag predictions that match the original's."""
    original_model = fit_candidate(
        load_labelled_incidents(spark, data_dir), build_logistic_candidate(ROLES)
    )
    path = save_classifier(spark, original_model, new_work_folder(spark, "models"))
    reloaded_predictions = (
        load_classifier(spark, path)
        .score(SCORING_INCIDENTS.read(spark, data_dir))
        .accepted
    )
    reloaded_struct = struct(
        "predicted_label", "predicted_probability", "probability"
    ).alias("after")
    comparison_df = original_model.predict(
        reloaded_predictions.select("id", *ROLES.predictors, reloaded_struct)
    )
    abs_diffs = zip_with("probability", "after.probability", lambda x, y: F.abs(x - y))
    predictions_match = (
        col("predicted_label") == col("after.predicted_label")
    ) & forall(abs_diffs, lambda diff: diff <= RELOAD_TOLERANCE)
    return comparison_df.withColumn("reload_matches", predictions_match).select(
        "id", "after.predicted_label", "after.predicted_probability", "reload_matches"
    )


def rescore_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the prediction table, then score and upsert only corrected and new incidents."""
    folder = new_work_folder(spark, "predictions")
    store = PredictionStore.open(
        spark, folder, save_forest(spark, data_dir), UPDATE_VERSION_COLUMNS
    )
    updates = SCORING_UPDATES.read(spark, data_dir)
    incidents = SCORING_INCIDENTS.read(spark, data_dir)
    store.initialize(with_null_version(incidents, updates, UPDATE_VERSION_COLUMNS))
    store.merge(updates)
    return store.predictions.read().select(
        "id", "update_id", "predicted_label", "predicted_probability"
    )
