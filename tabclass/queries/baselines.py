"""Class-frequency baselines for benchmarking trained models."""

from pyspark.sql import DataFrame, SparkSession

from tabclass.incidents import ROLES, load_labelled_incidents, load_training_data
from tabclass.models.baseline import compare_groupings, score_holdout
from tabclass.models.candidates import forest, build_logistic_candidate
from tabclass.models.classifier import fit_candidates
from tabclass.operators.metrics import compare_models
from tabclass.operators.splits import Holdout

GROUPINGS = {
    "district": ["pd_district"],
    "hour": ["hour"],
    "district_hour": ["pd_district", "hour"],
    "address": ["address"],
}


def frequency_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using smoothed class frequencies per district."""
    predictions = score_holdout(
        load_training_data(spark, data_dir), "id", ["pd_district"]
    )
    return predictions.select(
        "id", "label", "predicted_label", "predicted_probability", "label_probability"
    )


def frequency_baseline_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate baselines on four groupings as a cheap check for predictive features."""
    return compare_groupings(
        load_training_data(spark, data_dir, "address"), "id", GROUPINGS
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for a random forest, a logistic regression and two baselines."""
    dataset = load_labelled_incidents(spark, data_dir, Holdout())
    predictions = {
        "class_shares": score_holdout(dataset.rows, "id", [], dataset.holdout),
        "district_shares": score_holdout(
            dataset.rows, "id", ["pd_district"], dataset.holdout
        ),
    }
    for classifier in fit_candidates(
        dataset, [forest(ROLES), build_logistic_candidate(ROLES)]
    ):
        predictions[classifier.learner.family] = classifier.predict(dataset.reserved)
    return compare_models(predictions)
