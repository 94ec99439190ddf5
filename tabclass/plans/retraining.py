"""Retrain a model and promote it only if it outperforms the serving model on recent data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabclass.models.candidates import Candidate
from tabclass.models.classifier import Classifier, LabelledTable, fit_candidate
from tabclass.models.store import (
    find_classifier,
    load_classifier,
    put_in_service,
    save_classifier,
)
from tabclass.operators.metrics import evaluate
from tabclass.operators.preparation import LABEL
from tabclass.runtime import map_concurrently
from tabclass.serialization import storable

logger = logging.getLogger(__name__)


@storable
@dataclass(frozen=True)
class Retraining:
    """The paths and test-set weighted F1 of both models, and the promotion decision."""

    old_path: str
    new_path: str
    n_new: int
    old_f1: float | None
    new_f1: float | None
    promoted: bool


def retrain(
    raw_df: DataFrame, is_test: Column, candidate: Candidate, model_dir: str
) -> Retraining:
    """Fit and save a model on the labelled non-test rows, then compare it with the serving model.

    The new model uses the same input columns and is promoted only if its weighted F1 on the test
    set is higher. It is never promoted if the test set is empty. The decision is committed last and
    atomically, so an interrupted run leaves the serving model unchanged.
    """
    spark, is_test = raw_df.sparkSession, is_test.eqNullSafe(True)
    old_path = find_classifier(spark, model_dir)
    old_model = load_classifier(spark, old_path)
    # Pin the current model. Serving otherwise defaults to the latest save, soon the untested model.
    put_in_service(spark, model_dir, old_path)

    def prepare_labelled_rows(df: DataFrame) -> DataFrame:
        screened = old_model.inputs.screen(
            df, labelled=True, carry=[old_model.inputs.key]
        )
        return screened.accepted.filter(col(LABEL).isNotNull())

    def compute_test_f1(classifier: Classifier) -> float | None:
        return evaluate(
            classifier.predict(prepare_labelled_rows(raw_df.filter(is_test)))
        ).weighted_f1

    table = LabelledTable.store(
        prepare_labelled_rows(raw_df.filter(~is_test)), old_model.inputs
    )
    new_model = fit_candidate(table, candidate)
    new_path = save_classifier(spark, new_model, model_dir)
    # Round so that floating-point summation order cannot break a tie.
    old_f1, new_f1 = (
        f1 and round(f1, 12)
        for f1 in map_concurrently(spark, compute_test_f1, [old_model, new_model])
    )
    promoted = new_f1 is not None and new_f1 > old_f1
    result = Retraining(
        old_path, new_path, table.rows.count(), old_f1, new_f1, promoted
    )
    put_in_service(
        spark, model_dir, new_path if promoted else old_path, retraining=result
    )
    logger.info("%s", result)
    return result
