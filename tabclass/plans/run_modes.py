"""Run the stages of the automatic workflow as independent jobs that share only saved files."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tabclass.features.declarations import FeatureSchema
from tabclass.features.encoder import FEATURES
from tabclass.functions.columns import column
from tabclass.models.classifier import Classifier
from tabclass.models.store import load_classifier, save_classifier
from tabclass.operators.labels import filter_by_classes
from tabclass.operators.metrics import Metrics, aggregate_loss_cells, metrics_from_cells
from tabclass.operators.predictions import PREDICTION_COLUMNS
from tabclass.operators.preparation import LABEL
from tabclass.operators.splits import with_content_key
from tabclass.plans.automatic import AutoSettings, auto_train
from tabclass.plans.ingestion import read_source
from tabclass.plans.training import REPORT, write_report
from tabclass.runtime import repartition_if_small, stored
from tabclass.serialization import to_json
from tabclass.sources import files
from tabclass.sources.csv_input import CsvFiles


class Mode(StrEnum):
    """The workflow stage to run. Only `train` and `evaluate` require labelled input."""

    TRAIN = "train"
    FEATURES = "features"
    SCORE = "score"
    EVALUATE = "evaluate"


def run_mode(
    spark: SparkSession,
    mode: str,
    source: DataFrame | CsvFiles,
    model_dir: str,
    output_dir: str,
    schema: FeatureSchema | None = None,
    settings: AutoSettings = AutoSettings(),
) -> Metrics:
    """Run one mode, overwriting its previous output in `<output_dir>/<mode>`.

    - `train` selects and saves a model, and writes `report.json`. Only this mode requires `schema`.
    - `features` and `score` write feature vectors and predictions, respectively, to `table`.
    - `evaluate` writes `metrics.json` for the model's holdout set. Rows whose label is unknown to
      the model are excluded from the metrics and counted in `n_left_out`.

    Returns the count of rows trained on, written or evaluated. Only `evaluate` sets the other metrics.
    """
    if mode not in list(Mode):
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(Mode)}")
    mode_dir = f"{output_dir}/{mode}"
    if mode == Mode.TRAIN:
        if schema is None:
            raise ValueError("the train mode needs the feature declarations")
        raw_df = with_content_key(
            read_source(spark, source, f"{mode_dir}/input"), schema.key
        )
        return Metrics(_train(raw_df, schema, settings, model_dir, mode_dir))

    classifier = load_classifier(spark, model_dir)
    key_col = classifier.inputs.key
    raw_df = read_source(spark, source, f"{mode_dir}/input")
    if mode == Mode.EVALUATE:
        return _evaluate(classifier, with_content_key(raw_df, key_col), mode_dir)
    prepared_df = classifier.inputs.screen(
        repartition_if_small(raw_df), labelled=False, carry=[key_col]
    ).accepted
    if mode == Mode.FEATURES:
        output_df = classifier.encoder.transform(prepared_df).select(
            column(key_col), FEATURES
        )
    else:
        output_df = classifier.predict(prepared_df).select(
            column(key_col), *PREDICTION_COLUMNS
        )
    return Metrics(stored(output_df, f"{mode_dir}/table").count())


def _train(
    raw_df: DataFrame,
    schema: FeatureSchema,
    settings: AutoSettings,
    model_dir: str,
    mode_dir: str,
) -> int:
    model = auto_train(raw_df, schema, settings, f"{mode_dir}/search")
    model_path = save_classifier(raw_df.sparkSession, model.classifier, model_dir)
    write_report(
        model.table,
        model.classifier,
        model.leaderboard,
        f"{mode_dir}/{REPORT}",
        label_cut=model.cut,
        n_unread_times=model.n_unread_times,
        model_path=model_path,
    )
    return model.table.training.count()


def _evaluate(classifier: Classifier, raw_df: DataFrame, mode_dir: str) -> Metrics:
    holdout_df = raw_df.filter(classifier.holdout.contains(classifier.inputs.key))
    scored_df = classifier.score(holdout_df, labelled=True).accepted
    cells_df = stored(aggregate_loss_cells(scored_df.dropna(subset=LABEL)))
    known_class_metrics = metrics_from_cells(
        filter_by_classes(cells_df, classifier.class_names), ()
    ).first()
    (n_labelled,) = cells_df.agg(zeroifnull(F.sum("n_rows"))).first()
    metrics = Metrics(
        *known_class_metrics, n_left_out=n_labelled - known_class_metrics.n_rows
    )
    files.write_text(raw_df.sparkSession, f"{mode_dir}/metrics.json", to_json(metrics))
    return metrics
