"""The main jobs as commands. Cluster settings come from `spark-submit` or Spark's defaults."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabclass.features import declarations
from tabclass.functions.parsing import STANDARD_FORMAT
from tabclass.models import candidates
from tabclass.models.base import DEFAULT_SEED
from tabclass.models.selection import METRIC_SIGNS, Search
from tabclass.models.store import load_classifier
from tabclass.operators.preparation import ColumnRoles
from tabclass.operators.splits import Folds, Holdout, with_content_key
from tabclass.plans.automatic import AutoSettings, train_and_score
from tabclass.plans.ingestion import load_csv, loaded_path, read_source
from tabclass.plans.retraining import retrain
from tabclass.plans.run_modes import Mode, run_mode
from tabclass.plans.scoring import score_to_csv
from tabclass.plans.submission import build_submission
from tabclass.plans.training import TrainingRun, train_and_evaluate
from tabclass.sources.csv_input import CsvFiles
from tabclass.streaming.batches import read_table_stream
from tabclass.streaming.scoring import start_scoring

_CANDIDATE_FACTORIES = {
    "forest_5": lambda roles, seed: candidates.forest(roles, depth=5, seed=seed),
    "forest_15": lambda roles, seed: candidates.forest(roles, depth=15, seed=seed),
    "perceptron": lambda roles, seed: candidates.build_perceptron_candidate(
        roles, seed=seed
    ),
    "logistic": lambda roles, seed: candidates.build_logistic_candidate(roles),
    "wide_logistic": lambda roles, seed: candidates.build_wide_logistic_candidate(
        roles
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabclass").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tabclass {arguments.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        print(arguments.run(spark, arguments))
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"tabclass {arguments.command}: {error}\n")


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> str:
    source = CsvFiles.named_by_header(spark, arguments.input)
    df = load_csv(spark, source, arguments.output)
    return f"loaded {df.count()} rows into {loaded_path(source, arguments.output)}"


def _train(spark: SparkSession, arguments: argparse.Namespace) -> str:
    roles = _build_column_roles(arguments)
    keyed_df = with_content_key(_read_input_table(spark, arguments), roles.key)
    options = _build_selection_options(arguments, roles)
    return _format_run_summary(
        train_and_evaluate(keyed_df, roles, arguments.models, arguments.work, **options)
    )


def _retrain(spark: SparkSession, arguments: argparse.Namespace) -> str:
    roles = load_classifier(spark, arguments.models).inputs
    if not isinstance(roles, ColumnRoles):
        raise ValueError(
            "this command retrains the models of the commands train and submit"
        )
    raw_df = with_content_key(_read_input_table(spark, arguments), roles.key)
    is_test = expr(arguments.recent) & Holdout(arguments.holdout).contains(roles.key)
    candidate = _CANDIDATE_FACTORIES[arguments.candidate](roles, arguments.seed)
    result = retrain(raw_df, is_test, candidate, arguments.models)
    serving_path = result.new_path if result.promoted else result.old_path
    return f"weighted F1 {result.old_f1} before and {result.new_f1} now; {serving_path} is in service"


def _score(spark: SparkSession, arguments: argparse.Namespace) -> str:
    raw_df = _read_input_table(spark, arguments)
    quarantine_path = f"{arguments.work}/quarantine"
    score_to_csv(
        raw_df, arguments.models, arguments.output, quarantine_path, arguments.files
    )
    return f"wrote {arguments.output}"


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> str:
    schema = arguments.schema or spark.read.parquet(arguments.input).schema
    stream_df = read_table_stream(spark, arguments.input, schema)
    start_scoring(
        stream_df, arguments.models, arguments.output, arguments.every
    ).awaitTermination()
    return f"{arguments.output}/table is up to date"


def _submit(spark: SparkSession, arguments: argparse.Namespace) -> str:
    roles = _build_column_roles(arguments)
    run = build_submission(
        spark,
        CsvFiles.named_by_header(spark, arguments.training),
        CsvFiles.named_by_header(spark, arguments.scoring),
        roles,
        arguments.models,
        arguments.output,
        arguments.work,
        n_files=arguments.files,
        **_build_selection_options(arguments, roles),
    )
    return f"{_format_run_summary(run)}; wrote {arguments.output}"


def _auto(spark: SparkSession, arguments: argparse.Namespace) -> str:
    source = _resolve_source(spark, arguments)
    settings = AutoSettings(
        seed=arguments.seed,
        max_labels=arguments.max_labels or None,
        n_partitions=arguments.partitions,
    )
    schema = (
        _build_feature_schema(arguments)
        if arguments.mode in ("all", Mode.TRAIN)
        else None
    )
    if arguments.mode == "all":
        run = train_and_score(spark, source, schema, arguments.work, settings)
        lines = [f"{split}: {metrics}" for split, metrics in run.metrics.items()]
        return "\n".join([f"{run.model.leaderboard.winner.name} won", *lines])
    models_dir = arguments.models or f"{arguments.work}/models"
    result = run_mode(
        spark, arguments.mode, source, models_dir, arguments.work, schema, settings
    )
    return f"{arguments.mode}: {result}; see {arguments.work}/{arguments.mode}"


def _resolve_source(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | CsvFiles:
    if arguments.csv:
        return CsvFiles.named_by_header(spark, arguments.input)
    return spark.read.parquet(arguments.input)


def _read_input_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_source(
        spark, _resolve_source(spark, arguments), f"{arguments.work}/input"
    )


def _build_column_roles(arguments: argparse.Namespace) -> ColumnRoles:
    predictors = (
        arguments.time,
        arguments.categorical,
        arguments.numeric,
        arguments.optional,
    )
    return ColumnRoles(arguments.key, arguments.label, *predictors)


def _build_feature_schema(arguments: argparse.Namespace) -> declarations.FeatureSchema:
    formats = arguments.time_formats
    features = (
        *(
            declarations.date_time(name, formats=formats)
            for name in arguments.date_time
        ),
        *map(declarations.pick_list, arguments.pick_list),
        *(
            declarations.geolocation(*pair, "_".join(pair))
            for pair in arguments.geolocation
        ),
        *map(declarations.free_text, arguments.text),
        *map(declarations.response, arguments.response),
    )
    return declarations.FeatureSchema(arguments.key, features)


def _build_selection_options(arguments: argparse.Namespace, roles: ColumnRoles) -> dict:
    requested = [
        _CANDIDATE_FACTORIES[name](roles, arguments.seed)
        for name in arguments.candidates
    ]
    return {
        "candidates": requested
        or candidates.build_standard_candidates(roles, arguments.seed),
        "holdout": Holdout(arguments.holdout),
        "search": Search(Folds(arguments.folds), arguments.metric),
        "n_partitions": arguments.partitions,
    }


def _format_run_summary(run: TrainingRun) -> str:
    best_model_name = run.leaderboard.winner.name
    return f"{best_model_name} won; holdout: {run.holdout_metrics}; saved as {run.model_path}"


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--input", required=True, help="a Parquet table, or CSV files with --csv"
    )
    source.add_argument(
        "--csv", action="store_true", help="the input is CSV with a header"
    )

    work = argparse.ArgumentParser(add_help=False)
    work.add_argument(
        "--work", required=True, help="folder for reports, quarantines and progress"
    )

    models = argparse.ArgumentParser(add_help=False)
    models.add_argument("--models", required=True, help="folder of saved models")

    parser = argparse.ArgumentParser(prog="tabclass", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    ingest_cmd = commands.add_parser(
        "ingest", help="load CSV files with a header into Parquet"
    )
    ingest_cmd.add_argument("--input", required=True)
    ingest_cmd.add_argument("--output", required=True)
    ingest_cmd.set_defaults(run=_ingest)

    train_cmd = commands.add_parser(
        "train",
        parents=[source, models, work],
        help="select, evaluate and save a classifier",
    )
    _add_training_options(train_cmd)
    train_cmd.set_defaults(run=_train)

    retrain_cmd = commands.add_parser(
        "retrain",
        parents=[source, models, work],
        help="put a new model in service if better",
    )
    retrain_cmd.add_argument(
        "--candidate", required=True, choices=list(_CANDIDATE_FACTORIES)
    )
    retrain_cmd.add_argument(
        "--recent", required=True, metavar="SQL", help="rows new to the old model"
    )
    retrain_cmd.add_argument(
        "--holdout", type=float, default=Holdout.share, help="share to test on"
    )
    retrain_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    retrain_cmd.set_defaults(run=_retrain)

    score_cmd = commands.add_parser(
        "score",
        parents=[source, models, work],
        help="export a saved model's probabilities",
    )
    score_cmd.add_argument(
        "--output", required=True, help="folder to replace with gzip CSV files"
    )
    score_cmd.add_argument(
        "--files", type=int, help="number of files (default: one per task)"
    )
    score_cmd.set_defaults(run=_score)

    watch_cmd = commands.add_parser(
        "watch",
        parents=[models],
        help="score the Parquet files that arrive in a folder",
    )
    watch_cmd.add_argument("--input", required=True)
    watch_cmd.add_argument(
        "--schema", help="the files' columns in DDL (default: as those present)"
    )
    watch_cmd.add_argument(
        "--output", required=True, help="folder for scores and the checkpoint"
    )
    watch_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    watch_cmd.set_defaults(run=_watch)

    submit_cmd = commands.add_parser(
        "submit", parents=[models, work], help="train on CSV files and score others"
    )
    submit_cmd.add_argument("--training", required=True, help="labelled CSV files")
    submit_cmd.add_argument(
        "--scoring", required=True, help="CSV files with an integer key"
    )
    submit_cmd.add_argument(
        "--output", required=True, help="folder to replace with gzip CSV files"
    )
    submit_cmd.add_argument(
        "--files", type=int, default=1, help="number of files (default: 1)"
    )
    _add_training_options(submit_cmd)
    submit_cmd.set_defaults(run=_submit)

    auto_cmd = commands.add_parser(
        "auto", parents=[source, work], help="the automatic workflow"
    )
    auto_cmd.add_argument("mode", choices=["all", *map(str, Mode)])
    auto_cmd.add_argument(
        "--models", help="folder of saved models (default: <work>/models)"
    )
    _add_declaration_options(auto_cmd)
    auto_cmd.set_defaults(run=_auto)
    return parser


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    roles = parser.add_argument_group("column roles")
    roles.add_argument(
        "--key", default="id", help="training rows without it are keyed by content"
    )
    roles.add_argument("--label", required=True)
    roles.add_argument(
        "--time", required=True, help="gives the predictors hour and month"
    )
    roles.add_argument("--categorical", nargs="+", default=[], metavar="COLUMN")
    roles.add_argument("--numeric", nargs="+", default=[], metavar="COLUMN")
    roles.add_argument(
        "--optional", nargs="+", default=[], help="text columns for wide_logistic"
    )
    search = parser.add_argument_group("model selection")
    search.add_argument(
        "--candidates", nargs="+", default=[], choices=list(_CANDIDATE_FACTORIES)
    )
    search.add_argument("--metric", default=Search.metric, choices=list(METRIC_SIGNS))
    search.add_argument("--folds", type=int, default=Folds.k)
    search.add_argument("--holdout", type=float, default=Holdout.share, metavar="SHARE")
    search.add_argument("--seed", type=int, default=DEFAULT_SEED)
    search.add_argument(
        "--partitions", type=int, help="of a fit (default: by rows and cores)"
    )


def _add_declaration_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("declarations, for the modes all and train")
    group.add_argument(
        "--key", default="id", help="rows without it are keyed by content"
    )
    group.add_argument("--response", nargs=1, default=[], metavar="COLUMN")
    for option in ("--date-time", "--pick-list", "--text"):
        group.add_argument(option, nargs="+", default=[], metavar="COLUMN")
    group.add_argument(
        "--geolocation",
        nargs=2,
        action="append",
        default=[],
        metavar=("LATITUDE", "LONGITUDE"),
    )
    group.add_argument(
        "--time-formats", nargs="+", default=[STANDARD_FORMAT], metavar="PATTERN"
    )
    group.add_argument(
        "--max-labels", type=int, default=AutoSettings.max_labels, help="0: all"
    )
    group.add_argument(
        "--partitions", type=int, help="of a fit (default: by rows and cores)"
    )
    group.add_argument("--seed", type=int, default=AutoSettings.seed)
