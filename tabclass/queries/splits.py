"""Deterministic samples and splits of the labelled incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabclass.incidents import INCIDENTS, ROLES, load_training_data
from tabclass.operators.labels import select_labels_and_split
from tabclass.operators.ordering import get_top_n_rows
from tabclass.operators.preparation import CALENDAR_COLUMNS, LABEL
from tabclass.operators.profiling import coverage_by_fold
from tabclass.operators.splits import Folds, Holdout, sample_by_key
from tabclass.plans.automatic import AutoSettings
from tabclass.runtime import new_work_folder


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10,000 incidents, ordered by id then the other columns, for a trial run."""
    incidents_df = INCIDENTS.read(spark, data_dir)
    return get_top_n_rows(incidents_df, 10_000, incidents_df.columns)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of reports, keeping all offences of each sampled report."""
    return sample_by_key(INCIDENTS.read(spark, data_dir), "id", 0.01)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 90/10 train/holdout split and return each incident's assignment."""
    split_df = Holdout().write_sides(
        INCIDENTS.read(spark, data_dir), "id", new_work_folder(spark, "sides")
    )
    return split_df.select("id", "category", "side")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident in the training split to one of three validation folds."""
    train_df, _ = Holdout().split(INCIDENTS.read(spark, data_dir), "id")
    return train_df.select("id", "category", Folds().number("id").alias("fold"))


def fold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes and predictor values per fold, flagging those absent from its training set."""
    train_df, _ = Holdout().split(load_training_data(spark, data_dir), "id")
    columns = (ROLES.label, *ROLES.categorical, *CALENDAR_COLUMNS)
    return coverage_by_fold(
        train_df.withColumnRenamed(LABEL, ROLES.label), columns, "id", Folds()
    )


def label_cut_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the 100 most frequent descriptions as labels and assign a 20% holdout."""
    labelled_df = INCIDENTS.read(spark, data_dir).select(
        "id", col("descript").alias(LABEL)
    )
    indexed_df, _ = select_labels_and_split(
        labelled_df, "id", AutoSettings().holdout, max_labels=100
    )
    return indexed_df
