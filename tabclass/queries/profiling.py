"""Profile the incident tables and check data quality before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tabclass.functions.parsing import readable_number
from tabclass.incidents import (
    COORDINATE_RANGES,
    HEADERLESS_CSV,
    HEADERLESS_LINES,
    INCIDENTS,
    ROLES,
    SCORING_CSV,
    SCORING_INCIDENTS,
    SCORING_LINES,
    TRAINING_CSV,
    TRAINING_LINES,
    Table,
    scoring_rows,
    load_training_data,
)
from tabclass.models.forest import RandomForest
from tabclass.operators.association import label_association
from tabclass.operators.dictionaries import compute_cardinalities
from tabclass.operators.preparation import CALENDAR_COLUMNS
from tabclass.operators.profiling import (
    count_invalid_values,
    compute_drift,
    find_unseen_values,
)
from tabclass.operators.screening import REASON
from tabclass.operators.sketches import (
    estimate_quantile_thresholds,
    estimate_cardinalities,
    estimate_frequent_values,
)
from tabclass.plans.line_audit import audit_lines, classify_lines
from tabclass.runtime import new_work_folder


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and out-of-range values in each column used by the models."""

    def build_report(table: Table, labelled: bool) -> DataFrame:
        raw_df = table.read(spark, data_dir)
        invalid_counts = count_invalid_values(
            raw_df, ROLES, labelled=labelled, ranges=COORDINATE_RANGES
        )
        return invalid_counts.select(lit(table.name).alias("table_name"), "*")

    return build_report(INCIDENTS, labelled=True).unionByName(
        build_report(SCORING_INCIDENTS, labelled=False)
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome and any rejection reason for each line of the three CSV exports."""
    exports = [
        (TRAINING_LINES, TRAINING_CSV, ()),
        (SCORING_LINES, SCORING_CSV, ()),
        (HEADERLESS_LINES, HEADERLESS_CSV, ROLES.numeric),
    ]
    outcomes = {
        table.name: classify_lines(
            table.read(spark, data_dir), layout, coordinate_columns
        )
        for table, layout, coordinate_columns in exports
    }
    return audit_lines(outcomes, new_work_folder(spark, "audit"))


def predictor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's association with the label, exposing target leakage."""
    extra_columns = ("descript", "resolution", "address")
    df = ROLES.prepare(
        INCIDENTS.read(spark, data_dir), labelled=True, carry=extra_columns
    )
    return label_association(
        df, (*extra_columns, *ROLES.categorical, *CALENDAR_COLUMNS)
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that training and scoring would quarantine, per combination of errors."""

    def count_rejected(table: Table, labelled: bool) -> DataFrame:
        rejected_df = ROLES.screen(
            table.read(spark, data_dir), labelled=labelled
        ).rejected
        return rejected_df.groupBy(lit(table.name).alias("table_name"), REASON).agg(
            count("*").alias("n_rows"), F.min(ROLES.key).alias("first_id")
        )

    return count_rejected(INCIDENTS, labelled=True).unionByName(
        count_rejected(SCORING_INCIDENTS, labelled=False)
    )


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring values unseen in training, which a strict encoder would reject."""
    return find_unseen_values(
        load_training_data(spark, data_dir, "address"),
        scoring_rows(spark, data_dir, "address"),
        (*ROLES.categorical, "address", *CALENDAR_COLUMNS),
        ROLES.key,
    )


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's distribution drift between the training and scoring data."""
    return compute_drift(
        load_training_data(spark, data_dir),
        scoring_rows(spark, data_dir),
        categorical=(*ROLES.categorical, *CALENDAR_COLUMNS),
        numeric=ROLES.numeric,
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct and null counts per indexed column to size encoders and networks."""
    columns = (ROLES.label, *ROLES.categorical, "address")
    return compute_cardinalities(INCIDENTS.read(spark, data_dir), columns)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column as a cheap way to choose encodings."""
    incidents = INCIDENTS.read(spark, data_dir)
    string_columns = [name for name, dtype in incidents.dtypes if dtype == "string"]
    return estimate_cardinalities(incidents, string_columns)


def approx_split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each coordinate into the random forest's 40 bins."""
    coordinates = {name: readable_number(col(name)) for name in ROLES.numeric}
    return estimate_quantile_thresholds(
        INCIDENTS.read(spark, data_dir), coordinates, RandomForest().bins
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses appear in at least 0.5% of rows, without counting every address."""
    incidents = INCIDENTS.read(spark, data_dir)
    frequent_df = estimate_frequent_values(
        incidents, col("address"), min_share=0.005, error=0.001
    )
    return frequent_df.withColumnRenamed("value", "address")
