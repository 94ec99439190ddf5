"""Clean and export incident tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, month

from tabclass.functions.columns import evaluate_once
from tabclass.functions.parsing import readable_time, parse_standard_timestamp
from tabclass.functions.times import epoch_millis, weekday_name
from tabclass.incidents import INCIDENTS, RECORD_SCHEMA, ROLES, SCORING_INCIDENTS
from tabclass.operators.preparation import enforce_schema, with_missing_columns
from tabclass.runtime import new_work_folder, repartition_if_small, stored
from tabclass.sources.csv_output import read_gzip_csv, write_gzip_csv


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates, derive hour and month, and save all incidents for later training.

    Description and resolution are excluded because they are not known at prediction time.
    """
    prepared_df = ROLES.prepare(
        INCIDENTS.read(spark, data_dir), labelled=True, carry=["id"]
    )
    return stored(prepared_df, new_work_folder(spark, "prepared"))


def prepare_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled incidents that are valid for scoring and quarantine the rest."""
    validation = ROLES.screen(
        SCORING_INCIDENTS.read(spark, data_dir), labelled=False, carry=["id"]
    )
    return validation.quarantine(new_work_folder(spark, "quarantine"))


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incidents to the six-field schema, quarantining those without parseable coordinates."""
    validation = enforce_schema(INCIDENTS.read(spark, data_dir), RECORD_SCHEMA)
    return validation.quarantine(new_work_folder(spark, "quarantine"))


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, weekday and month columns to the unlabelled incidents unless already present."""
    timestamp = readable_time(col("dates"))
    derived_columns = {
        "hour": hour(timestamp),
        "day_of_week": weekday_name(timestamp),
        "month": month(timestamp),
    }
    return with_missing_columns(
        SCORING_INCIDENTS.read(spark, data_dir), derived_columns
    )


def parse_incident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each unlabelled incident's wall-clock time and extract the hour and month.

    Epoch milliseconds are populated only for timestamps in the standard format.
    """
    timestamps = evaluate_once(
        readable_time(col("dates")).alias("incident_time"),
        parse_standard_timestamp(col("dates")).alias("standard"),
    )
    return (
        SCORING_INCIDENTS.read(spark, data_dir)
        .select("id", timestamps)
        .select(
            "id",
            "incident_time",
            hour("incident_time").alias("hour"),
            month("incident_time").alias("month"),
            epoch_millis(col("standard")).alias("epoch_ms"),
        )
    )


def export_gzip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incidents as gzip CSV and read the files back."""
    incidents = INCIDENTS.read(spark, data_dir)
    path = new_work_folder(spark, "export")
    write_gzip_csv(repartition_if_small(incidents), path)
    return read_gzip_csv(spark, path, incidents.schema)
