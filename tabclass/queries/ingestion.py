"""Ingest the three incident CSV export formats.

These jobs read a folder of CSV files rather than the data directory. Each overwrites `lines` and
`quarantine` under its output folder and returns the loaded rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tabclass.incidents import (
    HEADERLESS_CSV,
    RECORD_SCHEMA,
    SCORING_CSV,
    SCORING_RECORD_SCHEMA,
    TRAINING_CSV,
)
from tabclass.plans.ingestion import load_csv
from tabclass.sources.csv_input import CsvFiles


def load_training_csv(
    spark: SparkSession, csv_path: str, output_folder: str
) -> DataFrame:
    """Load labelled CSV files with a header, keeping values as raw strings."""
    return load_csv(spark, CsvFiles(csv_path, TRAINING_CSV), output_folder)


def load_scoring_csv(
    spark: SparkSession, csv_path: str, output_folder: str
) -> DataFrame:
    """Load unlabelled CSV files with a header. Unparseable IDs and coordinates become null."""
    return load_csv(
        spark, CsvFiles(csv_path, SCORING_CSV), output_folder, SCORING_RECORD_SCHEMA
    )


def load_headerless_csv(
    spark: SparkSession, csv_path: str, output_folder: str
) -> DataFrame:
    """Load headerless six-field CSV files, quarantining records with unparseable coordinates."""
    return load_csv(
        spark, CsvFiles(csv_path, HEADERLESS_CSV), output_folder, RECORD_SCHEMA
    )
