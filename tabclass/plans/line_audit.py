"""Audit CSV files by classifying every line as header, empty, rejected or loaded."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit, size, when

from tabclass.functions.columns import evaluate_once
from tabclass.functions.csv_fields import field_text, raw_fields
from tabclass.functions.parsing import readable_number
from tabclass.operators.screening import REASON
from tabclass.plans.ingestion import EMPTY, HEADER, LOADED, OUTCOME, REJECTED
from tabclass.runtime import stored
from tabclass.sources.csv_input import FILE_NAME, LINE_NUMBER, LINE_TEXT, CsvLayout


def classify_lines(
    lines_df: DataFrame, layout: CsvLayout, coordinate_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign an `outcome` to each numbered line. Rejected lines get a `reason` and keep their text.

    The columns in `coordinate_cols` must parse as numbers.
    """
    text = col(LINE_TEXT)
    fields = col("fields")
    n_expected = len(layout.columns)
    raw_coordinates = [
        field_text(get(fields, layout.columns.index(name))) for name in coordinate_cols
    ]
    parse_failures = [
        readable_number(coordinate).isNull() for coordinate in raw_coordinates
    ]
    is_header = (col(LINE_NUMBER) == 1) & lit(layout.header is not None)
    reason = (
        when(is_header | (text == ""), None)
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) < n_expected, "too_few_fields")
        .when(size(fields) > n_expected, "too_many_fields")
        .when(reduce(operator.or_, parse_failures, lit(False)), "bad_coordinate")
    )
    is_rejected = col(REASON).isNotNull()
    outcome = (
        when(is_header, HEADER).when(text == "", EMPTY).when(is_rejected, REJECTED)
    )
    return (
        lines_df.select("*", evaluate_once(raw_fields(text).alias("fields")))
        .withColumn(REASON, reason)
        .select(
            FILE_NAME,
            LINE_NUMBER,
            outcome.otherwise(LOADED).alias(OUTCOME),
            REASON,
            when(is_rejected, text).alias(LINE_TEXT),
        )
    )


def audit_lines(
    outcomes_by_table: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each table's `classify_lines` output, tagged with `table_name`, and read it back.

    Overwrites these Parquet tables under `output_dir`:

    - `lines`: all lines, partitioned by outcome; `outcome=rejected` is the quarantine.
    - `files`: each file's `n_lines` and its line count per outcome.
    """
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "*")
        for name, df in outcomes_by_table.items()
    ]
    lines_df = reduce(DataFrame.unionByName, tagged_dfs)
    path = f"{output_dir}/lines"
    writer = lines_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=OUTCOME)
    audit_df = (
        lines_df.sparkSession.read.schema(lines_df.schema)
        .parquet(path)
        .select(lines_df.columns)
    )
    outcome_counts = [
        count_if(col(OUTCOME) == outcome).alias(f"n_{outcome}")
        for outcome in (HEADER, EMPTY, REJECTED, LOADED)
    ]
    file_counts_df = audit_df.groupBy("table_name", FILE_NAME).agg(
        count("*").alias("n_lines"), *outcome_counts
    )
    stored(file_counts_df, f"{output_dir}/files")
    return audit_df
