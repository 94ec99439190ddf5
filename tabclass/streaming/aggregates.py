"""Streaming aggregations: the frequency baseline and daily metrics for deployed models.

Counts are kept in Spark's state store, which commits them together with the input offsets. There
is no watermark, because late data must never be dropped. State grows with the number of groups
rather than rows, and partial aggregation runs before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tabclass.functions.columns import column
from tabclass.models.baseline import build_frequency_model
from tabclass.operators.metrics import compute_average_metrics
from tabclass.operators.predictions import decode_log, filter_evaluable_rows
from tabclass.operators.preparation import LABEL, ColumnRoles
from tabclass.runtime import cached
from tabclass.sources.keyed_table import KeyedTable
from tabclass.streaming.batches import start_foreach_batch


def get_frequency_table(
    spark: SparkSession, output_folder: str, group_columns: Sequence[str]
) -> KeyedTable:
    """Return the model table maintained by `start_frequency_model`."""
    return KeyedTable(
        spark, f"{output_folder}/table", (*group_columns, "class_name"), ("n_rows",)
    )


def start_frequency_model(
    raw_stream: DataFrame,
    roles: ColumnRoles,
    group_columns: Sequence[str],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish the class dictionary and per-group class probabilities after each batch.

    A single new row can reindex the classes and change every probability, so the model is fully
    rebuilt each time, from the running counts rather than the raw rows.
    """
    table = get_frequency_table(raw_stream.sparkSession, output_folder, group_columns)
    valid_df = roles.screen(raw_stream, labelled=True).accepted
    counts_df = valid_df.groupBy(*map(column, group_columns), LABEL).agg(
        count("*").alias("n_rows")
    )

    def publish_model(totals_df: DataFrame, _: int) -> None:
        with cached(totals_df):
            table.replace(build_frequency_model(totals_df, group_columns))

    return start_foreach_batch(
        counts_df, publish_model, output_folder, "complete", interval
    )


def get_daily_metrics_table(
    spark: SparkSession, output_folder: str, model_key: str
) -> KeyedTable:
    """Return the `start_daily_metrics` output table, versioned by each day's growing row count."""
    return KeyedTable(
        spark, f"{output_folder}/table", (model_key, "score_date"), ("n_rows",)
    )


def start_daily_metrics(
    log_stream: DataFrame,
    models_df: DataFrame,
    model_key: str,
    time_column: str,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert accuracy and log loss for each model and calendar day affected by a batch."""
    table = get_daily_metrics_table(log_stream.sparkSession, output_folder, model_key)
    scored_df = filter_evaluable_rows(decode_log(log_stream, models_df, model_key))
    metrics_df = compute_average_metrics(
        scored_df.withColumn("score_date", column(time_column).cast("date")), table.key
    )
    return start_foreach_batch(
        metrics_df,
        lambda batch_df, _: table.upsert(batch_df),
        output_folder,
        "update",
        interval,
    )
