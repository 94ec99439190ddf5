"""Helpers for reading tables as streams and processing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabclass.operators.screening import Screened
from tabclass.runtime import cached, run_concurrently
from tabclass.sources import files

MAX_BATCH_BYTES = 64 * 1024**3


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet folder or file as a stream, processing any backlog in size-limited batches."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_folder: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each batch and its ID. A restart may replay the last batch."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_append_with_quarantine(
    stream: DataFrame,
    validate: Callable[[DataFrame], Screened],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append accepted rows to `table` and rejected ones to `quarantine`, exactly once.

    Each batch is read once and written to its own partition in both outputs. A replay overwrites
    those partitions.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table_name: str) -> None:
            df.write.parquet(
                f"{output_folder}/{table_name}/batch={batch_id}", mode="overwrite"
            )

        with cached(batch_df):
            validated = validate(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_partition(validated.accepted, "table"),
                lambda: write_partition(validated.rejected, "quarantine"),
            )

    return start_foreach_batch(stream, append_batch, output_folder, interval=interval)


def read_appended(
    spark: SparkSession, output_folder: str, table_name: str = "table"
) -> DataFrame:
    """Read the `table` or `quarantine` output written so far by `start_append_with_quarantine`."""
    return spark.read.parquet(f"{output_folder}/{table_name}").drop("batch")
