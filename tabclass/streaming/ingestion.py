"""Streaming ingestion into the training and scoring tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tabclass.operators.preparation import ColumnRoles
from tabclass.operators.screening import Screened
from tabclass.sources.csv_input import FILE_NAME, LINE_NUMBER, CsvLayout, split_lines
from tabclass.sources.keyed_table import KeyedTable, with_null_version
from tabclass.streaming.batches import start_foreach_batch, start_append_with_quarantine


def start_line_ingestion(
    lines_stream: DataFrame,
    layout: CsvLayout,
    roles: ColumnRoles,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of (`file_name`, `line_no`, `line_text`) into prepared training rows.

    Lines are numbered from 1 within their file and may arrive in any order. The job is stateless.
    """

    def prepare_batch(batch_df: DataFrame) -> Screened:
        data_lines_df = (
            batch_df
            if layout.header is None
            else batch_df.filter(col(LINE_NUMBER) != 1)
        )
        parsed = split_lines(data_lines_df, layout.columns)
        prepared = roles.screen(
            parsed.accepted, labelled=True, carry=[FILE_NAME, LINE_NUMBER]
        )
        return parsed.followed_by(prepared)

    return start_append_with_quarantine(
        lines_stream, prepare_batch, output_folder, interval
    )


def start_upserts(
    updates_stream: DataFrame,
    table: KeyedTable,
    initial_df: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of versioned full-row updates, seeding a new table from `initial_df`.

    The table is the only state. It keeps the highest version of each key, so late, duplicate and
    replayed updates are safe regardless of age.
    """
    if initial_df is not None and not table.exists():
        table.replace(with_null_version(initial_df, updates_stream, table.version))
    return start_foreach_batch(
        updates_stream,
        lambda batch_df, _: table.upsert(batch_df),
        table.path,
        interval=interval,
    )
