"""Shared DuckDB SQL fragments. Each table is registered as a view with the same name."""

from tabclass.sources.csv_input import CsvLayout


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or yields null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match(
                {expr}, ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
            AND trim({expr}, ' ') NOT LIKE '0000%'
        THEN try_strptime(
            replace(trim({expr}, ' '), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
        END"""


def parse_standard_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a strict `yyyy-MM-dd HH:mm:ss` timestamp, or yields null."""
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')"
    return f"CASE WHEN {matches_format} THEN {parse_timestamp_sql(expr)} END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    number = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def bucket(seed: str, n_buckets: int) -> str:
    """Return SQL that computes the seeded hash bucket of the `id` column."""
    return f"('0x' || substr(md5('{seed}:' || id), 1, 8))::BIGINT % {n_buckets}"


def parse_table_sql(table: str) -> str:
    """Return a subquery that parses a raw table's coordinates and derives its time columns."""
    return f"""(
        SELECT *, hour(happened)::INT AS "hour", month(happened)::INT AS "month",
            coalesce(abs(x) <= 180 AND abs(y) <= 90, false) AS located
        FROM (
            SELECT * REPLACE ({parse_number_sql("x")} AS x, {parse_number_sql("y")} AS y),
                {parse_timestamp_sql("dates")} AS happened, {parse_standard_timestamp_sql("dates")} AS standard
            FROM {table}))"""


def parse_csv_sql(lines_table: str, layout: CsvLayout) -> str:
    """Return a subquery parsing valid CSV lines into `file_name`, `line_no` and string fields."""
    record_pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(layout.columns))
    fields = [
        f"""nullif(if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '')
            AS {name}"""
        for name in layout.columns
    ]
    return f"""(
        SELECT file_name, line_no, {", ".join(fields)}
        FROM (
            SELECT *, regexp_extract(line_text, '^{record_pattern}$', {list(layout.columns)}) AS raw
            FROM {lines_table}
            WHERE regexp_full_match(line_text, '{record_pattern}')
                {"AND line_no <> 1" if layout.header else ""}))"""


def unpivot_sql(table: str, *columns: str) -> str:
    """Return a subquery that unpivots `columns` into `column_name` and a string `column_value`.

    All original columns are retained.
    """
    selects = [
        f"""SELECT *, '{name}' AS column_name, "{name}"::VARCHAR AS column_value FROM {table}"""
        for name in columns
    ]
    return "(" + " UNION ALL ".join(selects) + ")"


def dictionaries(table: str, *columns: str) -> str:
    """Return a subquery with the count and frequency index of each non-null value per column."""
    return f"""(
        SELECT column_name, column_value,
            (row_number() OVER (
                PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1)::INT
                AS value_index,
            count(*) AS n_rows
        FROM {unpivot_sql(table, *columns)}
        WHERE column_value IS NOT NULL
        GROUP BY column_name, column_value)"""


_IS_COMPLETE = """happened IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    AND day_of_week IS NOT NULL AND pd_district IS NOT NULL"""

# CTEs for the complete training rows, the complete scoring rows and the training classes.
TRAINING_CTE = f"""training AS (
    SELECT * FROM {parse_table_sql("incidents")} WHERE {_IS_COMPLETE} AND category IS NOT NULL)"""
SCORING_CTE = f"scoring AS (SELECT * FROM {parse_table_sql('scoring_incidents')} WHERE {_IS_COMPLETE})"
CLASSES_CTE = f"""classes AS (
    SELECT column_value AS class_name, value_index AS class_index, count(*) OVER () AS n_classes
    FROM {dictionaries("training", "category")})"""
