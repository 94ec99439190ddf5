"""Reference SQL for the exact (non-approximate) `profiling` queries."""

from tabclass.incidents import HEADERLESS_CSV, SCORING_CSV, TRAINING_CSV
from tabclass.queries.shared_sql import (
    SCORING_CTE,
    TRAINING_CTE,
    parse_csv_sql,
    parse_table_sql,
    parse_number_sql,
    parse_timestamp_sql,
    unpivot_sql,
)
from tabclass.sources.csv_input import CsvLayout

_MODEL_COLUMNS = ("dates", "day_of_week", "pd_district", "x", "y")
_DISCRETE_COLUMNS = ("day_of_week", "pd_district", "hour", "month")
_ASSOCIATION_COLUMNS = ("descript", "resolution", "address", *_DISCRETE_COLUMNS)


def _invalid_counts_sql(table: str, column: str) -> str:
    limit = {"x": 180, "y": 90}.get(column)
    parsed_value = (
        parse_number_sql(column)
        if limit
        else parse_timestamp_sql(column) if column == "dates" else column
    )
    out_of_range = f"abs({parsed_value}) > {limit}" if limit else "false"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
            count(*) FILTER ({column} IS NULL) AS n_null,
            count({column}) FILTER ({parsed_value} IS NULL) AS n_unreadable,
            count(*) FILTER ({out_of_range}) AS n_out_of_range
        FROM {table}"""


def _rejections_sql(table: str, *string_columns: str) -> str:
    parsed_values = {"dates": parse_timestamp_sql("dates")} | {
        column: column for column in string_columns
    }
    parsed_values |= {column: parse_number_sql(column) for column in ("x", "y")}
    reason_exprs = [
        f"""CASE WHEN {column} IS NULL THEN '{column}: missing'
            WHEN {parsed_value} IS NULL THEN '{column}: unreadable' END"""
        for column, parsed_value in parsed_values.items()
    ]
    return f"""
        SELECT '{table}' AS table_name, concat_ws('; ', {", ".join(reason_exprs)}) AS reason, id
        FROM {table}"""


INPUT_FAULTS = " UNION ALL ".join(
    [
        _invalid_counts_sql("incidents", column)
        for column in ("category", *_MODEL_COLUMNS)
    ]
    + [_invalid_counts_sql("scoring_incidents", column) for column in _MODEL_COLUMNS]
)

REJECTION_REASONS = f"""
SELECT table_name, reason, count(*) AS n_rows, min(id) AS first_id
FROM (
    {_rejections_sql("incidents", "category", "day_of_week", "pd_district")}
    UNION ALL
    {_rejections_sql("scoring_incidents", "day_of_week", "pd_district")})
WHERE reason <> ''
GROUP BY table_name, reason
"""

UNSEEN_VALUES = f"""
WITH {TRAINING_CTE}, {SCORING_CTE}
SELECT column_name, column_value AS unseen_value, count(*) AS n_rows, min(id) AS first_id
FROM {unpivot_sql("scoring", "address", *_DISCRETE_COLUMNS)} AS arriving
ANTI JOIN {unpivot_sql("training", "address", *_DISCRETE_COLUMNS)} AS seen USING (column_name, column_value)
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
"""

PREDICTOR_DISTANCES = f"""
WITH {TRAINING_CTE}, {SCORING_CTE},
sizes AS (
    SELECT (SELECT count(*) FROM training) AS n_training,
        (SELECT count(*) FROM scoring) AS n_scoring),
signed AS (
    SELECT day_of_week, pd_district, x, y, "hour", "month", 1 / n_training AS share
    FROM training, sizes
    UNION ALL
    SELECT day_of_week, pd_district, x, y, "hour", "month", -1 / n_scoring FROM scoring, sizes),
gaps AS (
    SELECT column_name AS predictor, sum(abs(gap)) / 2 AS distance
    FROM (
        SELECT column_name, sum(share) AS gap
        FROM {unpivot_sql("signed", *_DISCRETE_COLUMNS)}
        GROUP BY column_name, column_value)
    GROUP BY column_name
    UNION ALL
    SELECT 'x', max(abs(gap)) FROM (SELECT sum(share) OVER (ORDER BY x) AS gap FROM signed)
    UNION ALL
    SELECT 'y', max(abs(gap)) FROM (SELECT sum(share) OVER (ORDER BY y) AS gap FROM signed))
SELECT predictor, n_training, n_scoring,
    CASE WHEN n_training > 0 AND n_scoring > 0 THEN distance END AS distance
FROM (SELECT unnest({[*_DISCRETE_COLUMNS, "x", "y"]}) AS predictor, * FROM sizes)
LEFT JOIN gaps USING (predictor)
"""

CARDINALITIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_distinct,
        count(*) - count({column}) AS n_null FROM incidents"""
    for column in ("category", "day_of_week", "pd_district", "address")
)

LABEL_ASSOCIATIONS = f"""
WITH labelled AS (SELECT * FROM {parse_table_sql("incidents")} WHERE category IS NOT NULL),
observed AS (
    SELECT column_name, column_value, category, count(*) AS n
    FROM {unpivot_sql("labelled", *_ASSOCIATION_COLUMNS)} GROUP BY ALL),
classes AS (SELECT category, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY 1),
expected AS (
    SELECT column_name, column_value, category, n * share AS e
    FROM (SELECT column_name, column_value, sum(n) AS n FROM observed GROUP BY ALL), classes),
sums AS (
    SELECT expected.column_name, sum((coalesce(n, 0) - e) ** 2 / e) AS total,
        count(*) // count(DISTINCT expected.category) AS n_values
    FROM expected LEFT JOIN observed
        ON expected.column_name = observed.column_name AND expected.category = observed.category
        AND expected.column_value IS NOT DISTINCT FROM observed.column_value
    GROUP BY 1),
sizes AS (
    SELECT column_name, (SELECT count(*) FROM labelled) AS n_rows, total,
        coalesce(n_values, 0) AS n_values, (SELECT count(*) FROM classes) AS n_classes
    FROM (SELECT unnest({list(_ASSOCIATION_COLUMNS)}) AS column_name) LEFT JOIN sums USING (column_name))
SELECT column_name, n_rows, n_values, n_classes, if(m > 1, total, 0.0) AS chi_square,
    if(m > 1, sqrt(total / (n_rows * (m - 1))), 0.0) AS cramers_v
FROM (SELECT *, least(n_values, n_classes) AS m FROM sizes)"""


def _line_validation_sql(
    table: str, layout: CsvLayout, has_coordinates: str = "true"
) -> str:
    field_pattern = """("([^"]|"")*"|[^",]*)"""
    n_fields = len(layout.columns)
    n_commas = """length(regexp_replace(line_text, '"[^"]*"|[^,]', '', 'g'))"""
    return f"""
    SELECT '{table}' AS table_name, file_name, line_no, line_text, CASE
        WHEN line_no = 1 AND {layout.header is not None} THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN NOT regexp_full_match(line_text, '{field_pattern}(,{field_pattern})*') THEN 'bad_quoting'
        WHEN {n_commas} + 1 < {n_fields} THEN 'too_few_fields'
        WHEN {n_commas} + 1 > {n_fields} THEN 'too_many_fields'
        WHEN NOT ({has_coordinates}) THEN 'bad_coordinate'
        ELSE 'loaded' END AS finding
    FROM {table} LEFT JOIN {parse_csv_sql(table, layout)} USING (file_name, line_no)"""


_HAS_COORDINATES = " AND ".join(
    f"{parse_number_sql(column)} IS NOT NULL" for column in "xy"
)

LINE_OUTCOMES = f"""
SELECT table_name, file_name, line_no, if(is_fault, 'rejected', finding) AS outcome,
    if(is_fault, finding, NULL) AS reason, if(is_fault, line_text, NULL) AS line_text
FROM (
    SELECT *, finding NOT IN ('header', 'empty', 'loaded') AS is_fault
    FROM ({_line_validation_sql("training_lines", TRAINING_CSV)}
        UNION ALL {_line_validation_sql("scoring_lines", SCORING_CSV)}
        UNION ALL {_line_validation_sql("headerless_lines", HEADERLESS_CSV, _HAS_COORDINATES)}))"""
