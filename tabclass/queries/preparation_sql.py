"""Reference SQL for the `preparation` queries."""

from tabclass.queries.shared_sql import (
    SCORING_CTE,
    parse_table_sql,
    parse_timestamp_sql,
)

PREPARED_TRAINING_ROWS = f"""
SELECT id, category AS label, day_of_week, pd_district, x, y, "hour", "month"
FROM {parse_table_sql("incidents")}
"""

PREPARED_SCORING_ROWS = f"""
WITH {SCORING_CTE}
SELECT id, day_of_week, pd_district, x, y, "hour", "month" FROM scoring
"""

CONFORMING_RECORDS = f"""
SELECT dates, category, day_of_week, pd_district, x, y
FROM {parse_table_sql("incidents")}
WHERE x IS NOT NULL AND y IS NOT NULL
"""

ROWS_WITH_HOUR_AND_MONTH = f"""
SELECT *,
    hour({parse_timestamp_sql("dates")})::INT AS "hour",
    month({parse_timestamp_sql("dates")})::INT AS "month"
FROM scoring_incidents
"""

INCIDENT_TIMES = f"""
SELECT id, happened AS incident_time, "hour", "month", epoch_ms(standard) AS epoch_ms
FROM {parse_table_sql("scoring_incidents")}
"""

EXPORTED_INCIDENTS = """
SELECT id, nullif(dates, '') AS dates, nullif(category, '') AS category,
    nullif(descript, '') AS descript, nullif(day_of_week, '') AS day_of_week,
    nullif(pd_district, '') AS pd_district, nullif(resolution, '') AS resolution,
    nullif(address, '') AS address, nullif(x, '') AS x, nullif(y, '') AS y
FROM incidents
"""
