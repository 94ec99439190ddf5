"""Batch reference SQL for the final results of the queries in `streams`."""

from tabclass.incidents import TRAINING_CSV
from tabclass.queries.evaluation_sql import SCORED_CTE
from tabclass.queries.shared_sql import (
    CLASSES_CTE,
    TRAINING_CTE,
    parse_csv_sql,
    parse_table_sql,
)

INGESTED_TRAINING_ROWS = f"""
SELECT * FROM (
    SELECT file_name, line_no, category AS label, day_of_week, pd_district, x, y, "hour", "month"
    FROM {parse_table_sql(parse_csv_sql("training_lines", TRAINING_CSV))})
WHERE COLUMNS(*) IS NOT NULL
"""

FREQUENCY_MODEL = f"""
WITH {TRAINING_CTE}, {CLASSES_CTE}
SELECT pd_district, class_name, class_index, count(*) FILTER (category = class_name) AS n_rows,
    (n_rows + 1) / (count(*) + n_classes) AS probability
FROM training, classes
GROUP BY pd_district, class_name, class_index, n_classes
"""

DAILY_METRICS = f"""
WITH {SCORED_CTE}
SELECT model_id, scored_at::DATE AS score_date, count(*) AS n_rows, avg(correct) AS accuracy,
    avg(loss) AS log_loss
FROM scored
GROUP BY model_id, score_date
"""

CURRENT_SCORING_ROWS = """
SELECT id, update_id, dates, day_of_week, pd_district, address, x, y
FROM (SELECT * FROM scoring_updates UNION ALL BY NAME SELECT * FROM scoring_incidents)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
"""
