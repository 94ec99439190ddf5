"""Reference SQL for the queries in `splits`."""

from tabclass.queries.shared_sql import TRAINING_CTE, bucket, dictionaries, unpivot_sql

FIRST_INCIDENTS = "SELECT * FROM incidents ORDER BY ALL NULLS FIRST LIMIT 10000"

SAMPLED_INCIDENTS = f"SELECT * FROM incidents WHERE {bucket('sample', 100)} = 0"

SIDES = f"""
SELECT id, category, CASE WHEN {bucket("split", 100)} >= 90 THEN 'holdout' ELSE 'train' END AS side
FROM incidents
"""

FOLDS = f"""
SELECT id, category, ({bucket("fold", 3)})::INT AS fold
FROM incidents
WHERE {bucket("split", 100)} < 90
"""

FOLD_COVERAGE = f"""
WITH {TRAINING_CTE},
folded AS (SELECT *, {bucket("fold", 3)} AS own FROM training WHERE {bucket("split", 100)} < 90)
SELECT fold, column_name, column_value,
    count(*) FILTER (own <> fold) AS n_fit,
    count(*) FILTER (own = fold) AS n_validation,
    bool_and(own = fold) AS unseen
FROM {unpivot_sql("folded", "category", "day_of_week", "pd_district", "hour", "month")},
    (VALUES (0), (1), (2)) AS folds (fold)
GROUP BY fold, column_name, column_value
"""

MOST_FREQUENT_DESCRIPTIONS = f"""
SELECT id, descript AS label, value_index AS label_index,
    CASE WHEN {bucket("1644323", 100)} >= 80 THEN 'holdout' ELSE 'train' END AS side
FROM incidents
JOIN {dictionaries("incidents", "descript")} ON column_value = descript
WHERE value_index < 100
"""
