"""Reference SQL for the `baselines` queries, computed per row and class."""

from tabclass.queries.shared_sql import CLASSES_CTE, TRAINING_CTE, bucket

DISTRICT_BASELINE_SCORES = f"""
WITH {TRAINING_CTE}, {CLASSES_CTE},
sided AS (SELECT *, {bucket("split", 100)} >= 90 AS reserved FROM training),
model AS (
    SELECT pd_district, class_name, class_index,
        (count(*) FILTER (NOT reserved AND category = class_name) + 1)
            / (count(*) FILTER (NOT reserved) + n_classes) AS p
    FROM sided, classes
    GROUP BY pd_district, class_name, class_index, n_classes),
best AS (
    SELECT * FROM model
    QUALIFY row_number() OVER (PARTITION BY pd_district ORDER BY p DESC, class_index) = 1)
SELECT id, category AS label, best.class_name AS predicted_label,
    best.p AS predicted_probability, model.p AS label_probability
FROM sided
JOIN best USING (pd_district)
JOIN model ON model.pd_district = sided.pd_district AND model.class_name = category
WHERE reserved
"""

BASELINE_LEADERBOARD = f"""
WITH {TRAINING_CTE}, {CLASSES_CTE},
grouped AS (
    SELECT category, {bucket("fold", 3)} AS own, candidate,
        CASE candidate
            WHEN 'district' THEN pd_district
            WHEN 'hour' THEN "hour"::VARCHAR
            WHEN 'district_hour' THEN "hour" || ':' || pd_district
            ELSE coalesce('at ' || address, 'nowhere') END AS member_of
    FROM training,
        (VALUES ('district'), ('hour'), ('district_hour'), ('address')) AS candidates (candidate)
    WHERE {bucket("split", 100)} < 90),
model AS (
    SELECT candidate, member_of, fold, class_name, class_index,
        (count(*) FILTER (own <> fold AND category = class_name) + 1)
            / (count(*) FILTER (own <> fold) + n_classes) AS p
    FROM grouped, classes, (VALUES (0), (1), (2)) AS folds (fold)
    GROUP BY candidate, member_of, fold, class_name, class_index, n_classes),
predicting AS (
    SELECT *, first(class_name) OVER (
        PARTITION BY candidate, member_of, fold ORDER BY p DESC, class_index) AS predicted
    FROM model),
scored AS (
    SELECT candidate, fold, category, predicted, p
    FROM grouped JOIN predicting USING (candidate, member_of)
    WHERE own = fold AND category = class_name),
per_class AS (
    SELECT candidate, fold,
        count(*) FILTER (category = class_name) AS n_true,
        count(*) FILTER (predicted = class_name) AS n_predicted,
        count(*) FILTER (category = class_name AND predicted = class_name) AS n_correct,
        avg(-ln(p)) AS log_loss
    FROM scored, classes
    GROUP BY candidate, fold, class_name),
per_fold AS (
    SELECT candidate, any_value(log_loss) AS log_loss,
        sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS f1
    FROM per_class
    WHERE n_true > 0
    GROUP BY candidate, fold)
SELECT candidate, avg(f1) AS mean_f1, avg(log_loss) AS mean_log_loss,
    row_number() OVER (ORDER BY round(avg(f1), 12) DESC, candidate) = 1 AS winner
FROM per_fold
GROUP BY candidate
"""
