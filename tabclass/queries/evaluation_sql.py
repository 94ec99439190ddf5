"""Reference SQL for the `evaluation` queries, computed from one row per prediction and class."""

_CELLS_CTE = """cells AS (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY p DESC, class_index) AS class_rank
    FROM (
        SELECT score_id, model_id, category, unnest(probability) AS p,
            unnest(class_names) AS class_name, unnest(range(len(class_names)))::INT AS class_index
        FROM prediction_log JOIN saved_models USING (model_id)
        WHERE len(probability) = len(class_names))
    QUALIFY bool_and(coalesce(p BETWEEN 0 AND 1, false)) OVER (PARTITION BY score_id))"""

# CTEs ending in `scored`, which holds the valid predictions with a known true label.
SCORED_CTE = f"""{_CELLS_CTE},
outcomes AS (
    SELECT score_id, max(class_name) FILTER (class_rank = 1) AS predicted, max(p) AS confidence,
        coalesce(max(p) FILTER (class_name = category), 0) AS p,
        max(class_rank) FILTER (class_name = category) AS label_rank
    FROM cells
    GROUP BY score_id),
scored AS (
    SELECT *, (predicted = category)::INT AS correct,
        -ln(least(greatest(p, 1e-15), 1 - 1e-15)) AS loss
    FROM prediction_log JOIN outcomes USING (score_id)
    WHERE category IS NOT NULL)"""


def _class_f1_sql(*group_keys: str) -> str:
    """Build SQL that adds to each scored row the F1 of its true class within its group."""
    keys_sql = ", ".join(group_keys)
    join_condition = " AND ".join(
        f"scored.{key} IS NOT DISTINCT FROM chosen.{key}" for key in group_keys
    )
    partition_keys = ", ".join(f"scored.{key}" for key in (*group_keys, "category"))
    return f"""(
        SELECT scored.*,
            2 * sum(correct) OVER own / (count(*) OVER own + coalesce(n_predicted, 0)) AS f1
        FROM scored
        LEFT JOIN (
            SELECT {keys_sql}, predicted, count(*) AS n_predicted FROM scored GROUP BY ALL) AS chosen
            ON {join_condition} AND chosen.predicted = scored.category
        WINDOW own AS (PARTITION BY {partition_keys}))"""


PREDICTED_LABELS = f"""
WITH {_CELLS_CTE}
SELECT score_id, class_index AS predicted_index, class_name AS predicted_label,
    prediction_log.category AS label
FROM prediction_log
LEFT JOIN (SELECT * FROM cells WHERE class_rank = 1) AS best USING (score_id)
"""

PROBABILITY_CELLS = f"""
WITH {_CELLS_CTE}
SELECT score_id AS id, model_id, class_index, class_name, p AS probability FROM cells
"""

WEIGHTED_F1 = f"""
WITH {SCORED_CTE}
SELECT model_id, count(*) AS n_rows, avg(f1) AS weighted_f1, 1 - avg(f1) AS test_error
FROM {_class_f1_sql("model_id")}
GROUP BY model_id
"""

TOP_K_ACCURACY = f"""
WITH {SCORED_CTE}
SELECT model_id, k, count(*) AS n_rows, count(*) FILTER (label_rank <= k) AS n_hits,
    n_hits / n_rows AS accuracy
FROM scored, (VALUES (1), (3), (5)) AS depths (k)
GROUP BY model_id, k
"""

LOG_LOSS = f"""
WITH {SCORED_CTE}
SELECT model_id, count(*) AS n_rows, avg(loss) AS log_loss, count(*) FILTER (p < 1e-15) AS n_clipped
FROM scored
GROUP BY model_id
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE}
SELECT model_id, category AS label, predicted AS predicted_label, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY model_id, category) AS label_share
FROM scored
GROUP BY model_id, category, predicted
"""

PER_CLASS_METRICS = f"""
WITH {SCORED_CTE},
listed AS (
    SELECT model_id, unnest(class_names) AS class_name FROM saved_models
    UNION
    SELECT model_id, category FROM scored),
counts AS (
    SELECT model_id, class_name,
        count(*) FILTER (category = class_name) AS n_true,
        count(*) FILTER (predicted = class_name) AS n_predicted,
        count(*) FILTER (category = class_name AND predicted = class_name) AS n_correct
    FROM listed JOIN scored USING (model_id)
    GROUP BY model_id, class_name)
SELECT *, n_correct / greatest(n_predicted, 1) AS class_precision,
    n_correct / greatest(n_true, 1) AS class_recall,
    2 * n_correct / greatest(n_true + n_predicted, 1) AS f1
FROM counts
"""

DISTRICT_METRICS = f"""
WITH {SCORED_CTE}
SELECT model_id, pd_district, count(*) AS n_rows, avg(correct) AS accuracy,
    avg(f1) AS weighted_f1, avg(loss) AS log_loss
FROM {_class_f1_sql("model_id", "pd_district")}
GROUP BY model_id, pd_district
"""

CALIBRATION = f"""
WITH {SCORED_CTE}
SELECT model_id, least(9, floor(10 * confidence))::INT AS confidence_bin, count(*) AS n_rows,
    avg(confidence) AS mean_confidence, avg(correct) AS accuracy
FROM scored
GROUP BY model_id, confidence_bin
"""

BLENDED_PROBABILITIES = f"""
WITH {_CELLS_CTE},
latest AS (
    SELECT incident_id, score_id FROM prediction_log SEMI JOIN cells USING (score_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id, model_id ORDER BY scored_at DESC, score_id DESC)),
classes AS (SELECT DISTINCT unnest(class_names) AS class_name FROM saved_models)
SELECT incident_id AS id, class_name, avg(coalesce(p, 0)) AS probability
FROM latest CROSS JOIN classes LEFT JOIN cells USING (score_id, class_name)
GROUP BY ALL"""
