"""Reference SQL for the `encoding` queries."""

from tabclass.queries.shared_sql import (
    SCORING_CTE,
    TRAINING_CTE,
    dictionaries,
    parse_table_sql,
    unpivot_sql,
)

_BLOCK_COLUMNS = ("day_of_week", "pd_district", "hour", "month")
_TREE_COLUMNS = ("day_of_week", "pd_district", "x", "y", "hour", "month")


def _encoded_values_sql(table: str, *columns: str) -> str:
    """Build SQL that unpivots `columns` and adds `code`, a dictionary index or numeric value."""
    return f"""(
        SELECT id, column_name, list_position({list(columns)}, column_name) - 1 AS place,
            CASE WHEN column_name IN ('day_of_week', 'pd_district')
                THEN coalesce(
                    value_index,
                    (SELECT count(*) FROM fitted WHERE fitted.column_name = cells.column_name))
                ELSE try_cast(column_value AS DOUBLE) END AS code
        FROM {unpivot_sql(table, *columns)} AS cells
        LEFT JOIN fitted USING (column_name, column_value))"""


def _min_max_scale_sql(column: str, table: str) -> str:
    low = f"(SELECT min({column}) FROM {table})"
    high = f"(SELECT max({column}) FROM {table})"
    return f"CASE WHEN {low} = {high} THEN 0.5 ELSE ({column} - {low}) / ({high} - {low}) END"


_DICTIONARIES_CTE = (
    f"fitted AS {dictionaries('training', 'day_of_week', 'pd_district')}"
)

_BLOCKS_CTE = f"""blocks AS (
    SELECT column_name, width, (2 + sum(width) OVER (ORDER BY place) - width)::INT AS first_slot,
        (2 + sum(width) OVER ())::INT AS total_width
    FROM (
        SELECT column_name, place, max(code)::INT AS width
        FROM {_encoded_values_sql("training", *_BLOCK_COLUMNS)}
        GROUP BY column_name, place))"""

_CATEGORIES_CTE = f"""categories AS (
    SELECT place, code, count(*) OVER (PARTITION BY place) AS n_values,
        row_number() OVER (PARTITION BY place ORDER BY code <> 0, code) - 1 AS category_index
    FROM (SELECT DISTINCT place, code FROM {_encoded_values_sql("training", *_TREE_COLUMNS)}))"""

CATEGORY_DICTIONARIES = f"""
SELECT * FROM {dictionaries("incidents", "category", "day_of_week", "pd_district")}
"""

ADDRESS_INDICES = f"""
SELECT id,
    coalesce(value_index, (SELECT count(DISTINCT address) FROM incidents)) AS address_index,
    value_index IS NOT NULL AS known
FROM scoring_incidents
LEFT JOIN {dictionaries("incidents", "address")} ON column_value = address
"""

HOT_SLOTS = f"""
WITH {TRAINING_CTE}, {SCORING_CTE}, {_DICTIONARIES_CTE}, {_BLOCKS_CTE}
SELECT id, column_name, width, CASE WHEN code < width THEN code::INT END AS hot_slot
FROM {_encoded_values_sql("scoring", *_BLOCK_COLUMNS)}
JOIN blocks USING (column_name)
"""

ASSEMBLED_SLOTS = f"""
SELECT id, unnest([0, 1, 2, 3]) AS slot, unnest(['x', 'y', 'hour', 'month']) AS slot_name,
    unnest([x, y, "hour", "month"]) AS slot_value
FROM {parse_table_sql("scoring_incidents")}
WHERE x IS NOT NULL AND y IS NOT NULL AND happened IS NOT NULL
"""

SCALED_COORDINATES = f"""
WITH points AS (SELECT * FROM {parse_table_sql("incidents")} WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT id, {_min_max_scale_sql("x", "points")} AS x_scaled, {_min_max_scale_sql("y", "points")} AS y_scaled
FROM {parse_table_sql("scoring_incidents")}
WHERE x IS NOT NULL AND y IS NOT NULL
"""

SLOT_CATEGORIES = f"""
WITH {TRAINING_CTE}, {_DICTIONARIES_CTE}, {_CATEGORIES_CTE}
SELECT DISTINCT place::INT AS slot, n_values <= 40 AS categorical,
    CASE WHEN n_values <= 40 THEN category_index::INT ELSE -1 END AS category_index,
    CASE WHEN n_values <= 40 THEN code END AS raw_value
FROM categories
"""

ONE_HOT_LAYOUT = f"""
WITH {TRAINING_CTE}, {_DICTIONARIES_CTE}, {_BLOCKS_CTE},
slots AS (
    SELECT * FROM (VALUES (0, 'x', NULL), (1, 'y', NULL)) AS t (slot, source_column, source_value)
    UNION ALL
    SELECT first_slot + value_index, column_name, coalesce(column_value, value_index::VARCHAR)
    FROM (SELECT *, unnest(range(width))::INT AS value_index FROM blocks)
    LEFT JOIN fitted USING (column_name, value_index))
SELECT *, (count(*) OVER ())::INT AS width,
    (SELECT count(DISTINCT category) FROM training)::INT AS n_classes
FROM slots
"""

ONE_HOT_VECTORS = f"""
WITH {TRAINING_CTE}, {SCORING_CTE}, {_DICTIONARIES_CTE}, {_BLOCKS_CTE},
entries AS (
    SELECT id, 0 AS slot, {_min_max_scale_sql("x", "training")} AS slot_value FROM scoring
    UNION ALL
    SELECT id, 1, {_min_max_scale_sql("y", "training")} FROM scoring
    UNION ALL
    SELECT id, first_slot + code::INT, 1
    FROM {_encoded_values_sql("scoring", *_BLOCK_COLUMNS)}
    JOIN blocks USING (column_name)
    WHERE code < width)
SELECT *, (SELECT max(total_width) FROM blocks) AS width FROM entries
"""

TREE_VECTORS = f"""
WITH {TRAINING_CTE}, {SCORING_CTE}, {_DICTIONARIES_CTE}, {_CATEGORIES_CTE},
indexed AS (
    SELECT id, place,
        CASE WHEN sizes.n_values > 40 THEN code
            ELSE coalesce(category_index, sizes.n_values) END AS slot_value
    FROM {_encoded_values_sql("scoring", *_TREE_COLUMNS)}
    JOIN (SELECT DISTINCT place, n_values FROM categories) AS sizes USING (place)
    LEFT JOIN categories USING (place, code))
SELECT id, {", ".join(f"max(slot_value) FILTER (place = {i}) AS slot_{i}" for i in range(6))}
FROM indexed
GROUP BY id
"""
