"""Reference SQL for the queries in `vectorizing`, except for the hashed text encoding."""

from tabclass.queries.shared_sql import dictionaries, parse_table_sql, unpivot_sql

_CYCLE_FRACTIONS = {
    "hour": "hour(standard) / 24",
    "weekday": "(isodow(standard) - 1) / 7",
    "day": "(day(standard) - 1) / 31",
    "month": "(month(standard) - 1) / 12",
}
_CYCLIC_FEATURES = {
    f"{cycle}_{trig_func}": f"coalesce(round({trig_func}(2 * pi() * {fraction}), 9), 0) + 0.0"
    for cycle, fraction in _CYCLE_FRACTIONS.items()
    for trig_func in ("sin", "cos")
}
_PICK_LISTS = ("day_of_week", "pd_district", "address")

TYPED_FEATURES = f"""
SELECT id, epoch_ms(standard) AS date_time, day_of_week, pd_district,
    CASE WHEN located THEN y END AS latitude, CASE WHEN located THEN x END AS longitude,
    CASE WHEN located THEN 'unknown' END AS accuracy, category
FROM {parse_table_sql("incidents")}
"""

RESPONSE_INDICES = f"""
SELECT id, category AS label, value_index AS label_index
FROM incidents
JOIN {dictionaries("incidents", "category")} ON column_value = category
"""

CYCLIC_TIMES = f"""
SELECT id, {", ".join(f"{expr} AS {name}" for name, expr in _CYCLIC_FEATURES.items())},
    (standard IS NULL)::INT AS missing
FROM {parse_table_sql("scoring_incidents")}
"""

PICK_LIST_SLOTS = f"""
WITH kept AS (
    SELECT * FROM {dictionaries("incidents", *_PICK_LISTS)}
    WHERE n_rows >= 10 AND value_index < 20),
cells AS (
    SELECT *, (SELECT count(*) FROM kept WHERE kept.column_name = cell.column_name)::INT AS k
    FROM {unpivot_sql("scoring_incidents", *_PICK_LISTS)} AS cell)
SELECT id, column_name, k + 2 AS width,
    CASE WHEN column_value IS NULL THEN k + 1 ELSE coalesce(value_index, k) END AS hot_slot
FROM cells
LEFT JOIN kept USING (column_name, column_value)
"""

IMPUTED_POSITIONS = f"""
WITH mean_vector AS (
    SELECT avg(cos(radians(y)) * cos(radians(x))) AS a, avg(cos(radians(y)) * sin(radians(x))) AS b,
        avg(sin(radians(y))) AS c
    FROM {parse_table_sql("incidents")}
    WHERE located)
SELECT id,
    if(located, y, coalesce(degrees(atan2(c, sqrt(a * a + b * b))), 0)) AS latitude,
    if(located, x, coalesce(degrees(atan2(b, a)), 0)) AS longitude,
    (NOT located)::INT AS missing
FROM {parse_table_sql("scoring_incidents")}, mean_vector
"""

AUTOMATIC_VECTORS = f"""
WITH indicators AS (
    SELECT id, flatten(list(
        [(place = hot_slot)::DOUBLE FOR place IN range(width)] ORDER BY column_name)) AS blocks
    FROM ({PICK_LIST_SLOTS})
    WHERE column_name <> 'address'
    GROUP BY id),
vectors AS (
    SELECT id, [{", ".join(_CYCLIC_FEATURES)}, times.missing] || blocks
        || [latitude, longitude, positions.missing] AS vector
    FROM ({CYCLIC_TIMES}) AS times
    JOIN indicators USING (id)
    JOIN ({IMPUTED_POSITIONS}) AS positions USING (id))
SELECT * FROM (
    SELECT id, unnest(range(len(vector)))::INT AS slot, unnest(vector) AS slot_value,
        len(vector)::INT AS width
    FROM vectors)
WHERE slot_value <> 0
"""
