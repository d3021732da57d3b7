"""DuckDB SQL equivalents of :mod:`staycast.queries.features`, joining each event to every later prediction."""

from staycast.queries.events_sql import CODE_FEATURES, feature


def counts(events: str, cohort: str) -> str:
    """Build the SQL for a cohort's point-in-time feature counts, inferring code types from each task's own stays."""
    return f"""
    WITH asked AS MATERIALIZED (FROM {cohort}), typed AS (
        SELECT task, hospitalization_join_id, event_time,
               {feature('bool_or(numeric_value IS NOT NULL) OVER (PARTITION BY task, code)')} AS feature
        FROM {events} JOIN (SELECT DISTINCT task, hospitalization_join_id FROM asked) USING (hospitalization_join_id)
        WHERE code IS NOT NULL
    )
    SELECT task, prediction_id, feature, count(*) AS n
    FROM asked JOIN typed USING (task, hospitalization_join_id) WHERE event_time < prediction_dttm GROUP BY ALL
    """


TASK_COUNTS = counts("coded_events", "task_cohort")
HOLDOUT_COUNTS = counts("coded_events", "(FROM task_cohort WHERE split = 'test')")

CATALOG_COUNTS = f"""
SELECT task, prediction_id, feature, feature_index, n FROM ({TASK_COUNTS}) JOIN concept_catalog USING (feature)
"""

VOCABULARY = f"""
SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_index
FROM (SELECT DISTINCT feature FROM ({CODE_FEATURES}))
"""

# Each prediction joined to all earlier events of its stay. Code types are inferred across all events.
PRIOR_EVENTS = f"""
SELECT task, prediction_id, event_time, loaded_at, code, feature, numeric_value,
       coded_events.hospitalization_id != task_cohort.hospitalization_id AS from_sibling
FROM coded_events JOIN ({CODE_FEATURES}) USING (code) JOIN task_cohort USING (hospitalization_join_id)
WHERE event_time < prediction_dttm
"""

SINGLE_PREDICTION_PRIOR_EVENTS = f"""
SELECT * EXCLUDE (loaded_at) FROM ({PRIOR_EVENTS}) WHERE task IN ('extubation', 'readmission')
"""

READABLE_VECTORS = f"""
SELECT task, prediction_id, split, IF(label = 1, 1, 0) AS label,
       (SELECT max(feature_index) + 2 FROM concept_catalog) AS width, coalesce(cells, '') AS cells,
       coalesce(age_at_admission, 0) AS age
FROM task_cohort LEFT JOIN (
    SELECT task, prediction_id, string_agg(feature_index || ':' || n, ',' ORDER BY feature_index) AS cells
    FROM ({CATALOG_COUNTS}) GROUP BY ALL
) USING (task, prediction_id)
"""

MATRIX_SHAPES = f"""
SELECT task, count(DISTINCT prediction_id) AS n_rows, any_value(listed) AS width, count(n) AS stored_cells,
       coalesce(sum(n), 0)::BIGINT AS total_count, count(*) FILTER (n IS NULL) AS empty_rows,
       width - count(DISTINCT feature) AS empty_columns, stored_cells / nullif(n_rows * width, 0) AS density
FROM task_cohort LEFT JOIN ({CATALOG_COUNTS}) USING (task, prediction_id),
    (SELECT count(*) AS listed FROM concept_catalog)
GROUP BY task
"""

LEAKAGE_AUDIT = f"""
SELECT *, counted = earlier_events
       AND NOT EXISTS (FROM concept_catalog WHERE starts_with(feature, 'HOSP_DX//')) AS passed
FROM (
    SELECT task, prediction_id, coalesce(sum(n), 0)::BIGINT AS counted
    FROM task_cohort LEFT JOIN ({TASK_COUNTS}) USING (task, prediction_id) GROUP BY ALL
) JOIN (
    SELECT task, prediction_id,
           count(code) FILTER (event_time < prediction_dttm) AS earlier_events,
           count(code) FILTER (event_time = prediction_dttm) AS tied_events,
           count(code) FILTER (event_time > prediction_dttm) AS later_events,
           count(code) FILTER (event_time IS NULL) AS untimed_events,
           count(code) FILTER (event_time < prediction_dttm AND starts_with(code, 'HOSP_DX//')) AS diagnosis_events
    FROM task_cohort LEFT JOIN coded_events USING (hospitalization_join_id) GROUP BY ALL
) USING (task, prediction_id)
"""

COUNTS_CHANGED_BY_LATE_EVENTS = f"""
SELECT task, prediction_id, feature, count(*) FILTER (loaded_at <= event_time + INTERVAL 48 HOUR) AS n_before,
       count(*) AS n, IF(n_before = 0, 'inserted', 'updated') AS action
FROM ({PRIOR_EVENTS}) GROUP BY task, prediction_id, feature HAVING n > n_before
"""
