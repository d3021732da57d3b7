"""DuckDB SQL equivalents of :mod:`staycast.queries.workflows`, computed directly from the source tables."""

from staycast.queries import cohorts_sql, events_sql
from staycast.queries.features_sql import counts

TASK_COHORTS = f"""
WITH labelled AS (
    SELECT 'mortality' AS task, * FROM ({cohorts_sql.MORTALITY_COHORT})
    UNION ALL SELECT 'ltach', * FROM ({cohorts_sql.LTACH_COHORT})
    UNION ALL SELECT 'extubation', * FROM ({cohorts_sql.EXTUBATION_COHORT})
    UNION ALL SELECT 'sepsis', * FROM ({cohorts_sql.SEPSIS_COHORT})
    UNION ALL SELECT 'readmission', * FROM ({cohorts_sql.READMISSION_COHORT})
), splits AS (
    SELECT task, hospitalization_join_id, IF(
        row_number() OVER (PARTITION BY task ORDER BY min(prediction_dttm), hospitalization_join_id)
            <= floor(0.75 * count(*) OVER (PARTITION BY task)),
        'train', 'test'
    ) AS split
    FROM labelled GROUP BY task, hospitalization_join_id
)
SELECT labelled.*, split, age_at_admission::DOUBLE AS age_at_admission, sex_category, race_category, ethnicity_category
FROM labelled JOIN splits USING (task, hospitalization_join_id) JOIN hospitalization USING (hospitalization_id)
LEFT JOIN patient USING (patient_id)
"""

LABEL_CHANGES = f"""
SELECT task, count(*) AS n_predictions,
       sum(old.label)::BIGINT AS old_positives, sum(new.label)::BIGINT AS new_positives,
       count(DISTINCT old.hospitalization_join_id) FILTER (old.label != new.label) AS changed_stays,
       task IN ('ltach', 'readmission') AS comparable
FROM ({TASK_COHORTS}) old JOIN (
    SELECT 'mortality' AS task, * FROM ({cohorts_sql.daily_icu_cohort_sql('expired', 'hospice')})
    UNION ALL SELECT 'ltach', * FROM ({cohorts_sql.LTACH_COHORT})
    UNION ALL SELECT 'extubation', * FROM ({cohorts_sql.extubation_cohort_sql(48)})
    UNION ALL SELECT 'sepsis', * FROM ({cohorts_sql.onset_cohort_sql(cohorts_sql.FIRST_ANTIBIOTICS, 12)})
    UNION ALL SELECT 'readmission', * FROM ({cohorts_sql.READMISSION_COHORT})
) new USING (task, prediction_id) GROUP BY task
"""

_EXTRACTED = " UNION ALL ".join(
    [
        events_sql.VITAL_EVENTS,
        events_sql.LAB_EVENTS,
        events_sql.RESPIRATORY_EVENTS,
        events_sql.ASSESSMENT_EVENTS,
        events_sql.MEDICATION_EVENTS,
    ]
)
_ALL_EVENTS = f"({events_sql.with_encounter_ids(_EXTRACTED)})"

EVENT_STORE = f"""
SELECT * FROM {_ALL_EVENTS} WHERE hospitalization_join_id IN (SELECT hospitalization_join_id FROM ({TASK_COHORTS}))
"""

PREDICTION_PROFILES = f"""
WITH cohorts AS MATERIALIZED ({TASK_COHORTS})
SELECT task, prediction_id, split, label, count(n) AS n_features, coalesce(sum(n), 0)::BIGINT AS n_events,
       first(feature ORDER BY n DESC, feature) AS top_feature
FROM cohorts LEFT JOIN ({counts(_ALL_EVENTS, 'cohorts')}) USING (task, prediction_id) GROUP BY ALL
"""

RESTARTED_HOLDOUT_COUNTS = f"""
WITH holdout AS MATERIALIZED (FROM ({TASK_COHORTS}) WHERE split = 'test')
SELECT *, true AS store_reused FROM ({counts(_ALL_EVENTS, 'holdout')})
"""
