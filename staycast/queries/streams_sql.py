"""DuckDB SQL equivalents of the final tables of :mod:`staycast.queries.streams`, computed in a single batch."""

from staycast.queries.evaluation_sql import COHORT_DETAILS, SCORES, TEST_SCORES
from staycast.queries.events_sql import (
    LAB_EVENTS,
    VITAL_EVENTS,
    feature,
    with_encounter_ids,
)
from staycast.queries.features_sql import PRIOR_EVENTS

INGESTED_EVENTS = with_encounter_ids(f"{VITAL_EVENTS} UNION ALL {LAB_EVENTS}")

CUMULATIVE_CODES = f"""
SELECT *, feature IN (SELECT feature FROM concept_catalog) AS in_vocabulary FROM (
    SELECT code, greatest(count(*), 10) AS event_count, count(numeric_value) > 0 AS is_numeric_value,
           count(text_value) > 0 AS is_text_value, {feature('count(numeric_value) > 0')} AS feature
    FROM coded_events WHERE code IS NOT NULL GROUP BY code
)
"""

CUMULATIVE_COUNTS = f"SELECT task, prediction_id, feature, count(*) AS n FROM ({PRIOR_EVENTS}) GROUP BY ALL"

STAY_ALARMS = f"""
SELECT site, task, hospitalization_join_id, min(prediction_dttm) AS first_alarm, count(*) AS n_alarms,
       max(y_prob) AS peak_prob
FROM {SCORES} JOIN {COHORT_DETAILS} USING (task, prediction_id) WHERE alarm = 1 GROUP BY ALL
"""

MONTHLY_CALIBRATION = f"""
SELECT site, task, date_trunc('month', prediction_dttm)::DATE AS month_start, IF(count(*) >= 10, count(*), NULL) AS n,
       IF(n IS NULL, NULL, sum(y)::BIGINT) AS observed, IF(n IS NULL, NULL, sum(y_prob)) AS expected,
       IF(n IS NULL, NULL, avg((y_prob - y) ** 2)) AS brier
FROM {TEST_SCORES} JOIN {COHORT_DETAILS} USING (task, prediction_id) GROUP BY site, task, month_start
"""
