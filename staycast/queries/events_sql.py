"""DuckDB reference SQL for :mod:`staycast.queries.events`, written for readability rather than performance."""

from staycast.queries.cohorts_sql import MEMBERS, to_local_time, token

EVENT_COLUMNS = "subject_id, event_time, code, numeric_value, text_value, hospitalization_id, hospitalization_join_id"

_ASSESSMENTS = "('gcs_total', 'gcs_eye', 'gcs_verbal', 'gcs_motor', 'rass')"
_LEVELS = "string_split(code, '//')"


def feature(is_numeric: str) -> str:
    """Return SQL that truncates ``code`` to its feature name: two levels if numeric, otherwise three."""
    return f"array_to_string({_LEVELS}[1:IF({is_numeric}, 2, 3)], '//')"


def _level(text: str) -> str:
    return f"coalesce(nullif({token(text)}, ''), 'UNK')"


def events_by_group_sql(group_col: str) -> str:
    """Return SQL for the coded events of each task's or site's stays, with ``feature`` inferred per group."""
    return f"""
    SELECT *, {feature(f'bool_or(numeric_value IS NOT NULL) OVER (PARTITION BY {group_col}, code)')} AS feature
    FROM coded_events JOIN (SELECT DISTINCT {group_col}, hospitalization_join_id FROM task_cohort)
        USING (hospitalization_join_id)
    WHERE code IS NOT NULL
    """


def with_encounter_ids(events: str) -> str:
    """Return SQL that adds stay and patient IDs to events."""
    return f"""
    SELECT patient_id AS subject_id, event_time, code, numeric_value, text_value, hospitalization_id,
           coalesce(hospitalization_join_id, hospitalization_id) AS hospitalization_join_id
    FROM ({events}) LEFT JOIN ({MEMBERS}) USING (hospitalization_id)
    """


def _validation_findings_sql(
    table: str, time_expr: str, category_col: str, parent_table: str = "hospitalization"
) -> str:
    return f"""
    SELECT '{table}' AS source_table, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(*) FILTER ({time_expr} IS NULL) AS null_times,
           count(*) FILTER (coalesce(trim({category_col}, ' '), '') = '') AS blank_categories,
           count(*) FILTER ({parent_table}_id NOT IN (SELECT {parent_table}_id FROM {parent_table})) AS orphan_rows,
           typeof(min({time_expr})) = 'TIMESTAMP' AS zoneless_times
    FROM {table}
    """


SOURCE_FINDINGS = " UNION ALL ".join(
    [
        _validation_findings_sql("patient", "1", "sex_category", "patient"),
        _validation_findings_sql(
            "hospitalization", "admission_dttm", "discharge_category", "patient"
        ),
        _validation_findings_sql("adt", "in_dttm", "location_category"),
        _validation_findings_sql("vitals", "recorded_dttm", "vital_category"),
        _validation_findings_sql("labs", "lab_result_dttm", "lab_category"),
        _validation_findings_sql(
            "respiratory_support", "recorded_dttm", "device_category"
        ),
        _validation_findings_sql(
            "patient_assessments", "recorded_dttm", "assessment_category"
        ),
        _validation_findings_sql("medication_admin", "admin_dttm", "med_category"),
    ]
)

# Since 2007, US daylight saving time has ended on the first Sunday of November.
LOCAL_TIMES = f"""
SELECT *, coalesce(
    month(local_time) = 11 AND day(local_time) <= 7 AND dayofweek(local_time) = 0 AND hour(local_time) = 1, false
) AS repeated_hour
FROM (
    SELECT 'vitals' AS source_table, hospitalization_id, {to_local_time('recorded_dttm')} AS local_time FROM vitals
    UNION ALL SELECT 'patient_assessments', hospitalization_id, recorded_dttm FROM patient_assessments
)
"""

VITAL_EVENTS = f"""
SELECT hospitalization_id, {to_local_time('recorded_dttm')} AS event_time, 'VITAL//' || {token('vital_category')} AS code,
       vital_value AS numeric_value, NULL::VARCHAR AS text_value
FROM vitals WHERE {token('vital_category')} != ''
"""

LAB_EVENTS = f"""
SELECT hospitalization_id, {to_local_time('lab_result_dttm')} AS event_time,
       concat_ws('//', 'LAB', {token('lab_category')}, {_level('reference_unit')}, {_level('lab_order_category')})
           AS code,
       lab_value_numeric AS numeric_value, IF(lab_value_numeric IS NULL, lab_value, NULL) AS text_value
FROM labs WHERE {token('lab_category')} != ''
"""

RESPIRATORY_EVENTS = f"""
SELECT hospitalization_id, {to_local_time('recorded_dttm')} AS event_time, 'RESP//' || name AS code, value AS numeric_value,
       NULL::VARCHAR AS text_value
FROM (UNPIVOT respiratory_support ON fio2_set, lpm_set, peep_set, tidal_volume_set, resp_rate_set)
UNION ALL
SELECT hospitalization_id, {to_local_time('recorded_dttm')}, 'RESP//' || name || '//' || {_level('value')}, NULL, value
FROM (UNPIVOT respiratory_support ON device_category, mode_category)
"""

ASSESSMENT_EVENTS = f"""
SELECT hospitalization_id, recorded_dttm AS event_time, 'PA//' || {token('assessment_category')} AS code,
       numerical_value AS numeric_value, text_value
FROM patient_assessments WHERE {token('assessment_category')} IN {_ASSESSMENTS}
"""

_DOSES = f"""(
    SELECT *, {to_local_time('admin_dttm')} AS event_time,
           [entry.factor FOR entry IN unit_factors IF entry.unit = source_unit AND entry.factor IS NOT NULL][1]
               AS factor,
           factor IS NOT NULL AND preferred_unit IS NOT NULL AS converted,
           IF(converted, med_dose * factor, med_dose) AS dose, IF(converted, preferred_unit, source_unit) AS dose_unit
    FROM (
        SELECT *, IF(is_continuous, 'MED_CON//', 'MED_INT//') || {token('med_category')} AS feature,
               {_level('med_dose_unit')} AS source_unit
        FROM medication_admin WHERE {token('med_category')} != ''
    ) LEFT JOIN concept_catalog USING (feature)
)"""

CONVERTED_DOSES = f"""
SELECT hospitalization_id, event_time, feature, source_unit, dose, dose_unit, converted FROM {_DOSES}
"""

MEDICATION_EVENTS = f"""
SELECT hospitalization_id, event_time, concat_ws('//', feature, dose_unit, {_level('mar_action_category')}) AS code,
       dose AS numeric_value, NULL::VARCHAR AS text_value
FROM {_DOSES}
"""
INFUSION_EVENTS = f"{MEDICATION_EVENTS} WHERE is_continuous"
SINGLE_DOSE_EVENTS = f"{MEDICATION_EVENTS} WHERE NOT is_continuous"

DIAGNOSIS_EVENTS = f"""
SELECT hospitalization_id, {to_local_time('discharge_dttm')} AS event_time,
       concat_ws('//', 'HOSP_DX', coalesce(nullif(upper(trim(entry.code_system, ' ')), ''), 'UNK'),
                 upper(trim(entry.diagnosis_code, ' '))) AS code,
       NULL::DOUBLE AS numeric_value, NULL::VARCHAR AS text_value
FROM (SELECT *, unnest(diagnoses) AS entry FROM hospitalization) WHERE trim(entry.diagnosis_code, ' ') != ''
"""

VITAL_EVENTS_WITH_ENCOUNTERS = with_encounter_ids(VITAL_EVENTS)

EVENTS_OF_MODEL_DOMAINS = f"""
SELECT {EVENT_COLUMNS} FROM coded_events
WHERE {_LEVELS}[1] IN ('VITAL', 'LAB', 'RESP', 'MED_CON', 'MED_INT')
   OR ({_LEVELS}[1] = 'PA' AND {_LEVELS}[2] IN {_ASSESSMENTS})
"""

EVENTS_WITHOUT_DIAGNOSES = f"SELECT {EVENT_COLUMNS} FROM coded_events WHERE starts_with(code, 'HOSP_DX//') IS NOT TRUE"

HOLDOUT_EVENTS = f"""
SELECT {EVENT_COLUMNS} FROM coded_events
WHERE hospitalization_join_id IN (SELECT hospitalization_join_id FROM task_cohort WHERE split = 'test')
"""

CODE_FEATURES = f"""
SELECT *, sum(n_events) OVER (PARTITION BY feature)::BIGINT AS feature_events FROM (
    SELECT code, count(numeric_value) > 0 AS is_numeric, {feature('count(numeric_value) > 0')} AS feature,
           count(*) AS n_events
    FROM coded_events WHERE code IS NOT NULL GROUP BY code
)
"""

CODE_REGISTRY = f"""
SELECT task, code, description, IF(len({_LEVELS}) > 1, array_to_string({_LEVELS}[1:-2], '//'), NULL) AS parent_code,
       (SELECT max(concept_version)
           FROM concept_catalog listed WHERE string_split(listed.feature, '//')[1] = {_LEVELS}[1])
           AS concept_version,
       event_count, is_numeric_value, is_text_value
FROM (
    SELECT task, code, feature, greatest(count(*), 10) AS event_count, count(numeric_value) > 0 AS is_numeric_value,
           count(text_value) > 0 AS is_text_value
    FROM ({events_by_group_sql('task')}) GROUP BY ALL
) LEFT JOIN concept_catalog USING (feature)
"""

DOMAIN_SUMMARY = f"""
SELECT task, {_LEVELS}[1] AS code_domain, count(*) AS n_events, count(DISTINCT code) AS n_codes,
       count(DISTINCT hospitalization_join_id) AS n_stays, min(event_time) AS first_time, max(event_time) AS last_time
FROM ({events_by_group_sql('task')}) GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
SELECT site, feature, CASE WHEN feature_index IS NULL THEN 'dropped' WHEN n IS NULL THEN 'empty' ELSE 'used' END
       AS status,
       feature_index, coalesce(n, 0) AS n_events, coalesce(stays, 0) AS n_stays
FROM (SELECT site, feature, count(*) AS n, count(DISTINCT hospitalization_join_id) AS stays FROM ({events_by_group_sql('site')})
    GROUP BY ALL)
FULL JOIN (SELECT site, feature, feature_index FROM concept_catalog, (SELECT DISTINCT site FROM task_cohort))
USING (site, feature)
"""

STORE_REQUEST_OUTCOMES = f"""
WITH requests(request, action, holdout, assessments) AS (
    VALUES (1, 'built', false, true), (2, 'reused', false, true), (3, 'built', true, true),
           (4, 'built', true, false), (5, 'reused', true, false), (6, 'built', true, false)
), scopes AS (
    SELECT DISTINCT request, hospitalization_join_id FROM requests JOIN task_cohort ON split = 'test' OR NOT holdout
)
SELECT request, action, (SELECT count(*) FROM scopes WHERE scopes.request = requests.request) AS n_stays, (
    SELECT count(*) FROM coded_events JOIN scopes USING (hospitalization_join_id)
    WHERE scopes.request = requests.request
      AND ({_LEVELS}[1] IN ('VITAL', 'LAB', 'RESP', 'MED_CON', 'MED_INT') OR (assessments AND {_LEVELS}[1] = 'PA'))
) AS n_events
FROM requests
"""
