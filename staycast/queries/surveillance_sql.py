"""DuckDB SQL equivalents of :mod:`staycast.queries.surveillance`, written for readability rather than performance."""

from staycast.queries.cohorts_sql import MEMBERS, onset_cohort_sql, to_local_time, token

ORGAN_LAB_VALUES = f"""
SELECT *, IF(test = 'platelets', max(value) OVER own, min(value) OVER own) AS stay_baseline FROM (
    SELECT result_id, hospitalization_join_id, {to_local_time('collect_dttm')} AS collect_dttm, f.lab_category AS test,
           lab_value * factor AS value
    FROM organ_labs r JOIN ({MEMBERS}) USING (hospitalization_id)
    JOIN lab_unit_factors f ON f.lab_category = {token('r.lab_category')} AND f.unit = {token('r.unit')}
    WHERE collect_dttm IS NOT NULL AND isfinite(lab_value) AND lab_value > 0
) WINDOW own AS (PARTITION BY hospitalization_join_id, test)
"""

ANTIBIOTIC_COURSES = f"""
WITH given AS (
    SELECT hospitalization_id, hospitalization_join_id AS stay, {token('med_category')} AS drug,
           {to_local_time('admin_dttm')} AS time
    FROM medication_admin JOIN ({MEMBERS}) USING (hospitalization_id)
    WHERE {token('med_group')} = 'sepsis_antibiotic' AND {token('mar_action_category')} = 'given' AND drug != ''
        AND time IS NOT NULL
), doses AS (
    SELECT stay, drug, time, time::DATE AS day,
           first({token('route')} ORDER BY {to_local_time('ordered_dttm')} DESC, order_id DESC) AS given_by
    FROM given LEFT JOIN medication_orders o ON o.hospitalization_id = given.hospitalization_id
        AND {token('o.med_category')} = drug AND {to_local_time('ordered_dttm')} <= time
    GROUP BY given.hospitalization_id, stay, drug, time
), openings AS (
    SELECT DISTINCT stay, drug, day AS first_day FROM doses WHERE NOT EXISTS (
        FROM doses other WHERE other.stay = doses.stay AND other.drug = doses.drug AND doses.day - other.day IN (1, 2)
    )
), courses AS (
    SELECT stay, drug, opened, min(time) AS start_dttm, max(day) AS last_day,
           coalesce(bool_or(day = opened AND given_by IN ('iv', 'im')), false) AS parenteral
    FROM (
        SELECT stay, drug, time, day, given_by, max(first_day) AS opened
        FROM doses JOIN openings USING (stay, drug) WHERE first_day <= day GROUP BY ALL
    ) GROUP BY stay, drug, opened
), covered AS (
    SELECT DISTINCT own.stay, own.opened, unnest(range(other.opened - own.opened, other.last_day - own.opened + 1)) AS k
    FROM courses own JOIN courses other ON other.stay = own.stay AND other.opened >= own.opened
), runs AS (
    SELECT stay, opened, count(*)::INT AS qualifying_days
    FROM (FROM covered QUALIFY row_number() OVER (PARTITION BY stay, opened ORDER BY k) = k + 1) GROUP BY ALL
)
SELECT stay AS hospitalization_join_id, drug, start_dttm, last_day, parenteral, qualifying_days,
       opened + qualifying_days - 1 AS treated_until
FROM courses JOIN runs USING (stay, opened)
"""

ORGAN_DYSFUNCTIONS = f"""
WITH members AS ({MEMBERS}), cultures AS (
    SELECT DISTINCT hospitalization_join_id, stay_start, {to_local_time('lab_collect_dttm')} AS culture_dttm
    FROM labs JOIN members USING (hospitalization_id) WHERE {token('lab_category')} = 'blood_culture'
), support AS (
    SELECT hospitalization_join_id, criterion, agent, time FROM (
        SELECT hospitalization_id, 'vasopressor' AS criterion, {token('med_category')} AS agent,
               {to_local_time('admin_dttm')} AS time
        FROM medication_admin
        WHERE is_continuous AND {token('med_group')} = 'vasopressor' AND agent != '' AND med_dose > 0
            AND {token('mar_action_category')} IS DISTINCT FROM 'stop'
        UNION ALL
        SELECT hospitalization_id, 'ventilation', '', {to_local_time('recorded_dttm')} FROM respiratory_support
        WHERE {token('device_category')} = 'imv'
    ) JOIN members USING (hospitalization_id)
), results AS (
    SELECT *, CASE WHEN culture_dttm::DATE - stay_start::DATE <= 1 THEN stay_baseline
                   WHEN test = 'platelets' THEN max(value) OVER around ELSE min(value) OVER around END AS baseline
    FROM cultures JOIN ({ORGAN_LAB_VALUES}) USING (hospitalization_join_id)
    WHERE abs(collect_dttm::DATE - culture_dttm::DATE) <= 2
    WINDOW around AS (PARTITION BY hospitalization_join_id, culture_dttm, test)
)
SELECT hospitalization_join_id, culture_dttm, criterion, min(time) AS dysfunction_dttm
FROM cultures JOIN support USING (hospitalization_join_id)
WHERE abs(time::DATE - culture_dttm::DATE) <= 2 AND NOT EXISTS (
    FROM support other WHERE other.hospitalization_join_id = support.hospitalization_join_id
        AND other.agent = support.agent AND other.time::DATE = support.time::DATE - 1
) GROUP BY ALL
UNION ALL
SELECT hospitalization_join_id, culture_dttm, test, min(collect_dttm) FROM results
WHERE CASE test
    WHEN 'serum_lactate' THEN value >= 2
    WHEN 'serum_creatinine' THEN value >= 2 * baseline AND hospitalization_join_id NOT IN (
        SELECT hospitalization_join_id FROM kidney_status JOIN members USING (hospitalization_id) WHERE end_stage
    )
    WHEN 'serum_bilirubin' THEN value >= 2 AND value >= 2 * baseline
    WHEN 'platelets' THEN value < 100 AND baseline >= 100 AND value <= baseline / 2 END
GROUP BY ALL
"""

SEPSIS_ONSETS = f"""
WITH stays AS (
    SELECT hospitalization_join_id, patient_id, stay_start, ended::DATE AS left_on,
           {token('discharge_category')} IN ('expired', 'hospice', 'other_hospital', 'acute_care_hospital') AS excused
    FROM ({MEMBERS})
    QUALIFY row_number() OVER (PARTITION BY hospitalization_join_id ORDER BY ended DESC, hospitalization_id DESC) = 1
), episodes AS (
    SELECT hospitalization_join_id, patient_id, stay_start, culture_dttm, min(start_dttm) AS antibiotic_dttm,
           min(dysfunction_dttm) AS failing_from, least(culture_dttm, antibiotic_dttm, failing_from) AS onset_dttm,
           list(criterion) AS met
    FROM ({ORGAN_DYSFUNCTIONS}) JOIN ({ANTIBIOTIC_COURSES}) USING (hospitalization_join_id)
    JOIN stays USING (hospitalization_join_id)
    WHERE parenteral AND abs(start_dttm::DATE - culture_dttm::DATE) <= 2
        AND (qualifying_days >= 4 OR (excused AND left_on BETWEEN start_dttm::DATE AND treated_until + 1))
    GROUP BY hospitalization_join_id, patient_id, stay_start, culture_dttm
)
SELECT hospitalization_join_id, patient_id, onset_dttm::DATE AS onset_date,
       IF(onset_date - stay_start::DATE < 2, 'community', 'hospital') AS onset_type, onset_dttm, culture_dttm,
       antibiotic_dttm, failing_from AS dysfunction_dttm, 'vasopressor' IN met AS vasopressor,
       'ventilation' IN met AS ventilation, 'serum_lactate' IN met AS lactate, 'serum_creatinine' IN met AS creatinine,
       'serum_bilirubin' IN met AS bilirubin, 'platelets' IN met AS platelets
FROM episodes QUALIFY row_number() OVER (PARTITION BY hospitalization_join_id ORDER BY onset_dttm, culture_dttm) = 1
"""

SURVEILLANCE_COHORT = onset_cohort_sql(
    f"SELECT hospitalization_join_id AS stay, onset_dttm AS onset FROM ({SEPSIS_ONSETS})"
)
