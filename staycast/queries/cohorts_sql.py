"""DuckDB reference SQL for :mod:`staycast.queries.cohorts`, written for readability rather than performance."""


def to_local_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to local time in the default time zone."""
    return f"timezone('US/Central', {timestamp})"


def normalize_text(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def token(text: str) -> str:
    return f"regexp_replace({normalize_text(text)}, '[ -]+', '_', 'g')"


MEMBERS = f"""
WITH timed AS (
    SELECT *, {to_local_time('admission_dttm')} AS admitted, greatest(admitted, {to_local_time('discharge_dttm')}) AS ended
    FROM hospitalization WHERE admission_dttm IS NOT NULL
), flagged AS (
    SELECT *, coalesce(admitted > max(ended) OVER earlier + INTERVAL 6 HOUR, true)::INT AS opens FROM timed
    WINDOW earlier AS (
        PARTITION BY patient_id ORDER BY admitted, hospitalization_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY admitted, hospitalization_id) AS number FROM flagged
)
SELECT hospitalization_id, patient_id, admitted, ended, discharge_category, age_at_admission,
       max(IF(opens = 1, hospitalization_id, NULL)) OVER stay AS hospitalization_join_id,
       min(admitted) OVER stay AS stay_start, max(ended) OVER stay AS stay_end
FROM numbered WINDOW stay AS (PARTITION BY patient_id, number)
"""

ENCOUNTER_INDEX = f"""
SELECT hospitalization_id, hospitalization_join_id, patient_id, stay_start, stay_end FROM ({MEMBERS})
"""

STAYS = f"""
SELECT hospitalization_join_id, patient_id, stay_start, stay_end, count(*) AS n_hospitalizations
FROM ({MEMBERS}) GROUP BY ALL
"""

ICU_STAY_MEMBERS = f"""
WITH members AS ({MEMBERS}), wanted AS (
    SELECT DISTINCT coalesce(hospitalization_join_id, hospitalization_id) AS stay
    FROM adt LEFT JOIN members USING (hospitalization_id) WHERE {normalize_text('location_category')} = 'icu'
)
SELECT coalesce(hospitalization_id, stay) AS hospitalization_id, stay AS hospitalization_join_id,
       patient_id IS NOT NULL AS in_index
FROM wanted LEFT JOIN members ON stay = members.hospitalization_join_id
"""


def _predictions_sql(prediction_times: str) -> str:
    """Return SQL that builds full prediction records from rows of ``stay``, ``prediction_dttm`` and ``label``."""
    return f"""
    WITH members AS ({MEMBERS}), stays AS ({STAYS}), moments AS ({prediction_times}), placed AS (
        SELECT stay, prediction_dttm, label, patient_id,
               coalesce(first(hospitalization_id ORDER BY admitted DESC, hospitalization_id DESC)
                        FILTER (admitted <= prediction_dttm), stay) AS member
        FROM moments JOIN members ON stay = hospitalization_join_id GROUP BY stay, prediction_dttm, label, patient_id
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY stay ORDER BY prediction_dttm)::INT AS window_number FROM placed
    )
    SELECT concat_ws('-', stay, member, patient_id, window_number) AS prediction_id, stay AS hospitalization_join_id,
           member AS hospitalization_id, prediction_dttm, window_number, label::INT AS label
    FROM numbered
    """


def _hourly_grid_sql(periods: str, start: str, end: str) -> str:
    """Return SQL that expands each period into one row per hour boundary in ``(start, end]``."""
    return f"""
    SELECT * FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', {start}), {end}, INTERVAL 1 HOUR)) AS prediction_dttm
        FROM {periods}
    ) WHERE prediction_dttm > {start}
    """


_STAY_HOURS = f"""
SELECT hospitalization_join_id AS stay, prediction_dttm, 0 AS label
FROM ({_hourly_grid_sql('stays', 'stay_start', 'stay_end')})
"""
_DAILY_GRID = _predictions_sql(f"{_STAY_HOURS} WHERE hour(prediction_dttm) = 7")

PREDICTION_GRIDS = f"""
SELECT 'daily' AS grid, * EXCLUDE (label) FROM ({_DAILY_GRID})
UNION ALL SELECT 'hourly', * EXCLUDE (label) FROM ({_predictions_sql(_STAY_HOURS)})
"""

STAYS_SPLIT_BY_RANK = f"""
SELECT *, row_number() OVER (ORDER BY first_prediction, hospitalization_join_id) AS stay_rank,
       IF(stay_rank <= floor(0.75 * count(*) OVER ()), 'train', 'test') AS split
FROM (
    SELECT hospitalization_join_id, min(prediction_dttm) AS first_prediction, count(*) AS n_predictions
    FROM ({_DAILY_GRID}) GROUP BY ALL
)
"""

PREDICTIONS_SPLIT_BY_DATE = f"""
SELECT prediction_id, hospitalization_join_id, prediction_dttm, IF(first_day <= '2024-05-31', 'train', 'test') AS split
FROM (SELECT *, min(prediction_dttm) OVER (PARTITION BY hospitalization_join_id)::DATE AS first_day
    FROM ({_DAILY_GRID}))
WHERE first_day <= '2024-05-31' OR first_day >= '2024-07-01'
"""

_ICU_BEDS = f"""(
    SELECT hospitalization_join_id AS stay, stay_end, {to_local_time('in_dttm')} AS bed_in, {to_local_time('out_dttm')} AS bed_out
    FROM adt JOIN members USING (hospitalization_id) WHERE {normalize_text('location_category')} = 'icu' AND bed_in < bed_out
)"""


def daily_icu_cohort_sql(*outcomes: str) -> str:
    """Return SQL for the daily ICU cohort, labelled positive when the final discharge category is in ``outcomes``."""
    return _predictions_sql(f"""
    SELECT DISTINCT stay, prediction_dttm, coalesce(discharge IN {list(outcomes)}, false) AS label
    FROM ({_hourly_grid_sql(_ICU_BEDS, 'bed_in', 'bed_out')}) JOIN (
        SELECT hospitalization_join_id AS stay,
               first({normalize_text('discharge_category')} ORDER BY ended DESC, hospitalization_id DESC) AS discharge
        FROM members GROUP BY ALL
    ) USING (stay)
    WHERE hour(prediction_dttm) = 7
    """)


MORTALITY_COHORT = daily_icu_cohort_sql("expired")
LTACH_COHORT = daily_icu_cohort_sql("ltach")


def extubation_cohort_sql(horizon_hours: int) -> str:
    """Return SQL for the extubation cohort, labelled by reintubation within ``horizon_hours``."""
    return _predictions_sql(f"""
    WITH readings AS (
        SELECT hospitalization_join_id AS stay, {to_local_time('recorded_dttm')} AS time,
               bool_or({normalize_text('device_category')} = 'imv') AS ventilated
        FROM respiratory_support JOIN members USING (hospitalization_id)
        WHERE recorded_dttm IS NOT NULL AND trim(device_category, ' ') != '' GROUP BY ALL
    ), extubations AS (
        SELECT stay, min(time) AS prediction_dttm
        FROM (SELECT *, lag(ventilated) OVER (PARTITION BY stay ORDER BY time) AS was_ventilated FROM readings)
        WHERE was_ventilated AND NOT ventilated GROUP BY ALL
    )
    SELECT stay, prediction_dttm,
           bool_or(ventilated AND time > prediction_dttm AND time <= prediction_dttm + INTERVAL {horizon_hours} HOUR) AS label
    FROM extubations JOIN readings USING (stay) GROUP BY ALL
    """)


EXTUBATION_COHORT = extubation_cohort_sql(24)

FIRST_ANTIBIOTICS = f"""
SELECT hospitalization_join_id AS stay, min({to_local_time('admin_dttm')}) AS onset
FROM medication_admin JOIN members USING (hospitalization_id)
WHERE {token('med_group')} = 'sepsis_antibiotic' AND {token('mar_action_category')} = 'given' GROUP BY ALL
"""


def onset_cohort_sql(onsets: str, horizon_hours: int = 6) -> str:
    """Return SQL that builds an hourly cohort from rows of ``stay`` and ``onset``."""
    return _predictions_sql(f"""
    SELECT stay, prediction_dttm, coalesce(onset <= prediction_dttm + INTERVAL {horizon_hours} HOUR, false) AS label
    FROM ({_STAY_HOURS}) LEFT JOIN ({onsets}) USING (stay) WHERE onset IS NULL OR prediction_dttm < onset
    """)


SEPSIS_COHORT = onset_cohort_sql(FIRST_ANTIBIOTICS)

READMISSION_COHORT = _predictions_sql(f"""
WITH beds AS {_ICU_BEDS}, exits AS (
    SELECT stay, stay_end, bed_out FROM beds WHERE NOT EXISTS (
        FROM beds other WHERE other.stay = beds.stay AND other.bed_in <= beds.bed_out AND other.bed_out > beds.bed_out
    )
)
SELECT stay, min(bed_out) AS prediction_dttm, count(DISTINCT bed_out) > 1 AS label
FROM exits GROUP BY stay, stay_end HAVING prediction_dttm < stay_end
""")

_SCOPED = """(
    SELECT 'all' AS scope, * FROM task_cohort UNION ALL SELECT 'holdout', * FROM task_cohort WHERE split = 'test'
)"""

STAYS_IN_SCOPE = f"""
SELECT scope, hospitalization_join_id, count(DISTINCT task) AS n_tasks, count(*) AS n_predictions
FROM {_SCOPED} GROUP BY ALL
"""

COHORT_SUMMARY = """
SELECT task, split, count(*) AS n_rows, count(*) FILTER (label = 1) AS positives, n_rows - positives AS negatives,
       count(DISTINCT hospitalization_join_id) AS n_stays, count(DISTINCT hospitalization_id) AS n_hospitalizations,
       count(DISTINCT hospitalization_join_id) FILTER (label = 1) AS positive_stays,
       positives / n_rows AS prevalence, IF(positives = 0, 1, negatives / positives) AS positive_weight
FROM task_cohort GROUP BY task, split
"""

TABLE_ONE = f"""
WITH grouped AS (
    SELECT * EXCLUDE (split), splits.name AS split, labels.name AS label_group
    FROM task_cohort, unnest([split, 'total']) splits(name), unnest([IF(label = 1, '1', '0'), 'all']) labels(name)
), figures AS (
    SELECT task, split, label_group, 'rows' AS variable, 'prevalence' AS statistic, count(*) AS n,
           avg(IF(label = 1, 1, 0)) AS value
    FROM grouped GROUP BY task, split, label_group
    UNION ALL
    SELECT task, split, label_group, 'age', unnest(['mean', 'sd', 'q1', 'median', 'q3']), count(age_at_admission),
           unnest([avg(age_at_admission), stddev_samp(age_at_admission)] || quantile_cont(age_at_admission,
               [.25, .5, .75]))
    FROM grouped GROUP BY task, split, label_group
    UNION ALL
    SELECT task, split, label_group, variable, coalesce(nullif({normalize_text('written')}, ''), 'missing') AS category,
           count(*),
           count(*) / sum(count(*)) OVER (PARTITION BY task, split, label_group, variable)
    FROM (
        SELECT task, split, label_group, unnest(['sex', 'race', 'ethnicity']) AS variable,
               unnest([sex_category, race_category, ethnicity_category]) AS written
        FROM grouped
    ) GROUP BY task, split, label_group, variable, category
)
SELECT * REPLACE (IF(n >= 10, n, NULL) AS n, IF(n >= 10, value, NULL) AS value) FROM figures
"""

SPLIT_AUDIT = """
SELECT task, count(*) AS n_stays, count(*) FILTER (train) AS train_stays, count(*) FILTER (test) AS test_stays,
       count(*) FILTER (train AND test) AS leaking_stays, sum(IF(train AND test, n, 0))::BIGINT AS leaking_rows,
       min(stay) FILTER (train AND test) AS first_leaking_stay, train_stays / n_stays AS train_ratio,
       leaking_stays = 0 AS disjoint
FROM (
    SELECT task, hospitalization_join_id AS stay, count(*) AS n, bool_or(split = 'train') AS train,
           bool_or(split = 'test') AS test
    FROM task_cohort GROUP BY ALL
) GROUP BY task
"""
