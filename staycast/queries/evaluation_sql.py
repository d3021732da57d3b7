"""DuckDB reference SQL for :mod:`staycast.queries.evaluation`, written for readability rather than performance."""

from staycast.queries.cohorts_sql import normalize_text

# All scores, with the binary label y, the task threshold t, an alarm flag and the calibration bin.
SCORES = """(
    SELECT *, IF(label = 1, 1, 0) AS y,
           CASE task WHEN 'mortality' THEN 0.95 WHEN 'ltach' THEN 0.5 WHEN 'extubation' THEN 0.15
                     WHEN 'sepsis' THEN 0.1 WHEN 'readmission' THEN 0.2 END::DOUBLE AS t,
           (y_prob >= t)::INT AS alarm, least(greatest(floor(10 * y_prob), 0), 9)::INT AS bin
    FROM risk_scores
)"""
TEST_SCORES = f"(FROM {SCORES} WHERE split = 'test')"

COHORT_DETAILS = """(
    SELECT task, prediction_id, window_number, prediction_dttm, age_at_admission, sex_category, race_category,
           ethnicity_category
    FROM task_cohort
)"""


def with_ranking_stats(relation: str, group_cols: str) -> str:
    """Return SQL that adds each row's mid-rank, precision at its score and bin calibration error for aggregation."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY y_prob)
                      + (count(*) OVER (PARTITION BY {group_cols}, y_prob) - 1) / 2 AS mid_rank,
               avg(y) OVER (PARTITION BY {group_cols} ORDER BY y_prob DESC) AS precision_here,
               abs(avg(y - y_prob) OVER (PARTITION BY {group_cols}, least(greatest(floor(10 * y_prob), 0), 9))) AS bin_error
        FROM {relation}
    )"""


# Aggregate expressions for AUROC (Mann-Whitney formulation) and average precision.
RANK_AUROC = (
    "(sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"
)
AVERAGE_PRECISION = "avg(precision_here) FILTER (y = 1)"

AUROC = f"""
SELECT task, split, count(*) AS n, sum(y)::BIGINT AS positives, {RANK_AUROC} AS auroc
FROM {with_ranking_stats(SCORES, 'task, split')} GROUP BY ALL
"""

_CURVE = f"""(
    SELECT DISTINCT task, y_prob AS threshold, sum(y) OVER downward::BIGINT AS tp,
           sum(1 - y) OVER downward::BIGINT AS fp,
           sum(y) OVER (PARTITION BY task) AS positives, sum(1 - y) OVER (PARTITION BY task) AS negatives
    FROM {TEST_SCORES} WINDOW downward AS (PARTITION BY task ORDER BY y_prob DESC)
)"""

ROC_CURVE = f"""
SELECT task, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr FROM {_CURVE}
"""

PR_CURVE = f"""
SELECT task, threshold, tp / (tp + fp) AS ppv, tp / nullif(positives, 0) AS recall, prevalence, auprc,
       auprc / prevalence AS lift
FROM {_CURVE} JOIN (
    SELECT task, avg(y) AS prevalence, {AVERAGE_PRECISION} AS auprc FROM {with_ranking_stats(TEST_SCORES, 'task')} GROUP BY ALL
) USING (task)
"""

OPERATING_POINTS = f"""
SELECT task, direction, t AS threshold, count(*) FILTER (acted AND target) AS tp,
       count(*) FILTER (acted AND NOT target) AS fp, count(*) FILTER (NOT acted AND target) AS fn,
       count(*) FILTER (NOT acted AND NOT target) AS tn, tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       (tp + fp) / nullif(tp, 0) AS nne
FROM (
    SELECT *, IF(direction = 'above', y_prob >= t, y_prob < t) AS acted, y = IF(direction = 'above', 1, 0) AS target
    FROM {TEST_SCORES}, unnest(['above', 'below']) directions(direction) WHERE t IS NOT NULL
) GROUP BY task, direction, t
"""

DECISION_CURVES = f"""
SELECT task, direction, threshold_pct, round(favg(IF(acted, gain, 0)), 10) AS benefit_model,
       round(favg(gain), 10) AS benefit_all, 0::DOUBLE AS benefit_none
FROM (
    SELECT task, direction, percent::INT AS threshold_pct, percent / 100 AS cut,
           IF(direction = 'above', y_prob >= cut, y_prob < cut) AS acted,
           IF(direction = 'above', IF(y = 1, 1, -cut / (1 - cut)), IF(y = 0, 1, -(1 - cut) / cut)) AS gain
    FROM {TEST_SCORES}, unnest(['above', 'below']) directions(direction), range(1, 100) grid(percent)
) GROUP BY task, direction, threshold_pct
"""

CALIBRATION_BINS = f"""
SELECT task, bin, count(*) AS n, sum(y)::BIGINT AS observed, sum(y_prob) AS expected, avg(y) AS observed_rate,
       avg(y_prob) AS mean_risk
FROM {TEST_SCORES} GROUP BY ALL
"""

CALIBRATION_SUMMARY = f"""
SELECT task, count(*) AS n, avg((y_prob - y) ** 2) AS brier, sum(y) / nullif(sum(y_prob), 0) AS oe_ratio,
       avg(bin_error) AS ece
FROM {with_ranking_stats(TEST_SCORES, 'task')} GROUP BY ALL
"""

SCORES_WITH_DEMOGRAPHICS = f"""
SELECT task, prediction_id, site, split, label, y_prob, window_number IS NOT NULL AS in_cohort, age_at_admission,
       sex_category, race_category, ethnicity_category
FROM risk_scores LEFT JOIN {COHORT_DETAILS} USING (task, prediction_id)
"""


def explode_subgroups_sql(relation: str) -> str:
    """Return SQL that explodes each row into one row per demographic attribute with a recognized subgroup."""
    return f"""(
        FROM (
            SELECT *, unnest(['sex', 'race', 'ethnicity', 'age']) AS attribute, unnest([
                {normalize_text('sex_category')}, {normalize_text('race_category')}, {normalize_text('ethnicity_category')},
                CASE WHEN age_at_admission < 45 THEN 'under_45' WHEN age_at_admission < 65 THEN '45_to_64'
                     WHEN age_at_admission < 80 THEN '65_to_79' WHEN age_at_admission >= 80 THEN '80_plus' END
            ]) AS subgroup
            FROM {relation}
        ) WHERE CASE attribute
            WHEN 'sex' THEN subgroup IN ('female', 'male')
            WHEN 'race' THEN subgroup IN ('white', 'black', 'asian', 'indigenous', 'pacific islander', 'other')
            WHEN 'ethnicity' THEN subgroup IN ('hispanic', 'non-hispanic')
            ELSE subgroup IS NOT NULL END
    )"""


TEST_SCORES_WITH_DEMOGRAPHICS = f"(FROM {TEST_SCORES} JOIN {COHORT_DETAILS} USING (task, prediction_id) WHERE t IS NOT NULL)"
_SUBGROUP_ROWS = explode_subgroups_sql(TEST_SCORES_WITH_DEMOGRAPHICS)

SUBGROUP_METRICS = f"""
SELECT task, attribute, subgroup, count(*) AS n, {RANK_AUROC} AS auroc, avg(alarm) AS alarm_rate,
       avg(alarm) FILTER (y = 1) AS tpr, avg(alarm) FILTER (y = 0) AS fpr, avg(y) FILTER (alarm = 1) AS ppv
FROM {with_ranking_stats(_SUBGROUP_ROWS, 'task, attribute, subgroup')} GROUP BY ALL HAVING count(*) >= 10
"""

PARITY_GAPS = f"""
SELECT task, attribute, metric, count(value) AS n_subgroups, min(value) AS lowest, max(value) AS highest,
       IF(n_subgroups > 1, round(highest - lowest, 10), NULL) AS gap
FROM (
    SELECT task, attribute, unnest(['auroc', 'alarm_rate', 'tpr', 'fpr', 'ppv']) AS metric,
           unnest([auroc, alarm_rate, tpr, fpr, ppv]) AS value
    FROM ({SUBGROUP_METRICS})
) GROUP BY task, attribute, metric
"""

LANDMARK_RISK_SETS = f"""
SELECT task, prediction_id, site, hospitalization_join_id,
       (row_number() OVER (stay ORDER BY window_number DESC, prediction_id DESC) - 1)::INT AS lead,
       window_number, y AS label, y_prob, max(y) OVER stay = 1 AS ever_positive
FROM {TEST_SCORES} JOIN {COHORT_DETAILS} USING (task, prediction_id) WHERE task IN ('mortality', 'ltach')
WINDOW stay AS (PARTITION BY site, task, hospitalization_join_id) QUALIFY lead < 12
"""

RISK_TRAJECTORIES = f"""
SELECT task, lead, ever_positive, count(*) AS n, avg(y_prob) AS mean_risk FROM ({LANDMARK_RISK_SETS}) GROUP BY ALL
"""

LEAD_TIMES = f"""
SELECT task, sum(positive)::BIGINT AS positive_stays, count(hours) AS detected_stays,
       quantile_cont(hours, .25) AS q1_hours,
       quantile_cont(hours, .5) AS median_hours, quantile_cont(hours, .75) AS q3_hours
FROM (
    SELECT task, max(y) AS positive,
           IF(positive = 1, epoch_us(max(prediction_dttm)) - epoch_us(min(prediction_dttm) FILTER (alarm = 1)), NULL)
               / 3600000000 AS hours
    FROM {TEST_SCORES} JOIN {COHORT_DETAILS} USING (task, prediction_id) WHERE task IN ('mortality', 'ltach', 'sepsis')
    GROUP BY site, task, hospitalization_join_id
) GROUP BY task
"""

# One row per stay, using the same column names as the row-level scores.
STAY_PEAKS = f"""(
    SELECT site, task, hospitalization_join_id, t, max(y_prob) AS y_prob, max(y) AS y, max(alarm) AS alarm,
           count(*) AS n_rows
    FROM {TEST_SCORES} GROUP BY ALL
)"""

PEAK_RISKS = f"""
SELECT site, task, hospitalization_join_id, y_prob AS peak_prob, y AS label, n_rows AS n_predictions FROM {STAY_PEAKS}
"""

STAY_ALARM_METRICS = f"""
SELECT task, count(*) AS n_stays, sum(y)::BIGINT AS case_stays, sum(alarm)::BIGINT AS alarmed_stays,
       avg(alarm) FILTER (y = 1) AS stay_sensitivity, avg(alarm) FILTER (y = 0) AS control_alarm_rate,
       sum(alarm) / nullif(sum(alarm * y), 0) AS number_needed_to_alert
FROM {STAY_PEAKS} WHERE t IS NOT NULL GROUP BY task
"""
