"""DuckDB SQL equivalents of :mod:`staycast.queries.sharing`, computed from the scores without intermediate files."""

from staycast.queries.cohorts_sql import TABLE_ONE
from staycast.queries.evaluation_sql import (
    AVERAGE_PRECISION,
    COHORT_DETAILS,
    TEST_SCORES_WITH_DEMOGRAPHICS,
    LANDMARK_RISK_SETS,
    RANK_AUROC,
    STAY_PEAKS,
    TEST_SCORES,
    explode_subgroups_sql,
    with_ranking_stats,
)

_SITE_BINS = f"""(
    SELECT site, task, bin, count(*) AS size, sum(y)::BIGINT AS positives, sum(y_prob) AS risk FROM {TEST_SCORES}
    GROUP BY ALL
)"""

MASKED_SITE_BINS = f"""
SELECT site, task, bin, IF(size < 10, '<10', size::VARCHAR) AS n_display, IF(size < 10, NULL, size) AS n,
       IF(size < 10, NULL, positives) AS observed, IF(size < 10, NULL, risk) AS expected, size < 10 AS suppressed
FROM {_SITE_BINS}
"""

POOLED_CALIBRATION = f"""
SELECT *, sum(abs(observed - expected)) OVER (PARTITION BY task) / sum(n) OVER (PARTITION BY task) AS pooled_ece FROM (
    SELECT task, bin, count(*) AS sites, sum(size)::BIGINT AS n, sum(positives)::BIGINT AS observed,
           sum(risk) AS expected
    FROM {_SITE_BINS} WHERE size >= 10 GROUP BY ALL
)
"""


def _weighted_mean(metric: str) -> str:
    return f"sum(size * {metric}) / sum(size) FILTER ({metric} IS NOT NULL)"


POOLED_CURVES = f"""
SELECT task, threshold_pct, count(*) AS sites, sum(size)::BIGINT AS n, {_weighted_mean('site_tpr')} AS tpr,
       {_weighted_mean('site_fpr')} AS fpr, {_weighted_mean('site_ppv')} AS ppv, round({_weighted_mean('benefit')}, 10) AS net_benefit
FROM (
    SELECT site, task, threshold_pct, count(*) AS size, avg(acted) FILTER (y = 1) AS site_tpr,
           avg(acted) FILTER (y = 0) AS site_fpr, avg(y) FILTER (acted = 1) AS site_ppv,
           favg(acted * IF(y = 1, 1, -cut / (1 - cut))) AS benefit
    FROM (
        SELECT *, percent::INT AS threshold_pct, percent / 100 AS cut, (y_prob >= cut)::INT AS acted
        FROM {TEST_SCORES}, range(1, 100) grid(percent)
    ) GROUP BY ALL
) WHERE size >= 10 GROUP BY task, threshold_pct
"""

_LANDMARK_ROWS = f"""(
    SELECT *, label AS y, IF(task = 'mortality', 0.95, 0.5)::DOUBLE AS t, (y_prob >= t)::INT AS alarm
    FROM ({LANDMARK_RISK_SETS})
)"""

POOLED_LANDMARKS = f"""
SELECT task, lead, ever_positive, count(DISTINCT site) FILTER (shown) AS sites, count(*) FILTER (shown) AS n,
       avg(y_prob) FILTER (shown) AS mean_risk, avg(alarm) FILTER (shown) AS alarm_rate
FROM (SELECT *, count(*) OVER (PARTITION BY site, task, lead, ever_positive) >= 10 AS shown FROM {_LANDMARK_ROWS})
GROUP BY ALL
"""

_METRIC_EXPRESSIONS = {
    "n": "count(*)",
    "prevalence": "avg(y)",
    "auroc": RANK_AUROC,
    "auprc": AVERAGE_PRECISION,
    "brier": "avg((y_prob - y) ** 2)",
    "ece": "avg(bin_error)",
    "sensitivity": "avg(alarm) FILTER (y = 1)",
    "specificity": "avg(1 - alarm) FILTER (y = 0)",
    "ppv": "avg(y) FILTER (alarm = 1)",
    "nne": "sum(alarm) / nullif(sum(alarm * y), 0)",
    "net_benefit": "round(favg(alarm * IF(y = 1, 1, -t / (1 - t))), 10)",
}


def _metrics_sql(source: str, group_by: str, excluded_metrics: tuple[str, ...]) -> str:
    select_exprs = [
        f"IF(count(*) >= 10, {expr}, NULL) AS {name}"
        for name, expr in _METRIC_EXPRESSIONS.items()
        if name not in excluded_metrics
    ]
    return f"SELECT {group_by}, {', '.join(select_exprs)} FROM {with_ranking_stats(source, group_by)} GROUP BY {group_by}"


EPISODIC_METRICS = _metrics_sql(
    f"(FROM {TEST_SCORES} WHERE task IN ('extubation', 'readmission'))",
    "site, task",
    ("nne",),
)
LANDMARK_METRICS = _metrics_sql(_LANDMARK_ROWS, "site, task, lead", ("ppv", "nne"))
PEAK_METRICS = _metrics_sql(
    f"(FROM {STAY_PEAKS} WHERE task = 'sepsis')",
    "site",
    ("brier", "ece", "ppv", "net_benefit"),
)

REPORT_HEADLINES = f"""
SELECT site, task, trim(regexp_replace(lower(site), '[^a-z0-9]+', '_', 'g'), '_') AS site_slug,
       CASE WHEN task IN ('mortality', 'ltach') THEN 'landmark' WHEN task = 'sepsis' THEN 'peak' ELSE 'episodic' END
           AS report_mode,
       t AS threshold, n, prevalence, auroc AS headline_auroc,
       IF(report_mode = 'peak', '', 'calibration,dca,') || 'discrimination,fairness'
           || IF(report_mode = 'landmark', ',leadtime', '') AS sections
FROM (SELECT DISTINCT site, task, t FROM {TEST_SCORES} WHERE t IS NOT NULL) LEFT JOIN (
    SELECT site, task, n, prevalence, auroc FROM ({EPISODIC_METRICS})
    UNION ALL SELECT site, task, n, prevalence, auroc FROM ({LANDMARK_METRICS}) WHERE lead = 0
    UNION ALL SELECT site, 'sepsis', n, prevalence, auroc FROM ({PEAK_METRICS})
) USING (site, task)
"""

POOLED_HEADLINES = f"""
SELECT task, report_mode, threshold, count(size) AS sites_pooled, count(*) - count(size) AS sites_suppressed,
       coalesce(sum(size), 0)::BIGINT AS n, {_weighted_mean('site_prevalence')} AS prevalence,
       {_weighted_mean('headline_auroc')} AS auroc, min(headline_auroc) AS auroc_min, max(headline_auroc) AS auroc_max
FROM (SELECT *, n AS size, prevalence AS site_prevalence FROM ({REPORT_HEADLINES}))
GROUP BY task, report_mode, threshold
"""

_EVALUATION_UNITS = f"""(
    SELECT site, task, lead, y, y_prob FROM {_LANDMARK_ROWS}
    UNION ALL SELECT site, task, 0, y, y_prob FROM {TEST_SCORES} WHERE task IN ('extubation', 'readmission')
    UNION ALL SELECT site, task, 0, y, y_prob FROM {STAY_PEAKS} WHERE task = 'sepsis'
)"""
_POOLED_COUNT_COLUMNS = """count(size) AS sites_pooled, count(*) - count(size) AS sites_suppressed,
    coalesce(sum(size), 0)::BIGINT AS n"""

POOLED_CURVES_BY_LEAD = f"""
SELECT task, lead, threshold_pct, {_POOLED_COUNT_COLUMNS}, {_weighted_mean('site_tpr')} AS tpr, {_weighted_mean('site_fpr')} AS fpr,
       {_weighted_mean('site_ppv')} AS ppv, IF(task = 'sepsis', NULL, round({_weighted_mean('benefit')}, 10)) AS net_benefit
FROM (
    SELECT site, task, lead, threshold_pct, IF(count(*) >= 10, count(*), NULL) AS size,
           avg(acted) FILTER (y = 1) AS site_tpr, avg(acted) FILTER (y = 0) AS site_fpr,
           avg(y) FILTER (acted = 1) AS site_ppv, favg(acted * IF(y = 1, 1, -cut / (1 - cut))) AS benefit
    FROM (
        SELECT *, percent::INT AS threshold_pct, percent / 100 AS cut, (y_prob >= cut)::INT AS acted
        FROM {_EVALUATION_UNITS}, range(1, 100) grid(percent)
    ) GROUP BY site, task, lead, threshold_pct
) GROUP BY task, lead, threshold_pct
"""

POOLED_CALIBRATION_BY_LEAD = f"""
SELECT *, observed / n AS observed_rate, expected / n AS mean_risk,
       sum(abs(observed - expected)) OVER own / sum(n) OVER own AS pooled_ece,
       sum(observed) OVER own / nullif(sum(expected) OVER own, 0) AS oe_ratio
FROM (
    SELECT task, lead, bin, count(DISTINCT site) AS sites, count(*) AS n, sum(y)::BIGINT AS observed,
           sum(y_prob) AS expected
    FROM (
        SELECT *, least(floor(10 * y_prob), 9)::INT AS bin FROM {_EVALUATION_UNITS} WHERE task != 'sepsis'
        QUALIFY count(*) OVER (PARTITION BY site, task, lead, bin) >= 10
    ) GROUP BY ALL
) WINDOW own AS (PARTITION BY task, lead)
"""

POOLED_LANDMARK_METRICS = f"""
FROM (
    SELECT task, lead, {_POOLED_COUNT_COLUMNS}, {_weighted_mean('site_auroc')} AS auroc, {_weighted_mean('site_lift')} AS lift
    FROM (
        SELECT task, lead, n AS size, auroc AS site_auroc, auprc / prevalence AS site_lift FROM ({LANDMARK_METRICS})
    ) GROUP BY task, lead
) JOIN (
    SELECT task, lead, sum(IF(ever_positive, n, 0))::BIGINT AS positive_stays,
           max(mean_risk) FILTER (ever_positive) AS positive_risk,
           max(alarm_rate) FILTER (ever_positive) AS sensitivity,
           sum(IF(ever_positive, 0, n))::BIGINT AS negative_stays,
           max(mean_risk) FILTER (NOT ever_positive) AS negative_risk
    FROM ({POOLED_LANDMARKS}) GROUP BY task, lead
) USING (task, lead)
"""

# Compute Table 1 per site by replacing the task column with a composite (site, task) key.
POOLED_TABLE_ONE = f"""
WITH by_site AS (SELECT * REPLACE ([site, task] AS task) FROM task_cohort), cells AS (
    SELECT task[2] AS name, split, label_group, variable, statistic, n AS size, value AS shown,
           max(value) FILTER (statistic = 'mean') OVER (PARTITION BY task, split, label_group, variable) AS centre
    FROM ({TABLE_ONE.replace('FROM task_cohort', 'FROM by_site')})
    WHERE variable != 'age' OR statistic IN ('mean', 'sd')
)
SELECT name AS task, split, label_group, variable, statistic, {_POOLED_COUNT_COLUMNS}, CASE
    WHEN variable = 'age' AND statistic = 'sd' THEN sqrt(abs(
        sum((size - 1) * shown ** 2 + size * centre ** 2) - sum(size * centre) ** 2 / sum(size)
    ) / (sum(size) - 1))
    WHEN variable IN ('rows', 'age') THEN {_weighted_mean('shown')}
    ELSE sum(size) / max(sum(size)) FILTER (variable = 'rows') OVER (PARTITION BY name, split, label_group) END AS value
FROM cells GROUP BY name, split, label_group, variable, statistic
"""

_EVALUATION_COLUMNS = "y, y_prob, alarm"
_DEMOGRAPHICS = "age_at_admission, sex_category, race_category, ethnicity_category"
_UNITS_WITH_DEMOGRAPHICS = f"""(
    SELECT site, task, lead, {_EVALUATION_COLUMNS}, {_DEMOGRAPHICS}
    FROM {_LANDMARK_ROWS} JOIN {COHORT_DETAILS} USING (task, prediction_id)
    UNION ALL SELECT site, task, 0, {_EVALUATION_COLUMNS}, {_DEMOGRAPHICS}
    FROM {TEST_SCORES_WITH_DEMOGRAPHICS} WHERE task IN ('extubation', 'readmission')
    UNION ALL SELECT site, task, 0, {_EVALUATION_COLUMNS}, {_DEMOGRAPHICS} FROM {STAY_PEAKS} JOIN (
        SELECT site, task, hospitalization_join_id, {_DEMOGRAPHICS} FROM {TEST_SCORES_WITH_DEMOGRAPHICS} WHERE task = 'sepsis'
        QUALIFY row_number() OVER (PARTITION BY site, hospitalization_join_id ORDER BY window_number, prediction_id) = 1
    ) USING (site, task, hospitalization_join_id)
)"""

POOLED_SUBGROUPS = f"""
SELECT *, IF(count(tpr) OVER own > 1, round(max(tpr) OVER own - min(tpr) OVER own, 10), NULL) AS tpr_gap,
       IF(count(fpr) OVER own > 1, round(max(fpr) OVER own - min(fpr) OVER own, 10), NULL) AS fpr_gap
FROM (
    SELECT task, lead, attribute, subgroup, count(*) AS sites, sum(size)::BIGINT AS n,
           {_weighted_mean('site_auroc')} AS auroc, sum(tp + fp) / sum(size) AS alarm_rate,
           sum(tp) / nullif(sum(positives), 0) AS tpr, sum(fp) / nullif(sum(size - positives), 0) AS fpr,
           sum(tp) / nullif(sum(tp + fp), 0) AS ppv
    FROM (
        SELECT site, task, lead, attribute, subgroup, count(*) AS size, {RANK_AUROC} AS site_auroc, sum(y) AS positives,
               sum(alarm * y) AS tp, sum(alarm * (1 - y)) AS fp
        FROM {with_ranking_stats(explode_subgroups_sql(_UNITS_WITH_DEMOGRAPHICS), 'site, task, lead, attribute, subgroup')} GROUP BY ALL
    ) WHERE size >= 10 GROUP BY task, lead, attribute, subgroup
) WINDOW own AS (PARTITION BY task, lead, attribute)
"""

POOLED_CODES = """
WITH listed AS (
    SELECT task, code, count(*) AS n_events, count(numeric_value) > 0 AS is_numeric,
           array_to_string(string_split(code, '//')[:IF(count(numeric_value) > 0, 2, 3)], '//') AS feature
    FROM coded_events JOIN (SELECT DISTINCT site, task, hospitalization_join_id FROM task_cohort)
        USING (hospitalization_join_id)
    WHERE code IS NOT NULL GROUP BY site, task, code
)
SELECT task, code, count(*) AS sites, any_value(registries) - count(*) AS sites_lacking,
       count(*) FILTER (n_events <= 10) AS sites_floored, sum(IF(n_events <= 10, 1, n_events))::BIGINT AS min_events,
       sum(greatest(n_events, 10))::BIGINT AS max_events, count(*) FILTER (is_numeric) AS sites_numeric,
       count(*) FILTER (feature NOT IN (SELECT feature FROM concept_catalog)) AS sites_dropping
FROM listed JOIN (SELECT task, count(DISTINCT site) AS registries FROM task_cohort GROUP BY task) USING (task)
GROUP BY task, code
"""
