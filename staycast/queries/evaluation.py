"""Model evaluation queries: discrimination, calibration, net benefit, fairness and lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import DEMOGRAPHIC_COLUMNS, PREDICTION_KEYS, STAY_ID
from staycast.functions.labels import TEST, TRAIN, in_split
from staycast.operators import calibration, fairness, metrics, stays
from staycast.operators.bootstrap import bootstrap_intervals
from staycast.queries.inputs import read, read_test_scores
from staycast.sources.schemas import COHORT, RISK_SCORES
from staycast.tasks import (
    ABOVE,
    BELOW,
    LANDMARK,
    PEAK,
    TASKS,
    filter_tasks_by_mode,
    is_in_tasks,
    get_task_setting,
)


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact row-level area under the ROC curve per task and split."""
    return metrics.auroc(read(spark, data_dir, RISK_SCORES), ["task", "split"])


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute near-exact per-site and pooled AUROC using only the sites' shareable score summaries."""
    summaries = metrics.score_summary(
        read_test_scores(spark, data_dir), ["task", "site"]
    )
    scoped_summaries = summaries.selectExpr(
        "task",
        "y_prob",
        "pos",
        "neg",
        "stack(2, 'site', site, 'all', '') AS (scope, site)",
    )
    return metrics.summary_auroc(scoped_summaries, ["task", "scope", "site"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each task."""
    return metrics.roc_curve(read_test_scores(spark, data_dir), ["task"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each task, with AUPRC and lift over prevalence."""
    return metrics.pr_curve(read_test_scores(spark, data_dir), ["task"])


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and rates at each task's clinical threshold, in both decision directions."""
    scores = read_test_scores(spark, data_dir).filter(is_in_tasks(TASKS))
    return metrics.operating_point(
        scores, ["task"], get_task_setting("threshold"), [ABOVE, BELOW]
    )


def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's net benefit for the model, treat-all and treat-none at thresholds from 1% to 99%."""
    return metrics.decision_curve(
        read_test_scores(spark, data_dir), ["task"], [ABOVE, BELOW]
    )


def bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's AUROC, AUPRC and Brier score with 95% confidence intervals from a stay-level bootstrap."""
    return bootstrap_intervals(
        read_test_scores(spark, data_dir), ["task"], ["auroc", "auprc", "brier"]
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each task's reliability table, comparing predicted and observed risk in ten bins."""
    return calibration.calibration_bins(read_test_scores(spark, data_dir), ["task"])


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's Brier score, observed-to-expected ratio and expected calibration error."""
    return calibration.calibration_summary(read_test_scores(spark, data_dir), ["task"])


def calibration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration line per site and task. Perfect calibration has slope 1 and intercept 0."""
    group_cols = ["site", "task"]
    coefficients = calibration.fit_logistic_calibration(
        metrics.score_histogram(read_test_scores(spark, data_dir), group_cols),
        group_cols,
    )
    return coefficients.withColumns(
        {name: F.round(name, 8) for name in ("slope", "intercept")}
    )


def recalibrate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate test scores with a logistic regression fitted on each task's training split."""
    scores = read(spark, data_dir, RISK_SCORES)
    test_scores = scores.filter(in_split(TEST)).select(*PREDICTION_KEYS, "y_prob")
    return calibration.recalibrate_logistic(scores.filter(in_split(TRAIN)), test_scores)


def recalibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate test scores with an isotonic regression fitted on each task's training split."""
    scores = read(spark, data_dir, RISK_SCORES)
    test_scores = scores.filter(in_split(TEST)).select(*PREDICTION_KEYS, "y_prob")
    return calibration.recalibrate_isotonic(scores.filter(in_split(TRAIN)), test_scores)


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scores to cohort demographics and flag whether each score has a matching cohort row."""
    scores = read(spark, data_dir, RISK_SCORES).select(
        *PREDICTION_KEYS, "site", "split", "label", "y_prob"
    )
    return stays.with_cohort_columns(
        scores, read(spark, data_dir, COHORT), DEMOGRAPHIC_COLUMNS, "left"
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's AUROC and alarm rates for the predefined demographic subgroups."""
    scores = read_test_scores(spark, data_dir).filter(is_in_tasks(TASKS))
    scores_with_demographics = stays.with_cohort_columns(
        scores, read(spark, data_dir, COHORT), DEMOGRAPHIC_COLUMNS
    )
    return fairness.subgroup_metrics(
        scores_with_demographics, ["task"], get_task_setting("threshold")
    )


def parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest difference between subgroups per task, attribute and metric."""
    return fairness.parity_gaps(subgroup_metrics(spark, data_dir), ["task"])


def landmark_risk_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily tasks' scores at twelve landmarks, counting back from each stay's last scored window."""
    daily_scores = read_test_scores(spark, data_dir).filter(
        is_in_tasks(filter_tasks_by_mode(LANDMARK))
    )
    scores_with_windows = stays.with_cohort_columns(
        daily_scores, read(spark, data_dir, COHORT), ["window_number"]
    )
    return stays.landmark_risk_sets(scores_with_windows).select(
        *PREDICTION_KEYS,
        "site",
        STAY_ID,
        "lead",
        "window_number",
        "label",
        "y_prob",
        "ever_positive"
    )


def risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted risk at each landmark, for stays with and without the outcome."""
    risk_sets = landmark_risk_sets(spark, data_dir)
    return stays.risk_trajectory(
        risk_sets, ["task"], get_task_setting("threshold")
    ).drop("alarm_rate")


def lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-alarm lead time in hours for positive stays in the daily and hourly tasks."""
    scores = read_test_scores(spark, data_dir).filter(
        is_in_tasks(filter_tasks_by_mode(LANDMARK, PEAK))
    )
    scores_with_times = stays.with_cohort_columns(
        scores, read(spark, data_dir, COHORT), ["prediction_dttm"]
    )
    return stays.lead_time(
        scores_with_times, ["task"], get_task_setting("threshold")
    ).drop("median_low", "median_high")


def peak_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's maximum predicted risk, for evaluating the model as a screening tool."""
    return stays.peak_risk(read_test_scores(spark, data_dir)).withColumnRenamed(
        "y_prob", "peak_prob"
    )


def stay_alarm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's stay-level sensitivity, control alarm rate and number needed to alert."""
    scores = read_test_scores(spark, data_dir).filter(is_in_tasks(TASKS))
    return stays.stay_alarm_metrics(scores, ["task"], get_task_setting("threshold"))
