"""Stay-level model evaluation. Row-level metrics overstate performance when the same stay is scored repeatedly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.clock import hours_between
from staycast.functions.labels import binary_label
from staycast.operators.joins import join_skewed
from staycast.operators.metrics import (
    as_histogram,
    apply_threshold,
    compute_metrics,
    with_calibration_errors,
)
from staycast.operators.ordering import quantile, value_distribution

LANDMARKS = 12

# Sites assign stay IDs independently, so all three columns are needed to identify a scored stay.
SCORED_STAY_KEYS = ["site", "task", STAY_ID]

# The 97.5th percentile of the standard normal distribution.
_Z_95 = 1.959963984540054


def with_cohort_columns(
    scores: DataFrame, cohort: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join cohort columns onto the scores. A left join keeps unmatched scores, with ``in_cohort`` false."""
    cohort_lookup = cohort.select(
        *PREDICTION_KEYS, F.lit(True).alias("in_cohort"), *columns
    )
    return join_skewed(scores, cohort_lookup, PREDICTION_KEYS, how).fillna(
        False, "in_cohort"
    )


def landmark_risk_sets(scores: DataFrame, landmarks: int = LANDMARKS) -> DataFrame:
    """Return each stay's latest rows by ``window_number``, with a zero-based ``lead`` and an ``ever_positive`` flag.

    Filtering to the latest rows per class first lets Spark prune long stays before the shuffle, while still keeping a
    positive row if the stay has one.
    """
    latest_first = [F.desc("window_number"), F.desc("prediction_id")]
    partition_keys = [F.xxhash64(*SCORED_STAY_KEYS), *SCORED_STAY_KEYS]
    stay_window = Window.partitionBy(*partition_keys).orderBy(*latest_first)
    full_stay_window = stay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scores.withColumn("label", binary_label())
        .withColumn(
            "lead",
            F.row_number().over(
                Window.partitionBy(*partition_keys, "label").orderBy(*latest_first)
            ),
        )
        .filter(F.col("lead") <= landmarks)
        .withColumns(
            {
                "lead": F.row_number().over(stay_window) - 1,
                "ever_positive": F.max("label").over(full_stay_window) == 1,
            }
        )
        .filter(F.col("lead") < landmarks)
    )


def risk_trajectory(
    risk_sets: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute row count, mean risk and alarm rate per group and lead, separately for stays with and without the outcome.

    For stays with the outcome, the alarm rate is the detection sensitivity at that lead.
    """
    histogram = apply_threshold(
        with_calibration_errors(as_histogram(risk_sets)), threshold
    )
    return compute_metrics(
        histogram, [*by, "lead", "ever_positive"], ["n", "mean_risk", "alarm_rate"]
    )


def risk_trajectory_intervals(
    risk_sets: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Like :func:`risk_trajectory`, but return each metric as a struct of ``estimate``, ``ci_low`` and ``ci_high``.

    A landmark has one row per stay, so normal and Wilson score intervals apply without resampling.
    """
    group_stats = risk_sets.groupBy(*by, "lead", "ever_positive").agg(
        F.count("*").alias("n"),
        F.avg("y_prob").alias("risk"),
        F.expr(f"{_Z_95} * stddev(y_prob) / sqrt(count(*)) AS margin"),
        F.avg((F.col("y_prob") >= threshold).cast("int")).alias("rate"),
    )

    def build_interval_sql(estimate: str, bound_template: str) -> str:
        return f"named_struct('estimate', {estimate}, 'ci_low', {bound_template.format('-')}, 'ci_high', {bound_template.format('+')})"

    wilson_template = f"(n * rate + {_Z_95**2 / 2}D {{}} {_Z_95}D * sqrt(n * rate * (1 - rate) + {_Z_95**2 / 4}D)) / (n + {_Z_95**2}D)"
    return group_stats.selectExpr(
        *by,
        "lead",
        "ever_positive",
        "n",
        f"{build_interval_sql('risk', 'risk {} margin')} AS mean_risk",
        f"{build_interval_sql('rate', wilson_template)} AS alarm_rate",
    )


def peak_risk(scores: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per stay: the maximum ``y_prob``, label 1 if any row is positive, and ``n_predictions``.

    ``extra_cols`` are taken from the stay's first ``in_cohort`` row, ordered by ``window_number``.
    """
    aggregates = [
        F.max("y_prob").alias("y_prob"),
        F.max(binary_label()).alias("label"),
        F.count("*").alias("n_predictions"),
    ]
    if extra_cols:
        first_row = F.min(
            F.when(
                F.col("in_cohort"),
                F.struct("window_number", "prediction_id", *extra_cols),
            )
        )
        aggregates += [first_row[name].alias(name) for name in extra_cols]
    return scores.groupBy(*SCORED_STAY_KEYS).agg(*aggregates)


def stay_alarm_metrics(
    scores: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute alarm burden, counting each stay once: sensitivity, control alarm rate and number needed to alert."""
    metric_aliases = {
        "n": "n_stays",
        "positives": "case_stays",
        "alarms": "alarmed_stays",
        "tpr": "stay_sensitivity",
        "fpr": "control_alarm_rate",
        "nne": "number_needed_to_alert",
    }
    return compute_metrics(
        apply_threshold(as_histogram(peak_risk(scores)), threshold), by, metric_aliases
    ).withColumnsRenamed(metric_aliases)


def stay_alarms(scores: DataFrame) -> DataFrame:
    """Aggregate alarm rows per stay into first alarm time, alarm count and peak risk. Also supports streaming input."""
    return scores.groupBy(*SCORED_STAY_KEYS).agg(
        F.min("prediction_dttm").alias("first_alarm"),
        F.count("*").alias("n_alarms"),
        F.max("y_prob").alias("peak_prob"),
    )


def lead_time(
    scores: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute lead time quartiles, in hours from first alarm to last prediction, for detected positive stays.

    ``median_low`` and ``median_high`` are the order statistics that bound the median with 95% confidence.
    """
    first_alarm = F.min(F.when(F.col("y_prob") >= threshold, F.col("prediction_dttm")))
    stays = scores.groupBy(*SCORED_STAY_KEYS).agg(
        F.max(binary_label()).alias("label"),
        hours_between(first_alarm, F.max("prediction_dttm")).alias("hours"),
    )
    histogram = stays.groupBy(*by, F.expr("IF(label = 1, hours, NULL) AS value")).agg(
        F.sum("label").alias("positives")
    )
    margin = F.expr(f"least({_Z_95}D / 2 / sqrt(greatest(total_weight, 1)), 0.5D)")
    return (
        value_distribution(
            histogram.withColumn("weight", F.expr("IF(value IS NULL, 0, positives)")),
            by,
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positive_stays"),
            F.sum("weight").alias("detected_stays"),
            quantile(0.25).alias("q1_hours"),
            quantile(0.5).alias("median_hours"),
            quantile(0.75).alias("q3_hours"),
            quantile(0.5 - margin).alias("median_low"),
            quantile(0.5 + margin).alias("median_high"),
        )
    )
