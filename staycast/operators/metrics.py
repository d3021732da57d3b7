"""Exact evaluation metrics for model scores, over arbitrary grouping keys.

All metrics derive from the *score histogram*: one row per group and distinct ``y_prob``, with the positive count
``pos`` and negative count ``neg``. Tied scores are aggregated before the first shuffle, then counts are accumulated in
descending score order. Task, site, landmark, subgroup and bootstrap replicate are all treated as grouping keys.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.labels import is_positive
from staycast.operators.joins import broadcast_if_small, join_skewed
from staycast.operators.ordering import running_totals
from staycast.tasks import ABOVE

CALIBRATION_BINS = 10
RISK_BIN = f"int(least(greatest(floor({CALIBRATION_BINS} * y_prob), 0), {CALIBRATION_BINS - 1}))"

# Log-odds buckets about 0.001 wide avoid skew even when scores cluster near 0, as they do for rare outcomes.
_LOG_ODDS = (
    "ln(greatest(least(y_prob, 1), 1e-30)) - ln(greatest(1 - least(y_prob, 1), 1e-30))"
)
_SCORE_BUCKET = f"coalesce(floor(-1024 * ({_LOG_ODDS})), 0)"

# Bin count for a site's shareable summary. Bins are narrower than 0.0001, so only scores closer than that can tie.
SUMMARY_BINS = 16384

_N = "sum(pos + neg)"
_AUPRC = "try_divide(sum(pos * try_divide(cum_pos, cum_pos + cum_neg)), sum(pos))"
_TP = "sum(IF(acted, targets, 0))"
_FP = "sum(IF(acted, others, 0))"
_FN = "sum(IF(acted, 0, targets))"
_TN = "sum(IF(acted, 0, others))"
_BIN_GAPS = " + ".join(
    f"abs(sum(IF(bin = {index}, pos - risk, 0)))" for index in range(CALIBRATION_BINS)
)

# SQL aggregate expression over histogram rows for each metric. Division by zero returns null.
METRICS = {
    "n": _N,
    "positives": "sum(pos)",
    "prevalence": f"try_divide(sum(pos), {_N})",
    # These require score_curve. Ties count as 0.5 in auroc; auprc is the average precision, without interpolation.
    "auroc": "try_divide(sum(neg * (cum_pos - pos / 2)), double(sum(pos)) * sum(neg))",
    "auprc": _AUPRC,
    "lift": f"try_divide({_AUPRC}, try_divide(sum(pos), {_N}))",
    # These require with_calibration_errors.
    "observed": "sum(pos)",
    "expected": "sum(risk)",
    "observed_rate": f"try_divide(sum(pos), {_N})",
    "mean_risk": f"try_divide(sum(risk), {_N})",
    "brier": f"try_divide(sum(squared_error), {_N})",
    "oe_ratio": "try_divide(sum(pos), sum(risk))",
    "ece": f"try_divide({_BIN_GAPS}, {_N})",
    # These require apply_threshold. nne (number needed to evaluate) is the number of alarms per true positive.
    "tp": _TP,
    "fp": _FP,
    "fn": _FN,
    "tn": _TN,
    "alarms": f"{_TP} + {_FP}",
    "alarm_rate": f"try_divide({_TP} + {_FP}, {_N})",
    "sensitivity": f"try_divide({_TP}, sum(targets))",
    "specificity": f"try_divide({_TN}, sum(others))",
    "tpr": f"try_divide({_TP}, sum(targets))",
    "fpr": f"try_divide({_FP}, sum(others))",
    "ppv": f"try_divide({_TP}, {_TP} + {_FP})",
    "npv": f"try_divide({_TN}, {_TN} + {_FN})",
    "nne": f"try_divide({_TP} + {_FP}, {_TP})",
    "net_benefit": f"round(try_divide({_TP} - {_FP} * max(harm), {_N}), 10)",
}


def compute_metrics(
    histogram: DataFrame, by: Sequence[str], metric_names: Iterable[str]
) -> DataFrame:
    """Compute the named ``METRICS``, returning one row per group."""
    return histogram.groupBy(*by).agg(
        *[F.expr(f"{METRICS[name]} AS {name}") for name in metric_names]
    )


def score_histogram(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and distinct score."""
    return scores.groupBy(*by, "y_prob").agg(
        F.count_if(is_positive()).alias("pos"), F.count_if(~is_positive()).alias("neg")
    )


def as_histogram(scores: DataFrame) -> DataFrame:
    """Add ``pos`` and ``neg`` without aggregating, which avoids a shuffle for metrics that need no ranking."""
    return scores.withColumns(
        {"pos": is_positive().cast("long"), "neg": (~is_positive()).cast("long")}
    )


def score_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the histogram with ``cum_pos`` and ``cum_neg`` by descending score, ``total_pos`` and ``total_neg``."""
    return running_totals(
        score_histogram(scores, by),
        by,
        [F.desc("y_prob")],
        F.expr(_SCORE_BUCKET),
        ["pos", "neg"],
    )


def with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``cum_pos`` and ``cum_neg`` to a histogram whose groups are known to be small."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("y_prob"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return histogram.withColumns(
        {f"cum_{name}": F.sum(name).over(running_window) for name in ("pos", "neg")}
    )


def with_calibration_errors(histogram: DataFrame) -> DataFrame:
    """Add each row's calibration ``bin``, summed ``risk`` and summed ``squared_error``."""
    return histogram.selectExpr(
        "*",
        f"{RISK_BIN} AS bin",
        "(pos + neg) * y_prob AS risk",
        "pos * (1 - y_prob) * (1 - y_prob) + neg * y_prob * y_prob AS squared_error",
    )


def apply_threshold(
    histogram: DataFrame, threshold: Column | float, direction: Column | str = ABOVE
) -> DataFrame:
    """Add the decision flag ``acted``, class counts ``targets`` and ``others``, and false positive weight ``harm``.

    The target class is positive when acting above the threshold, and negative when acting below it (e.g. to discharge).
    """
    threshold = F.lit(threshold)
    is_above = F.lit(direction) == ABOVE
    target_threshold = F.when(is_above, threshold).otherwise(1 - threshold)
    return histogram.withColumns(
        {
            "acted": (F.col("y_prob") >= threshold) == is_above,
            "targets": F.when(is_above, F.col("pos")).otherwise(F.col("neg")),
            "others": F.when(is_above, F.col("neg")).otherwise(F.col("pos")),
            "harm": F.try_divide(target_threshold, 1 - target_threshold),
        }
    )


def auroc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUROC per group, counting ties as 0.5. The result is null if either class is missing."""
    return compute_metrics(score_curve(scores, by), by, ["n", "positives", "auroc"])


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as a threshold."""
    return score_curve(scores, by).selectExpr(
        *by,
        "y_prob AS threshold",
        "cum_pos AS tp",
        "cum_neg AS fp",
        "try_divide(cum_pos, total_pos) AS tpr",
        "try_divide(cum_neg, total_neg) AS fpr",
    )


def pr_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct score, with the group's prevalence, AUPRC and lift."""
    curve = score_curve(scores, by)
    points = curve.selectExpr(
        *by,
        "y_prob AS threshold",
        "cum_pos / (cum_pos + cum_neg) AS ppv",
        "try_divide(cum_pos, total_pos) AS recall",
    )
    return join_skewed(
        points,
        broadcast_if_small(compute_metrics(curve, by, ["prevalence", "auprc", "lift"])),
        by,
    )


def operating_point(
    scores: DataFrame,
    by: Sequence[str],
    threshold: Column | float,
    directions: Sequence[str] = (ABOVE,),
) -> DataFrame:
    """Compute confusion matrix counts and rates per group and ``direction`` at a single threshold."""
    histogram = (
        as_histogram(scores)
        .withColumn("threshold", F.lit(threshold))
        .groupBy(*by, "threshold", F.expr("y_prob >= threshold"))
        .agg(
            F.max("y_prob").alias("y_prob"),
            F.sum("pos").alias("pos"),
            F.sum("neg").alias("neg"),
        )
        .withColumn("direction", F.explode(F.lit(list(directions))))
    )
    return compute_metrics(
        apply_threshold(histogram, F.col("threshold"), F.col("direction")),
        [*by, "direction", "threshold"],
        ["tp", "fp", "fn", "tn", "sensitivity", "specificity", "ppv", "npv", "nne"],
    )


def threshold_grid(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate the score curve at fixed thresholds from 1% to 99%, so that curves can be pooled across sites.

    Scores are pre-aggregated by the highest threshold they meet, so each group collects at most 100 entries.
    """
    approx_pct = "least(greatest(floor(100 * y_prob), 0), 99)"
    exact_pct = f"least({approx_pct} + int(({approx_pct} + 1) / 100 <= y_prob) - int({approx_pct} / 100 > y_prob), 99)"

    def sum_at_or_above(count_col: str) -> str:
        return f"aggregate(steps, 0L, (total, step) -> total + IF(step.reached >= threshold_pct, step.{count_col}, 0))"

    return (
        histogram.groupBy(*by, F.expr(f"{exact_pct} AS reached"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        .groupBy(*by)
        .agg(
            F.collect_list(F.struct("reached", "pos", "neg")).alias("steps"),
            F.sum("pos").alias("total_pos"),
            F.sum("neg").alias("total_neg"),
        )
        .withColumn("threshold_pct", F.expr("explode(sequence(1, 99))"))
        .selectExpr(
            *by,
            "threshold_pct",
            f"{sum_at_or_above('pos')} AS cum_pos",
            f"{sum_at_or_above('neg')} AS cum_neg",
            "total_pos",
            "total_neg",
        )
    )


def with_threshold_metrics(
    grid: DataFrame, direction: Column | str = ABOVE
) -> DataFrame:
    """Add ``n``, TPR, FPR, PPV, and the net benefit of the model and treat-all strategies to a threshold grid.

    Net benefit (Vickers and Elkin, 2006) weights false positives by the odds of the threshold.
    """
    is_above = F.lit(direction) == ABOVE

    def compute_net_benefit(pos_col: str, neg_col: str) -> Column:
        """Return the net benefit per observation of acting on the given positive and negative counts."""
        benefit_above = F.expr(f"{pos_col} - {neg_col} * (t / (1 - t))")
        benefit_below = F.expr(f"{neg_col} - {pos_col} * ((1 - t) / t)")
        return F.when(is_above, benefit_above).otherwise(benefit_below) / F.col("n")

    flagged_counts = {
        f"acted_{label}": F.when(is_above, F.col(f"cum_{label}")).otherwise(
            F.expr(f"total_{label} - cum_{label}")
        )
        for label in ("pos", "neg")
    }
    return (
        grid.withColumns(flagged_counts)
        .selectExpr(
            "*",
            "threshold_pct / 100 AS t",
            "total_pos + total_neg AS n",
            "try_divide(cum_pos, total_pos) AS tpr",
            "try_divide(cum_neg, total_neg) AS fpr",
            "try_divide(cum_pos, cum_pos + cum_neg) AS ppv",
        )
        .withColumn("benefit_model", compute_net_benefit("acted_pos", "acted_neg"))
        .withColumn("benefit_all", compute_net_benefit("total_pos", "total_neg"))
        .drop("t", *flagged_counts)
    )


def decision_curve(
    scores: DataFrame, by: Sequence[str], directions: Sequence[str] = (ABOVE,)
) -> DataFrame:
    """Compute net benefit for the model, treat-all and treat-none strategies per group, direction and threshold."""
    grid = threshold_grid(as_histogram(scores), by).withColumn(
        "direction", F.explode(F.lit(list(directions)))
    )
    return with_threshold_metrics(grid, F.col("direction")).selectExpr(
        *by,
        "direction",
        "threshold_pct",
        "round(benefit_model, 10) AS benefit_model",
        "round(benefit_all, 10) AS benefit_all",
        "0D AS benefit_none",
    )


def score_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a bounded-size histogram without IDs. Summaries from multiple sites can be merged by summing counts."""
    binned_score = f"least(greatest(floor({SUMMARY_BINS} * y_prob), 0), {SUMMARY_BINS}) / {SUMMARY_BINS}"
    return score_histogram(scores.withColumn("y_prob", F.expr(binned_score)), by)


def summary_auroc(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge score summaries per group and estimate the pooled AUROC, which includes cross-site pairs."""
    merged = summaries.groupBy(*by, "y_prob").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    return compute_metrics(
        with_cumulative_counts(merged, by), by, ["n", "positives", "auroc"]
    )
