"""Cluster bootstrap confidence intervals. Whole stays are resampled because rows within a stay are correlated.

Resamples are never materialized. In each replicate a stay gets a Poisson(1) weight (Hanley and MacGibbon, 2006)
derived from a hash of its id, so all replicates are computed in a single aggregation.

Every replicate is exact at any data size. Scores are pooled only where no metric can distinguish them: negatives that
lie between the same two positives, in the same calibration bin and on the same side of the threshold.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.hashing import seeded_hash
from staycast.operators.joins import join_skewed, repartition_across_cores
from staycast.operators.metrics import (
    apply_threshold,
    compute_metrics,
    score_curve,
    score_histogram,
    with_calibration_errors,
)
from staycast.operators.ordering import running_totals
from staycast.sources.scratch import checkpoint_table
from staycast.tasks import ABOVE

DEFAULT_REPLICATES = 200

_MAX_WEIGHT = 15
_CELLS_PER_TASK = 4096
_SUM_COLUMNS = ("pos", "neg", "risk", "squared_error")
_CI_QUANTILES = [0.025, 0.975]


def _poisson_weight(hash_col: str) -> Column:
    """Convert a 64-bit hash to a Poisson(1) variate by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_WEIGHT)
    )
    cases = [
        f"WHEN {hash_col} < {int(prob * 2**64) - 2**63}L THEN {count}"
        for count, prob in enumerate(cdf)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE {_MAX_WEIGHT} END")


def _replicate_curves(
    scores: DataFrame,
    curve: DataFrame,
    group_cols: Sequence[str],
    threshold: Column,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Build a score curve per group and ``replicate``. Within a replicate, a stay has the same weight in every group."""
    # Each score with a positive gets an odd-numbered cell; the gaps between those scores get even-numbered cells.
    cells = curve.selectExpr(
        *group_cols, "y_prob", "2 * cum_pos - least(pos, 1) AS cell"
    )
    keys = [*group_cols, "cell", "bin", "high"]
    stay_cells = (
        with_calibration_errors(
            join_skewed(
                score_histogram(scores, [*group_cols, STAY_ID]),
                cells,
                [*group_cols, "y_prob"],
            )
        )
        .withColumn("high", F.col("y_prob") >= threshold)
        .groupBy(*keys, seeded_hash(seed, STAY_ID).alias("stay"))
        .agg(
            F.max("y_prob").alias("y_prob"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
    )
    histograms = (
        repartition_across_cores(stay_cells, in_order_of=[*group_cols, "cell", "stay"])
        .withColumn("replicate", F.expr(f"explode(sequence(1, {replicates}))"))
        .withColumn("uniform", F.xxhash64("stay", "replicate"))
        .withColumn("weight", _poisson_weight("uniform"))
        .filter("weight > 0")
        .groupBy(*keys, "replicate")
        .agg(
            F.max("y_prob").alias("y_prob"),
            *[F.expr(f"sum(weight * {name}) AS {name}") for name in _SUM_COLUMNS],
        )
    )
    bucket = F.expr(f"cell DIV {_CELLS_PER_TASK}")
    return running_totals(
        checkpoint_table(histograms),
        [*group_cols, "replicate"],
        [F.desc("y_prob")],
        bucket,
        ["pos", "neg"],
    )


def bootstrap_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    threshold: Column | float = 0.5,
    direction: Column | str = ABOVE,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
    curve: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with a struct per metric: its exact ``estimate``, ``ci_low`` and ``ci_high``.

    The bounds are the 2.5th and 97.5th percentiles over the replicates in which the metric is defined. Pass ``curve``
    to reuse a precomputed score curve for the same rows.
    """
    curve = (
        checkpoint_table(score_curve(scores, group_cols)) if curve is None else curve
    )
    estimates = compute_metrics(
        apply_threshold(with_calibration_errors(curve), threshold, direction),
        group_cols,
        metrics,
    )
    resampled = _replicate_curves(
        scores, curve, group_cols, F.lit(threshold), replicates, seed
    )
    replicate_metrics = compute_metrics(
        apply_threshold(resampled, threshold, direction),
        [*group_cols, "replicate"],
        metrics,
    )
    ci_bounds = replicate_metrics.groupBy(*group_cols).agg(
        *[F.percentile(name, _CI_QUANTILES).alias(f"ends_{name}") for name in metrics]
    )
    interval_sql = "named_struct('estimate', {0}, 'ci_low', ends_{0}[0], 'ci_high', ends_{0}[1]) AS {0}"
    return estimates.join(ci_bounds, list(group_cols), "left").selectExpr(
        *group_cols, *map(interval_sql.format, metrics)
    )


def bootstrap_intervals(
    scores: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return :func:`bootstrap_metrics` in long format, with one row per group and ``metric``."""
    wide = bootstrap_metrics(
        scores, group_cols, metrics, replicates=replicates, seed=seed
    )
    return wide.unpivot(list(group_cols), list(metrics), "metric", "interval").select(
        *group_cols, "metric", "interval.*"
    )


def auroc_gain(
    paired_scores: DataFrame,
    group_cols: Sequence[str],
    baseline: str,
    challenger: str,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compare two risk columns on the same rows, returning ``<column>_auroc`` for each and the challenger's ``gain``.

    This is a paired bootstrap: both models use the same resamples of stays, so their shared sampling noise cancels out
    of ``gain_low`` and ``gain_high``.
    """
    model_keys = [*group_cols, "model"]
    scores = paired_scores.unpivot(
        [*group_cols, STAY_ID, "label"], [baseline, challenger], "model", "y_prob"
    )
    curve = checkpoint_table(score_curve(scores, model_keys))

    def compare_aurocs(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
        aurocs = (
            compute_metrics(curves, [*keys, "model"], ["auroc"])
            .groupBy(*keys)
            .pivot("model", [baseline, challenger])
        )
        gains = aurocs.max("auroc").withColumn(
            "gain", F.col(challenger) - F.col(baseline)
        )
        return gains.withColumnsRenamed(
            {name: f"{name}_auroc" for name in (baseline, challenger)}
        )

    gains = compare_aurocs(
        _replicate_curves(scores, curve, model_keys, F.lit(0.0), replicates, seed),
        [*group_cols, "replicate"],
    )
    ci_bounds = gains.groupBy(*group_cols).agg(
        F.percentile("gain", _CI_QUANTILES).alias("ends")
    )
    ci_bounds = ci_bounds.selectExpr(
        *group_cols, "ends[0] AS gain_low", "ends[1] AS gain_high"
    )
    return compare_aurocs(curve, group_cols).join(ci_bounds, list(group_cols), "left")
