"""Calibration metrics and recalibration of predicted probabilities against observed rates.

Upweighting the minority class inflates predicted probabilities, so this matters even for a model that ranks well.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staycast.errors import StaycastError, TooLargeError
from staycast.operators.joins import join_skewed
from staycast.operators.metrics import (
    as_histogram,
    compute_metrics,
    score_histogram,
    with_calibration_errors,
)
from staycast.session import run_concurrently
from staycast.sources.scratch import (
    checkpoint_table,
    collect_bounded,
    create_small_table,
)

# Clip probabilities away from 0 and 1 to keep the log-odds finite.
_CLIPPED_PROB = "least(greatest(y_prob, 0.000001D), 0.999999D)"
LOG_ODDS = f"ln({_CLIPPED_PROB} / (1 - {_CLIPPED_PROB}))"

# One fitted calibrator per group is held in driver memory, so cap their number and size.
MAX_FITTED_GROUPS = 1_000_000
MAX_KNOTS = 1_000_000

_MAX_NEWTON_PASSES = 200
_STEP_TOLERANCE = 1e-7
_LOOKUP_SLOTS = 256


def calibration_bins(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the reliability table: row count and observed and expected positives in ten equal-width bins."""
    metric_names = ["n", "observed", "expected", "observed_rate", "mean_risk"]
    return compute_metrics(
        with_calibration_errors(as_histogram(scores)), [*by, "bin"], metric_names
    )


def calibration_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the Brier score, observed-to-expected ratio and ten-bin expected calibration error per group."""
    return compute_metrics(
        with_calibration_errors(as_histogram(scores)),
        by,
        ["n", "brier", "oe_ratio", "ece"],
    )


@dataclass
class _NewtonFit:
    """Newton solver state for one group's maximum likelihood fit of ``level + slope * (x - centre)``."""

    centre: float
    level: float
    slope: float = 0.0
    last_step: tuple[float, float] = (0.0, 0.0)
    best_likelihood: float = -math.inf
    converged: bool = False

    def advance(self, stats: Row) -> None:
        """Take a Newton step from the statistics at the current coefficients, or halve the last step if it overshot."""
        determinant = stats.w * stats.wxx - stats.wx**2
        if determinant > 0 and stats.likelihood >= self.best_likelihood * (1 + 1e-12):
            self.best_likelihood = stats.likelihood
            delta = self.last_step = (
                (stats.wxx * stats.r - stats.wx * stats.rx) / determinant,
                (stats.w * stats.rx - stats.wx * stats.r) / determinant,
            )
        else:
            self.last_step = (self.last_step[0] / 2, self.last_step[1] / 2)
            delta = (-self.last_step[0], -self.last_step[1])
        self.level, self.slope = self.level + delta[0], self.slope + delta[1]
        self.converged = math.hypot(*delta) <= _STEP_TOLERANCE * max(
            1.0, math.hypot(self.level, self.slope)
        )


def _create_group_df(
    template_df: DataFrame,
    by: Sequence[str],
    rows: list[tuple],
    value_columns: Sequence[str],
) -> DataFrame:
    """Create a DataFrame from tuples of group keys, typed as in ``template_df``, followed by doubles."""
    schema = template_df.selectExpr(
        *by, *[f"double(NULL) AS {name}" for name in value_columns]
    ).schema
    return create_small_table(
        template_df.sparkSession, [dict(zip(schema.names, row)) for row in rows], schema
    )


def _aggregate_newton_stats(
    points: DataFrame, by: Sequence[str], fits: dict[tuple, _NewtonFit]
) -> list[Row]:
    """Compute the log-likelihood, gradient and Hessian terms of every group in ``fits`` in a single pass."""
    coefficients = [
        (*key, fit.centre, fit.level, fit.slope) for key, fit in fits.items()
    ]
    return (
        points.join(
            F.broadcast(
                _create_group_df(points, by, coefficients, ["centre", "level", "slope"])
            ),
            list(by),
        )
        .selectExpr(
            *by, "pos", "neg", "x - centre AS x", "level + slope * (x - centre) AS z"
        )
        .selectExpr("*", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q")
        .selectExpr("*", "pos * q - neg * p AS r", "(pos + neg) * p * q AS w")
        .groupBy(*by)
        .agg(
            F.expr(
                "-sum((pos + neg) * log1p(exp(-abs(z))) + abs(z) * IF(z > 0, neg, pos)) AS likelihood"
            ),
            *[
                F.expr(f"sum({' * '.join(name)}) AS {name}")
                for name in ("r", "rx", "w", "wx", "wxx")
            ],
        )
        .collect()
    )


def fit_logistic_calibration(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Regress label on log-odds (Cox, 1958) per score histogram group, returning ``n``, ``slope`` and ``intercept``.

    Both coefficients are null unless the classes overlap, since the likelihood has no maximum otherwise. MLlib would
    fit one group at a time; here each Newton iteration is a single aggregation over all groups.
    """
    points = checkpoint_table(
        histogram.selectExpr(*by, f"{LOG_ODDS} AS x", "pos", "neg")
    )
    groups = points.groupBy(*by).agg(
        F.expr("sum(pos) AS pos"),
        F.expr("sum(neg) AS neg"),
        F.expr("sum((pos + neg) * x) / sum(pos + neg) AS centre"),
        F.expr(
            "min(IF(pos > 0, x, NULL)) < max(IF(neg > 0, x, NULL))"
            " AND min(IF(neg > 0, x, NULL)) < max(IF(pos > 0, x, NULL)) AS overlapping"
        ),
    )
    groups = {
        row[: len(by)]: row
        for row in collect_bounded(groups, MAX_FITTED_GROUPS, "groups to calibrate")
    }
    fits = {
        key: _NewtonFit(row.centre, math.log(row.pos / row.neg))
        for key, row in groups.items()
        if row.overlapping
    }

    for _ in range(_MAX_NEWTON_PASSES):
        unconverged = {key: fit for key, fit in fits.items() if not fit.converged}
        if not unconverged:
            break
        for stats in _aggregate_newton_stats(points, by, unconverged):
            fits[stats[: len(by)]].advance(stats)
    else:
        raise StaycastError(
            f"the calibration line did not converge for {list(unconverged)}"
        )

    coefficients = {
        key: (fit.slope, fit.level - fit.slope * fit.centre)
        for key, fit in fits.items()
    }
    rows = [
        (*key, row.pos + row.neg, *coefficients.get(key, (None, None)))
        for key, row in groups.items()
    ]
    return _create_group_df(points, by, rows, ["n", "slope", "intercept"]).withColumn(
        "n", F.col("n").cast("long")
    )


def recalibrate_logistic(
    fit_rows: DataFrame, rows: DataFrame, by: Sequence[str] = ("task",)
) -> DataFrame:
    """Add a ``calibrated`` probability to ``rows`` using Platt scaling fitted on ``fit_rows``.

    Groups that cannot be fitted keep their original probabilities and have ``fitted`` set to false.
    """
    coefficients = fit_logistic_calibration(score_histogram(fit_rows, by), by).drop("n")
    return rows.join(F.broadcast(coefficients), list(by), "left").select(
        *rows.columns,
        F.expr(
            f"coalesce(1 / (1 + exp(-(intercept + slope * {LOG_ODDS}))), y_prob) AS calibrated"
        ),
        F.expr("slope IS NOT NULL AS fitted"),
    )


def _fit_isotonic_steps(points: DataFrame, group: Row) -> list[tuple]:
    """Fit isotonic regression for one group and return its steps as (group keys..., lower bound, upper bound, value)."""
    for name, value in group.asDict().items():
        points = points.filter(F.col(name) == value)
    model = IsotonicRegression(
        featuresCol="y_prob", labelCol="rate", weightCol="weight"
    ).fit(points)
    if model._java_obj.boundaries().size() > MAX_KNOTS:
        raise TooLargeError(
            f"more than {MAX_KNOTS:,} knots in the isotonic map of {group}"
        )
    knots = zip(
        model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
    )
    starts, values = zip(
        *[
            next(step_knots)
            for _, step_knots in groupby(knots, key=lambda knot: knot[1])
        ]
    )
    return [
        (*group, *bounds, value)
        for bounds, value in zip(pairwise([-math.inf, *starts[1:], math.inf]), values)
    ]


def recalibrate_isotonic(
    fit_rows: DataFrame, rows: DataFrame, by: Sequence[str] = ("task",)
) -> DataFrame:
    """Add a ``calibrated`` probability to ``rows`` using an isotonic step function fitted on ``fit_rows``.

    There is no interpolation, and groups absent from ``fit_rows`` keep their original probabilities. The lookup is a
    binned range join: each step is exploded to the score bins it overlaps, so a row is compared only with the few steps
    in its own bin.
    """
    points = checkpoint_table(
        score_histogram(fit_rows, by).selectExpr(
            *by, "y_prob", "pos / (pos + neg) AS rate", "double(pos + neg) AS weight"
        )
    )
    groups = collect_bounded(
        points.select(*by).distinct(), MAX_FITTED_GROUPS, "groups to calibrate"
    )
    fitted = run_concurrently(
        rows.sparkSession,
        [partial(_fit_isotonic_steps, points, group) for group in groups],
    )

    def bin_expr(score: str) -> str:
        return f"int({_LOOKUP_SLOTS} * least(greatest({score}, 0), 1))"

    steps = _create_group_df(
        points,
        by,
        [step for group in fitted for step in group],
        ["lowest", "beyond", "calibrated"],
    )
    binned_steps = steps.withColumn(
        "slot", F.expr(f"explode(sequence({bin_expr('lowest')}, {bin_expr('beyond')}))")
    )
    return (
        join_skewed(
            rows.withColumn("slot", F.expr(bin_expr("y_prob"))),
            binned_steps,
            [*by, "slot"],
            "left",
        )
        .filter(
            "lowest IS NULL OR (y_prob >= lowest AND (y_prob < beyond OR beyond = double('inf')))"
        )
        .select(*rows.columns, F.coalesce("calibrated", "y_prob").alias("calibrated"))
    )
