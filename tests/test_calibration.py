import numpy as np
import pytest

from staycast.operators.calibration import (
    fit_logistic_calibration,
    recalibrate_isotonic,
    recalibrate_logistic,
)
from staycast.operators.metrics import score_histogram
from staycast.queries import evaluation
from tests.support import run_sql, table, collect_sorted_tuples

SCORES_SCHEMA = "task string, y_prob double, label int"


def log_odds(risks):
    clipped = np.clip(np.asarray(risks, float), 0.000001, 0.999999)
    return np.log(clipped / (1 - clipped))


def fit_reference_logistic(risks, labels):
    """Fit intercept and slope on raw rows with damped Newton steps. Return None if the classes do not overlap."""
    x, y = log_odds(risks), np.asarray(labels) == 1
    if y.all() or not y.any() or x[y].min() >= x[~y].max() or x[~y].min() >= x[y].max():
        return None
    design = np.column_stack([np.ones_like(x), x])
    coefficients = np.zeros(2)
    for _ in range(400):
        fitted = (1 + np.tanh(design @ coefficients / 2)) / 2
        coefficients += 0.5 * np.linalg.solve(
            design.T * (fitted * (1 - fitted)) @ design, design.T @ (y - fitted)
        )
    return coefficients


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_calibration_coefficients_match_reference_fit(spark, folder):
    groups = (
        run_sql("FROM risk_scores WHERE split = 'test'", folder)
        .to_pandas()
        .groupby(["site", "task"])
    )
    fits = evaluation.calibration_slope(spark, folder).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        rows = groups.get_group((fit.site, fit.task))
        expected = fit_reference_logistic(rows.y_prob, rows.label)
        assert fit.n == len(rows)
        assert [fit.intercept, fit.slope] == (
            [None, None] if expected is None else pytest.approx(expected, abs=1e-8)
        )


def test_logistic_fit_requires_overlapping_classes(spark):
    nearly_separable_rows = (
        [(0.001 * step, 0) for step in range(1, 500)]
        + [(0.4989, 1)]
        + [(0.5 + 0.01 * step, 1) for step in range(40)]
    )
    groups = {
        "one class": [(0.1, 0), (0.9, None)],
        "constant": [(0.3, 0), (0.3, 1)],
        "separated": [(0.1, 0), (0.9, 1)],
        "touching": [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        "barely overlapping": nearly_separable_rows,
        "rare": [(0.0, 0)] * 3000 + [(1.0, 1), (1.0, 1), (1.0, 0), (0.5, 1)],
    }
    scores_df = table(
        spark,
        SCORES_SCHEMA,
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    fits = (
        fit_logistic_calibration(score_histogram(scores_df, ["task"]), ["task"])
        .dropna()
        .collect()
    )
    assert {fit.task: [fit.intercept, fit.slope] for fit in fits} == {
        name: pytest.approx(fit_reference_logistic(*zip(*groups[name])), rel=1e-9)
        for name in ("barely overlapping", "rare")
    }


def test_logistic_recalibration_uses_train_coefficients(spark, folder):
    train = run_sql("FROM risk_scores WHERE split = 'train'", folder).to_pandas()
    for task, rows in (
        evaluation.recalibrate_logistic(spark, folder).toPandas().groupby("task")
    ):
        coefficients = fit_reference_logistic(
            train.y_prob[train.task == task], train.label[train.task == task]
        )
        expected = (
            rows.y_prob
            if coefficients is None
            else 1
            / (1 + np.exp(-coefficients[0] - coefficients[1] * log_odds(rows.y_prob)))
        )
        assert (rows.fitted == (coefficients is not None)).all()
        np.testing.assert_allclose(rows.calibrated, expected, atol=1e-10)


def predict_reference_isotonic(risks, labels, risk):
    """Return the isotonic regression prediction at `risk`, using the max-min formula over ranges of distinct scores."""
    distinct_risks, group_ids = np.unique(risks, return_inverse=True)
    cum_counts, cum_positives = (
        np.r_[0, np.bincount(group_ids, weights).cumsum()]
        for weights in (None, labels == 1)
    )
    split_index = max(np.searchsorted(distinct_risks, risk, side="right") - 1, 0) + 1
    means = (cum_positives[None, split_index:] - cum_positives[:split_index, None]) / (
        cum_counts[None, split_index:] - cum_counts[:split_index, None]
    )
    return means.min(axis=1).max()


def test_isotonic_recalibration_matches_max_min_formula(spark, setting, folder):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores = run_sql("FROM risk_scores", folder).to_pandas()
    train_by_task = dict(list(scores[scores.split == "train"].groupby("task")))
    rows = evaluation.recalibrate_isotonic(spark, folder).collect()
    assert len(rows) == (scores.split == "test").sum()
    expected = [
        predict_reference_isotonic(
            train_by_task[row.task].y_prob, train_by_task[row.task].label, row.y_prob
        )
        for row in rows
    ]
    assert [row.calibrated for row in rows] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("recalibrate", [recalibrate_logistic, recalibrate_isotonic])
def test_empty_training_set_leaves_scores_unchanged(spark, recalibrate):
    scores_df = table(spark, SCORES_SCHEMA, [("t", 0.0, 1), ("t", 0.4, 0)])
    assert collect_sorted_tuples(
        recalibrate(scores_df.limit(0), scores_df), "calibrated"
    ) == [(0.0,), (0.4,)]
