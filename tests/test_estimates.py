"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from staycast.columns import STAY_ID
from staycast.operators.bootstrap import auroc_gain, bootstrap_intervals
from staycast.operators.codes import code_profile
from staycast.operators.stays import lead_time, risk_trajectory_intervals
from staycast.queries import evaluation, events
from tests.support import at_hour, pairwise_auroc, run_sql, table, collect_sorted_tuples

METRICS = ["auroc", "auprc", "brier"]


def compute_weighted_metrics(
    scores: pd.DataFrame, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute AUROC, AUPRC and Brier score for each row of ``weights``, which holds one weight per prediction."""
    risk = scores.y_prob.to_numpy()
    is_positive = (scores.label == 1).to_numpy()
    desc_order = np.argsort(-risk)
    tie_starts = np.flatnonzero(np.r_[True, np.diff(risk[desc_order]) != 0])
    pos, neg = (
        np.add.reduceat((weights * mask)[:, desc_order], tie_starts, axis=1)
        for mask in (is_positive, ~is_positive)
    )
    true_positives = pos.cumsum(1)
    predicted_positives = (pos + neg).cumsum(1)
    return {
        "auroc": (neg * (true_positives - pos / 2)).sum(1) / pos.sum(1) / neg.sum(1),
        "auprc": (pos * true_positives / np.maximum(predicted_positives, 1)).sum(1)
        / pos.sum(1),
        "brier": weights @ (risk - is_positive) ** 2 / weights.sum(1),
    }


def assert_matches_stay_bootstrap(intervals, scores):
    stay_indices, stay_ids = pd.factorize(scores[STAY_ID])
    draws = np.random.default_rng(0).multinomial(
        len(stay_ids), np.full(len(stay_ids), 1 / len(stay_ids)), size=2000
    )
    exact = compute_weighted_metrics(scores, np.ones((1, len(scores))))
    resampled = compute_weighted_metrics(scores, draws[:, stay_indices])
    assert sorted(interval.metric for interval in intervals) == sorted(METRICS)
    for interval in intervals:
        bounds = np.percentile(resampled[interval.metric], [2.5, 97.5])
        assert interval.estimate == pytest.approx(exact[interval.metric][0])
        assert [interval.ci_low, interval.ci_high] == pytest.approx(
            bounds, abs=(bounds[1] - bounds[0]) / 4
        )


def test_bootstrap_intervals_match_stay_level_resampling(spark, medium_dir):
    intervals = evaluation.bootstrap_ci(spark, medium_dir).collect()
    for task, task_scores in (
        run_sql("FROM risk_scores WHERE split = 'test'", medium_dir)
        .to_pandas()
        .groupby("task")
    ):
        assert_matches_stay_bootstrap(
            [interval for interval in intervals if interval.task == task], task_scores
        )


def test_intervals_with_many_positives_match_resampling_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(1)
    stay_ids = rng.integers(0, 1500, 6000)
    labels = (stay_ids % 3 == 0).astype("int32")
    risk = 1 / (
        1
        + np.exp(
            2
            - 3 * labels
            - rng.normal(size=1500)[stay_ids]
            - 0.3 * rng.normal(size=6000)
        )
    )
    scores_pdf = pd.DataFrame(
        {"task": "t", STAY_ID: stay_ids.astype(str), "label": labels, "y_prob": risk}
    )
    scores_df = table(
        spark,
        f"task string, {STAY_ID} string, label int, y_prob double",
        scores_pdf.itertuples(index=False),
    )
    intervals = (
        bootstrap_intervals(scores_df, ["task"], METRICS).sort("metric").collect()
    )
    assert_matches_stay_bootstrap(intervals, scores_pdf)
    repartitioned = (
        bootstrap_intervals(scores_df.repartition(3), ["task"], METRICS)
        .sort("metric")
        .collect()
    )
    np.testing.assert_allclose(
        [row[2:] for row in repartitioned], [row[2:] for row in intervals], rtol=1e-12
    )


def test_auroc_interval_is_accurate_with_only_three_misranked_stays(spark):
    n = 20_000
    scores_df = spark.range(2 * n).selectExpr(
        "'t' AS task",
        f"string(id) AS {STAY_ID}",
        f"int(id < 3 OR id >= {n + 3}) AS label",
        f"id / {20 * n} AS y_prob",
    )
    [interval] = bootstrap_intervals(scores_df, ["task"], ["auroc"]).collect()
    # Each draw of a misranked stay lowers the AUROC by 1 / n, and the interval covers 0 to 7 such draws.
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        [1 - 7 / n, 1], abs=7 / n / 4
    )


def test_auroc_gain_interval_matches_paired_bootstrap(spark):
    rng = np.random.default_rng(2)
    stay_ids = rng.integers(0, 300, 900)
    labels = (stay_ids % 3 == 0).astype("int32")
    shared_signal = labels + rng.normal(size=300)[stay_ids]
    old_probs, new_probs = (
        1 / (1 + np.exp(-shared_signal - noise * rng.normal(size=900)))
        for noise in (1.0, 0.3)
    )
    rows = zip(
        ["t"] * 900, stay_ids.astype(str), labels, old_probs, new_probs, old_probs / 2
    )
    paired_df = table(
        spark,
        f"task string, {STAY_ID} string, label int, old double, new double, halved double",
        rows,
    )

    weights = rng.multinomial(300, np.full(300, 1 / 300), size=2000)[:, stay_ids]
    old_metrics, new_metrics = (
        compute_weighted_metrics(
            pd.DataFrame({"label": labels, "y_prob": probs}), weights
        )
        for probs in (old_probs, new_probs)
    )
    bounds = np.percentile(new_metrics["auroc"] - old_metrics["auroc"], [2.5, 97.5])
    [result] = auroc_gain(paired_df, ["task"], "old", "new").collect()
    assert result.gain == pytest.approx(
        pairwise_auroc(labels, new_probs) - pairwise_auroc(labels, old_probs)
    )
    assert [result.gain_low, result.gain_high] == pytest.approx(
        bounds, abs=(bounds[1] - bounds[0]) / 4
    )
    assert collect_sorted_tuples(
        auroc_gain(paired_df, ["task"], "old", "halved"),
        "gain",
        "gain_low",
        "gain_high",
    ) == [(0, 0, 0)]


def test_undefined_metric_has_null_interval(spark):
    scores_df = table(
        spark,
        f"task string, {STAY_ID} string, label int, y_prob double",
        [("t", "a", None, 0.5), ("t", "b", 0, 0.5)],
    )
    assert collect_sorted_tuples(bootstrap_intervals(scores_df, ["task"], METRICS)) == [
        ("t", "auprc", None, None, None),
        ("t", "auroc", None, None, None),
        ("t", "brier", 0.25, 0.25, 0.25),
    ]


def test_landmarks_use_normal_and_wilson_intervals(spark):
    risks = [0.9] * 5 + [0.1] * 15
    scores_df = table(
        spark,
        "lead int, ever_positive boolean, y_prob double",
        [(0, True, risk) for risk in risks],
    )
    [result] = risk_trajectory_intervals(scores_df, [], threshold=0.5).collect()
    margin = 1.96 * np.std(risks, ddof=1) / np.sqrt(20)
    assert tuple(result.mean_risk) == pytest.approx(
        (0.3, 0.3 - margin, 0.3 + margin), abs=1e-4
    )
    assert tuple(result.alarm_rate) == pytest.approx((0.25, 0.1119, 0.4687), abs=1e-4)


def test_median_lead_time_interval_matches_bootstrap(spark):
    hours = np.arange(101.0)
    scores_df = table(
        spark,
        f"site string, task string, {STAY_ID} string, label int, y_prob double, prediction_dttm timestamp_ntz",
        [
            ("s", "t", str(lead), 1, 0.9, at_hour(hour))
            for lead in hours
            for hour in (0, lead)
        ],
    )
    [result] = lead_time(scores_df, ["task"], threshold=0.5).collect()
    medians = np.median(
        np.random.default_rng(0).choice(hours, (4000, len(hours))), axis=1
    )
    assert [result.median_low, result.median_high] == pytest.approx(
        np.percentile(medians, [2.5, 97.5]), abs=1
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_auroc_from_site_summaries_approximates_pairwise_auroc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = run_sql("FROM risk_scores WHERE split = 'test'", data_dir).to_pandas()
    estimates = evaluation.approx_auroc(spark, data_dir).collect()
    assert (
        len(estimates)
        == scores.groupby(["task", "site"]).ngroups + scores.task.nunique()
    )
    for estimate in estimates:
        rows = scores[
            (scores.task == estimate.task)
            & ((scores.site == estimate.site) | (estimate.scope == "all"))
        ]
        is_positive = (rows.label == 1).to_numpy()
        risk = rows.y_prob.to_numpy()
        risk_diffs = np.abs(risk[is_positive, None] - risk[None, ~is_positive])
        near_tie_fraction = ((risk_diffs > 0) & (risk_diffs < 0.0001)).sum() / max(
            risk_diffs.size, 1
        )
        assert (estimate.n, estimate.positives) == (len(rows), is_positive.sum())
        assert estimate.auroc == pytest.approx(
            pairwise_auroc(rows.label, risk), abs=near_tie_fraction + 1e-12
        )


def test_code_profiles_are_within_error_bounds(spark, medium_dir):
    events_by_code = (
        run_sql("FROM coded_events", medium_dir).to_pandas().groupby("code")
    )
    profiles = events.approx_code_profile(spark, medium_dir).collect()
    assert len(profiles) == events_by_code.ngroups
    for profile in profiles:
        rows = events_by_code.get_group(profile.code)
        values = np.sort(rows.numeric_value.dropna())
        assert (profile.n_events, profile.n_values) == (len(rows), len(values))
        assert profile.approx_stays == pytest.approx(
            rows[STAY_ID].nunique(), rel=0.1, abs=2
        )
        for probability, estimate in (
            (0.05, profile.p05),
            (0.5, profile.p50),
            (0.95, profile.p95),
        ):
            rank_errors = np.abs(
                np.flatnonzero(values == estimate) + 1 - probability * len(values)
            )
            assert (
                estimate is None
                if not len(values)
                else rank_errors.min() <= 0.01 * len(values) + 1
            )


def test_code_profile_ignores_non_finite_values(spark):
    rows = [
        ("", "c", value)
        for value in (float("nan"), float("inf"), float("-inf"), None, 3.0)
    ]
    assert collect_sorted_tuples(
        code_profile(
            table(spark, f"{STAY_ID} string, code string, numeric_value double", rows)
        )
    ) == [("c", 5, 1, 1, 3.0, 3.0, 3.0)]
