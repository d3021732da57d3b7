import random
from dataclasses import replace
from inspect import signature

import pytest
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators.tuning import Search, TuningRows, learning_curves, tune_trees
from staycast.operators.vectors import Vocabulary
from staycast.plans.models import materialize_model_input
from tests.support import table

VOCABULARY = Vocabulary(("noise", "left", "right"))
SHORT_SEARCH = Search(n_trials=5, trees=(3, 9), trials_at_once=2)
TUNED_HYPERPARAMETERS = (
    "trees",
    "max_depth",
    "learning_rate",
    "row_share",
    "column_share",
    "min_leaf_weight",
    "l1_penalty",
    "l2_penalty",
)


@pytest.fixture(scope="module")
def vectors(spark):
    """Build synthetic model input. Task ``planted`` is positive when two features are high, with 3% label noise."""
    rng, rows = random.Random(0), []
    for i in range(600):
        counts = {
            name: count for name in VOCABULARY.features if (count := rng.randrange(6))
        }
        has_signal = counts.get("left", 0) > 3 and counts.get("right", 0) > 2
        label = 1 if has_signal != (rng.random() < 0.03) else rng.choice([0, None])
        rows.append(
            (
                "planted",
                f"p{i}",
                f"s{i // 4}",
                "train" if i < 400 else "test",
                label,
                counts,
            )
        )
    rows += [
        ("all positive", f"p{n}", "s", "train" if n else "test", int(n > 0), {})
        for n in range(4)
    ]
    rows += [("one positive", f"p{n}", "s", "train", int(n == 0), {}) for n in range(4)]
    rows += [("never trained", "p", "s", "test", 1, {})]
    schema = f"task string, prediction_id string, {STAY_ID} string, split string, label int, counts map<string, bigint>"
    features_df = table(spark, schema, rows).withColumns(
        {"hospitalization_id": F.col(STAY_ID), "age_at_admission": F.lit(50)}
    )
    return materialize_model_input(features_df, VOCABULARY)


def test_every_trial_samples_tree_count_and_depth_from_full_ranges():
    for candidates in zip(*(Search(seed=seed).candidates() for seed in range(200))):
        assert {params.max_depth for params in candidates} == set(range(3, 11))
        assert (
            min(params.trees for params in candidates) < 150
            and max(params.trees for params in candidates) > 550
        )


@pytest.mark.parametrize("keep_stays_whole", [False, True])
def test_search_selects_depth_that_captures_feature_interaction(
    vectors, keep_stays_whole
):
    search = Search(
        n_trials=6,
        trees=(1, 1),
        max_depth=(1, 2),
        column_share=(1, 1),
        max_rows=300,
        max_folds=3,
        keep_stays_whole=keep_stays_whole,
    )
    assert {params.max_depth for params in search.candidates()} == {1, 2}
    train_rows = TuningRows.of(
        vectors.where("split = 'train'"), VOCABULARY.width, search
    )
    [(task, result)] = tune_trees(train_rows, search).items()
    assert (task, result.params.max_depth, result.n_folds, result.balance.rows) == (
        "planted",
        2,
        3,
        300,
    )
    assert 0.85 < result.cv_auroc < 1


@pytest.fixture(scope="module")
def tuning_rows(vectors):
    return TuningRows.of(vectors.where("split = 'train'"), VOCABULARY.width)


def test_trial_is_scored_at_best_boosting_round(tuning_rows):
    search = Search(
        n_trials=1, trees=(80, 80), learning_rate=(0.3, 0.3), min_leaf_weight=(1, 1)
    )
    trial = tune_trees(tuning_rows, search)["planted"].best
    curves = learning_curves(tuning_rows, trial.params).toPandas()
    mean_aurocs = curves.groupby("round").fold_auroc.mean()
    assert len(curves) == 5 * 80 and curves.groupby("fold").n.first().sum() == 400
    assert trial.best_round == mean_aurocs.idxmax() == curves.best_round.min() < 80
    assert trial.cv_auroc == pytest.approx(mean_aurocs.max()) == curves.cv_auroc.max()
