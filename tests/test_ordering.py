import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators.ordering import quantile, sorted_ranks, value_distribution
from staycast.queries import cohorts
from tests.support import table, collect_sorted_tuples


def test_ranks_are_exact_when_most_rows_tie_on_first_sort_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (group, max(i, 150), f"id{i * 37 % 200}") for group in "ab" for i in range(200)
    ]
    ranked_df = sorted_ranks(
        table(spark, "g string, time int, id string", rows), ["g"], ["time", "id"]
    )
    assert collect_sorted_tuples(
        ranked_df, "g", "time", "id", "rank", "group_size"
    ) == [(*row, index % 200 + 1, 200) for index, row in enumerate(sorted(rows))]


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    values = [
        rng.choice([0.0, -1e12, 1e-9, 45.0, 1e300, rng.gauss(0, 30)])
        for _ in range(300)
    ]
    histogram_df = table(
        spark,
        "g int, value double, weight bigint",
        [(1, *item) for item in Counter(values).items()],
    )
    probabilities = [0.0, 0.21, 0.25, 0.5, 0.613, 1.0]
    actual = (
        value_distribution(histogram_df, ["g"])
        .agg(*map(quantile, probabilities))
        .first()
    )
    assert list(actual) == pytest.approx(np.quantile(values, probabilities).tolist())


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (
            "big",
            f"p{n}",
            f"s{n % 60}",
            1 if n % 60 < 9 and n < 300 else [0, None][n % 2],
        )
        for n in range(1200)
    ]
    data += [("three positives", f"p{n}", f"s{n}", int(n < 3)) for n in range(40)]
    data += [("one class", f"p{n}", "s", 0) for n in range(3)]
    return table(
        spark, f"task string, prediction_id string, {STAY_ID} string, label int", data
    )


def assert_folds_balanced(assignments):
    """Assert that folds are stratified. ``assignments`` holds one (task, label, n_folds, fold) per row or stay."""
    counts = Counter(assignments)
    for task, label, n_folds in {key[:3] for key in counts}:
        class_sizes = [
            sum(
                count for key, count in counts.items() if key[:2] == (task, class_label)
            )
            for class_label in (0, 1)
        ]
        fold_sizes = [counts[task, label, n_folds, fold] for fold in range(n_folds)]
        assert n_folds == max(2, min(5, *class_sizes))
        assert (
            sum(fold_sizes) == class_sizes[label]
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_tuning_sample_size_is_capped_per_task(spark, small_dir):
    grouped = cohorts.tuning_sample(spark, small_dir).groupBy(
        "cap", "task", "sample_size"
    )
    counts = grouped.agg(F.count("*"), F.count_if("sampled")).collect()
    assert len(counts) == 10
    assert all(
        sample_size == n_sampled == min(cap, n_rows)
        for cap, _, sample_size, n_rows, n_sampled in counts
    )
