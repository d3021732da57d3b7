"""Fairness metrics that compare model performance across demographic subgroups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.disclosure import is_shareable
from staycast.functions.text import normalize_text
from staycast.operators.metrics import apply_threshold, compute_metrics, score_curve
from staycast.tasks import ABOVE

# Every site reports the same subgroups so that results are comparable. Other values are not assigned a subgroup.
SUBGROUPS = {
    "sex": ("female", "male"),
    "race": ("white", "black", "asian", "indigenous", "pacific islander", "other"),
    "ethnicity": ("hispanic", "non-hispanic"),
}

# Exclusive upper bound of each age band.
AGE_BANDS = {"under_45": 45, "45_to_64": 65, "65_to_79": 80, "80_plus": float("inf")}

FAIRNESS_METRICS = ("auroc", "alarm_rate", "tpr", "fpr", "ppv")


def explode_subgroups(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot demographics to ``attribute`` and ``subgroup`` rows, dropping values that match no subgroup."""
    age_band = F.coalesce(
        *[
            F.when(F.col("age_at_admission") < upper, name)
            for name, upper in AGE_BANDS.items()
        ]
    )
    normalized = df.select(
        *keep_cols,
        age_band.alias("age"),
        *[normalize_text(f"{name}_category").alias(name) for name in SUBGROUPS],
    )
    subgroups = normalized.withColumns(
        {
            name: F.when(F.col(name).isin(*allowed), F.col(name))
            for name, allowed in SUBGROUPS.items()
        }
    )
    return subgroups.unpivot(
        list(keep_cols), [*SUBGROUPS, "age"], "attribute", "subgroup"
    ).dropna(subset="subgroup")


def subgroup_metrics(
    scores: DataFrame,
    by: Sequence[str],
    threshold: Column | float,
    direction: Column | str = ABOVE,
    metric_names: Sequence[str] = FAIRNESS_METRICS,
) -> DataFrame:
    """Compute metrics per group and subgroup from scores with demographic columns. Small subgroups are suppressed."""
    group_cols = [*by, "attribute", "subgroup"]
    curve = score_curve(explode_subgroups(scores, [*by, "y_prob", "label"]), group_cols)
    return compute_metrics(
        apply_threshold(curve, threshold, direction), group_cols, ["n", *metric_names]
    ).filter(is_shareable())


def parity_gaps(subgroups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the minimum, maximum and ``gap`` across subgroups for each group, attribute and metric."""
    return (
        subgroups.unpivot([*by, "attribute"], list(FAIRNESS_METRICS), "metric", "value")
        .groupBy(*by, "attribute", "metric")
        .agg(
            F.count("value").alias("n_subgroups"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr(
                "IF(count(value) > 1, round(max(value) - min(value), 10), NULL) AS gap"
            ),
        )
    )
