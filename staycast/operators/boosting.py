"""Per-task training and scoring of class-weighted risk models, with a base-rate fallback when none can be fitted."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.labels import TRAIN, in_split, is_positive, predicted_class
from staycast.operators.joins import broadcast_if_small, join_skewed
from staycast.operators.summaries import class_sizes
from staycast.sources.scratch import collect_bounded
from staycast.trees.forest import Forest
from staycast.trees.settings import Fit, TreeParams
from staycast.trees.training import fit_forests

MAX_MODELS = 100_000


@dataclass(frozen=True)
class ClassBalance:
    """The number of training rows in each class."""

    positives: int = 0
    negatives: int = 0

    def __add__(self, other: "ClassBalance") -> "ClassBalance":
        return ClassBalance(
            self.positives + other.positives, self.negatives + other.negatives
        )

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def rarer_class(self) -> int:
        """The row count of the minority class. No model can be fitted if it is zero."""
        return min(self.positives, self.negatives)

    @property
    def positive_weight(self) -> float:
        """The weight for positive rows that gives both classes the same total weight."""
        return self.negatives / self.positives if self.positives else 1.0

    @property
    def base_rate(self) -> float:
        return self.positives / self.rows if self.rows else 0.0


def compute_class_balances(
    df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, ClassBalance]:
    """Return the class balance of each group to be modelled, keyed by its ``group_cols`` values."""
    class_counts = collect_bounded(
        class_sizes(df, group_cols), MAX_MODELS, "models to fit"
    )
    return {
        row[: len(group_cols)]: ClassBalance(row.positives, row.negatives)
        for row in class_counts
    }


def fit_task_models(
    vectors: DataFrame,
    n_features: int,
    balances: Mapping[str, ClassBalance],
    params: Mapping[str, TreeParams],
) -> dict[str, Forest]:
    """Fit a forest on all rows of each task, with class weights from ``balances``. Tasks share passes over the data.

    Tasks missing a class are skipped. No models are fitted if there are no features.
    """
    fits = [
        Fit(task, params[task], balance.positive_weight)
        for task, balance in balances.items()
        if balance.rarer_class and n_features
    ]
    return {
        fit.task: forest
        for fit, forest in zip(fits, fit_forests(vectors, fits, n_features))
    }


def score(
    vectors: DataFrame, model: Forest | None, base_rate: float = 0.0
) -> DataFrame:
    """Replace ``features`` with the risk ``y_prob`` and class ``y_pred``, using the base rate if there is no model."""
    risk = F.lit(base_rate) if model is None else model.risk("features")
    return (
        vectors.withColumn("y_prob", risk)
        .drop("features")
        .withColumn("y_pred", predicted_class())
    )


def base_rate_fallback(cohort: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows of groups that cannot be fitted, with the ``reason`` and a constant base-rate prediction."""
    is_train = in_split(TRAIN)
    fallback_groups = (
        cohort.groupBy(*group_cols)
        .agg(
            F.count_if(is_train).alias("n"),
            F.count_if(is_train & is_positive()).alias("positives"),
        )
        .filter("positives IN (0, n)")
        .selectExpr(
            *group_cols,
            "IF(n = 0, 'no_train_rows', 'one_class') AS reason",
            "coalesce(try_divide(positives, n), 0) AS y_prob",
        )
    )
    return join_skewed(
        cohort, broadcast_if_small(fallback_groups), group_cols
    ).withColumn("y_pred", predicted_class())
