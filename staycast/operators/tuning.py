"""Random search (Bergstra and Bengio, 2012) for the tree hyperparameters with the best cross-validated AUROC.

Unlike adaptive search, random trials are independent, so fits for all tasks, trials and folds run concurrently on the
cluster. Each fit routes its held-out fold through the trees with its training rows, so it is evaluated after every tree.
"""

import hashlib
import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.hashing import set_hash
from staycast.functions.labels import is_positive
from staycast.operators.boosting import MAX_MODELS, ClassBalance
from staycast.operators.sampling import (
    MAX_FOLDS,
    MAX_TUNING_ROWS,
    grouped_folds,
    mark_sample,
    stratified_folds,
)
from staycast.sources.scratch import (
    checkpoint_table,
    collect_bounded,
    create_small_table,
    stage_table,
)
from staycast.sources.trials import TrialFolder
from staycast.trees.settings import Fit, TreeParams
from staycast.trees.training import BinnedRows


@dataclass(frozen=True)
class Search:
    """Search configuration: number of trials, hyperparameter ranges and cross-validation settings.

    Learning rates and penalties are sampled log-uniformly. Trials are fitted and saved in batches of ``trials_at_once``,
    so an interrupted search loses at most one batch.
    """

    n_trials: int = 30
    trees: tuple[int, int] = (100, 600)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.001, 0.3)
    row_share: tuple[float, float] = (0.5, 1.0)
    column_share: tuple[float, float] = (0.5, 1.0)
    min_leaf_weight: tuple[float, float] = (1.0, 10.0)
    l1_penalty: tuple[float, float] = (0.001, 10.0)
    l2_penalty: tuple[float, float] = (0.001, 10.0)
    max_rows: int = MAX_TUNING_ROWS
    max_folds: int = MAX_FOLDS
    keep_stays_whole: bool = False
    trials_at_once: int = 10
    seed: int = 0

    def __post_init__(self):
        if min(self.n_trials, self.trials_at_once) < 1:
            raise ValueError("a search needs at least one trial")

    def candidates(self, base: TreeParams = TreeParams()) -> list[TreeParams]:
        """Sample each trial's hyperparameters from the full ranges. Raising ``n_trials`` keeps earlier trials the same."""
        rng = random.Random(self.seed)

        def sample_log_uniform(low: float, high: float) -> float:
            return low * math.exp(rng.random() * math.log(high / low))

        return [
            replace(
                base,
                trees=rng.randint(*self.trees),
                max_depth=rng.randint(*self.max_depth),
                learning_rate=sample_log_uniform(*self.learning_rate),
                row_share=rng.uniform(*self.row_share),
                column_share=rng.uniform(*self.column_share),
                min_leaf_weight=rng.uniform(*self.min_leaf_weight),
                l1_penalty=sample_log_uniform(*self.l1_penalty),
                l2_penalty=sample_log_uniform(*self.l2_penalty),
            )
            for _ in range(self.n_trials)
        ]


@dataclass(frozen=True)
class TuningRows:
    """A bounded sample of each task's training rows, assigned to folds and binned once for all trials.

    A task is excluded unless every fold contains both classes, which requires at least two rows (or stays) per class.
    A task's ``digest`` changes if any ID, label, fold or feature value in its sample changes.
    """

    binned: BinnedRows
    folds: Mapping[str, Sequence[ClassBalance]]
    digests: Mapping[str, int]

    @classmethod
    def of(
        cls, vectors: DataFrame, width: int, search: Search = Search()
    ) -> "TuningRows":
        """Sample and assign folds using only keys and labels, so that only the sampled training vectors are moved."""
        keys = vectors.select(*PREDICTION_KEYS, STAY_ID, "label")
        sampled_keys = (
            mark_sample(keys, [search.max_rows], seed=search.seed)
            .filter("sampled")
            .select(*keys.columns)
        )
        assign_folds = grouped_folds if search.keep_stays_whole else stratified_folds
        fold_assignments = assign_folds(
            checkpoint_table(sampled_keys), max_folds=search.max_folds, seed=search.seed
        ).select(*PREDICTION_KEYS, "fold")
        sample = vectors.join(stage_table(fold_assignments), PREDICTION_KEYS).select(
            *PREDICTION_KEYS, STAY_ID, "fold", "label", "features"
        )
        sample = stage_table(sample, partition_by=["task"])

        fold_stats = sample.groupBy("task", "fold").agg(
            F.count_if(is_positive()).alias("positives"),
            F.count_if(~is_positive()).alias("negatives"),
            set_hash(
                "prediction_id", "fold", is_positive(), F.unwrap_udt("features")
            ).alias("digest"),
        )
        folds, digests = {}, {}
        for row in sorted(collect_bounded(fold_stats, MAX_MODELS, "folds")):
            folds.setdefault(row.task, []).append(
                ClassBalance(row.positives, row.negatives)
            )
            digests[row.task] = digests.get(row.task, 0) ^ row.digest
        folds = {
            task: task_folds
            for task, task_folds in folds.items()
            if len(task_folds) > 1 and all(fold.rarer_class for fold in task_folds)
        }
        return cls(
            BinnedRows.of(sample.filter(F.col("task").isin(list(folds))), width),
            folds,
            digests,
        )

    def balance(self, task: str) -> ClassBalance:
        return sum(self.folds[task], ClassBalance())

    def cross_validate(
        self, task_params: Sequence[tuple[str, TreeParams]]
    ) -> list[np.ndarray]:
        """Return an array of held-out AUROC for each (task, params) pair, with a row per fold and a column per round."""
        fits = [
            Fit(task, params, self.balance(task).positive_weight, held_out=fold)
            for task, params in task_params
            for fold in range(len(self.folds[task]))
        ]
        curves = iter(self.binned.held_out_curves(fits))
        return [
            np.array([next(curves) for _ in self.folds[task]])
            for task, _ in task_params
        ]


@dataclass(frozen=True)
class Trial:
    """A completed trial: its hyperparameters, highest mean AUROC, and the earliest round to reach it (``best_round``)."""

    number: int
    params: TreeParams
    best_round: int
    cv_auroc: float
    reused: bool = False


@dataclass(frozen=True)
class SearchResult:
    """A task's trials in order, with the fold count and class balance of its tuning sample."""

    trials: tuple[Trial, ...]
    n_folds: int
    balance: ClassBalance

    @property
    def best(self) -> Trial:
        """The trial with the highest cross-validated AUROC. Ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.cv_auroc)

    @property
    def params(self) -> TreeParams:
        return self.best.params

    @property
    def cv_auroc(self) -> float:
        return self.best.cv_auroc


def _mean_curve(curves: np.ndarray) -> np.ndarray:
    """Average the curves across folds, rounding so that floating-point summation order cannot break ties."""
    return curves.mean(axis=0).round(12)


def _trial_fingerprint(digest: int, search: Search, params: TreeParams) -> str:
    """Hash every input that affects a trial's score. The trial count and batch size are excluded."""
    search_config = asdict(replace(search, n_trials=1, trials_at_once=1))
    return hashlib.sha256(
        json.dumps([digest, search_config, asdict(params)]).encode()
    ).hexdigest()


def tune_trees(
    rows: TuningRows,
    search: Search = Search(),
    base: TreeParams = TreeParams(),
    store: TrialFolder | None = None,
    resume: bool = True,
) -> dict[str, SearchResult]:
    """Run the hyperparameter search for each task, saving completed trials to ``store`` if provided.

    With ``resume``, stored trials are reused instead of refitted, and the result matches an uninterrupted search.
    Stored trials from different rows, labels, ranges or seed are rejected.
    """
    candidates = dict(enumerate(search.candidates(base), 1))
    fingerprints = {
        (task, number): _trial_fingerprint(rows.digests[task], search, params)
        for number, params in candidates.items()
        for task in rows.folds
    }
    trials = {}
    for (task, number), fingerprint in fingerprints.items() if store and resume else ():
        if record := store.read(task, number, fingerprint):
            trials[task, number] = Trial(
                number,
                candidates[number],
                record["best_round"],
                record["cv_auroc"],
                True,
            )

    pending = [key for key in fingerprints if key not in trials]
    batch_size = search.trials_at_once * len(rows.folds)
    while pending:
        batch, pending = pending[:batch_size], pending[batch_size:]
        for (task, number), curves in zip(
            batch, rows.cross_validate([(task, candidates[n]) for task, n in batch])
        ):
            mean_aurocs = _mean_curve(curves)
            metrics = {
                "best_round": int(mean_aurocs.argmax()) + 1,
                "cv_auroc": float(mean_aurocs.max()),
            }
            trials[task, number] = Trial(number, candidates[number], **metrics)
            if store:
                store.write(
                    task,
                    number,
                    fingerprints[task, number],
                    asdict(candidates[number]) | metrics,
                )

    return {
        task: SearchResult(
            tuple(trials[task, number] for number in candidates),
            len(folds),
            rows.balance(task),
        )
        for task, folds in rows.folds.items()
    }


def learning_curves(rows: TuningRows, params: TreeParams = TreeParams()) -> DataFrame:
    """Return the held-out AUROC for each task, ``fold`` and boosting ``round``.

    ``cv_auroc`` is the mean across folds, and ``best_round`` is the earliest round at which the task's mean is highest.
    """
    records = []
    for (task, folds), curves in zip(
        rows.folds.items(), rows.cross_validate([(task, params) for task in rows.folds])
    ):
        mean_aurocs = _mean_curve(curves)
        task_fields = {
            "task": task,
            "n_folds": len(folds),
            "best_round": int(mean_aurocs.argmax()) + 1,
        }
        for (fold, tree_index), auroc in np.ndenumerate(curves):
            fold_fields = {
                "fold": fold,
                "n": folds[fold].rows,
                "positives": folds[fold].positives,
            }
            records.append(
                task_fields
                | fold_fields
                | {
                    "round": tree_index + 1,
                    "fold_auroc": auroc,
                    "cv_auroc": mean_aurocs[tree_index],
                }
            )
    return create_small_table(
        rows.binned.rows.sparkSession,
        records,
        """task string, fold int, round int, n_folds int, n bigint, positives bigint, fold_auroc double,
        cv_auroc double, best_round int""",
    )
