"""Stage 4: fit one model per task at the training site, or apply pretrained models at a validation site."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.labels import TEST, TRAIN, in_split
from staycast.operators.boosting import (
    MAX_MODELS,
    ClassBalance,
    compute_class_balances,
    fit_task_models,
    score,
)
from staycast.operators.cohorts import filter_cohort_scope
from staycast.operators.joins import join_wide, union_all
from staycast.operators.metrics import auroc
from staycast.operators.tuning import Search, SearchResult, TuningRows, tune_trees
from staycast.operators.vectors import Vocabulary, assemble_vectors
from staycast.plans.privacy import check_no_identifiers
from staycast.plans.reports import write_reports
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.bundles import Bundle, BundleFolder, read_vocabulary
from staycast.sources.layout import Workspace
from staycast.sources.schemas import PREDICTIONS
from staycast.sources.scratch import collect_bounded, create_small_table, stage_table
from staycast.sources.stores import (
    get_count_store,
    get_index_store,
    load_task_definitions,
    get_prediction_store,
    read_cohorts,
)
from staycast.sources.trials import TrialFolder
from staycast.trees.settings import TreeParams

log = logging.getLogger(__name__)

# Cohort columns passed through to each prediction in addition to its key.
ROW_COLUMNS = ("hospitalization_id", STAY_ID, "split", "label")


def materialize_model_input(
    labelled_counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Materialize all feature vectors once, partitioned by task so that each fit reads only its own partition."""
    return stage_table(
        assemble_vectors(labelled_counts, vocabulary), partition_by=["task"]
    )


def _load_model_input(
    workspace: Workspace,
    cohort: DataFrame,
    tasks: Sequence[str],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Build feature vectors for the tasks' cohort rows. The stored counts must have been computed for exactly these."""
    cohort = cohort.filter(F.col("task").isin(list(tasks)))
    counts = get_count_store(cohort.sparkSession, workspace).load(cohort, tasks)
    cohort_rows = cohort.select(*PREDICTION_KEYS, *ROW_COLUMNS, *vocabulary.extras)
    return materialize_model_input(
        join_wide(cohort_rows, counts, PREDICTION_KEYS), vocabulary
    )


def describe_fit(
    params: TreeParams, balance: ClassBalance, search_result: SearchResult | None = None
) -> dict:
    """Return the metadata saved with a fit: tree parameters, class weight and, if tuned, the cross-validation score."""
    tuning = (
        {"cv_auroc": search_result.cv_auroc, "n_folds": search_result.n_folds}
        if search_result
        else {}
    )
    return {**asdict(params), "positive_weight": balance.positive_weight, **tuning}


def _union_predictions(
    spark: SparkSession, predictions: Iterable[DataFrame]
) -> DataFrame:
    return union_all([create_small_table(spark, [], PREDICTIONS.schema), *predictions])


def fit_and_score(
    vectors: DataFrame,
    vocabulary: Vocabulary,
    bundles: BundleFolder,
    params: TreeParams = TreeParams(),
    tuned: Mapping[str, SearchResult] | None = None,
) -> DataFrame:
    """Fit a model on each task's train split, save the bundles, and score both splits with the reloaded bundles.

    Tasks missing from ``tuned`` use ``params``. If a task's train split lacks a class, no bundle is saved and every
    row is scored with the base rate.
    """
    spark, tuned = vectors.sparkSession, tuned or {}
    split_balances = compute_class_balances(vectors, ["task", "split"])
    balances = {
        task: split_balances.get((task, TRAIN), ClassBalance())
        for task, _ in sorted(split_balances)
    }
    params_by_task = {
        task: tuned[task].params if task in tuned else params for task in balances
    }
    models = fit_task_models(
        vectors.filter(in_split(TRAIN)), vocabulary.width, balances, params_by_task
    )

    def save_and_score(task: str) -> DataFrame:
        task_vectors = vectors.filter(F.col("task") == task)
        if task not in models:
            log.warning(
                "%s lacks a class or columns to learn from, so it gets its base rate and no model",
                task,
            )
            bundles.withdraw(task)
            return score(task_vectors, None, balances[task].base_rate)
        fit_metadata = describe_fit(
            params_by_task[task], balances[task], tuned.get(task)
        )
        bundles.save(task, Bundle(models[task], vocabulary), fit_metadata)
        return score(task_vectors, bundles.load(task).model)

    return _union_predictions(
        spark,
        run_concurrently(spark, [partial(save_and_score, task) for task in balances]),
    )


def _record_aurocs(workspace: Workspace, predictions: DataFrame) -> None:
    """Log the row-level AUROC of each scored split and save it to the private folder."""
    auroc_rows = sorted(
        collect_bounded(
            auroc(predictions, ["task", "split"]), MAX_MODELS, "scored splits"
        )
    )
    for row in auroc_rows:
        log.info(
            "%s, %s split: AUROC %s on %d rows",
            row.task,
            row.split,
            row.auroc and round(row.auroc, 4),
            row.n,
        )
    files.write_json(
        predictions.sparkSession,
        workspace.split_aurocs,
        [row.asDict() for row in auroc_rows],
    )


def _publish_results(
    workspace: Workspace,
    predictions: DataFrame,
    cohort: DataFrame,
    task_names: list[str],
    report: bool,
) -> DataFrame:
    """Write predictions to the private folder and reports to the upload folder; check shared files for identifiers."""
    spark = cohort.sparkSession
    store = get_prediction_store(spark, workspace)
    store.write(predictions, task_names)
    stored_df = store.read(task_names)
    _record_aurocs(workspace, stored_df)
    task_defs = load_task_definitions(spark, workspace, task_names)
    if report and task_defs:
        write_reports(
            stored_df.withColumn("site", F.lit(workspace.site)),
            cohort,
            {workspace.site: workspace},
            task_defs,
        )
    index = get_index_store(spark, workspace)
    check_no_identifiers(
        [workspace.upload, workspace.models],
        cohort,
        *([index.read()] if index.is_finished() else [])
    )
    return stored_df


def train(
    spark: SparkSession,
    workspace: Workspace,
    tasks: str | Iterable[str] | None = None,
    vocabulary_path: str | None = None,
    params: TreeParams = TreeParams(),
    search: Search | None = Search(),
    report: bool = True,
    resume: bool = False,
) -> DataFrame:
    """Tune and fit the given tasks (all by default) on stored full-cohort counts, and return the stored predictions.

    If ``search`` is None, every task is fitted with ``params``. Test labels are never used for tuning or fitting.
    Completed trials are saved to the private folder. ``resume`` continues an interrupted search from them, and fails
    if they were run with different rows or settings; without it, the trials are rerun.
    """
    vocabulary = read_vocabulary(spark, vocabulary_path or workspace.vocabulary)
    cohort, task_names = read_cohorts(spark, workspace, tasks)
    vectors = _load_model_input(workspace, cohort, task_names, vocabulary)
    search_results = None
    if search:
        tuning_rows = TuningRows.of(
            vectors.filter(in_split(TRAIN)), vocabulary.width, search
        )
        search_results = tune_trees(
            tuning_rows, search, params, TrialFolder(spark, workspace.trials), resume
        )
    predictions = fit_and_score(
        vectors,
        vocabulary,
        BundleFolder(spark, workspace.models),
        params,
        search_results,
    )
    return _publish_results(workspace, predictions, cohort, task_names, report)


def infer(
    spark: SparkSession,
    workspace: Workspace,
    models_dir: str,
    tasks: str | Iterable[str] | None = None,
    report: bool = True,
) -> DataFrame:
    """Score the test split with pretrained bundles, each using its own vocabulary, and return the stored predictions.

    Tasks without a bundle are skipped. The stored counts must have been computed for exactly the test rows.
    """
    full_cohort, task_names = read_cohorts(spark, workspace, tasks)
    test_cohort = filter_cohort_scope(full_cohort, holdout_only=True)
    bundles = run_concurrently(
        spark,
        [partial(BundleFolder(spark, models_dir).load, task) for task in task_names],
    )
    models_by_vocabulary: dict[Vocabulary, dict] = {}
    for task, bundle in zip(task_names, bundles):
        if bundle is None:
            log.warning("no bundle for %s in %s, so it is skipped", task, models_dir)
        else:
            models_by_vocabulary.setdefault(bundle.vocabulary, {})[task] = bundle.model

    predictions = {}
    for vocabulary, models in models_by_vocabulary.items():
        vectors = _load_model_input(workspace, test_cohort, list(models), vocabulary)
        predictions |= {
            task: score(vectors.filter(F.col("task") == task), model)
            for task, model in models.items()
        }
    return _publish_results(
        workspace,
        _union_predictions(spark, predictions.values()),
        full_cohort,
        sorted(predictions),
        report,
    )


def training_summary(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Summarize each trained task from its saved outputs: row counts, feature matrix size, model status and AUROCs."""
    store = get_prediction_store(spark, workspace)
    bundles = BundleFolder(spark, workspace.models)
    task_names = store.tasks()
    counts = get_count_store(spark, workspace).counts.read(task_names)
    cell_counts = counts.groupBy("task").agg(
        F.sum(F.size("counts")).alias("stored_cells")
    )

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(F.when(in_split(split), F.col(metric)))

    summary = (
        auroc(store.read(task_names), ["task", "split"])
        .join(cell_counts, "task", "left")
        .groupBy("task")
        .agg(
            get_split_metric(TRAIN, "n").alias("n_train"),
            get_split_metric(TEST, "n").alias("n_test"),
            get_split_metric(TRAIN, "positives").alias("train_positives"),
            F.lit(read_vocabulary(spark, workspace.vocabulary).width).alias("width"),
            F.max("stored_cells").alias("stored_cells"),
            F.col("task")
            .isin([task for task in task_names if bundles.has(task)])
            .alias("model_saved"),
            get_split_metric(TRAIN, "auroc").alias("train_auroc"),
            get_split_metric(TEST, "auroc").alias("test_auroc"),
        )
    )
    return summary.fillna(0, ["n_train", "n_test", "train_positives", "stored_cells"])
