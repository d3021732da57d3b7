"""Stage 3: compute point-in-time event counts per prediction, and build the vocabulary that defines model features."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.operators.codes import (
    code_registry,
    tally_events,
    infer_code_types,
    infer_code_types_by_group,
)
from staycast.operators.cohorts import filter_cohort_scope
from staycast.operators.counts import (
    explode_counts,
    point_in_time_counts,
    sum_count_maps,
)
from staycast.operators.events import filter_cohort_events
from staycast.operators.joins import broadcast_if_small, join_skewed
from staycast.operators.vectors import Vocabulary
from staycast.session import run_concurrently
from staycast.sources.bundles import read_vocabulary, write_vocabulary
from staycast.sources.layout import Workspace
from staycast.sources.schemas import COUNTS
from staycast.sources.scratch import checkpoint_table
from staycast.sources.stores import (
    validate_event_coverage,
    get_count_store,
    get_event_store,
    read_cohorts,
    read_events,
)
from staycast.sources.upserts import UpsertTable

log = logging.getLogger(__name__)


def _write_registries(
    codes: DataFrame, catalog: DataFrame, by: Sequence[str], paths: Mapping[tuple, str]
) -> None:
    """Write the registry for each group of typed codes to its path, even if it is empty."""
    registry = checkpoint_table(code_registry(codes, catalog, by))

    def write_group(group_key: tuple) -> None:
        group_df = registry.filter(F.array(*by) == F.lit(list(group_key))).drop(*by)
        group_df.write.mode("overwrite").parquet(paths[group_key])

    run_concurrently(
        codes.sparkSession, [partial(write_group, group_key) for group_key in paths]
    )


def write_site_registries(
    events: DataFrame,
    cohort: DataFrame,
    catalog: DataFrame,
    paths: Mapping[tuple[str, str], str],
) -> None:
    """Write the code registry for each ``site`` and ``task`` in a cohort to its path, in one pass over the events."""
    codes = infer_code_types_by_group(
        events, cohort.withColumn("owner", F.struct("site", "task")), "owner"
    )
    _write_registries(codes.select("*", "owner.*"), catalog, ["site", "task"], paths)


def featurize(
    spark: SparkSession,
    workspace: Workspace,
    catalog: DataFrame | None = None,
    tasks: str | Iterable[str] | None = None,
    holdout_only: bool = False,
) -> DataFrame:
    """Write point-in-time counts for the given tasks (all by default), and return the stored counts.

    The counts are vocabulary-independent, so any model can use them. If ``catalog`` is given, each task's raw code
    registry is also written to the upload folder. Fails if the event store does not cover all of the cohort's stays.
    """
    events = read_events(spark, workspace)
    cohort, task_names = read_cohorts(spark, workspace, tasks)
    if holdout_only:
        cohort = filter_cohort_scope(cohort, holdout_only)
        events = filter_cohort_events(events, cohort, reread=True)
    validate_event_coverage(workspace, cohort)

    codes, stay_sizes = tally_events(
        events if catalog is not None else events.drop("text_value"), cohort
    )
    store = get_count_store(spark, workspace)
    short_stays = (
        None
        if workspace.events_from
        else get_event_store(spark, workspace).short_stays()
    )
    count_fn = partial(
        point_in_time_counts,
        events,
        cohort,
        codes,
        stay_sizes=stay_sizes,
        short_stays=short_stays,
    )
    write_jobs = [lambda: store.save(count_fn(), codes, cohort, task_names)]
    if catalog is not None:
        paths = {(task,): workspace.code_registry(task) for task in task_names}
        write_jobs.append(partial(_write_registries, codes, catalog, ["task"], paths))
    run_concurrently(spark, write_jobs)
    log.info("wrote the counts of %s to %s", task_names, store.path)
    return store.counts.read(task_names)


def build_vocabulary(
    spark: SparkSession, workspace: Workspace, path: str | None = None
) -> Vocabulary:
    """Write the sorted feature vocabulary of the full event store, by default to the models folder, and read it back.

    Only the training site runs this. All other sites use the vocabulary distributed with the models.
    """
    path = path or workspace.vocabulary
    write_vocabulary(
        spark,
        path,
        Vocabulary.observed(infer_code_types(read_events(spark, workspace))),
    )
    return read_vocabulary(spark, path)


def running_counts(spark: SparkSession, path: str) -> UpsertTable:
    """Return an upsert table of incrementally updated counts. Counts are additive, so arrival order does not matter."""
    return UpsertTable(
        spark,
        path,
        COUNTS.schema,
        PREDICTION_KEYS,
        merge=[sum_count_maps()],
        wide_rows=True,
    )


def merge_events(
    table: UpsertTable,
    batch: int,
    events: DataFrame,
    cohort: DataFrame,
    code_map: DataFrame,
) -> bool:
    """Upsert a numbered batch of events into the counts of every later prediction, skipping batches already applied.

    Only predictions for stays in the batch are processed. The code map must not change between batches.
    """
    if table.has(batch):
        return False
    batch_cohort = join_skewed(
        cohort,
        broadcast_if_small(events.select(STAY_ID).distinct()),
        STAY_ID,
        "left_semi",
    )
    return table.upsert(
        batch,
        point_in_time_counts(events, batch_cohort, code_map).filter("size(counts) > 0"),
    )


def get_changed_counts(table: UpsertTable, batch: int) -> DataFrame:
    """Return the feature counts a batch ``inserted`` or ``updated``, with old (``n_before``) and new (``n``) values."""
    previous_counts = table.read(up_to=batch - 1).withColumnRenamed("counts", "before")
    return (
        explode_counts(
            join_skewed(
                table.batch_rows(batch), previous_counts, PREDICTION_KEYS, "left"
            )
        )
        .withColumn("n_before", F.expr("coalesce(try_element_at(before, feature), 0)"))
        .selectExpr(
            *PREDICTION_KEYS,
            "feature",
            "n_before",
            "n_before + n AS n",
            "IF(n_before = 0, 'inserted', 'updated') AS action"
        )
    )
