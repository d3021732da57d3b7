"""Stage 1: build labelled cohorts with a leakage-free split, and their descriptive tables, from site source tables."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.disclosure import MASK, WITHHELD
from staycast.operators import cohorts
from staycast.operators.encounters import stitch_encounters
from staycast.operators.joins import (
    broadcast_if_small,
    partitioned_join,
    join_skewed,
    union_all,
)
from staycast.operators.splits import DateCutoffs, split_stays
from staycast.operators.summaries import table_one, table_one_counts
from staycast.operators.suppression import protect_counts
from staycast.plans import surveillance
from staycast.session import run_concurrently
from staycast.site import Site
from staycast.sources import files
from staycast.sources.schemas import (
    ADT,
    HOSPITALIZATION,
    MEDICATION_ADMIN,
    PATIENT,
    RESPIRATORY_SUPPORT,
)
from staycast.sources.scratch import (
    checkpoint_table,
    collect_bounded,
    create_small_table,
    stage_table,
)
from staycast.sources.stores import get_cohort_store, get_index_store
from staycast.sources.tables import TableFolder
from staycast.tasks import Task, select_tasks, get_task_names

log = logging.getLogger(__name__)

MAX_DESCRIPTIVE_LINES = 1_000_000


def _antibiotic_onsets(task: Task, index: DataFrame, tables: TableFolder) -> DataFrame:
    return cohorts.antibiotic_onsets(
        index, tables.read(MEDICATION_ADMIN), task.categories
    )


def _surveillance_onsets(
    task: Task, index: DataFrame, tables: TableFolder
) -> DataFrame:
    return surveillance.onsets(index, tables, task.sepsis)


# Maps each hourly prediction task to the function that detects its outcome onsets.
_HOURLY_ONSETS = {
    "sepsis": _antibiotic_onsets,
    "sepsis_surveillance": _surveillance_onsets,
}


def build_labelled_cohort(
    task: Task, index: DataFrame, tables: TableFolder
) -> DataFrame:
    """Build a task's labelled prediction rows from the encounter index and the site's tables."""
    match task.name:
        case "mortality" | "ltach":
            return cohorts.discharge_outcome_cohort(
                index, tables.read(ADT), task.categories
            )
        case "extubation":
            respiratory_support = tables.read(RESPIRATORY_SUPPORT)
            return cohorts.extubation_cohort(
                index, respiratory_support, task.categories, task.horizon_hours
            )
        case name if name in _HOURLY_ONSETS:
            return cohorts.onset_cohort(
                index, _HOURLY_ONSETS[name](task, index, tables), task.horizon_hours
            )
        case "readmission":
            return cohorts.icu_readmission_cohort(
                index, tables.read(ADT), task.categories
            )
    raise ValueError(f"there is no cohort rule for the task '{task.name}'")


def index_settings(spark: SparkSession, site: Site) -> dict:
    """Return the settings and source table signature that the encounter index depends on."""
    return {
        "stitch_gap_hours": site.stitch_gap_hours,
        "time_zone": site.time_zone,
        HOSPITALIZATION.name: site.tables(spark).signature(HOSPITALIZATION),
    }


def get_or_build_encounter_index(spark: SparkSession, site: Site) -> DataFrame:
    """Return the saved encounter index, building it first if none matches this extract, time zone and stitch gap."""
    store = get_index_store(spark, site.workspace)
    settings = index_settings(spark, site)
    if not store.is_made_from(settings):
        store.replace_rows(
            stitch_encounters(
                site.tables(spark).read(HOSPITALIZATION), site.stitch_gap_hours
            )
        )
        store.seal(settings)
        log.info("built the encounter index at %s", store.path)
    return store.read()


def _write_table_rows(
    cells: DataFrame, paths: Mapping[tuple[str, str], str], mask: str
) -> None:
    spark = cells.sparkSession
    records_by_key = {key: [] for key in paths}
    for row in sorted(
        collect_bounded(cells, MAX_DESCRIPTIVE_LINES, "lines of descriptive tables")
    ):
        record = {**row.asDict(), "n": row.n or mask}
        records_by_key[record.pop("site"), record.pop("task")].append(record)

    def write_table(site: str, task: str) -> None:
        files.write_json(
            spark,
            paths[site, task],
            {"site": site, "task": task, "rows": records_by_key[site, task]},
        )

    run_concurrently(spark, [partial(write_table, *key) for key in paths])


def write_site_descriptions(
    cohort: DataFrame, paths: Mapping[tuple[str, str], str]
) -> None:
    """Write the descriptive table for each ``site`` and ``task`` in a cohort to its path as JSON."""
    _write_table_rows(table_one(cohort, ["site", "task"]), paths, MASK)


def write_protected_descriptions(
    cohort: DataFrame, paths: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Write tables like :func:`write_site_descriptions`, with complementary suppression, and return the cells.

    Small counts cannot be recovered by subtraction. The files contain only counts, since proportions and ages would
    reveal masked values, and do not indicate which cells are small.
    """
    cells = checkpoint_table(
        protect_counts(table_one_counts(cohort, ["site", "task"]), ["site", "task"])
    )
    _write_table_rows(cells.drop("small", "masked"), paths, WITHHELD)
    return cells


def write_descriptive_tables(
    site: Site, cohort: DataFrame, tasks: Sequence[str]
) -> None:
    """Write each task's descriptive table to the upload folder, using the site's suppression setting."""
    write_fn = (
        write_protected_descriptions
        if site.protect_table_one
        else write_site_descriptions
    )
    site_name = site.workspace.site
    get_path = site.workspace.table_one
    write_fn(
        cohort.withColumn("site", F.lit(site_name)),
        {(site_name, task): get_path(task) for task in tasks},
    )


def write_cohorts(
    spark: SparkSession,
    site: Site,
    tasks: Sequence[str],
    cutoffs: DateCutoffs | None = None,
) -> DataFrame:
    """Write each task's cohort and label rules to the private folder, and return the stored cohorts."""
    tables = site.tables(spark)
    index = get_or_build_encounter_index(spark, site)
    task_defs = site.tasks(tasks)
    demographics = cohorts.member_demographics(index, tables.read(PATIENT))

    def stage_compact_cohort(task: Task) -> DataFrame:
        onset_fn = _HOURLY_ONSETS.get(task.name)
        df = (
            cohorts.onset_runs(index, onset_fn(task, index, tables))
            if onset_fn
            else build_labelled_cohort(task, index, tables)
        )
        return stage_table(df).withColumn("task", F.lit(task.name))

    staged = list(
        zip(
            task_defs,
            run_concurrently(
                spark, [partial(stage_compact_cohort, task) for task in task_defs]
            ),
        )
    )
    # Combine the split and demographics per hospitalization. Join them to hourly tasks before the runs are expanded
    # into individual predictions, so that the expanded rows are never sorted or shuffled.
    splits = split_stays(union_all(df for _, df in staged), ["task"], cutoffs)
    attributes = broadcast_if_small(
        join_skewed(demographics, splits, STAY_ID).drop(STAY_ID)
    )
    enrich = partial(join_skewed, lookup=attributes, on=["task", "hospitalization_id"])
    cohort_dfs = [
        cohorts.onset_predictions(enrich(df), t.horizon_hours)
        for t, df in staged
        if t.name in _HOURLY_ONSETS
    ]
    if non_hourly_dfs := [df for task, df in staged if task.name not in _HOURLY_ONSETS]:
        cohort_dfs.append(enrich(union_all(non_hourly_dfs)))
    store = get_cohort_store(spark, site.workspace)
    store.replace_rows(union_all(cohort_dfs), tasks)
    store.seal(
        {
            task.name: {"task_hash": task.digest, "rules": task.rules}
            for task in task_defs
        }
    )
    log.info("wrote the cohorts %s to %s", tasks, store.path)
    return store.read(tasks)


def build_cohorts(
    spark: SparkSession,
    site: Site,
    tasks: str | Iterable[str] | None = None,
    cutoffs: DateCutoffs | None = None,
) -> DataFrame:
    """Write cohorts and descriptive tables for the given tasks (all by default), and return the stored cohorts.

    Each task's stays are split 75/25 chronologically, or by date if ``cutoffs`` is given.
    """
    task_names = get_task_names(select_tasks(tasks))
    cohort = write_cohorts(spark, site, task_names, cutoffs)
    write_descriptive_tables(site, cohort, task_names)
    return cohort


def audit_label_change(
    spark: SparkSession, site: Site, changes: Mapping[str, Mapping], new_out_dir: str
) -> DataFrame:
    """Build and compare cohorts under the current and changed label rules, writing the latter to ``new_out_dir``.

    Returns one row per task with the effect on label counts, the number of affected stays, and whether reports from
    before and after the change are ``comparable``, which depends only on their task hashes.
    """
    rules = {
        task: {**site.label_rules.get(task, {}), **overrides}
        for task, overrides in changes.items()
    }
    site_configs = [
        site,
        replace(site, out_dir=new_out_dir, label_rules={**site.label_rules, **rules}),
    ]
    task_names = get_task_names(
        select_tasks({*get_task_names(select_tasks()), *changes})
    )
    old, new = run_concurrently(
        spark,
        [partial(write_cohorts, spark, config, task_names) for config in site_configs],
    )

    keys = [*PREDICTION_KEYS, STAY_ID]
    labels = partitioned_join(
        old.selectExpr(*keys, "label AS old"),
        new.selectExpr(*keys, "label AS new"),
        keys,
        "full",
    )
    change_stats = labels.groupBy("task").agg(
        F.count("*").alias("n_predictions"),
        F.expr("count_if(old = 1) AS old_positives"),
        F.expr("count_if(new = 1) AS new_positives"),
        F.expr(f"count(DISTINCT IF(old <=> new, NULL, {STAY_ID})) AS changed_stays"),
    )
    old_store, new_store = (
        get_cohort_store(spark, config.workspace) for config in site_configs
    )
    hashes = [
        {
            "task": name,
            "old_hash": old_store.record(name)["task_hash"],
            "new_hash": new_store.record(name)["task_hash"],
        }
        for name in task_names
    ]
    audit = create_small_table(
        spark, hashes, "task string, old_hash string, new_hash string"
    ).join(change_stats, "task", "left")
    return audit.fillna(0).selectExpr(
        *change_stats.columns,
        "old_hash",
        "new_hash",
        "old_hash = new_hash AS comparable",
    )
