"""Plain Parquet stores for the tables passed between pipeline stages.

Each table has a small JSON manifest that records its provenance. The manifest is invalidated before the data is
overwritten and committed afterwards, so an interrupted write is never mistaken for a complete table.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.errors import MissingStageError, StaleCountsError
from staycast.functions.hashing import fingerprint, set_hash
from staycast.operators.counts import MAX_TIMELINE_ROWS, ROWS_PER_SWEEP, ShortStays
from staycast.operators.joins import broadcast_if_small, join_skewed
from staycast.session import run_concurrently, unsorted_writes
from staycast.sources import files
from staycast.sources.bucketed import read_bucketed, write_bucketed
from staycast.sources.layout import Workspace
from staycast.sources.schemas import (
    COHORT,
    COUNTS,
    COVERED_STAYS,
    ENCOUNTER_INDEX,
    EVENTS,
    FEATURE_NAMES,
    PREDICTIONS,
    Table,
)
from staycast.sources.scratch import (
    checkpoint_table,
    collect_bounded,
    create_small_table,
)
from staycast.sources.tables import TableFolder
from staycast.tasks import KNOWN_TASKS, Task

MAX_TASKS = 1_000
# A single Spark task sorts each bucket, and a later sort also includes all prediction rows for the bucket's stays.
EVENTS_PER_BUCKET = ROWS_PER_SWEEP // 2
# Spark's default limit on the number of buckets.
MAX_EVENT_BUCKETS = 100_000

_INCOMPLETE_MANIFEST = {"finished": False}


def hash_settings(settings: object) -> str:
    """Hash JSON-serializable settings, ignoring key order."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()


@dataclass(frozen=True)
class MaterializedTable:
    """A table that is expensive to build, with a manifest used to detect when it needs rebuilding."""

    spark: SparkSession
    path: str
    table: Table
    data_files: ClassVar[str] = "part-*"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_manifest.json"

    def _sealed(self, provenance: Mapping) -> dict:
        n_files = files.count_glob_matches(self.spark, f"{self.path}/{self.data_files}")
        return {**provenance, "n_files": n_files, "finished": True}

    def is_finished(self) -> bool:
        """Return whether the manifest was committed and the number of data files still matches it."""
        manifest = files.read_json(self.spark, self.manifest_path)
        return bool(manifest) and manifest == self._sealed(manifest)

    def is_made_from(self, provenance: Mapping) -> bool:
        """Return whether the table is complete and was built from exactly these inputs and settings."""
        return files.read_json(self.spark, self.manifest_path) == self._sealed(
            provenance
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite the table. It is considered incomplete until :meth:`seal` is called."""
        files.write_json(self.spark, self.manifest_path, _INCOMPLETE_MANIFEST)
        df.select(*self.table.columns).write.mode("overwrite").parquet(self.path)

    def seal(self, provenance: Mapping) -> None:
        """Commit the manifest, marking the table as complete."""
        files.write_json(self.spark, self.manifest_path, self._sealed(provenance))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(self.path)


@dataclass(frozen=True)
class EventStore(MaterializedTable):
    """Events bucketed by stay and sorted by stay and time, so that they can be counted without a shuffle.

    Stays with more than ``max_bucketed_events`` coded events would skew their buckets. They are written to a separate
    partition, where each stay can be split across multiple files according to its size.
    """

    max_bucketed_events: int = MAX_TIMELINE_ROWS
    data_files: ClassVar[str] = "stays=*/part-*"

    def replace_rows(self, df: DataFrame) -> None:
        files.write_json(self.spark, self.manifest_path, _INCOMPLETE_MANIFEST)
        df, is_long = (
            df.select(*self.table.columns),
            F.col("n") > self.max_bucketed_events,
        )
        event_counts_df = checkpoint_table(
            df.groupBy(STAY_ID).agg(F.count("code").alias("n"))
        )
        n_events, n_long_stays = event_counts_df.agg(
            F.zeroifnull(F.sum("n")), F.count_if(is_long)
        ).first()
        n_buckets = max(
            math.ceil(n_events / EVENTS_PER_BUCKET),
            self.spark.sparkContext.defaultParallelism,
        )
        layout = {
            "n_buckets": min(n_buckets, MAX_EVENT_BUCKETS),
            "max_events": self.max_bucketed_events,
        }

        short_df = df
        long_df = create_small_table(self.spark, [], self.table.schema)
        if n_long_stays:
            long_stay_ids_df = broadcast_if_small(
                event_counts_df.filter(is_long).select(STAY_ID)
            )
            short_df, long_df = (
                join_skewed(df, long_stay_ids_df, STAY_ID, how)
                for how in ("left_anti", "left_semi")
            )
        write_bucketed(
            short_df,
            f"{self.path}/stays=short",
            STAY_ID,
            layout["n_buckets"],
            ["event_time"],
        )
        # Unlike a plain repartition, a rebalance lets Spark split a skewed stay across multiple files.
        rebalanced_df = long_df.hint("rebalance", STAY_ID).sortWithinPartitions(
            STAY_ID, "event_time"
        )
        rebalanced_df.write.mode("overwrite").parquet(f"{self.path}/stays=long")
        files.write_json(self.spark, f"{self.path}/_layout.json", layout)

    def short_stays(self) -> ShortStays:
        """Read the bucketed short-stay partition."""
        layout = files.read_json(self.spark, f"{self.path}/_layout.json")
        df = read_bucketed(
            self.spark,
            f"{self.path}/stays=short",
            self.table.schema,
            STAY_ID,
            layout["n_buckets"],
        )
        return ShortStays(df, **layout)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(
            f"{self.path}/stays=short", f"{self.path}/stays=long"
        )


@dataclass(frozen=True)
class TaskPartitionedStore:
    """A table partitioned by task. Partitions are written in a single pass but can be overwritten independently."""

    spark: SparkSession
    path: str
    table: Table

    def _folder(self, task: str) -> str:
        return f"{self.path}/task={files.escape_partition_value(task)}"

    def _record_path(self, task: str) -> str:
        return f"{self._folder(task)}/_record.json"

    def record(self, task: str) -> dict | None:
        """Return a task's manifest, or None if its partition is missing or incomplete."""
        manifest = files.read_json(self.spark, self._record_path(task))
        return manifest if manifest and manifest["finished"] else None

    def tasks(self) -> list[str]:
        """List the tasks that have a complete partition."""
        manifests = (
            files.read_json(self.spark, path)
            for path in files.glob_paths(self.spark, f"{self.path}/*/_record.json")
        )
        return sorted(
            manifest["task"]
            for manifest in manifests
            if manifest and manifest["finished"]
        )

    def replace_rows(self, df: DataFrame, tasks: Sequence[str]) -> None:
        """Overwrite the given tasks' partitions, even those with no new rows, and leave the others unchanged."""
        for task in tasks:
            files.write_json(self.spark, self._record_path(task), _INCOMPLETE_MANIFEST)
        writer = df.select(*self.table.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        with unsorted_writes(df.sparkSession):
            writer.mode("overwrite").partitionBy("task").parquet(self.path)
        for task in tasks:
            received_no_rows = files.exists(self.spark, self._record_path(task))
            if received_no_rows:
                self._empty().drop("task").write.mode("overwrite").parquet(
                    self._folder(task)
                )

    def seal(self, metadata_by_task: Mapping[str, Mapping]) -> None:
        """Commit a manifest with each task's metadata, marking its partition as complete."""
        for task, metadata in metadata_by_task.items():
            files.write_json(
                self.spark,
                self._record_path(task),
                {"task": task, **metadata, "finished": True},
            )

    def write(self, df: DataFrame, tasks: Sequence[str]) -> None:
        """Overwrite the given tasks' partitions and commit their manifests."""
        self.replace_rows(df, tasks)
        self.seal(dict.fromkeys(tasks, {}))

    def read(self, tasks: Iterable[str]) -> DataFrame:
        """Read the given tasks' partitions."""
        partition_paths = [files.escape_glob(self._folder(task)) for task in tasks]
        if not partition_paths:
            return self._empty()
        reader = self.spark.read.schema(self.table.schema).option("basePath", self.path)
        return (
            reader.parquet(*partition_paths)
            .fillna("", "task")
            .select(*self.table.columns)
        )

    def _empty(self) -> DataFrame:
        return create_small_table(self.spark, [], self.table.schema)


@dataclass(frozen=True)
class CountStore:
    """Per-task counts and feature names, stored with a fingerprint of their source cohort.

    A model would silently score counts from a different cohort or scope, so the store rejects them on load.
    ``events_version`` is any string that changes when the events do; if provided, it must also match.
    """

    spark: SparkSession
    path: str
    events_version: str | None = None

    @property
    def counts(self) -> TaskPartitionedStore:
        return TaskPartitionedStore(self.spark, f"{self.path}/counts", COUNTS)

    @property
    def feature_names(self) -> TaskPartitionedStore:
        return TaskPartitionedStore(
            self.spark, f"{self.path}/feature_names", FEATURE_NAMES
        )

    def _identities(
        self, cohort_df: DataFrame, tasks: Sequence[str]
    ) -> dict[str, dict]:
        version = {"events_version": self.events_version} if self.events_version else {}
        return {
            task: metadata | version
            for task, metadata in _compute_cohort_fingerprints(cohort_df, tasks).items()
        }

    def save(
        self,
        counts_df: DataFrame,
        features: DataFrame,
        cohort_df: DataFrame,
        tasks: Sequence[str],
    ) -> None:
        """Overwrite the counts and feature names of the given tasks."""
        fingerprints, *_ = run_concurrently(
            self.spark,
            [
                lambda: self._identities(cohort_df, tasks),
                lambda: self.counts.replace_rows(counts_df, tasks),
                lambda: self.feature_names.write(
                    features.select(*FEATURE_NAMES.columns).distinct(), tasks
                ),
            ],
        )
        self.counts.seal(fingerprints)

    def accepted(self, cohort_df: DataFrame, tasks: Sequence[str]) -> list[str]:
        """Return the tasks whose stored counts match this cohort's fingerprint, without reading any events."""
        manifests = {
            task: manifest for task in tasks if (manifest := self.counts.record(task))
        }
        fingerprints = self._identities(cohort_df, tasks) if manifests else {}
        return [
            task
            for task, manifest in manifests.items()
            if fingerprints[task].items() <= manifest.items()
        ]

    def load(self, cohort_df: DataFrame, tasks: Sequence[str]) -> DataFrame:
        """Load the tasks' counts. Raise if any are missing or stale for this cohort."""
        missing_tasks = [task for task in tasks if not self.counts.record(task)]
        if missing_tasks:
            raise MissingStageError(
                f"no counts are stored for {missing_tasks}", "featurize"
            )
        stale_tasks = sorted(set(tasks) - set(self.accepted(cohort_df, tasks)))
        if stale_tasks:
            raise StaleCountsError(
                f"the counts of {stale_tasks} were made for another cohort, scope or extract; run 'featurize' again"
            )
        return self.counts.read(tasks)


def _compute_cohort_fingerprints(
    cohort_df: DataFrame, tasks: Sequence[str]
) -> dict[str, dict]:
    """Compute each task's row count, a hash of its prediction IDs and a hash of the columns its counts depend on."""
    row_count = F.count("*")
    fingerprints_df = cohort_df.groupBy("task").agg(
        F.struct(
            row_count.alias("n_predictions"),
            fingerprint(row_count, set_hash("prediction_id")).alias("ids_hash"),
            fingerprint(
                row_count, set_hash("prediction_id", STAY_ID, "prediction_dttm")
            ).alias("timing_hash"),
        )
    )
    fingerprints = {
        task: row.asDict()
        for task, row in collect_bounded(fingerprints_df, MAX_TASKS, "tasks")
    }
    return {task: fingerprints.get(task, {"n_predictions": 0}) for task in tasks}


def _get_events_version(spark: SparkSession, workspace: Workspace) -> str | None:
    """Fingerprint the events' inputs, ignoring stay coverage. Return None if the events are missing or incomplete."""
    if workspace.events_from:
        return (
            files.signature(spark, workspace.events_from)
            if files.exists(spark, workspace.events_from)
            else None
        )
    manifest = (
        files.read_json(spark, get_event_store(spark, workspace).manifest_path)
        or _INCOMPLETE_MANIFEST
    )
    return (
        hash_settings([manifest["domains_hash"], manifest["inputs_hash"]])
        if manifest["finished"]
        else None
    )


def get_index_store(spark: SparkSession, workspace: Workspace) -> MaterializedTable:
    """Return the site's encounter index store."""
    return MaterializedTable(
        spark, f"{workspace.private}/encounter_index", ENCOUNTER_INDEX
    )


def get_event_store(spark: SparkSession, workspace: Workspace) -> EventStore:
    """Return the site's event store, which is shared by all tasks."""
    return EventStore(spark, f"{workspace.private}/events", EVENTS)


def get_coverage_store(spark: SparkSession, workspace: Workspace) -> MaterializedTable:
    """The stays that the site's event store was extracted for, those without any event included."""
    return MaterializedTable(spark, f"{workspace.private}/covered_stays", COVERED_STAYS)


def get_cohort_store(spark: SparkSession, workspace: Workspace) -> TaskPartitionedStore:
    """Return the site's cohort store."""
    return TaskPartitionedStore(spark, f"{workspace.private}/cohorts", COHORT)


def get_count_store(spark: SparkSession, workspace: Workspace) -> CountStore:
    """Return the site's count store for the current events version."""
    return CountStore(
        spark, f"{workspace.private}/features", _get_events_version(spark, workspace)
    )


def get_prediction_store(
    spark: SparkSession, workspace: Workspace
) -> TaskPartitionedStore:
    """Return the site's prediction store."""
    return TaskPartitionedStore(spark, f"{workspace.private}/predictions", PREDICTIONS)


def read_events(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read the workspace's events. Raise if the store is missing or incomplete."""
    store = get_event_store(spark, workspace)
    if workspace.events_from and files.exists(spark, workspace.events_from):
        return TableFolder(spark, workspace.root).read_at(workspace.events_from, EVENTS)
    if workspace.events_from or not store.is_finished():
        raise MissingStageError(
            f"no event store at {workspace.events_from or store.path}",
            "build_event_store",
        )
    return store.read()


def validate_event_coverage(workspace: Workspace, cohort_df: DataFrame) -> None:
    """Raise unless the event store covers every cohort stay, since uncovered stays would wrongly get empty counts.

    External events have no coverage table and are assumed to be complete.
    """
    if workspace.events_from:
        return
    store = get_coverage_store(cohort_df.sparkSession, workspace)
    if not store.is_finished():
        raise MissingStageError(
            f"no list of the event store's stays at {store.path}", "build_event_store"
        )
    n_missing = (
        cohort_df.select(STAY_ID)
        .distinct()
        .join(store.read(), STAY_ID, "left_anti")
        .count()
    )
    if n_missing:
        raise MissingStageError(
            f"the event store lacks {n_missing:,} of the cohorts' stays",
            "build_event_store",
        )


def load_task_definitions(
    spark: SparkSession, workspace: Workspace, names: Sequence[str]
) -> list[Task]:
    """Return the known tasks in ``names``, each configured with the labeling rules of its stored cohort."""
    store = get_cohort_store(spark, workspace)
    metadata = {
        name: store.record(name) or {} for name in names if not workspace.cohorts_from
    }
    return [
        task.with_rules(metadata.get(task.name, {}).get("rules", {}))
        for task in KNOWN_TASKS
        if task.name in names
    ]


def collect_task_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct task names in a DataFrame."""
    return sorted(
        row.task
        for row in collect_bounded(df.select("task").distinct(), MAX_TASKS, "tasks")
    )


def read_cohorts(
    spark: SparkSession, workspace: Workspace, tasks: str | Iterable[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the cohort rows and names of the given tasks, defaulting to all tasks that have a cohort."""
    store = get_cohort_store(spark, workspace)
    external_df = None
    if not workspace.cohorts_from:
        available_tasks = store.tasks()
    elif files.exists(spark, workspace.cohorts_from):
        external_df = TableFolder(spark, workspace.root).read_at(
            workspace.cohorts_from, COHORT
        )
        available_tasks = collect_task_names(external_df)
    else:
        available_tasks = []

    names = (
        available_tasks
        if tasks is None
        else sorted({tasks} if isinstance(tasks, str) else set(tasks))
    )
    missing_tasks = sorted(set(names) - set(available_tasks))
    if missing_tasks or (external_df is None and not names):
        cohort_path = workspace.cohorts_from or store.path
        raise MissingStageError(
            f"no cohort for {missing_tasks or 'any task'} at {cohort_path}",
            "build_cohorts",
        )
    return (
        store.read(names)
        if external_df is None
        else external_df.filter(F.col("task").isin(names))
    ), names
