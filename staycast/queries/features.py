"""Queries that build point-in-time counts and model input from precomputed events and cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS
from staycast.functions.clock import add_hours
from staycast.functions.labels import binary_label
from staycast.operators import audits, summaries
from staycast.operators.codes import infer_code_types
from staycast.operators.counts import (
    align_vocabulary,
    explode_counts,
    join_prior_events,
    point_in_time_counts,
)
from staycast.operators.vectors import Vocabulary, assemble_vectors, describe_vectors
from staycast.plans import features
from staycast.queries.inputs import create_workspace, read
from staycast.sources.schemas import (
    COHORT,
    CONCEPT_CATALOG,
    EVENTS,
    LOADED_EVENTS,
    SITE_COHORTS,
)
from staycast.sources.scratch import checkpoint_table, new_scratch_path
from staycast.sources.tables import TableFolder
from staycast.tasks import EPISODIC, filter_tasks_by_mode, is_in_tasks


def catalog_counts(tables: TableFolder, *keep_cols: str) -> DataFrame:
    """Compute point-in-time counts of catalog features for the cohorts, retaining the cohort columns ``keep_cols``."""
    cohort = tables.read(SITE_COHORTS if "site" in keep_cols else COHORT)
    return point_in_time_counts(
        tables.read(EVENTS),
        cohort,
        vocabulary=tables.read(CONCEPT_CATALOG),
        keep=keep_cols,
    )


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a stay's events per feature of the fixed vocabulary, strictly before each prediction time."""
    tables = TableFolder(spark, data_dir)
    feature_counts = align_vocabulary(
        explode_counts(catalog_counts(tables)), tables.read(CONCEPT_CATALOG)
    )
    return feature_counts.select(*PREDICTION_KEYS, "feature", "feature_index", "n")


def featurize_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each task's feature counts and code registry, and return the stored counts."""
    catalog = read(spark, data_dir, CONCEPT_CATALOG)
    return explode_counts(
        features.featurize(spark, create_workspace(spark, data_dir, out_dir), catalog)
    )


def featurize_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write feature counts for the test split only, as a validation-only site would, and return the stored counts."""
    return explode_counts(
        features.featurize(
            spark, create_workspace(spark, data_dir, out_dir), holdout_only=True
        )
    )


def build_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the sorted features of all events as the vocabulary, then read it back and return it."""
    return features.build_vocabulary(
        spark, create_workspace(spark, data_dir, out_dir)
    ).table(spark)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its prior events, for tasks that predict once per stay."""
    events = read(spark, data_dir, EVENTS)
    return join_prior_events(
        events,
        read(spark, data_dir, COHORT).filter(
            is_in_tasks(filter_tasks_by_mode(EPISODIC))
        ),
        infer_code_types(events),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's labelled feature vector as its size, counts by index and trailing age feature."""
    tables = TableFolder(spark, data_dir)
    vocabulary = Vocabulary.of_catalog(tables.read(CONCEPT_CATALOG))
    vectors = assemble_vectors(
        catalog_counts(tables, "split", "label", *vocabulary.extras), vocabulary
    )
    return describe_vectors(vectors, vocabulary).select(
        *PREDICTION_KEYS,
        "split",
        binary_label().alias("label"),
        "width",
        "cells",
        F.col("extras")[0].alias("age")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape and sparsity of each task's feature matrix."""
    tables = TableFolder(spark, data_dir)
    n_features = tables.read(CONCEPT_CATALOG).agg(F.count("*")).scalar()
    return summaries.feature_summary(catalog_counts(tables), n_features)


def audit_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each prediction's counts with an independent recount of earlier, tied, later and null-time events."""
    events = read(spark, data_dir, EVENTS)
    cohort = read(spark, data_dir, COHORT)
    counts = point_in_time_counts(events, cohort)
    return audits.audit_leakage(
        counts, events, cohort, read(spark, data_dir, CONCEPT_CATALOG)
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, late_after_hours: float = 48
) -> DataFrame:
    """Write counts for on-time events, merge in late-arriving events, and return the changed counts.

    The late batch is replayed to simulate redelivery after a restart. The merge is idempotent, so this is a no-op.
    """
    events = read(spark, data_dir, LOADED_EVENTS)
    cohort = read(spark, data_dir, COHORT)
    code_map = checkpoint_table(infer_code_types(events).select("code", "feature"))
    is_late = F.col("loaded_at") > add_hours("event_time", late_after_hours)
    counts_table = features.running_counts(spark, new_scratch_path(spark, "counts"))
    for batch_id, batch_filter in ((0, ~is_late), (1, is_late), (1, is_late)):
        features.merge_events(
            counts_table, batch_id, events.filter(batch_filter), cohort, code_map
        )
    return features.get_changed_counts(counts_table, batch=1)
