"""Queries that convert source tables to coded events and profile the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.clock import is_ambiguous_time
from staycast.operators import codes, encounters, events
from staycast.operators.cohorts import filter_cohort_scope
from staycast.operators.joins import join_skewed, union_all
from staycast.operators.vectors import Vocabulary
from staycast.plans.events import refresh_scoped_store
from staycast.plans.validation import validate_tables
from staycast.queries.inputs import create_workspace, read, read_index
from staycast.sources import files, schemas
from staycast.sources.schemas import COHORT, CONCEPT_CATALOG, EVENTS, MEDICATION_ADMIN
from staycast.sources.scratch import create_small_table
from staycast.sources.stores import get_event_store
from staycast.sources.tables import TableFolder


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source table that would be lost or duplicated downstream. Raise on a missing table or column."""
    return validate_tables(TableFolder(spark, data_dir))


def localize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local timestamps for vital signs and assessments, flagging those made ambiguous by a DST transition."""
    tables = TableFolder(spark, data_dir)
    times = union_all(
        tables.read(table).select(
            F.lit(table.name).alias("source_table"),
            "hospitalization_id",
            F.col(table.time_column).alias("local_time"),
        )
        for table in (schemas.VITALS, schemas.PATIENT_ASSESSMENTS)
    )
    return times.withColumn(
        "repeated_hour", is_ambiguous_time(F.col("local_time"), tables.time_zone)
    )


def events_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vital signs to coded events."""
    return events.vital_events(read(spark, data_dir, schemas.VITALS))


def events_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lab results to coded events, timestamped when the result became available."""
    return events.lab_events(read(spark, data_dir, schemas.LABS))


def events_respiratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot respiratory support records into one coded event per charted setting, device and mode."""
    return events.respiratory_events(read(spark, data_dir, schemas.RESPIRATORY_SUPPORT))


def events_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert coma (GCS) and sedation (RASS) scores to coded events."""
    return events.assessment_events(read(spark, data_dir, schemas.PATIENT_ASSESSMENTS))


def convert_dose_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dose to the drug's preferred unit, leaving it unchanged if the catalog has no conversion."""
    doses = events.convert_dose_units(
        read(spark, data_dir, MEDICATION_ADMIN), read(spark, data_dir, CONCEPT_CATALOG)
    )
    return doses.selectExpr(
        "hospitalization_id",
        "admin_dttm AS event_time",
        "feature",
        "source_unit",
        "dose",
        "dose_unit",
        "converted",
    )


def events_meds_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert infusion starts, changes and stops to coded events in preferred units."""
    medications = read(spark, data_dir, MEDICATION_ADMIN)
    catalog = read(spark, data_dir, CONCEPT_CATALOG)
    return events.medication_events(medications, catalog, continuous=True)


def events_meds_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert intermittent doses to coded events in preferred units."""
    medications = read(spark, data_dir, MEDICATION_ADMIN)
    catalog = read(spark, data_dir, CONCEPT_CATALOG)
    return events.medication_events(medications, catalog, continuous=False)


def events_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert discharge diagnoses to coded events, timestamped at discharge."""
    return events.diagnosis_events(read(spark, data_dir, schemas.HOSPITALIZATION))


def attach_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add stay and patient IDs to the vital-sign events."""
    enriched_events = encounters.attach_encounter(
        events_vitals(spark, data_dir), read_index(spark, data_dir)
    )
    return enriched_events.select(*EVENTS.columns)


def select_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter coded events to the domains and categories allowed as model input."""
    return events.select_domains(read(spark, data_dir, EVENTS))


def exclude_leaky_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop diagnosis events, which are assigned retrospectively and would cause data leakage."""
    return events.exclude_domains(read(spark, data_dir, EVENTS))


def scope_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter coded events to stays in any task's holdout set."""
    return events.filter_cohort_events(
        read(spark, data_dir, EVENTS),
        filter_cohort_scope(read(spark, data_dir, COHORT), holdout_only=True),
    )


def truncate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw code to its type and feature, with event counts per code and per feature."""
    code_types = codes.infer_code_types(read(spark, data_dir, EVENTS))
    feature_totals = code_types.groupBy("feature").agg(
        F.sum("n_events").alias("feature_events")
    )
    return join_skewed(code_types, feature_totals, "feature").select(
        "code", "is_numeric", "feature", "n_events", "feature_events"
    )


def code_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each task's shareable registry of raw codes, reporting counts below ten as ten."""
    code_types = codes.infer_code_types_by_group(
        read(spark, data_dir, EVENTS), read(spark, data_dir, COHORT)
    )
    return codes.code_registry(code_types, read(spark, data_dir, CONCEPT_CATALOG))


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, codes and stays per task and clinical domain."""
    return codes.domain_summary(
        read(spark, data_dir, EVENTS), read(spark, data_dir, COHORT)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's empty vocabulary features and the out-of-vocabulary features a deployed model would ignore."""
    vocabulary = Vocabulary.of_catalog(read(spark, data_dir, CONCEPT_CATALOG))
    cohort = read(spark, data_dir, schemas.SITE_COHORTS)
    return codes.vocabulary_coverage(
        read(spark, data_dir, EVENTS), cohort, vocabulary.features
    )


def approx_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw code's coverage and value range with cheap approximations to detect unit and mapping errors."""
    return codes.code_profile(read(spark, data_dir, EVENTS))


def event_store_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six refresh requests against a new scoped event store and report the action and resulting counts of each.

    The requests are: the full cohort, the full cohort again, the holdout, the holdout without assessments, the same
    with the domains in reverse order, and the same after a rebuild interrupted before writing its manifest.
    """
    tables = TableFolder(spark, data_dir)
    store = get_event_store(spark, create_workspace(spark, data_dir, None))
    coded_events = tables.read(EVENTS)
    cohort = tables.read(COHORT)
    default_domains = dict.fromkeys(events.DEFAULT_DOMAINS)
    non_assessment_domains = {
        domain: None for domain in default_domains if domain != "PA"
    }
    results = []

    def run_refresh(holdout_only: bool, domains: events.Domains) -> None:
        reused = refresh_scoped_store(
            store, coded_events, tables.signature(EVENTS), cohort, holdout_only, domains
        )
        results.append(
            {
                "request": len(results) + 1,
                "action": "reused" if reused else "built",
                "n_stays": files.read_json(spark, store.manifest_path)["n_stays"],
                "n_events": store.read().count(),
            }
        )

    run_refresh(False, default_domains)
    run_refresh(False, default_domains)
    run_refresh(True, default_domains)
    run_refresh(True, non_assessment_domains)
    run_refresh(True, dict(reversed(non_assessment_domains.items())))
    store.replace_rows(
        events.filter_cohort_events(
            events.select_domains(coded_events, non_assessment_domains),
            filter_cohort_scope(cohort, holdout_only=True),
        )
    )
    run_refresh(True, non_assessment_domains)
    return create_small_table(
        spark, results, "request int, action string, n_stays bigint, n_events bigint"
    )
