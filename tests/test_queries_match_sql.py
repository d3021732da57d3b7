"""Tests that every query expressible in SQL matches its reference SQL on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staycast.queries import (
    cohorts,
    cohorts_sql,
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    features,
    features_sql,
    sharing,
    sharing_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, get_final_plan, run_sql

SQL_BY_QUERY = {
    cohorts.stitch_encounters: cohorts_sql.ENCOUNTER_INDEX,
    cohorts.expand_members: cohorts_sql.ICU_STAY_MEMBERS,
    cohorts.prediction_grid: cohorts_sql.PREDICTION_GRIDS,
    cohorts.block_split: cohorts_sql.STAYS_SPLIT_BY_RANK,
    cohorts.date_split: cohorts_sql.PREDICTIONS_SPLIT_BY_DATE,
    cohorts.cohort_daily_mortality: cohorts_sql.MORTALITY_COHORT,
    cohorts.cohort_daily_ltach: cohorts_sql.LTACH_COHORT,
    cohorts.cohort_extubation_failure: cohorts_sql.EXTUBATION_COHORT,
    cohorts.cohort_sepsis_horizon: cohorts_sql.SEPSIS_COHORT,
    cohorts.cohort_icu_readmission: cohorts_sql.READMISSION_COHORT,
    cohorts.union_cohort_encounters: cohorts_sql.STAYS_IN_SCOPE,
    cohorts.cohort_summary: cohorts_sql.COHORT_SUMMARY,
    cohorts.table_one: cohorts_sql.TABLE_ONE,
    cohorts.audit_split: cohorts_sql.SPLIT_AUDIT,
    streams.stream_stitch_encounters: cohorts_sql.STAYS,
    events.validate_source_tables: events_sql.SOURCE_FINDINGS,
    events.localize_time: events_sql.LOCAL_TIMES,
    events.events_vitals: events_sql.VITAL_EVENTS,
    events.events_labs: events_sql.LAB_EVENTS,
    events.events_respiratory: events_sql.RESPIRATORY_EVENTS,
    events.events_assessments: events_sql.ASSESSMENT_EVENTS,
    events.convert_dose_units: events_sql.CONVERTED_DOSES,
    events.events_meds_continuous: events_sql.INFUSION_EVENTS,
    events.events_meds_intermittent: events_sql.SINGLE_DOSE_EVENTS,
    events.events_diagnoses: events_sql.DIAGNOSIS_EVENTS,
    events.attach_encounter: events_sql.VITAL_EVENTS_WITH_ENCOUNTERS,
    events.select_domains: events_sql.EVENTS_OF_MODEL_DOMAINS,
    events.exclude_leaky_codes: events_sql.EVENTS_WITHOUT_DIAGNOSES,
    events.scope_events: events_sql.HOLDOUT_EVENTS,
    events.truncate_codes: events_sql.CODE_FEATURES,
    events.code_registry: events_sql.CODE_REGISTRY,
    events.domain_summary: events_sql.DOMAIN_SUMMARY,
    events.vocabulary_coverage: events_sql.VOCABULARY_COVERAGE,
    events.event_store_reuse: events_sql.STORE_REQUEST_OUTCOMES,
    features.count_features: features_sql.CATALOG_COUNTS,
    features.featurize_tasks: features_sql.TASK_COUNTS,
    features.featurize_holdout: features_sql.HOLDOUT_COUNTS,
    features.build_vocabulary: features_sql.VOCABULARY,
    features.point_in_time_join: features_sql.SINGLE_PREDICTION_PRIOR_EVENTS,
    features.assemble_features: features_sql.READABLE_VECTORS,
    features.feature_summary: features_sql.MATRIX_SHAPES,
    features.audit_leakage: features_sql.LEAKAGE_AUDIT,
    features.merge_late_events: features_sql.COUNTS_CHANGED_BY_LATE_EVENTS,
    evaluation.auroc: evaluation_sql.AUROC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.operating_point: evaluation_sql.OPERATING_POINTS,
    evaluation.decision_curve: evaluation_sql.DECISION_CURVES,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.calibration_summary: evaluation_sql.CALIBRATION_SUMMARY,
    evaluation.attach_demographics: evaluation_sql.SCORES_WITH_DEMOGRAPHICS,
    evaluation.subgroup_metrics: evaluation_sql.SUBGROUP_METRICS,
    evaluation.parity_gaps: evaluation_sql.PARITY_GAPS,
    evaluation.landmark_risk_sets: evaluation_sql.LANDMARK_RISK_SETS,
    evaluation.risk_trajectory: evaluation_sql.RISK_TRAJECTORIES,
    evaluation.lead_time: evaluation_sql.LEAD_TIMES,
    evaluation.peak_risk: evaluation_sql.PEAK_RISKS,
    evaluation.stay_alarm_metrics: evaluation_sql.STAY_ALARM_METRICS,
    sharing.suppress_small_cells: sharing_sql.MASKED_SITE_BINS,
    sharing.pool_calibration: sharing_sql.POOLED_CALIBRATION,
    sharing.pool_curves: sharing_sql.POOLED_CURVES,
    sharing.pool_landmarks: sharing_sql.POOLED_LANDMARKS,
    sharing.report_episodic: sharing_sql.EPISODIC_METRICS,
    sharing.report_landmark: sharing_sql.LANDMARK_METRICS,
    sharing.report_peak: sharing_sql.PEAK_METRICS,
    sharing.publish_site_reports: sharing_sql.REPORT_HEADLINES,
    sharing.pool_site_reports: sharing_sql.POOLED_HEADLINES,
    sharing.pool_uploaded_curves: sharing_sql.POOLED_CURVES_BY_LEAD,
    sharing.pool_uploaded_calibration: sharing_sql.POOLED_CALIBRATION_BY_LEAD,
    sharing.pool_uploaded_landmarks: sharing_sql.POOLED_LANDMARK_METRICS,
    sharing.pool_uploaded_cohorts: sharing_sql.POOLED_TABLE_ONE,
    sharing.pool_uploaded_fairness: sharing_sql.POOLED_SUBGROUPS,
    sharing.pool_uploaded_codes: sharing_sql.POOLED_CODES,
    streams.stream_event_ingest: streams_sql.INGESTED_EVENTS,
    streams.stream_code_registry: streams_sql.CUMULATIVE_CODES,
    streams.stream_point_in_time_counts: streams_sql.CUMULATIVE_COUNTS,
    streams.stream_stay_alarms: streams_sql.STAY_ALARMS,
    streams.stream_calibration_monitor: streams_sql.MONTHLY_CALIBRATION,
}

# Small-cell suppression masks almost all of the smallest sample, so the report tests compare these on a larger one.
REPORT_POOLING_QUERIES = {
    sharing.pool_uploaded_curves,
    sharing.pool_uploaded_calibration,
    sharing.pool_uploaded_landmarks,
    sharing.pool_uploaded_fairness,
}
CASES = [
    (query, tables)
    for query in SQL_BY_QUERY
    for tables in (["odd"] if query in REPORT_POOLING_QUERIES else ["sample", "odd"])
]


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir):
    return {"sample": small_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries in a thread pool and yield their futures, since one query leaves most cores idle."""

    def run_query(query, tables):
        result_df = query(spark, folders[tables])
        return result_df.toArrow(), get_final_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "tables"), CASES, ids=lambda param: getattr(param, "__name__", param)
)
def test_query_matches_reference_sql_without_cartesian_product(
    results, folders, query, tables
):
    expected = run_sql(SQL_BY_QUERY[query], folders[tables])
    assert expected.num_rows > 0
    actual, plan = results[query, tables].result()
    assert_same_table(actual, expected)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
