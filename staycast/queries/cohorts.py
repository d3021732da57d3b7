"""Queries for stays, prediction times, task cohorts, train/test splits and descriptive statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.labels import TRAIN, in_split
from staycast.operators import (
    audits,
    cohorts,
    encounters,
    grids,
    sampling,
    splits,
    summaries,
)
from staycast.operators.joins import union_all
from staycast.plans.cohorts import build_labelled_cohort
from staycast.queries.inputs import read, read_index, materialize_index
from staycast.sources.schemas import ADT, COHORT
from staycast.sources.tables import TableFolder
from staycast.tasks import select_tasks

# Leave a one-month gap between the cutoffs, so that few training stays overlap the test period.
SUMMER_2024 = splits.DateCutoffs(
    train_end=date(2024, 5, 31), test_start=date(2024, 7, 1)
)


def labelled_predictions(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Build one task's cohort with its default label rules, before the train/test split."""
    return build_labelled_cohort(
        *select_tasks(task),
        materialize_index(spark, data_dir),
        TableFolder(spark, data_dir)
    )


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, COHORT).filter(in_split(TRAIN))


def stitch_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter index, which groups hospitalizations at most six hours apart into stays."""
    return read_index(spark, data_dir).select(
        "hospitalization_id", STAY_ID, "patient_id", "stay_start", "stay_end"
    )


def expand_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hospitalizations in stays with an ICU admission, including those with no ICU time of their own."""
    index = materialize_index(spark, data_dir)
    icu_hospitalizations = (
        cohorts.filter_icu_beds(read(spark, data_dir, ADT))
        .select("hospitalization_id")
        .distinct()
    )
    members = encounters.expand_members(
        encounters.attach_encounter(icu_hospitalizations, index), index
    )
    return members.select("hospitalization_id", STAY_ID, "in_index")


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's prediction times on the daily (07:00) and hourly grids."""
    index = read_index(spark, data_dir)
    return union_all(
        grids.prediction_grid(index, grid).select(F.lit(name).alias("grid"), "*")
        for name, grid in (("daily", grids.DAILY), ("hourly", grids.HOURLY))
    )


def block_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stays on the daily grid chronologically: the first 75% to train and the rest to test."""
    return splits.split_stays_by_rank(
        grids.prediction_grid(read_index(spark, data_dir), grids.DAILY)
    )


def date_split(
    spark: SparkSession, data_dir: str, cutoffs: splits.DateCutoffs = SUMMER_2024
) -> DataFrame:
    """Split the daily predictions by the date of each stay's first prediction."""
    daily_df = grids.prediction_grid(read_index(spark, data_dir), grids.DAILY)
    return splits.assign_split(daily_df, cutoffs=cutoffs).select(
        "prediction_id", STAY_ID, "prediction_dttm", "split"
    )


def cohort_daily_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ICU morning, labelled by in-hospital mortality."""
    return labelled_predictions(spark, data_dir, "mortality")


def cohort_daily_ltach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ICU morning, labelled by discharge to long-term acute care."""
    return labelled_predictions(spark, data_dir, "ltach")


def cohort_extubation_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's first extubation, labelled by reintubation within 24 hours."""
    return labelled_predictions(spark, data_dir, "extubation")


def cohort_sepsis_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour of each stay, labelled by a first sepsis antibiotic within six hours."""
    return labelled_predictions(spark, data_dir, "sepsis")


def cohort_icu_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's first ICU discharge, labelled by ICU readmission."""
    return labelled_predictions(spark, data_dir, "readmission")


def union_cohort_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays an extract must cover, both for the full cohorts and for their test splits only."""
    return (
        cohorts.explode_scopes(read(spark, data_dir, COHORT))
        .groupBy("scope", STAY_ID)
        .agg(
            F.count_distinct("task").alias("n_tasks"),
            F.count("*").alias("n_predictions"),
        )
    )


def cohort_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each cohort's predictions and stays, for the full and holdout scopes, to detect stale stores."""
    return summaries.cohort_fingerprints(
        cohorts.explode_scopes(read(spark, data_dir, COHORT)), ["task", "scope"]
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, stay and class counts per task and split, with the class weight used in training."""
    return summaries.cohort_summary(read(spark, data_dir, COHORT))


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's size, age and demographic proportions by split and label, with small cells masked."""
    return summaries.table_one(read(spark, data_dir, COHORT))


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per task, stays that leak across both splits and the proportion of stays in train."""
    return audits.audit_split(read(spark, data_dir, COHORT))


def tuning_sample(
    spark: SparkSession,
    data_dir: str,
    caps: tuple[int, ...] = (sampling.MAX_TUNING_ROWS, 500),
) -> DataFrame:
    """Flag the training rows a hyperparameter search would sample for each task under each row cap."""
    return sampling.mark_sample(_read_train_rows(spark, data_dir), caps).select(
        "cap", *PREDICTION_KEYS, "sample_size", "sampled"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task's training rows to cross-validation folds, stratified by label."""
    return sampling.stratified_folds(_read_train_rows(spark, data_dir)).select(
        *PREDICTION_KEYS, "label", "n_folds", "fold"
    )


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task's training rows to cross-validation folds, grouped by stay."""
    folds = sampling.grouped_folds(_read_train_rows(spark, data_dir))
    return folds.select(*PREDICTION_KEYS, STAY_ID, "stay_label", "n_folds", "fold")
