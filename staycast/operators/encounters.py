"""Encounter stitching: merge a patient's hospitalizations that are only hours apart into one clinical stay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.clock import MICROS_PER_HOUR, period_index, add_hours, to_micros
from staycast.operators.joins import join_skewed

DEFAULT_GAP_HOURS = 6


def filter_admitted(hospitalizations: DataFrame) -> DataFrame:
    """Filter to hospitalizations with an admission time and add ``end_dttm``.

    ``end_dttm`` is the discharge time, or the admission time if the discharge is null or earlier.
    """
    return hospitalizations.filter(F.col("admission_dttm").isNotNull()).withColumn(
        "end_dttm", F.greatest("admission_dttm", "discharge_dttm")
    )


def as_stays(hospitalizations: DataFrame) -> DataFrame:
    """Convert each admitted hospitalization to its own stay, in the schema :func:`merge_stays` expects."""
    return filter_admitted(hospitalizations).select(
        F.col("hospitalization_id").alias(STAY_ID),
        "patient_id",
        F.col("admission_dttm").alias("stay_start"),
        F.col("end_dttm").alias("stay_end"),
        F.lit(1).cast("long").alias("n_hospitalizations"),
    )


def _time_slot(start_column: str, gap_hours: float) -> Column:
    if gap_hours < 0:
        raise ValueError("the stitch gap cannot be negative")
    return period_index(
        to_micros(start_column), max(1, round(gap_hours * MICROS_PER_HOUR))
    )


def _assign_slots_to_stays(stays: DataFrame, gap_hours: float) -> DataFrame:
    """Return one row per patient and time slot, with the ID of the merged stay that the slot belongs to.

    Slots are ``gap_hours`` wide, so stays that start in the same slot always merge. Pre-aggregating by slot limits each
    window partition to four rows per day by default, even for a placeholder patient ID with millions of admissions.
    """
    slots = stays.groupBy(
        "patient_id", _time_slot("stay_start", gap_hours).alias("slot")
    ).agg(
        F.min(F.struct("stay_start", STAY_ID)).alias("head"),
        F.max("stay_end").alias("stay_end"),
        F.sum("n_hospitalizations").alias("n_hospitalizations"),
    )
    window = Window.partitionBy("patient_id").orderBy("slot")
    merge_cutoff = add_hours(
        F.max("stay_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        gap_hours,
    )
    new_stay_id = F.when(
        merge_cutoff.isNull() | (F.col("head.stay_start") > merge_cutoff),
        F.col(f"head.{STAY_ID}"),
    )
    return slots.withColumn("opened", new_stay_id).select(
        "patient_id",
        "slot",
        F.last("opened", ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias(STAY_ID),
        "head.stay_start",
        "stay_end",
        "n_hospitalizations",
    )


def merge_stays(stays: DataFrame, gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """Merge each patient's stays that overlap or are at most ``gap_hours`` apart, keeping the earliest stay's ID.

    The output has the same columns as the input, and merging incrementally gives the same result as merging all at once.
    """
    return (
        _assign_slots_to_stays(stays, gap_hours)
        .groupBy(STAY_ID, "patient_id")
        .agg(
            F.min("stay_start").alias("stay_start"),
            F.max("stay_end").alias("stay_end"),
            F.sum("n_hospitalizations").alias("n_hospitalizations"),
        )
    )


def stitch_encounters(
    hospitalizations: DataFrame, gap_hours: float = DEFAULT_GAP_HOURS
) -> DataFrame:
    """Build the encounter index: one row per admitted hospitalization with the ID, start and end of its stay.

    A stay uses the ID of its first hospitalization. Input columns are preserved and ``end_dttm`` is added.
    """
    stay_window = Window.partitionBy("patient_id", STAY_ID)
    slots = _assign_slots_to_stays(as_stays(hospitalizations), gap_hours).select(
        "patient_id",
        "slot",
        STAY_ID,
        F.min("stay_start").over(stay_window).alias("stay_start"),
        F.max("stay_end").over(stay_window).alias("stay_end"),
    )
    admissions = filter_admitted(hospitalizations).withColumn(
        "slot", _time_slot("admission_dttm", gap_hours)
    )
    return join_skewed(admissions, slots, ["patient_id", "slot"]).drop("slot")


def join_encounter_index(
    df: DataFrame, index: DataFrame, *stay_columns: str
) -> DataFrame:
    """Add the stay ID and ``stay_columns`` from the encounter index, dropping rows with no matching hospitalization."""
    return join_skewed(
        df,
        index.select("hospitalization_id", STAY_ID, *stay_columns),
        "hospitalization_id",
    )


def attach_encounter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add the stay ID and ``subject_id``. Unmatched rows get their hospitalization ID as stay ID and a null subject."""
    stay_lookup = index.select(
        "hospitalization_id", STAY_ID, F.col("patient_id").alias("subject_id")
    )
    joined = join_skewed(df, stay_lookup, "hospitalization_id", "left")
    return joined.withColumn(STAY_ID, F.coalesce(STAY_ID, "hospitalization_id"))


def expand_members(stays: DataFrame, index: DataFrame) -> DataFrame:
    """Return all hospitalizations of the given stays, so that an extract covers every event of each stay.

    A stay missing from the index is returned as a single hospitalization with the same ID and ``in_index`` false.
    """
    hospitalizations = index.select(STAY_ID, "hospitalization_id", "patient_id")
    stay_ids = stays.select(STAY_ID).distinct()
    matched = join_skewed(hospitalizations, stay_ids, STAY_ID, "left_semi").withColumn(
        "in_index", F.lit(True)
    )
    unmatched = stay_ids.join(
        hospitalizations.select(STAY_ID).distinct(), STAY_ID, "left_anti"
    ).withColumns({"hospitalization_id": F.col(STAY_ID), "in_index": F.lit(False)})
    return matched.unionByName(unmatched, allowMissingColumns=True)
