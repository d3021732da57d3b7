"""Who is asked about, when, and with what answer: the eligibility and label rules of the tasks.

Every builder takes the encounter index and one source table, and returns predictions with their ``label``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import DEMOGRAPHIC_COLUMNS, STAY_ID
from staycast.functions.clock import add_hours
from staycast.functions.labels import TEST, in_split
from staycast.functions.text import normalize_text, has_text, to_token
from staycast.operators.encounters import join_encounter_index
from staycast.operators.grids import (
    DAILY,
    HOURLY,
    PREDICTION_COLUMNS,
    expand_runs,
    grid_runs,
    predictions_during,
    single_predictions,
)
from staycast.operators.joins import join_skewed
from staycast.operators.ordering import with_preceding_max
from staycast.tasks import ICU, INVASIVE_VENTILATION

GIVEN = "given"

# Scopes of an extract: every cohort row, or the test split alone.
ALL, HOLDOUT = "all", "holdout"


def filter_icu_beds(adt: DataFrame, units: Sequence[str] = (ICU,)) -> DataFrame:
    """The bed records that lie in an intensive care unit."""
    return adt.filter(normalize_text("location_category").isin(*units))


def filter_administered_doses(
    medications: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """The doses of some groups of drugs that were given at a known time."""
    return medications.filter(
        F.col("admin_dttm").isNotNull()
        & to_token("med_group").isin(*groups)
        & (to_token("mar_action_category") == GIVEN)
    )


def discharge_outcome_cohort(
    index: DataFrame, adt: DataFrame, outcomes: Sequence[str]
) -> DataFrame:
    """Each morning in the ICU, labelled by whether the stay's last hospitalization ends in one of some discharges."""
    beds = join_encounter_index(
        filter_icu_beds(adt).dropna(subset=["in_dttm", "out_dttm"]), index, "patient_id"
    )
    last_member = F.max(
        F.struct("end_dttm", "hospitalization_id", "discharge_category")
    )
    discharges = index.groupBy(STAY_ID).agg(
        normalize_text(last_member["discharge_category"]).alias("discharge")
    )
    return (
        predictions_during(beds, index, DAILY)
        .join(discharges, STAY_ID)
        .select(
            *PREDICTION_COLUMNS,
            F.when(F.col("discharge").isin(*outcomes), 1).otherwise(0).alias("label")
        )
    )


def extubation_cohort(
    index: DataFrame,
    respiratory_support: DataFrame,
    ventilators: Sequence[str] = (INVASIVE_VENTILATION,),
    horizon_hours: float = 24,
) -> DataFrame:
    """A stay's first reading off the ventilator after one on it, labelled by a return to it within the horizon.

    Where several devices are charted at one time, the patient counts as ventilated if any of them is a ventilator.
    The rule needs only minima per stay, so no stay's readings are ever sorted in one task.
    """
    charted = respiratory_support.filter(
        F.col("recorded_dttm").isNotNull() & has_text("device_category")
    ).select(
        "hospitalization_id",
        "recorded_dttm",
        normalize_text("device_category").isin(*ventilators).alias("ventilated"),
    )
    readings = (
        join_encounter_index(charted, index)
        .groupBy(STAY_ID, "recorded_dttm")
        .agg(F.max("ventilated").alias("ventilated"))
    )
    intubations = (
        readings.filter("ventilated")
        .groupBy(STAY_ID)
        .agg(F.min("recorded_dttm").alias("intubated"))
    )
    extubations = (
        join_skewed(readings.filter("NOT ventilated"), intubations, STAY_ID)
        .filter("recorded_dttm > intubated")
        .groupBy(STAY_ID)
        .agg(F.min("recorded_dttm").alias("prediction_dttm"))
    )
    returned = F.expr("recorded_dttm > prediction_dttm") & (
        F.col("recorded_dttm") <= add_hours("prediction_dttm", horizon_hours)
    )
    moments = (
        join_skewed(readings.filter("ventilated"), extubations, STAY_ID)
        .groupBy(STAY_ID, "prediction_dttm")
        .agg(F.max(returned.cast("int")).alias("label"))
    )
    return single_predictions(moments, index)


def antibiotic_onsets(
    index: DataFrame, medications: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Each stay's first dose of these groups of antibiotics, as ``onset_dttm``."""
    doses = filter_administered_doses(medications, groups).select(
        "hospitalization_id", "admin_dttm"
    )
    return (
        join_encounter_index(doses, index)
        .groupBy(STAY_ID)
        .agg(F.min("admin_dttm").alias("onset_dttm"))
    )


def onset_runs(index: DataFrame, onsets: DataFrame) -> DataFrame:
    """The hours of an :func:`onset_cohort` as runs. Columns cost far less to join to these than to the predictions."""
    members = join_skewed(index, onsets.select(STAY_ID, "onset_dttm"), STAY_ID, "left")
    return grid_runs(members, HOURLY, before="onset_dttm")


def onset_predictions(runs: DataFrame, horizon_hours: float = 6) -> DataFrame:
    """The labelled predictions of :func:`onset_runs`, with any columns that the runs have gained."""
    imminent = F.col("onset_dttm") <= add_hours("prediction_dttm", horizon_hours)
    return (
        expand_runs(runs, HOURLY)
        .withColumn("label", F.when(imminent, 1).otherwise(0))
        .drop("onset_dttm")
    )


def onset_cohort(
    index: DataFrame, onsets: DataFrame, horizon_hours: float = 6
) -> DataFrame:
    """Each full hour of every stay until its onset, labelled by whether the onset follows within the horizon.

    ``onsets`` holds at most one ``onset_dttm`` per stay, by whichever definition is to be predicted.
    """
    return onset_predictions(onset_runs(index, onsets), horizon_hours)


def icu_readmission_cohort(
    index: DataFrame, adt: DataFrame, units: Sequence[str] = (ICU,)
) -> DataFrame:
    """The end of a stay's first ICU episode, if the stay goes on, labelled by whether another episode follows.

    Bed records that overlap or touch are one episode, so a move between beds is no readmission.
    """
    beds = (
        join_encounter_index(
            filter_icu_beds(adt, units).filter("in_dttm < out_dttm"), index, "stay_end"
        )
        .groupBy(STAY_ID, "stay_end", "in_dttm")
        .agg(F.max("out_dttm").alias("out_dttm"))
    )
    exit_before_return = F.min(
        F.when(F.expr("in_dttm > earlier_out_dttm"), F.col("earlier_out_dttm"))
    )
    moments = (
        with_preceding_max(beds, [STAY_ID], "in_dttm", F.to_date("in_dttm"), "out_dttm")
        .groupBy(STAY_ID, "stay_end")
        .agg(
            F.coalesce(exit_before_return, F.max("out_dttm")).alias("prediction_dttm"),
            exit_before_return.isNotNull().cast("int").alias("label"),
        )
    )
    return single_predictions(moments.filter("prediction_dttm < stay_end"), index)


def member_demographics(index: DataFrame, patients: DataFrame) -> DataFrame:
    """Each hospitalization's stay and age, and its patient's categories as written, null if the patient is unknown."""
    return join_skewed(index, patients, "patient_id", "left").select(
        "hospitalization_id", STAY_ID, *DEMOGRAPHIC_COLUMNS
    )


def filter_cohort_scope(cohort: DataFrame, holdout_only: bool) -> DataFrame:
    """The test rows, for a site that only validates shipped models, or else the whole cohort."""
    return cohort.filter(in_split(TEST)) if holdout_only else cohort


def explode_scopes(cohort: DataFrame) -> DataFrame:
    """Add ``scope``: every row is listed under ``all``, and test rows once more under ``holdout``."""
    return cohort.withColumn(
        "scope",
        F.explode(
            F.when(in_split(TEST), F.lit([ALL, HOLDOUT])).otherwise(F.lit([ALL]))
        ),
    )


def cohort_stays(cohort: DataFrame) -> DataFrame:
    """The distinct stays that an extract for these cohort rows must cover."""
    return cohort.select(STAY_ID).distinct()
