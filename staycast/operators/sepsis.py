"""Sepsis onset by the Adult Sepsis Event surveillance definition (Rhee et al., JAMA 2017; CDC toolkit, 2018).

The definition uses calendar days. Within two days before or after a blood culture, it requires

* *presumed infection*: a new antibiotic, started parenterally, that begins four consecutive days of treatment. Fewer
  days qualify if treatment lasts until the day of, or the day before, death or discharge to hospice or another hospital;
* *acute organ dysfunction*: a new vasopressor, new invasive ventilation, lactate of 2 or more, creatinine doubled,
  bilirubin doubled to 2 or more, or platelets halved from 100 or more to under 100.

Window functions run over a stay's daily aggregates, never its raw records, so length of stay bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.text import has_text, to_token
from staycast.operators.cohorts import filter_administered_doses
from staycast.operators.encounters import join_encounter_index
from staycast.operators.joins import join_skewed, union_all
from staycast.operators.ordering import with_preceding_max
from staycast.sources.scratch import stage_table
from staycast.tasks import INVASIVE_VENTILATION, SEPSIS_ANTIBIOTIC, SepsisCriteria

# Source table category values used by the definition.
BLOOD_CULTURE = "blood_culture"
VASOPRESSOR = "vasopressor"
STOP = "stop"
LACTATE = "serum_lactate"
CREATININE = "serum_creatinine"
BILIRUBIN = "serum_bilirubin"
PLATELETS = "platelets"

VENTILATION = "ventilation"
CRITERIA = (VASOPRESSOR, VENTILATION, LACTATE, CREATININE, BILIRUBIN, PLATELETS)


def _best_lab_value() -> Column:
    """Aggregate to the best value of a ``test``: the maximum for platelets, otherwise the minimum."""
    return F.when(F.col("test") == PLATELETS, F.max("value")).otherwise(F.min("value"))


def organ_lab_values(
    index: DataFrame, organ_labs: DataFrame, unit_factors: DataFrame
) -> DataFrame:
    """Convert positive, timestamped results to each ``test``'s standard unit and add the stay's best value as baseline.

    Results whose unit has no conversion factor are dropped, since guessing the unit could falsely indicate organ failure.
    """
    is_valid = (
        F.col("collect_dttm").isNotNull()
        & (F.col("lab_value") > 0)
        & (F.col("lab_value") < float("inf"))
    )
    results = organ_labs.filter(is_valid).withColumns(
        {"test": to_token("lab_category"), "unit": to_token("unit")}
    )
    factors = unit_factors.select(F.col("lab_category").alias("test"), "unit", "factor")
    values = join_encounter_index(
        join_skewed(results, factors, ["test", "unit"]), index
    ).select(
        "result_id",
        STAY_ID,
        "collect_dttm",
        "test",
        F.expr("lab_value * factor AS value"),
    )
    baselines = values.groupBy(STAY_ID, "test").agg(
        _best_lab_value().alias("stay_baseline")
    )
    return join_skewed(values, baselines, [STAY_ID, "test"]).select(
        *values.columns, "stay_baseline"
    )


def _with_routes(doses: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate doses and add the ``route`` of the latest order for the same drug at or before the dose ``time``."""
    keys = ["hospitalization_id", "drug"]
    orders = orders.filter(
        F.col("ordered_dttm").isNotNull() & has_text("med_category")
    ).select(
        "hospitalization_id",
        to_token("med_category").alias("drug"),
        F.col("ordered_dttm").alias("time"),
        F.struct("ordered_dttm", "order_id", to_token("route").alias("route")).alias(
            "placed"
        ),
    )
    timeline = (
        union_all([doses.withColumn("dosed", F.lit(True)), orders])
        .groupBy(*keys, "time")
        .agg(F.max("placed").alias("placed"), F.max("dosed").alias("dosed"))
    )
    doses_with_orders = with_preceding_max(
        timeline, keys, "time", F.to_date("time"), "placed"
    ).filter("dosed")
    return doses_with_orders.select(
        *keys, "time", F.coalesce("placed", "earlier_placed")["route"].alias("route")
    )


def antibiotic_courses(
    index: DataFrame,
    medications: DataFrame,
    orders: DataFrame,
    criteria: SepsisCriteria = SepsisCriteria(),
) -> DataFrame:
    """Return one row per course: a stay's doses of one ``drug`` with gaps of at most one day.

    A course is ``parenteral`` if any dose on its first day was. ``qualifying_days`` counts the consecutive days, through
    ``treated_until``, covered by this course and those that start on the same day or later.
    """
    doses = filter_administered_doses(medications, [SEPSIS_ANTIBIOTIC]).filter(
        has_text("med_category")
    )
    doses = doses.select(
        "hospitalization_id",
        to_token("med_category").alias("drug"),
        F.col("admin_dttm").alias("time"),
    )
    is_parenteral = F.coalesce(
        F.bool_or(F.col("route").isin(*criteria.parenteral_routes)), F.lit(False)
    )
    dose_days = (
        join_encounter_index(_with_routes(doses, orders), index)
        .groupBy(STAY_ID, "drug", F.to_date("time").alias("day"))
        .agg(
            F.struct(
                F.min("time").alias("start_dttm"), is_parenteral.alias("parenteral")
            ).alias("opening")
        )
    )

    drug_window = Window.partitionBy(STAY_ID, "drug").orderBy("day")
    is_continuation = F.datediff("day", F.lag("day").over(drug_window)) <= 2
    courses = (
        dose_days.repartition(STAY_ID)
        .withColumn("first_day", F.when(is_continuation, None).otherwise(F.col("day")))
        .withColumn("first_day", F.max("first_day").over(drug_window))
        .groupBy(STAY_ID, "drug", "first_day")
        .agg(F.min("opening").alias("opening"), F.max("day").alias("last_day"))
    )

    later_courses_window = Window.partitionBy(STAY_ID).orderBy(F.desc("first_day"))
    merge_intervals_sql = "(reach, next) -> IF(next.first_day <= reach + 1, greatest(reach, next.last_day), reach)"
    return (
        courses.withColumn(
            "later",
            F.collect_set(F.struct("first_day", "last_day")).over(later_courses_window),
        )
        .withColumn(
            "treated_until",
            F.expr(f"aggregate(sort_array(later), first_day, {merge_intervals_sql})"),
        )
        .select(
            STAY_ID,
            "drug",
            "opening.start_dttm",
            "last_day",
            "opening.parenteral",
            (F.datediff("treated_until", "first_day") + 1).alias("qualifying_days"),
            "treated_until",
        )
    )


def blood_cultures(index: DataFrame, labs: DataFrame) -> DataFrame:
    """Return each stay's distinct ``culture_dttm`` values, with ``culture_day`` and ``stay_start``."""
    culture_labs = labs.filter(
        (to_token("lab_category") == BLOOD_CULTURE)
        & F.col("lab_collect_dttm").isNotNull()
    )
    cultures = join_encounter_index(
        culture_labs.selectExpr(
            "hospitalization_id", "lab_collect_dttm AS culture_dttm"
        ),
        index,
        "stay_start",
    )
    return (
        cultures.drop("hospitalization_id")
        .distinct()
        .withColumn("culture_day", F.to_date("culture_dttm"))
    )


def _explode_culture_windows(
    df: DataFrame, time_col: str, criteria: SepsisCriteria
) -> DataFrame:
    """Explode each row into one row per candidate ``culture_day`` whose window contains its timestamp."""
    day = F.to_date(time_col)
    return df.withColumn(
        "culture_day",
        F.explode(F.sequence(day - criteria.window_days, day + criteria.window_days)),
    )


def new_organ_support(
    index: DataFrame, medications: DataFrame, respiratory_support: DataFrame
) -> DataFrame:
    """Return the first ``time`` per day of each vasopressor or invasive ventilation not in use the previous day."""
    is_running = (
        F.col("is_continuous")
        & (F.col("med_dose") > 0)
        & ~to_token("mar_action_category").eqNullSafe(STOP)
    )
    infusions = medications.filter(
        is_running & (to_token("med_group") == VASOPRESSOR) & has_text("med_category")
    ).select(
        "hospitalization_id", F.lit(VASOPRESSOR), to_token("med_category"), "admin_dttm"
    )
    ventilation = respiratory_support.filter(
        to_token("device_category") == INVASIVE_VENTILATION
    ).select(
        "hospitalization_id",
        F.lit(VENTILATION),
        F.lit(INVASIVE_VENTILATION),
        "recorded_dttm",
    )
    support_events = (
        infusions.union(ventilation)
        .toDF("hospitalization_id", "criterion", "agent", "time")
        .dropna(subset="time")
    )
    keys = [STAY_ID, "criterion", "agent"]
    support_days = (
        join_encounter_index(support_events, index)
        .groupBy(*keys, F.to_date("time").alias("day"))
        .agg(F.min("time").alias("time"))
    )
    is_continuation = (
        F.lag("day")
        .over(Window.partitionBy(*keys).orderBy("day"))
        .eqNullSafe(F.col("day") - 1)
    )
    return (
        support_days.withColumn("goes_on", is_continuation)
        .filter("NOT goes_on")
        .select(STAY_ID, "criterion", "time")
    )


def _is_acute_dysfunction(criteria: SepsisCriteria) -> Column:
    """Return whether a ``test`` result indicates acute dysfunction relative to its ``baseline``."""
    test = F.col("test")
    value = F.col("value")
    baseline = F.col("baseline")
    has_risen = value >= criteria.fold_change * baseline
    has_fallen = value <= baseline / criteria.fold_change
    return (
        F.when(test == LACTATE, value >= criteria.lactate_mmol_l)
        .when(test == CREATININE, has_risen & F.col("end_stage").isNull())
        .when(test == BILIRUBIN, has_risen & (value >= criteria.bilirubin_mg_dl))
        .when(
            test == PLATELETS,
            has_fallen
            & (value < criteria.platelets_per_nl)
            & (baseline >= criteria.platelets_per_nl),
        )
    )


def organ_dysfunction(
    index: DataFrame,
    cultures: DataFrame,
    support: DataFrame,
    lab_values: DataFrame,
    kidney_status: DataFrame,
    criteria: SepsisCriteria = SepsisCriteria(),
) -> DataFrame:
    """Return one row per culture and ``criterion`` met in its window, with the earliest time as ``dysfunction_dttm``.

    The inputs come from :func:`blood_cultures`, :func:`new_organ_support` and :func:`organ_lab_values`. The baseline is
    the stay's best value for cultures drawn in its first two days, and the window's best value otherwise. Creatinine
    is ignored in end-stage kidney disease.
    """
    cultures = stage_table(cultures)
    window_keys = [STAY_ID, "culture_day"]
    is_early = F.datediff("culture_day", "stay_start") < criteria.community_days
    end_stage_stays = (
        join_encounter_index(kidney_status.filter("end_stage"), index)
        .select(STAY_ID, "end_stage")
        .distinct()
    )
    culture_days = (
        cultures.select(*window_keys, is_early.alias("early"))
        .distinct()
        .join(end_stage_stays, STAY_ID, "left")
    )

    results = stage_table(
        join_skewed(
            _explode_culture_windows(lab_values, "collect_dttm", criteria),
            culture_days,
            window_keys,
        )
    )
    window_baselines = results.groupBy(*window_keys, "test").agg(
        _best_lab_value().alias("window_baseline")
    )
    lab_dysfunctions = (
        join_skewed(results, window_baselines, [*window_keys, "test"])
        .withColumn("baseline", F.expr("IF(early, stay_baseline, window_baseline)"))
        .filter(_is_acute_dysfunction(criteria))
        .selectExpr(*window_keys, "test AS criterion", "collect_dttm AS time")
    )
    dysfunctions = lab_dysfunctions.unionByName(
        _explode_culture_windows(support, "time", criteria)
    )
    earliest = dysfunctions.groupBy(*window_keys, "criterion").agg(
        F.min("time").alias("dysfunction_dttm")
    )
    return join_skewed(cultures, earliest, window_keys).select(
        STAY_ID, "culture_dttm", "criterion", "dysfunction_dttm"
    )


def surveillance_onsets(
    index: DataFrame,
    courses: DataFrame,
    dysfunctions: DataFrame,
    criteria: SepsisCriteria = SepsisCriteria(),
) -> DataFrame:
    """Return the first sepsis event of each stay that meets the definition.

    ``onset_dttm`` is the earliest of the culture, the qualifying antibiotic and the first dysfunction, so no component
    of the event precedes it. ``onset_type`` is ``community`` in the first two days of the stay and ``hospital`` after.
    One boolean column per criterion flags the dysfunctions found in the culture window.
    """
    last_hospitalization = F.max(
        F.struct("end_dttm", "hospitalization_id", "discharge_category")
    )
    is_exempt_discharge = to_token(last_hospitalization["discharge_category"]).isin(
        *criteria.excusing_discharges
    )
    stays = index.groupBy(STAY_ID, "patient_id").agg(
        F.min("stay_start").alias("stay_start"),
        F.when(is_exempt_discharge, F.to_date(last_hospitalization["end_dttm"])).alias(
            "left_on"
        ),
    )
    is_treated_until_discharge = F.col("left_on").between(
        F.to_date("start_dttm"), F.col("treated_until") + 1
    )
    is_qualifying = (
        F.col("qualifying_days") >= criteria.treatment_days
    ) | is_treated_until_discharge
    treatments = (
        _explode_culture_windows(
            join_skewed(courses.filter("parenteral"), stays, STAY_ID).filter(
                is_qualifying
            ),
            "start_dttm",
            criteria,
        )
        .groupBy(STAY_ID, "patient_id", "stay_start", "culture_day")
        .agg(F.min("start_dttm").alias("antibiotic_dttm"))
    )

    organ_flags = {
        criterion.removeprefix("serum_"): F.bool_or(F.col("criterion") == criterion)
        for criterion in CRITERIA
    }
    culture_dysfunctions = dysfunctions.groupBy(
        STAY_ID, "culture_dttm", F.to_date("culture_dttm").alias("culture_day")
    ).agg(
        F.min("dysfunction_dttm").alias("dysfunction_dttm"),
        *[flag.alias(name) for name, flag in organ_flags.items()],
    )
    time_cols = ["culture_dttm", "antibiotic_dttm", "dysfunction_dttm"]
    is_community_onset = (
        F.datediff("first.onset_dttm", "stay_start") < criteria.community_days
    )
    return (
        join_skewed(culture_dysfunctions, treatments, [STAY_ID, "culture_day"])
        .groupBy(STAY_ID, "patient_id", "stay_start")
        .agg(
            F.min(
                F.struct(
                    F.least(*time_cols).alias("onset_dttm"), *time_cols, *organ_flags
                )
            ).alias("first")
        )
        .select(
            STAY_ID,
            "patient_id",
            F.to_date("first.onset_dttm").alias("onset_date"),
            F.when(is_community_onset, "community")
            .otherwise("hospital")
            .alias("onset_type"),
            "first.*",
        )
    )
