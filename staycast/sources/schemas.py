"""Schema definitions for all input and output tables.

A ``timestamp`` is an absolute instant; a ``timestamp_ntz`` is the site's local time.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Optional columns are read as null when missing from a site's data."""

    name: str
    ddl: str
    optional: tuple[str, ...] = ()
    time_column: str | None = None
    category_column: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Source tables in a hospital's raw extract.

PATIENT = Table(
    "patient",
    "patient_id string, sex_category string, race_category string, ethnicity_category string",
    category_column="sex_category",
)
HOSPITALIZATION = Table(
    "hospitalization",
    """hospitalization_id string, patient_id string, admission_dttm timestamp, discharge_dttm timestamp,
    age_at_admission double, discharge_category string,
    diagnoses array<struct<code_system: string, diagnosis_code: string>>""",
    time_column="admission_dttm",
    category_column="discharge_category",
)
ADT = Table(
    "adt",
    "hospitalization_id string, in_dttm timestamp, out_dttm timestamp, location_name string, location_category string",
    time_column="in_dttm",
    category_column="location_category",
)
VITALS = Table(
    "vitals",
    "hospitalization_id string, recorded_dttm timestamp, vital_category string, vital_value double",
    time_column="recorded_dttm",
    category_column="vital_category",
)
LABS = Table(
    "labs",
    """hospitalization_id string, lab_collect_dttm timestamp, lab_result_dttm timestamp, lab_category string,
    lab_order_category string, lab_value string, lab_value_numeric double, reference_unit string""",
    time_column="lab_result_dttm",
    category_column="lab_category",
)
RESPIRATORY_SUPPORT = Table(
    "respiratory_support",
    """hospitalization_id string, recorded_dttm timestamp, device_category string, mode_category string,
    fio2_set double, lpm_set double, peep_set double, tidal_volume_set double, resp_rate_set double""",
    time_column="recorded_dttm",
    category_column="device_category",
)
PATIENT_ASSESSMENTS = Table(
    "patient_assessments",
    """hospitalization_id string, recorded_dttm timestamp_ntz, assessment_category string, numerical_value double,
    text_value string""",
    time_column="recorded_dttm",
    category_column="assessment_category",
)
MEDICATION_ADMIN = Table(
    "medication_admin",
    """hospitalization_id string, admin_dttm timestamp, is_continuous boolean, med_category string, med_group string,
    med_dose double, med_dose_unit string, mar_action_category string""",
    time_column="admin_dttm",
    category_column="med_category",
)
SOURCE_TABLES = (
    PATIENT,
    HOSPITALIZATION,
    ADT,
    VITALS,
    LABS,
    RESPIRATORY_SUPPORT,
    PATIENT_ASSESSMENTS,
    MEDICATION_ADMIN,
)

# Source tables required only by the sepsis surveillance definition.

MEDICATION_ORDERS = Table(
    "medication_orders",
    "order_id bigint, hospitalization_id string, ordered_dttm timestamp, med_category string, route string",
)
KIDNEY_STATUS = Table("kidney_status", "hospitalization_id string, end_stage boolean")
ORGAN_LABS = Table(
    "organ_labs",
    """result_id bigint, hospitalization_id string, collect_dttm timestamp, lab_category string, lab_value double,
    unit string""",
)
LAB_UNIT_FACTORS = Table(
    "lab_unit_factors", "lab_category string, unit string, factor double"
)

# Reference data shared by all sites.

CONCEPT_CATALOG = Table(
    "concept_catalog",
    """feature string, feature_index int, description string, concept_version string, preferred_unit string,
    unit_factors array<struct<unit: string, factor: double>>""",
)

# Pipeline stage outputs. Events, cohorts and scores may also be supplied externally, using the names defined here.

ENCOUNTER_INDEX = Table(
    "encounter_index",
    """hospitalization_id string, hospitalization_join_id string, patient_id string, stay_start timestamp_ntz,
    stay_end timestamp_ntz, admission_dttm timestamp_ntz, end_dttm timestamp_ntz, age_at_admission double,
    discharge_category string""",
)
EVENTS = Table(
    "coded_events",
    """subject_id string, event_time timestamp_ntz, code string, numeric_value double, text_value string,
    hospitalization_id string, hospitalization_join_id string""",
)
COVERED_STAYS = Table("covered_stays", "hospitalization_join_id string")
LOADED_EVENTS = Table(EVENTS.name, f"{EVENTS.ddl}, loaded_at timestamp_ntz")
COHORT = Table(
    "task_cohort",
    """task string, prediction_id string, hospitalization_join_id string, hospitalization_id string,
    prediction_dttm timestamp_ntz, window_number int, label int, split string, age_at_admission double,
    sex_category string, race_category string, ethnicity_category string""",
    optional=(
        "age_at_admission",
        "sex_category",
        "race_category",
        "ethnicity_category",
    ),
)
SITE_COHORTS = Table(COHORT.name, f"site string, {COHORT.ddl}", COHORT.optional)
CODE_TYPES = Table("code_types", "code string, is_numeric boolean")
COUNTS = Table(
    "counts", "task string, prediction_id string, counts map<string, bigint>"
)
FEATURE_NAMES = Table("feature_names", "task string, feature string")
PREDICTIONS = Table(
    "predictions",
    """task string, prediction_id string, hospitalization_id string, hospitalization_join_id string, split string,
    label int, y_prob double, y_pred int""",
)
RISK_SCORES = Table(
    "risk_scores",
    """site string, task string, prediction_id string, hospitalization_id string, hospitalization_join_id string,
    split string, label int, y_prob double""",
)
