"""Convert source tables to coded events in a common long format, identified by hospitalization and event time.

No cleaning is done here: duplicate rows and null timestamps are preserved, and only rows with a missing category or
code are dropped. Every function is a projection and also works on streaming DataFrames.

Throughout this module, ``categories`` is an allow-list for the second level of the codes; None allows all categories.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.codes import (
    DIAGNOSIS_DOMAIN,
    SEPARATOR,
    make_code,
    is_in_domain,
)
from staycast.functions.text import UNKNOWN, has_text, to_token, to_token_or_unknown
from staycast.operators.joins import join_skewed, prepare_lookup
from staycast.sources.scratch import stage_table

Categories = Collection[str] | None
Domains = Mapping[str, Categories]

# Default bedside assessments: the Glasgow Coma Scale and the Richmond Agitation-Sedation Scale.
ASSESSMENTS = ("gcs_total", "gcs_eye", "gcs_verbal", "gcs_motor", "rass")

# Domains extracted by default, and therefore available to models. Diagnoses are intentionally excluded.
DEFAULT_DOMAINS: Domains = {
    "VITAL": None,
    "LAB": None,
    "RESP": None,
    "PA": ASSESSMENTS,
    "MED_CON": None,
    "MED_INT": None,
}

# Numeric and categorical columns of the wide respiratory table.
RESPIRATORY_SETTINGS = (
    "fio2_set",
    "lpm_set",
    "peep_set",
    "tidal_volume_set",
    "resp_rate_set",
)
RESPIRATORY_CHOICES = ("device_category", "mode_category")


def _is_allowed_category(category_col: str, categories: Categories) -> Column:
    return (
        has_text(category_col)
        if categories is None
        else to_token(category_col).isin(list(categories))
    )


def _fields(
    code: Column, numeric_value: Column | None = None, text: Column | None = None
) -> list[Column]:
    return [
        code.alias("code"),
        F.lit(numeric_value).cast("double").alias("numeric_value"),
        F.lit(text).cast("string").alias("text_value"),
    ]


def _select_event_columns(df: DataFrame, time_col: str, *fields: Column) -> DataFrame:
    return df.select("hospitalization_id", F.col(time_col).alias("event_time"), *fields)


def vital_events(vitals: DataFrame, categories: Categories = None) -> DataFrame:
    """Build ``VITAL//<sign>`` events with the measured value."""
    fields = _fields(
        make_code("VITAL", to_token("vital_category")), F.col("vital_value")
    )
    return _select_event_columns(
        vitals.filter(_is_allowed_category("vital_category", categories)),
        "recorded_dttm",
        *fields
    )


def lab_events(labs: DataFrame, categories: Categories = None) -> DataFrame:
    """Build ``LAB//<test>//<unit>//<order type>`` events with the numeric result, falling back to the text result.

    Events use the result time, because the value is not yet available at collection time.
    """
    code = make_code(
        "LAB",
        to_token("lab_category"),
        to_token_or_unknown("reference_unit"),
        to_token_or_unknown("lab_order_category"),
    )
    numeric_value = F.col("lab_value_numeric")
    fields = _fields(
        code, numeric_value, F.when(numeric_value.isNull(), F.col("lab_value"))
    )
    return _select_event_columns(
        labs.filter(_is_allowed_category("lab_category", categories)),
        "lab_result_dttm",
        *fields
    )


def respiratory_events(
    respiratory_support: DataFrame, categories: Categories = None
) -> DataFrame:
    """Unpivot each non-null value to a numeric ``RESP//<setting>`` or text ``RESP//<column>//<choice>`` event."""
    fields_by_col = {
        name: _fields(make_code("RESP", F.lit(name)), F.col(name))
        for name in RESPIRATORY_SETTINGS
    }
    for name in RESPIRATORY_CHOICES:
        fields_by_col[name] = _fields(
            make_code("RESP", F.lit(name), to_token_or_unknown(name)), text=F.col(name)
        )
    entries = [
        F.when(
            F.col(name).isNotNull() & F.lit(categories is None or name in categories),
            F.struct(*fields),
        )
        for name, fields in fields_by_col.items()
    ]
    exploded = respiratory_support.withColumn(
        "entry", F.explode(F.array(*entries))
    ).filter(F.col("entry").isNotNull())
    return _select_event_columns(exploded, "recorded_dttm", F.col("entry.*"))


def assessment_events(
    assessments: DataFrame, categories: Categories = ASSESSMENTS
) -> DataFrame:
    """Build ``PA//<score>`` events with their numeric and text values."""
    fields = _fields(
        make_code("PA", to_token("assessment_category")),
        F.col("numerical_value"),
        F.col("text_value"),
    )
    return _select_event_columns(
        assessments.filter(_is_allowed_category("assessment_category", categories)),
        "recorded_dttm",
        *fields
    )


def unit_conversions(catalog: DataFrame) -> DataFrame:
    """Return the first listed ``factor`` for converting each drug and ``source_unit`` to its ``preferred_unit``."""
    return (
        catalog.select(
            "feature",
            "preferred_unit",
            F.posexplode("unit_factors").alias("position", "entry"),
        )
        .filter("preferred_unit IS NOT NULL AND entry.factor IS NOT NULL")
        .groupBy("feature", F.col("entry.unit").alias("source_unit"), "preferred_unit")
        .agg(F.min_by("entry.factor", "position").alias("factor"))
    )


def convert_dose_units(medications: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert dose units, adding ``feature``, ``source_unit``, ``dose``, ``dose_unit`` and a ``converted`` flag.

    Sites may use units that are missing from the catalog. Those doses pass through unchanged without raising an error.
    """
    domain = F.when(F.col("is_continuous"), "MED_CON").otherwise("MED_INT")
    doses = medications.filter(has_text("med_category")).withColumns(
        {
            "feature": make_code(domain, to_token("med_category")),
            "source_unit": to_token_or_unknown("med_dose_unit"),
        }
    )
    return (
        join_skewed(
            doses, unit_conversions(catalog), ["feature", "source_unit"], "left"
        )
        .withColumns(
            {
                "dose": F.coalesce(F.expr("med_dose * factor"), "med_dose"),
                "dose_unit": F.coalesce("preferred_unit", "source_unit"),
                "converted": F.col("factor").isNotNull(),
            }
        )
        .drop("factor", "preferred_unit")
    )


def medication_events(
    medications: DataFrame,
    catalog: DataFrame,
    continuous: bool,
    categories: Categories = None,
) -> DataFrame:
    """Build ``<domain>//<drug>//<unit>//<action>`` dose events: ``MED_CON`` if continuous, otherwise ``MED_INT``."""
    filtered = medications.filter(
        (F.col("is_continuous") == continuous)
        & _is_allowed_category("med_category", categories)
    )
    code = make_code(
        F.col("feature"), F.col("dose_unit"), to_token_or_unknown("mar_action_category")
    )
    return _select_event_columns(
        convert_dose_units(filtered, catalog),
        "admin_dttm",
        *_fields(code, F.col("dose"))
    )


def diagnosis_events(
    hospitalizations: DataFrame, categories: Categories = None
) -> DataFrame:
    """Build ``HOSP_DX//<system>//<diagnosis>`` events at discharge time. For non-predictive analyses only."""
    code_system = F.when(
        has_text("code_system"), F.upper(F.trim("code_system"))
    ).otherwise(UNKNOWN)
    diagnoses = hospitalizations.select(
        "hospitalization_id", "discharge_dttm", F.inline("diagnoses")
    ).filter(
        has_text("diagnosis_code")
        & (F.lit(True) if categories is None else code_system.isin(list(categories)))
    )
    code = make_code(DIAGNOSIS_DOMAIN, code_system, F.upper(F.trim("diagnosis_code")))
    return _select_event_columns(diagnoses, "discharge_dttm", *_fields(code))


def select_domains(events: DataFrame, domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """Filter events by domain and category. The predicate matches whole code levels and is pushed down to the scan."""
    prefixes = [
        SEPARATOR.join([domain, *category])
        for domain, categories in domains.items()
        for category in (
            [()] if categories is None else [(name,) for name in categories]
        )
    ]
    prefix_conditions = [is_in_domain("code", prefix) for prefix in prefixes]
    return events.filter(reduce(or_, prefix_conditions, F.col("code").isin(prefixes)))


def exclude_domains(
    events: DataFrame, domains: Iterable[str] = (DIAGNOSIS_DOMAIN,)
) -> DataFrame:
    """Drop events in the given domains, for stores that retain retrospective codes for auditing."""
    is_excluded = reduce(
        or_, [is_in_domain("code", domain) for domain in domains], F.lit(False)
    )
    return events.filter(F.col("code").isNull() | ~is_excluded)


def filter_cohort_events(
    events: DataFrame, cohort: DataFrame, reread: bool = False
) -> DataFrame:
    """Filter events to the cohort's stays, including all hospitalizations in each stay and preserving duplicates.

    If the stay IDs are too large to broadcast, every action on the result shuffles all events. In that case, setting
    ``reread`` stages the result so that it is computed only once.
    """
    stays, is_broadcast = prepare_lookup(
        cohort.select(STAY_ID).distinct(), optional=True
    )
    cohort_events = join_skewed(events, stays, STAY_ID, "left_semi").select(
        *events.columns
    )
    return stage_table(cohort_events) if reread and not is_broadcast else cohort_events
