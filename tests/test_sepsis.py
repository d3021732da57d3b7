from datetime import date

import pytest

from staycast.columns import STAY_ID
from staycast.operators import sepsis
from staycast.operators.encounters import stitch_encounters
from tests.support import at_hour, table

ORGANS = [
    "vasopressor",
    "ventilation",
    "lactate",
    "creatinine",
    "bilirubin",
    "platelets",
]

# Synthetic stays that begin on day 0, each a list of (day, category, value) records. A single capital letter denotes
# an antibiotic dose: P is enteral and all others are intravenous.
INFECTION_EVENTS = [
    (5, "blood_culture", None),
    *[(day, "A", None) for day in (5, 6, 7, 8)],
]
ORGAN_DYSFUNCTION_EVENTS = [(5, "blood_culture", None), (5, "serum_lactate", 2.0)]
RENAL_DYSFUNCTION_EVENTS = INFECTION_EVENTS + [
    (4, "serum_creatinine", 1.0),
    (6, "serum_creatinine", 2.0),
]
CASES = {
    "no organ fails": (INFECTION_EVENTS + [(5, "serum_lactate", 1.9)], None),
    "fails outside the window": (INFECTION_EVENTS + [(8, "serum_lactate", 9.0)], None),
    "fails before the culture": (
        INFECTION_EVENTS + [(3, "serum_lactate", 9.0)],
        (3, "hospital", ["lactate"]),
    ),
    "normal in mg/dl": (INFECTION_EVENTS + [(5, "serum_lactate", 9.0)], None),
    "raised in mg/dl": (
        INFECTION_EVENTS + [(5, "serum_lactate", 19.0)],
        (5, "hospital", ["lactate"]),
    ),
    "raised in unknown": (INFECTION_EVENTS + [(5, "serum_lactate", 99.0)], None),
    "new pressor and ventilator": (
        INFECTION_EVENTS + [(7, "pressor", None), (6, "imv", None)],
        (5, "hospital", ORGANS[:2]),
    ),
    "old pressor and ventilator": (
        INFECTION_EVENTS
        + [
            (day, category, None) for day in range(9) for category in ("pressor", "imv")
        ],
        None,
    ),
    "kidneys": (RENAL_DYSFUNCTION_EVENTS, (5, "hospital", ["creatinine"])),
    "kidneys at end stage": (RENAL_DYSFUNCTION_EVENTS, None),
    "late, judged by the window": (
        INFECTION_EVENTS + [(0, "serum_creatinine", 0.5), (5, "serum_creatinine", 3.0)],
        None,
    ),
    "early, judged by the stay": (
        [(day - 4, category, None) for day, category, _ in INFECTION_EVENTS]
        + [(1, "serum_creatinine", 1.0), (15, "serum_creatinine", 0.5)],
        (1, "community", ["creatinine"]),
    ),
    "liver and platelets": (
        INFECTION_EVENTS
        + [
            (4, "serum_bilirubin", 1.0),
            (6, "serum_bilirubin", 2.0),
            (4, "platelets", 190.0),
            (7, "platelets", 95.0),
        ],
        (5, "hospital", ["bilirubin", "platelets"]),
    ),
    "three days": (
        ORGAN_DYSFUNCTION_EVENTS + [(day, "A", None) for day in (5, 6, 7)],
        None,
    ),
    "three days, then died": (
        ORGAN_DYSFUNCTION_EVENTS + [(day, "A", None) for day in (5, 6, 7)],
        (5, "hospital", ["lactate"]),
    ),
    "one day, much later died": (ORGAN_DYSFUNCTION_EVENTS + [(5, "A", None)], None),
    "every other day": (
        ORGAN_DYSFUNCTION_EVENTS + [(day, "A", None) for day in (7, 9, 11)],
        (5, "hospital", ["lactate"]),
    ),
    "change to pills": (
        ORGAN_DYSFUNCTION_EVENTS
        + [(day, drug, None) for day, drug in enumerate("AAPP", 4)],
        (4, "hospital", ["lactate"]),
    ),
    "pills only": (
        ORGAN_DYSFUNCTION_EVENTS + [(day, "P", None) for day in (5, 6, 7, 8)],
        None,
    ),
    "gap between drugs": (
        ORGAN_DYSFUNCTION_EVENTS
        + [(4, "A", None), (5, "A", None), (7, "B", None), (8, "B", None)],
        None,
    ),
    "drug is not new": (
        ORGAN_DYSFUNCTION_EVENTS + [(day, "A", None) for day in range(12)],
        None,
    ),
}


def test_sepsis_onsets_follow_each_surveillance_criterion(spark):
    records = [
        (name, at_hour(24 * day + 12), category, value)
        for name, (rows, _) in CASES.items()
        for day, category, value in rows
    ]
    records = table(
        spark,
        "hospitalization_id string, time timestamp_ntz, what string, value double",
        records,
    )
    stays = table(
        spark,
        """hospitalization_id string, patient_id string, admission_dttm timestamp_ntz, discharge_dttm timestamp_ntz,
        discharge_category string""",
        [
            (
                name,
                name,
                at_hour(0),
                *(
                    (at_hour(24 * 8), "Expired")
                    if "died" in name
                    else (at_hour(24 * 20), "Home")
                ),
            )
            for name in CASES
        ],
    )

    def select_records(*columns: str):
        return records.selectExpr("hospitalization_id", *columns)

    medications = select_records(
        "time AS admin_dttm",
        "what AS med_category",
        "CASE WHEN what = 'pressor' THEN 'vasopressor' WHEN length(what) = 1 THEN 'Sepsis Antibiotic' END AS med_group",
        "'given' AS mar_action_category",
        "what = 'pressor' AS is_continuous",
        "1D AS med_dose",
    )
    route_expr = "IF(what = 'P', 'enteral', 'IV') AS route"
    orders = select_records(
        "1L AS order_id", "time AS ordered_dttm", "what AS med_category", route_expr
    )
    unit_expr = "IF(hospitalization_id LIKE '% in %', substring_index(hospitalization_id, ' ', -1), 'standard') AS unit"
    lab_results = select_records(
        "1L AS result_id",
        "time AS collect_dttm",
        "what AS lab_category",
        "value AS lab_value",
        unit_expr,
    )
    unit_factors = [
        *[(category, "standard", 1.0) for category in sepsis.CRITERIA[2:]],
        (sepsis.LACTATE, "mg/dl", 0.111),
    ]
    unit_factors = table(
        spark, "lab_category string, unit string, factor double", unit_factors
    )

    encounter_index = stitch_encounters(stays)
    dysfunctions = sepsis.organ_dysfunction(
        encounter_index,
        sepsis.blood_cultures(
            encounter_index,
            select_records("time AS lab_collect_dttm", "what AS lab_category"),
        ),
        sepsis.new_organ_support(
            encounter_index,
            medications,
            select_records("time AS recorded_dttm", "what AS device_category"),
        ),
        sepsis.organ_lab_values(encounter_index, lab_results, unit_factors),
        select_records("hospitalization_id LIKE '%end stage' AS end_stage"),
    )
    onsets = sepsis.surveillance_onsets(
        encounter_index,
        sepsis.antibiotic_courses(encounter_index, medications, orders),
        dysfunctions,
    )
    actual = {
        row[STAY_ID]: (
            (row.onset_date - date(2020, 1, 1)).days,
            row.onset_type,
            [organ for organ in ORGANS if row[organ]],
        )
        for row in onsets.collect()
    }
    assert actual == {
        name: expected for name, (_, expected) in CASES.items() if expected
    }
