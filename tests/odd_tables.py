"""Generate small versions of all input tables with a high rate of edge cases.

All records are synthetic. Timestamps cluster around the end of daylight saving time and have low cardinality, so ties
are frequent. Keys are skewed, with a third of the rows on one patient or stay, and every nullable column contains nulls.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.sources import schemas

BLANKS = [None, "", "  "]
SITES = ["St. Ame's (East)", " Clínica Dos ", "Tiny/3"]
TASKS = ["mortality", "ltach", "sepsis", "extubation", "readmission", "odd/task: 100%"]
CODES = [
    None,
    "",
    "VITAL",
    "VITAL//",
    "VITAL//pulse",
    "vital//Pulse ",
    "VITAL///pulse//x",
    "LAB////mg/dl//bedside",
    "LAB//lactate//mmol/l//gas",
    "LAB//lactate//mg/dl//gas",
    "LAB//smear//UNK//manual",
    "LAB//smear//UNK//auto",
    "RESP//device_category//imv",
    "PA//rass",
    "PA//rass//x",
    "PA//rassx",
    "MED_INT//drug_a//mg//given",
    "HOSP_DX",
    "HOSP_DX//ICD//A1.2",
    "HOSP_DX_HISTORY//noted",
    "NOTE//😀//é//z",
    "NOTE//～",
]
SCORES = [
    0.0,
    1.0,
    0.1,
    0.15,
    0.2,
    0.5,
    0.95,
    0.07,
    0.29,
    0.57,
    0.58,
    0.3,
    0.7,
    1e-300,
    1 - 1e-16,
]


class _DataGenerator(random.Random):
    def time(self, nullable: bool = True) -> datetime | None:
        if nullable and self.random() < 0.06:
            return None
        jitter_micros = self.choice([0, 0, 0, 0, 1, -1, 1_800_000_000])
        return datetime(2023, 11, 1, 1) + timedelta(
            hours=3 * self.randrange(70), microseconds=jitter_micros
        )

    def later(self, start: datetime | None) -> datetime | None:
        hours = self.choice([None, -3, 0, 3, 6, 9, 24, 27, 48, 75])
        return (
            None if start is None or hours is None else start + timedelta(hours=hours)
        )

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def written(self, *values: str) -> str | None:
        value = self.choice(values)
        variants = [
            value,
            value,
            value.upper(),
            f" {value}  ",
            value.replace("_", " "),
            value.replace("_", " - "),
        ]
        return self.choice(BLANKS if self.random() < 0.1 else variants)

    def number(self) -> float | None:
        return self.choice(
            [None, None, 0.0, -1.0, 0.6, 1.2, 2.0, 2.4, 45.0, 90.0, 220.0]
        )

    def repeated(self, count: int, row_factory) -> list[tuple]:
        rows = [(self.key("h", 95), *row_factory()) for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def demographics(self) -> tuple:
        race = self.written("White", "Black", "Pacific Islander", "Unknown", "missing")
        return (
            self.written("Female", "Male"),
            race,
            self.written("Hispanic", "Non-Hispanic"),
        )


def _generate_source_tables(gen: _DataGenerator) -> dict[schemas.Table, list[tuple]]:
    def make_hospitalization_row(index: int) -> tuple:
        admission_time = gen.time()
        diagnosis_options = [
            None,
            {
                "code_system": gen.written("icd10"),
                "diagnosis_code": gen.written("a1.2", "é9"),
            },
        ]
        diagnoses = gen.choice([None, [], gen.choices(diagnosis_options, k=3)])
        discharge_category = gen.written("Home", "Expired", "LTACH", "Hospice")
        age = gen.choice([None, 18, 45, 65, 80])
        return (
            f"h{index}",
            gen.key("p", 40),
            admission_time,
            gen.later(admission_time),
            age,
            discharge_category,
            diagnoses,
        )

    def make_adt_row() -> tuple:
        in_time = gen.time()
        return in_time, gen.later(in_time), "bed", gen.written("icu", "icu", "ward")

    def make_lab_row() -> tuple:
        lab_test = gen.written(
            "serum_lactate",
            "serum_creatinine",
            "serum_bilirubin",
            "platelets",
            "blood_culture",
        )
        text_value = gen.choice([None, "", "two\nlines"])
        return (
            gen.time(),
            gen.time(),
            lab_test,
            gen.written("gas_panel"),
            text_value,
            gen.number(),
            gen.written("mg/dl"),
        )

    def make_respiratory_support_row() -> tuple:
        device = gen.written("IMV", "Room Air")
        mode = gen.written("Volume-Cycled")
        return gen.time(), device, mode, *[gen.number() for _ in range(5)]

    def make_assessment_row() -> tuple:
        return (
            gen.time(),
            gen.written("gcs_total", "rass", "rass//x", "pain"),
            gen.number(),
            gen.choice(BLANKS),
        )

    def make_medication_admin_row() -> tuple:
        drug = gen.written("drug_a", "drug_b", "drüg_c")
        group = gen.written("sepsis_antibiotic", "vasopressor")
        unit = gen.written("mg", "g", "drops")
        action = gen.written("given", "given", "held", "dose_change")
        return gen.time(), gen.random() < 0.4, drug, group, gen.number(), unit, action

    return {
        schemas.PATIENT: [(f"p{index}", *gen.demographics()) for index in range(1, 35)],
        schemas.HOSPITALIZATION: [
            make_hospitalization_row(index) for index in range(90)
        ],
        schemas.ADT: gen.repeated(260, make_adt_row),
        schemas.VITALS: gen.repeated(
            300, lambda: (gen.time(), gen.written("pulse", "breath_rate"), gen.number())
        ),
        schemas.LABS: gen.repeated(900, make_lab_row),
        schemas.RESPIRATORY_SUPPORT: gen.repeated(300, make_respiratory_support_row),
        schemas.PATIENT_ASSESSMENTS: gen.repeated(200, make_assessment_row),
        schemas.MEDICATION_ADMIN: gen.repeated(700, make_medication_admin_row),
    }


def _generate_network_tables(gen: _DataGenerator) -> dict[schemas.Table, list[tuple]]:
    events = []
    for _ in range(1500):
        stay_id = gen.key("j", 70)
        code = gen.choice(CODES)
        is_rarely_numeric = code and ("smear" in code or "RESP" in code)
        value = None if is_rarely_numeric and gen.random() < 0.97 else gen.number()
        hospitalization_id = gen.choice([stay_id, f"{stay_id}b"])
        events.append(
            (
                gen.choice([None, "s"]),
                gen.time(),
                code,
                value,
                gen.choice(BLANKS),
                hospitalization_id,
                stay_id,
                gen.time(False),
            )
        )

    cohort, scores = [], []
    for index in range(1300):
        stay_id = gen.key("j", 80)
        task = gen.choice(TASKS)
        site = gen.choices(SITES, [12, 6, 1])[0]
        split = "test" if site == SITES[2] else gen.choice(["train", "test", "test"])
        label = (
            0 if (site, task) == (SITES[1], "ltach") else gen.choice([None, 0, 0, 0, 1])
        )
        prediction_id = f"r{index // 2}{'' if index % 2 else task}"
        age = gen.choice([None, 18.0, 44.5, 45.0, 65.0, 80.0])
        if gen.random() < 0.95:
            prediction_time = gen.time(False)
            window_number = gen.randrange(30)
            cohort.append(
                (
                    site,
                    task,
                    prediction_id,
                    stay_id,
                    stay_id,
                    prediction_time,
                    window_number,
                    label,
                    split,
                    age,
                    *gen.demographics(),
                )
            )
        if gen.random() < 0.95:
            scores.append(
                (
                    site,
                    task,
                    prediction_id,
                    stay_id,
                    stay_id,
                    split,
                    label,
                    gen.choice([*SCORES, gen.random()]),
                )
            )

    factors = [
        None,
        {"unit": "g", "factor": None},
        {"unit": "g", "factor": 1000.0},
        {"unit": "g", "factor": 5.0},
    ]
    catalog = [
        ("VITAL//pulse", 7, "pulse", "1.10", None, None),
        ("VITAL//never", 0, None, "1.9", None, None),
        ("LAB//lactate", 12, "lactate", None, None, None),
        ("LAB//smear", 3, "smear", "2", None, None),
        ("LAB//smear//UNK", 2, "smear remark", "2", None, None),
        (
            "MED_INT//drug_a",
            4,
            "drug",
            "3",
            "mg",
            [*factors, {"unit": "UNK", "factor": 1.0}],
        ),
        ("MED_CON//drug_a", 5, "drug", "3", None, factors),
        ("MED_CON//drüg_c", 6, "drug", "3", "mg", factors),
    ]
    return {
        schemas.LOADED_EVENTS: events + gen.sample(events, 150),
        schemas.SITE_COHORTS: cohort,
        schemas.RISK_SCORES: scores,
        schemas.CONCEPT_CATALOG: catalog,
    }


def _generate_surveillance_tables(
    gen: _DataGenerator,
) -> dict[schemas.Table, list[tuple]]:
    lab_tests = ["serum_lactate", "serum_creatinine", "serum_bilirubin", "platelets"]

    def make_medication_order_row() -> tuple:
        return (
            gen.time(),
            gen.written("drug_a", "drug_b", "drüg_c"),
            gen.written("iv", "im", "enteral"),
        )

    def make_organ_lab_row() -> tuple:
        value = gen.choice(
            [float("nan"), float("inf"), *[gen.number() for _ in range(8)]]
        )
        return (
            gen.time(),
            gen.written(*lab_tests),
            value,
            gen.written("own_unit", "µmol/l", "drops"),
        )

    return {
        schemas.MEDICATION_ORDERS: [
            (-key, *row)
            for key, row in enumerate(gen.repeated(900, make_medication_order_row))
        ],
        schemas.KIDNEY_STATUS: [
            (f"h{index}", gen.choice([None, False, False, True]))
            for index in range(5, 95)
        ],
        schemas.ORGAN_LABS: [
            (key, *row)
            for key, row in enumerate(gen.repeated(2500, make_organ_lab_row))
        ],
        schemas.LAB_UNIT_FACTORS: [
            (lab_test, *unit)
            for lab_test in lab_tests
            for unit in (("own_unit", 1.0), ("µmol/l", 0.5))
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    gen = _DataGenerator(seed)
    for table, rows in {
        **_generate_source_tables(gen),
        **_generate_network_tables(gen),
        **_generate_surveillance_tables(gen),
    }.items():
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)
