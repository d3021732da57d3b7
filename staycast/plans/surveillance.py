"""Apply each step of the sepsis surveillance definition to a site's tables."""

from functools import partial

from pyspark.sql import DataFrame

from staycast.operators import sepsis
from staycast.session import run_concurrently
from staycast.sources import schemas
from staycast.sources.scratch import stage_table, stage_with_cleanup
from staycast.sources.tables import TableFolder
from staycast.tasks import SepsisCriteria


def lab_values(index: DataFrame, tables: TableFolder) -> DataFrame:
    """Return organ function lab results converted to standard units."""
    return sepsis.organ_lab_values(
        index, tables.read(schemas.ORGAN_LABS), tables.read(schemas.LAB_UNIT_FACTORS)
    )


def courses(
    index: DataFrame, tables: TableFolder, criteria: SepsisCriteria = SepsisCriteria()
) -> DataFrame:
    """Derive antibiotic courses from medication administrations and orders."""
    doses = tables.read(schemas.MEDICATION_ADMIN)
    orders = tables.read(schemas.MEDICATION_ORDERS)
    return sepsis.antibiotic_courses(index, doses, orders, criteria)


def dysfunctions(
    index: DataFrame, tables: TableFolder, criteria: SepsisCriteria = SepsisCriteria()
) -> DataFrame:
    """Find signs of organ dysfunction in the window around each blood culture."""
    doses = tables.read(schemas.MEDICATION_ADMIN)
    respiratory_support = tables.read(schemas.RESPIRATORY_SUPPORT)
    return sepsis.organ_dysfunction(
        index,
        sepsis.blood_cultures(index, tables.read(schemas.LABS)),
        sepsis.new_organ_support(index, doses, respiratory_support),
        lab_values(index, tables),
        tables.read(schemas.KIDNEY_STATUS),
        criteria,
    )


def onsets(
    index: DataFrame, tables: TableFolder, criteria: SepsisCriteria = SepsisCriteria()
) -> DataFrame:
    """Return the first sepsis event for each stay."""

    def compute_onsets() -> DataFrame:
        jobs = [
            lambda: stage_table(courses(index, tables, criteria)),
            partial(dysfunctions, index, tables, criteria),
        ]
        return sepsis.surveillance_onsets(
            index, *run_concurrently(tables.spark, jobs), criteria
        )

    return stage_with_cleanup(tables.spark, compute_onsets)
